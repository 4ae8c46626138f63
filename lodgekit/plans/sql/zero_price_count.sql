SELECT CAST(count(*) FILTER (WHERE p = 0) AS BIGINT) AS zero_rows,
       CAST(count(*) FILTER (WHERE p > 0 AND p = 0) AS BIGINT) AS zero_rows_after_filter
FROM (SELECT CASE WHEN regexp_full_match(regexp_replace(replace(replace(price, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(replace(replace(price, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS p FROM listing_snapshots)
