SELECT CAST(count(p) AS BIGINT) AS n, avg(p) AS mean, stddev_samp(p) AS stddev,
       min(p) AS min_price, max(p) AS max_price
FROM (SELECT CASE WHEN regexp_full_match(regexp_replace(replace(replace(price, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(replace(replace(price, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS p FROM listing_snapshots)
