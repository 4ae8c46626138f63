SELECT minimum_nights, count, CAST(row_number() OVER (ORDER BY count DESC, minimum_nights) AS INTEGER) AS rank
FROM (
  SELECT CAST(minimum_nights AS DOUBLE) AS minimum_nights, CAST(count(*) AS BIGINT) AS count
  FROM (SELECT *, CASE WHEN regexp_full_match(regexp_replace(replace(replace(price, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(replace(replace(price, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS p FROM listing_snapshots)
  WHERE host_is_superhost IN ('t', 'f') AND p > 0 AND NOT isnan(p) AND minimum_nights <= 365
  GROUP BY 1)
