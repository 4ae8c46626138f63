WITH r AS (SELECT host_is_superhost IN ('t', 'f') AS r1,
                  coalesce(p > 0 AND NOT isnan(p), false) AS r2,
                  coalesce(minimum_nights <= 365, false) AS r3
           FROM (SELECT *, CASE WHEN regexp_full_match(regexp_replace(replace(replace(price, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(replace(replace(price, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS p FROM listing_snapshots)),
c AS (SELECT count(*) AS n0,
             count(*) FILTER (WHERE coalesce(r1, false)) AS n1,
             count(*) FILTER (WHERE coalesce(r1, false) AND r2) AS n2,
             count(*) FILTER (WHERE coalesce(r1, false) AND r2 AND r3) AS n3 FROM r)
SELECT 1 AS step, 'superhost_valid' AS rule, CAST(n0 AS BIGINT) AS rows_in, CAST(n0 - n1 AS BIGINT) AS rows_removed, CAST(n1 AS BIGINT) AS rows_out FROM c
UNION ALL SELECT 2, 'price_positive', n1, n1 - n2, n2 FROM c
UNION ALL SELECT 3, 'max_365_nights', n2, n2 - n3, n3 FROM c
