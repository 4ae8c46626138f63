SELECT id, scrape_id, loaded_at, reason,
       CASE reason WHEN 'superhost_invalid' THEN host_is_superhost
                   WHEN 'price_not_positive' THEN price
                   ELSE CAST(minimum_nights AS VARCHAR) END AS raw_value
FROM (SELECT *, CASE WHEN NOT coalesce(host_is_superhost IN ('t', 'f'), false) THEN 'superhost_invalid'
                     WHEN NOT coalesce(p > 0 AND NOT isnan(p), false) THEN 'price_not_positive'
                     WHEN NOT coalesce(minimum_nights <= 365, false) THEN 'stay_over_365' END AS reason
      FROM (SELECT *, CASE WHEN regexp_full_match(regexp_replace(replace(replace(price, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(replace(replace(price, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS p FROM listing_snapshots))
WHERE reason IS NOT NULL
