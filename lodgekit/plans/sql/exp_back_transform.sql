SELECT id, scrape_id, round(ln(p), 2) AS log_prediction, exp(round(ln(p), 2)) AS prediction
FROM (SELECT id, scrape_id, CASE WHEN regexp_full_match(regexp_replace(replace(replace(price, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(replace(replace(price, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS p FROM listing_snapshots)
WHERE p > 0 AND NOT isnan(p)
