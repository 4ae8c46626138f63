WITH rec AS (SELECT DISTINCT id, scrape_id, last_scraped, neighbourhood_cleansed, CASE WHEN regexp_full_match(regexp_replace(replace(replace(price, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(replace(replace(price, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS p
             FROM listing_snapshots)
SELECT r.last_scraped, r.neighbourhood_cleansed AS neighbourhood, n.neighbourhood_group,
       CAST(count(*) AS BIGINT) AS listings, quantile_disc(p, 0.5) AS median_price, avg(p) AS mean_price
FROM rec r LEFT JOIN neighbourhoods n ON n.neighbourhood = r.neighbourhood_cleansed
WHERE p > 0 AND NOT isnan(p)
GROUP BY r.last_scraped, r.neighbourhood_cleansed, n.neighbourhood_group
