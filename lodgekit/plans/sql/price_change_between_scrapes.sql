WITH rec AS (SELECT id, last_scraped, any_value(p) AS p
             FROM (SELECT id, scrape_id, last_scraped, CASE WHEN regexp_full_match(regexp_replace(replace(replace(price, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(replace(replace(price, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS p FROM listing_snapshots)
             GROUP BY id, scrape_id, last_scraped),
pairs AS (SELECT id, last_scraped AS from_scraped,
                 lead(last_scraped) OVER w AS to_scraped, p AS old_price, lead(p) OVER w AS new_price
          FROM rec WINDOW w AS (PARTITION BY id ORDER BY last_scraped))
SELECT id, from_scraped, to_scraped, old_price, new_price,
       CASE WHEN old_price <> 0 THEN 100.0 * (new_price - old_price) / old_price END AS change_pct
FROM pairs
WHERE to_scraped IS NOT NULL AND old_price IS NOT NULL AND new_price IS NOT NULL
  AND NOT isnan(old_price) AND NOT isnan(new_price) AND old_price <> new_price
