WITH rec AS (
  SELECT DISTINCT id, scrape_id, last_scraped, neighbourhood_cleansed, room_type, CASE WHEN regexp_full_match(regexp_replace(replace(replace(price, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(replace(replace(price, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price
  FROM listing_snapshots),
pos AS (SELECT * FROM rec WHERE price > 0 AND NOT isnan(price)),
m AS (SELECT last_scraped, neighbourhood_cleansed, room_type, quantile_disc(price, 0.5) AS group_median
      FROM pos GROUP BY 1, 2, 3)
SELECT pos.id, pos.scrape_id, pos.price, m.group_median, pos.price / m.group_median AS ratio
FROM pos JOIN m USING (last_scraped, neighbourhood_cleansed, room_type)
WHERE pos.price / m.group_median >= 5.0 OR pos.price / m.group_median <= 1 / 5.0
