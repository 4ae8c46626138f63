WITH r AS (
  SELECT id, scrape_id, neighbourhood_cleansed, room_type, CAST(bedrooms AS DOUBLE) AS bedrooms,
         CASE WHEN regexp_full_match(split_part(bathrooms_text, ' ', 1), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(split_part(bathrooms_text, ' ', 1) AS DOUBLE) END AS bathrooms, CAST(beds AS DOUBLE) AS beds
  FROM listing_snapshots WHERE host_is_superhost IN ('t', 'f')),
g AS (
  SELECT neighbourhood_cleansed, room_type, quantile_disc(bedrooms, 0.5) AS gb,
         quantile_disc(bathrooms, 0.5) AS gt, quantile_disc(beds, 0.5) AS gd
  FROM r GROUP BY 1, 2),
a AS (SELECT quantile_disc(bedrooms, 0.5) AS ab, quantile_disc(bathrooms, 0.5) AS at,
             quantile_disc(beds, 0.5) AS ad FROM r)
SELECT r.id, r.scrape_id, r.neighbourhood_cleansed, r.room_type,
       coalesce(r.bedrooms, g.gb, a.ab) AS bedrooms, coalesce(r.bathrooms, g.gt, a.at) AS bathrooms,
       coalesce(r.beds, g.gd, a.ad) AS beds
FROM r LEFT JOIN g ON r.neighbourhood_cleansed = g.neighbourhood_cleansed AND r.room_type = g.room_type, a
