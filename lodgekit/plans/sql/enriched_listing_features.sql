WITH s AS (
  SELECT DISTINCT id, scrape_id, last_scraped, neighbourhood_cleansed AS neighbourhood,
         CASE WHEN regexp_full_match(regexp_replace(replace(replace(price, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(replace(replace(price, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price,
         CASE WHEN NOT isnan(latitude) THEN latitude END AS lat,
         CASE WHEN regexp_full_match(regexp_replace(longitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lon,
         availability_30 / 30.0 AS free_30, availability_60 / 60.0 AS free_60,
         availability_90 / 90.0 AS free_90, availability_365 / 365.0 AS free_365,
         CASE WHEN starts_with(trim(amenities), '[') THEN from_json(trim(amenities), '["VARCHAR"]')
              WHEN starts_with(trim(amenities), '{') THEN
                list_transform(regexp_extract_all(regexp_replace(trim(amenities), '^\{|\}$', '', 'g'), '"[^"]*"|[^,]+'),
                               lambda s: regexp_replace(s, '^"|"$', '', 'g'))
         END AS items
  FROM listing_snapshots
  WHERE host_is_superhost IN ('t', 'f') AND minimum_nights <= 365),
r AS (
  SELECT review_id, any_value(listing_id) AS id, any_value(review_date) AS day, any_value(comments) AS comments
  FROM listing_reviews GROUP BY review_id),
t AS (
  SELECT r.review_id, count(*) AS matched, sum(CAST(w.weight AS DECIMAL(18,9))) AS weight
  FROM r, unnest(regexp_split_to_array(lower(coalesce(r.comments, '')), '[^\p{L}]+')) AS u(tok)
  JOIN sentiment_terms w ON lower(w.term) = u.tok
  WHERE u.tok <> ''
  GROUP BY r.review_id),
tone AS (
  SELECT s.id, s.scrape_id, count(*) AS reviews, CAST(sum(t.weight) AS DOUBLE) / sum(t.matched) AS mean
  FROM s JOIN r ON r.id = s.id AND r.day <= s.last_scraped LEFT JOIN t USING (review_id)
  GROUP BY s.id, s.scrape_id),
near AS (
  SELECT s.id, s.scrape_id,
         min(2 * 6371.0 * asin(sqrt(pow(sin((radians(m.latitude) - radians(s.lat)) / 2), 2)
           + cos(radians(s.lat)) * cos(radians(m.latitude)) * pow(sin((radians(m.longitude) - radians(s.lon)) / 2), 2)))) AS km
  FROM s, landmarks m WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL
  GROUP BY s.id, s.scrape_id)
SELECT s.id, s.scrape_id, s.price, s.neighbourhood, near.km AS landmark_km,
       s.free_30, s.free_60, s.free_90, s.free_365,
       coalesce(list_sort(list_distinct(s.items)), []) AS amenities,
       coalesce(tone.reviews, 0) AS reviews_to_date, tone.mean AS sentiment_mean
FROM s LEFT JOIN near USING (id, scrape_id) LEFT JOIN tone USING (id, scrape_id)
WHERE s.price > 0 AND NOT isnan(s.price)
