WITH latest AS (
  SELECT id, latitude AS lat, CASE WHEN regexp_full_match(regexp_replace(longitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lon
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC) AS rn FROM listing_snapshots)
  WHERE rn = 1),
d AS (
  SELECT l.id, m.landmark_id,
         2 * 6371.0 * asin(sqrt(pow(sin((radians(m.latitude) - radians(l.lat)) / 2), 2)
           + cos(radians(l.lat)) * cos(radians(m.latitude)) * pow(sin((radians(m.longitude) - radians(l.lon)) / 2), 2))) AS km
  FROM latest l, landmarks m WHERE l.lon IS NOT NULL),
best AS (
  SELECT id, landmark_id, km, row_number() OVER (PARTITION BY id ORDER BY km, landmark_id) AS rn,
         count(*) FILTER (WHERE km <= 2.0) OVER (PARTITION BY id) AS near
  FROM d)
SELECT l.id, b.landmark_id AS nearest_landmark_id, b.km AS distance_km, CAST(b.near AS INTEGER) AS within_2km
FROM latest l LEFT JOIN best b ON b.id = l.id AND b.rn = 1
