WITH a AS (
  SELECT id, scrape_id,
         CASE WHEN starts_with(trim(amenities), '[') THEN from_json(trim(amenities), '["VARCHAR"]')
              WHEN starts_with(trim(amenities), '{') THEN
                list_transform(regexp_extract_all(regexp_replace(trim(amenities), '^\{|\}$', '', 'g'), '"[^"]*"|[^,]+'),
                               lambda s: regexp_replace(s, '^"|"$', '', 'g'))
         END AS items
  FROM listing_snapshots),
e AS (SELECT DISTINCT id, scrape_id, unnest(list_distinct(items)) AS amenity FROM a)
SELECT amenity, CAST(count(DISTINCT id) AS BIGINT) AS listings, CAST(count(*) AS BIGINT) AS records
FROM e WHERE amenity IS NOT NULL GROUP BY amenity
