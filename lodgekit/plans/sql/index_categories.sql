WITH v AS (
  SELECT 'host_is_superhost' AS column_name, host_is_superhost AS value FROM listing_snapshots
  UNION ALL SELECT 'host_identity_verified', host_identity_verified FROM listing_snapshots
  UNION ALL SELECT 'room_type', room_type FROM listing_snapshots
  UNION ALL SELECT 'instant_bookable', instant_bookable FROM listing_snapshots),
c AS (SELECT column_name, value, CAST(count(*) AS BIGINT) AS frequency FROM v WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value, frequency,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value) - 1 AS INTEGER) AS category_index
FROM c
