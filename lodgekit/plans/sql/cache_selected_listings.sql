SELECT CAST(count(*) AS BIGINT) AS row_count FROM listing_snapshots
