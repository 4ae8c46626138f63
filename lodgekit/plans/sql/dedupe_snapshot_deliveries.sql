SELECT id, scrape_id, min(last_scraped) AS last_scraped, min(loaded_at) AS loaded_at,
       CAST(count(*) AS BIGINT) AS deliveries
FROM listing_snapshots GROUP BY id, scrape_id
