SELECT scrape_id, min(last_scraped) AS last_scraped, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT id) AS BIGINT) AS listings
FROM listing_snapshots GROUP BY scrape_id
