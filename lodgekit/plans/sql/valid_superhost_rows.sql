SELECT id, scrape_id, host_is_superhost FROM listing_snapshots
WHERE host_is_superhost IN ('t', 'f')
