SELECT id, scrape_id, host_is_superhost FROM listing_snapshots
WHERE host_is_superhost IS NOT NULL AND host_is_superhost NOT IN ('t', 'f')
