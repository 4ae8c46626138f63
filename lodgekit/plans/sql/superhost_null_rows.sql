SELECT id, scrape_id, loaded_at FROM listing_snapshots WHERE host_is_superhost IS NULL
