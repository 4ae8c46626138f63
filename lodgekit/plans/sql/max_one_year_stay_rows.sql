SELECT id, scrape_id, minimum_nights FROM listing_snapshots WHERE minimum_nights <= 365
