SELECT id, scrape_id, name, room_type, price FROM listing_snapshots ORDER BY id, scrape_id LIMIT 20
