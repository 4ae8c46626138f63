SELECT id, scrape_id, availability_30 / 30.0 AS free_30, availability_60 / 60.0 AS free_60,
       availability_90 / 90.0 AS free_90, availability_365 / 365.0 AS free_365,
       availability_30 = 0 AND availability_60 = 0 AND availability_90 = 0 AND availability_365 = 0 AS blocked
FROM listing_snapshots
