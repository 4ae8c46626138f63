SELECT id, scrape_id, CAST(bedrooms AS DOUBLE) AS bedrooms, CAST(beds AS DOUBLE) AS beds,
       CAST(minimum_nights AS DOUBLE) AS minimum_nights
FROM listing_snapshots
