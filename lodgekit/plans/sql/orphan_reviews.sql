SELECT review_id, any_value(listing_id) AS listing_id, any_value(review_date) AS review_date
FROM listing_reviews r
WHERE NOT EXISTS (SELECT 1 FROM listing_snapshots s WHERE s.id = r.listing_id)
GROUP BY review_id
