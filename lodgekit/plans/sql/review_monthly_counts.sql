SELECT listing_id, CAST(date_trunc('month', review_date) AS DATE) AS month,
       CAST(count(DISTINCT review_id) AS BIGINT) AS reviews
FROM listing_reviews GROUP BY 1, 2
