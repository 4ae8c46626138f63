SELECT 'id' AS column_name, 1 AS position, CAST(count(*) - count(id) AS BIGINT) AS null_count, CAST(NULL AS BIGINT) AS empty_count, CAST(NULL AS BIGINT) AS nan_count FROM listing_snapshots
UNION ALL SELECT 'scrape_id' AS column_name, 2 AS position, CAST(count(*) - count(scrape_id) AS BIGINT) AS null_count, CAST(NULL AS BIGINT) AS empty_count, CAST(NULL AS BIGINT) AS nan_count FROM listing_snapshots
UNION ALL SELECT 'last_scraped' AS column_name, 3 AS position, CAST(count(*) - count(last_scraped) AS BIGINT) AS null_count, CAST(NULL AS BIGINT) AS empty_count, CAST(NULL AS BIGINT) AS nan_count FROM listing_snapshots
UNION ALL SELECT 'loaded_at' AS column_name, 4 AS position, CAST(count(*) - count(loaded_at) AS BIGINT) AS null_count, CAST(NULL AS BIGINT) AS empty_count, CAST(NULL AS BIGINT) AS nan_count FROM listing_snapshots
UNION ALL SELECT 'name' AS column_name, 5 AS position, CAST(count(*) - count(name) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE name = '') AS BIGINT) AS empty_count, CAST(NULL AS BIGINT) AS nan_count FROM listing_snapshots
UNION ALL SELECT 'description' AS column_name, 6 AS position, CAST(count(*) - count(description) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE description = '') AS BIGINT) AS empty_count, CAST(NULL AS BIGINT) AS nan_count FROM listing_snapshots
UNION ALL SELECT 'host_id' AS column_name, 7 AS position, CAST(count(*) - count(host_id) AS BIGINT) AS null_count, CAST(NULL AS BIGINT) AS empty_count, CAST(NULL AS BIGINT) AS nan_count FROM listing_snapshots
UNION ALL SELECT 'host_name' AS column_name, 8 AS position, CAST(count(*) - count(host_name) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE host_name = '') AS BIGINT) AS empty_count, CAST(NULL AS BIGINT) AS nan_count FROM listing_snapshots
UNION ALL SELECT 'host_is_superhost' AS column_name, 9 AS position, CAST(count(*) - count(host_is_superhost) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE host_is_superhost = '') AS BIGINT) AS empty_count, CAST(NULL AS BIGINT) AS nan_count FROM listing_snapshots
UNION ALL SELECT 'host_total_listings_count' AS column_name, 10 AS position, CAST(count(*) - count(host_total_listings_count) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE host_total_listings_count = '') AS BIGINT) AS empty_count, CAST(NULL AS BIGINT) AS nan_count FROM listing_snapshots
UNION ALL SELECT 'host_identity_verified' AS column_name, 11 AS position, CAST(count(*) - count(host_identity_verified) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE host_identity_verified = '') AS BIGINT) AS empty_count, CAST(NULL AS BIGINT) AS nan_count FROM listing_snapshots
UNION ALL SELECT 'neighbourhood' AS column_name, 12 AS position, CAST(count(*) - count(neighbourhood) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE neighbourhood = '') AS BIGINT) AS empty_count, CAST(NULL AS BIGINT) AS nan_count FROM listing_snapshots
UNION ALL SELECT 'neighbourhood_cleansed' AS column_name, 13 AS position, CAST(count(*) - count(neighbourhood_cleansed) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE neighbourhood_cleansed = '') AS BIGINT) AS empty_count, CAST(NULL AS BIGINT) AS nan_count FROM listing_snapshots
UNION ALL SELECT 'latitude' AS column_name, 14 AS position, CAST(count(*) - count(latitude) AS BIGINT) AS null_count, CAST(NULL AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE isnan(latitude)) AS BIGINT) AS nan_count FROM listing_snapshots
UNION ALL SELECT 'longitude' AS column_name, 15 AS position, CAST(count(*) - count(longitude) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE longitude = '') AS BIGINT) AS empty_count, CAST(NULL AS BIGINT) AS nan_count FROM listing_snapshots
UNION ALL SELECT 'property_type' AS column_name, 16 AS position, CAST(count(*) - count(property_type) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE property_type = '') AS BIGINT) AS empty_count, CAST(NULL AS BIGINT) AS nan_count FROM listing_snapshots
UNION ALL SELECT 'room_type' AS column_name, 17 AS position, CAST(count(*) - count(room_type) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE room_type = '') AS BIGINT) AS empty_count, CAST(NULL AS BIGINT) AS nan_count FROM listing_snapshots
UNION ALL SELECT 'accommodates' AS column_name, 18 AS position, CAST(count(*) - count(accommodates) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE accommodates = '') AS BIGINT) AS empty_count, CAST(NULL AS BIGINT) AS nan_count FROM listing_snapshots
UNION ALL SELECT 'bathrooms_text' AS column_name, 19 AS position, CAST(count(*) - count(bathrooms_text) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE bathrooms_text = '') AS BIGINT) AS empty_count, CAST(NULL AS BIGINT) AS nan_count FROM listing_snapshots
UNION ALL SELECT 'bedrooms' AS column_name, 20 AS position, CAST(count(*) - count(bedrooms) AS BIGINT) AS null_count, CAST(NULL AS BIGINT) AS empty_count, CAST(NULL AS BIGINT) AS nan_count FROM listing_snapshots
UNION ALL SELECT 'beds' AS column_name, 21 AS position, CAST(count(*) - count(beds) AS BIGINT) AS null_count, CAST(NULL AS BIGINT) AS empty_count, CAST(NULL AS BIGINT) AS nan_count FROM listing_snapshots
UNION ALL SELECT 'amenities' AS column_name, 22 AS position, CAST(count(*) - count(amenities) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE amenities = '') AS BIGINT) AS empty_count, CAST(NULL AS BIGINT) AS nan_count FROM listing_snapshots
UNION ALL SELECT 'price' AS column_name, 23 AS position, CAST(count(*) - count(price) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE price = '') AS BIGINT) AS empty_count, CAST(NULL AS BIGINT) AS nan_count FROM listing_snapshots
UNION ALL SELECT 'minimum_nights' AS column_name, 24 AS position, CAST(count(*) - count(minimum_nights) AS BIGINT) AS null_count, CAST(NULL AS BIGINT) AS empty_count, CAST(NULL AS BIGINT) AS nan_count FROM listing_snapshots
UNION ALL SELECT 'maximum_nights' AS column_name, 25 AS position, CAST(count(*) - count(maximum_nights) AS BIGINT) AS null_count, CAST(NULL AS BIGINT) AS empty_count, CAST(NULL AS BIGINT) AS nan_count FROM listing_snapshots
UNION ALL SELECT 'availability_30' AS column_name, 26 AS position, CAST(count(*) - count(availability_30) AS BIGINT) AS null_count, CAST(NULL AS BIGINT) AS empty_count, CAST(NULL AS BIGINT) AS nan_count FROM listing_snapshots
UNION ALL SELECT 'availability_60' AS column_name, 27 AS position, CAST(count(*) - count(availability_60) AS BIGINT) AS null_count, CAST(NULL AS BIGINT) AS empty_count, CAST(NULL AS BIGINT) AS nan_count FROM listing_snapshots
UNION ALL SELECT 'availability_90' AS column_name, 28 AS position, CAST(count(*) - count(availability_90) AS BIGINT) AS null_count, CAST(NULL AS BIGINT) AS empty_count, CAST(NULL AS BIGINT) AS nan_count FROM listing_snapshots
UNION ALL SELECT 'availability_365' AS column_name, 29 AS position, CAST(count(*) - count(availability_365) AS BIGINT) AS null_count, CAST(NULL AS BIGINT) AS empty_count, CAST(NULL AS BIGINT) AS nan_count FROM listing_snapshots
UNION ALL SELECT 'number_of_reviews' AS column_name, 30 AS position, CAST(count(*) - count(number_of_reviews) AS BIGINT) AS null_count, CAST(NULL AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE isnan(number_of_reviews)) AS BIGINT) AS nan_count FROM listing_snapshots
UNION ALL SELECT 'review_scores_rating' AS column_name, 31 AS position, CAST(count(*) - count(review_scores_rating) AS BIGINT) AS null_count, CAST(NULL AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE isnan(review_scores_rating)) AS BIGINT) AS nan_count FROM listing_snapshots
UNION ALL SELECT 'review_scores_accuracy' AS column_name, 32 AS position, CAST(count(*) - count(review_scores_accuracy) AS BIGINT) AS null_count, CAST(NULL AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE isnan(review_scores_accuracy)) AS BIGINT) AS nan_count FROM listing_snapshots
UNION ALL SELECT 'review_scores_cleanliness' AS column_name, 33 AS position, CAST(count(*) - count(review_scores_cleanliness) AS BIGINT) AS null_count, CAST(NULL AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE isnan(review_scores_cleanliness)) AS BIGINT) AS nan_count FROM listing_snapshots
UNION ALL SELECT 'review_scores_checkin' AS column_name, 34 AS position, CAST(count(*) - count(review_scores_checkin) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE review_scores_checkin = '') AS BIGINT) AS empty_count, CAST(NULL AS BIGINT) AS nan_count FROM listing_snapshots
UNION ALL SELECT 'review_scores_communication' AS column_name, 35 AS position, CAST(count(*) - count(review_scores_communication) AS BIGINT) AS null_count, CAST(NULL AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE isnan(review_scores_communication)) AS BIGINT) AS nan_count FROM listing_snapshots
UNION ALL SELECT 'review_scores_location' AS column_name, 36 AS position, CAST(count(*) - count(review_scores_location) AS BIGINT) AS null_count, CAST(NULL AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE isnan(review_scores_location)) AS BIGINT) AS nan_count FROM listing_snapshots
UNION ALL SELECT 'review_scores_value' AS column_name, 37 AS position, CAST(count(*) - count(review_scores_value) AS BIGINT) AS null_count, CAST(NULL AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE isnan(review_scores_value)) AS BIGINT) AS nan_count FROM listing_snapshots
UNION ALL SELECT 'instant_bookable' AS column_name, 38 AS position, CAST(count(*) - count(instant_bookable) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE instant_bookable = '') AS BIGINT) AS empty_count, CAST(NULL AS BIGINT) AS nan_count FROM listing_snapshots
UNION ALL SELECT 'reviews_per_month' AS column_name, 39 AS position, CAST(count(*) - count(reviews_per_month) AS BIGINT) AS null_count, CAST(NULL AS BIGINT) AS empty_count, CAST(count(*) FILTER (WHERE isnan(reviews_per_month)) AS BIGINT) AS nan_count FROM listing_snapshots
