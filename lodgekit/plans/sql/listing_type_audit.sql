SELECT 'id' AS column_name, 'bigint' AS data_type, CAST(count(id) AS BIGINT) AS non_null, CAST(count(id) AS BIGINT) AS numeric_values FROM listing_snapshots
UNION ALL SELECT 'scrape_id' AS column_name, 'bigint' AS data_type, CAST(count(scrape_id) AS BIGINT) AS non_null, CAST(count(scrape_id) AS BIGINT) AS numeric_values FROM listing_snapshots
UNION ALL SELECT 'last_scraped' AS column_name, 'date' AS data_type, CAST(count(last_scraped) AS BIGINT) AS non_null, CAST(0 AS BIGINT) AS numeric_values FROM listing_snapshots
UNION ALL SELECT 'loaded_at' AS column_name, 'timestamp' AS data_type, CAST(count(loaded_at) AS BIGINT) AS non_null, CAST(0 AS BIGINT) AS numeric_values FROM listing_snapshots
UNION ALL SELECT 'name' AS column_name, 'string' AS data_type, CAST(count(name) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE regexp_full_match(regexp_replace(name, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(regexp_replace(name, '^\s+|\s+$', '', 'g'), '[+-]?(?i:nan)') OR regexp_full_match(regexp_replace(name, '^\s+|\s+$', '', 'g'), '[+-]?(?i:infinity)')) AS BIGINT) AS numeric_values FROM listing_snapshots
UNION ALL SELECT 'description' AS column_name, 'string' AS data_type, CAST(count(description) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE regexp_full_match(regexp_replace(description, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(regexp_replace(description, '^\s+|\s+$', '', 'g'), '[+-]?(?i:nan)') OR regexp_full_match(regexp_replace(description, '^\s+|\s+$', '', 'g'), '[+-]?(?i:infinity)')) AS BIGINT) AS numeric_values FROM listing_snapshots
UNION ALL SELECT 'host_id' AS column_name, 'bigint' AS data_type, CAST(count(host_id) AS BIGINT) AS non_null, CAST(count(host_id) AS BIGINT) AS numeric_values FROM listing_snapshots
UNION ALL SELECT 'host_name' AS column_name, 'string' AS data_type, CAST(count(host_name) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE regexp_full_match(regexp_replace(host_name, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(regexp_replace(host_name, '^\s+|\s+$', '', 'g'), '[+-]?(?i:nan)') OR regexp_full_match(regexp_replace(host_name, '^\s+|\s+$', '', 'g'), '[+-]?(?i:infinity)')) AS BIGINT) AS numeric_values FROM listing_snapshots
UNION ALL SELECT 'host_is_superhost' AS column_name, 'string' AS data_type, CAST(count(host_is_superhost) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE regexp_full_match(regexp_replace(host_is_superhost, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(regexp_replace(host_is_superhost, '^\s+|\s+$', '', 'g'), '[+-]?(?i:nan)') OR regexp_full_match(regexp_replace(host_is_superhost, '^\s+|\s+$', '', 'g'), '[+-]?(?i:infinity)')) AS BIGINT) AS numeric_values FROM listing_snapshots
UNION ALL SELECT 'host_total_listings_count' AS column_name, 'string' AS data_type, CAST(count(host_total_listings_count) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE regexp_full_match(regexp_replace(host_total_listings_count, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(regexp_replace(host_total_listings_count, '^\s+|\s+$', '', 'g'), '[+-]?(?i:nan)') OR regexp_full_match(regexp_replace(host_total_listings_count, '^\s+|\s+$', '', 'g'), '[+-]?(?i:infinity)')) AS BIGINT) AS numeric_values FROM listing_snapshots
UNION ALL SELECT 'host_identity_verified' AS column_name, 'string' AS data_type, CAST(count(host_identity_verified) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE regexp_full_match(regexp_replace(host_identity_verified, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(regexp_replace(host_identity_verified, '^\s+|\s+$', '', 'g'), '[+-]?(?i:nan)') OR regexp_full_match(regexp_replace(host_identity_verified, '^\s+|\s+$', '', 'g'), '[+-]?(?i:infinity)')) AS BIGINT) AS numeric_values FROM listing_snapshots
UNION ALL SELECT 'neighbourhood' AS column_name, 'string' AS data_type, CAST(count(neighbourhood) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE regexp_full_match(regexp_replace(neighbourhood, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(regexp_replace(neighbourhood, '^\s+|\s+$', '', 'g'), '[+-]?(?i:nan)') OR regexp_full_match(regexp_replace(neighbourhood, '^\s+|\s+$', '', 'g'), '[+-]?(?i:infinity)')) AS BIGINT) AS numeric_values FROM listing_snapshots
UNION ALL SELECT 'neighbourhood_cleansed' AS column_name, 'string' AS data_type, CAST(count(neighbourhood_cleansed) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE regexp_full_match(regexp_replace(neighbourhood_cleansed, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(regexp_replace(neighbourhood_cleansed, '^\s+|\s+$', '', 'g'), '[+-]?(?i:nan)') OR regexp_full_match(regexp_replace(neighbourhood_cleansed, '^\s+|\s+$', '', 'g'), '[+-]?(?i:infinity)')) AS BIGINT) AS numeric_values FROM listing_snapshots
UNION ALL SELECT 'latitude' AS column_name, 'double' AS data_type, CAST(count(latitude) AS BIGINT) AS non_null, CAST(count(latitude) AS BIGINT) AS numeric_values FROM listing_snapshots
UNION ALL SELECT 'longitude' AS column_name, 'string' AS data_type, CAST(count(longitude) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE regexp_full_match(regexp_replace(longitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(regexp_replace(longitude, '^\s+|\s+$', '', 'g'), '[+-]?(?i:nan)') OR regexp_full_match(regexp_replace(longitude, '^\s+|\s+$', '', 'g'), '[+-]?(?i:infinity)')) AS BIGINT) AS numeric_values FROM listing_snapshots
UNION ALL SELECT 'property_type' AS column_name, 'string' AS data_type, CAST(count(property_type) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE regexp_full_match(regexp_replace(property_type, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(regexp_replace(property_type, '^\s+|\s+$', '', 'g'), '[+-]?(?i:nan)') OR regexp_full_match(regexp_replace(property_type, '^\s+|\s+$', '', 'g'), '[+-]?(?i:infinity)')) AS BIGINT) AS numeric_values FROM listing_snapshots
UNION ALL SELECT 'room_type' AS column_name, 'string' AS data_type, CAST(count(room_type) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE regexp_full_match(regexp_replace(room_type, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(regexp_replace(room_type, '^\s+|\s+$', '', 'g'), '[+-]?(?i:nan)') OR regexp_full_match(regexp_replace(room_type, '^\s+|\s+$', '', 'g'), '[+-]?(?i:infinity)')) AS BIGINT) AS numeric_values FROM listing_snapshots
UNION ALL SELECT 'accommodates' AS column_name, 'string' AS data_type, CAST(count(accommodates) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE regexp_full_match(regexp_replace(accommodates, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(regexp_replace(accommodates, '^\s+|\s+$', '', 'g'), '[+-]?(?i:nan)') OR regexp_full_match(regexp_replace(accommodates, '^\s+|\s+$', '', 'g'), '[+-]?(?i:infinity)')) AS BIGINT) AS numeric_values FROM listing_snapshots
UNION ALL SELECT 'bathrooms_text' AS column_name, 'string' AS data_type, CAST(count(bathrooms_text) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE regexp_full_match(regexp_replace(bathrooms_text, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(regexp_replace(bathrooms_text, '^\s+|\s+$', '', 'g'), '[+-]?(?i:nan)') OR regexp_full_match(regexp_replace(bathrooms_text, '^\s+|\s+$', '', 'g'), '[+-]?(?i:infinity)')) AS BIGINT) AS numeric_values FROM listing_snapshots
UNION ALL SELECT 'bedrooms' AS column_name, 'int' AS data_type, CAST(count(bedrooms) AS BIGINT) AS non_null, CAST(count(bedrooms) AS BIGINT) AS numeric_values FROM listing_snapshots
UNION ALL SELECT 'beds' AS column_name, 'int' AS data_type, CAST(count(beds) AS BIGINT) AS non_null, CAST(count(beds) AS BIGINT) AS numeric_values FROM listing_snapshots
UNION ALL SELECT 'amenities' AS column_name, 'string' AS data_type, CAST(count(amenities) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE regexp_full_match(regexp_replace(amenities, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(regexp_replace(amenities, '^\s+|\s+$', '', 'g'), '[+-]?(?i:nan)') OR regexp_full_match(regexp_replace(amenities, '^\s+|\s+$', '', 'g'), '[+-]?(?i:infinity)')) AS BIGINT) AS numeric_values FROM listing_snapshots
UNION ALL SELECT 'price' AS column_name, 'string' AS data_type, CAST(count(price) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE regexp_full_match(regexp_replace(price, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(regexp_replace(price, '^\s+|\s+$', '', 'g'), '[+-]?(?i:nan)') OR regexp_full_match(regexp_replace(price, '^\s+|\s+$', '', 'g'), '[+-]?(?i:infinity)')) AS BIGINT) AS numeric_values FROM listing_snapshots
UNION ALL SELECT 'minimum_nights' AS column_name, 'int' AS data_type, CAST(count(minimum_nights) AS BIGINT) AS non_null, CAST(count(minimum_nights) AS BIGINT) AS numeric_values FROM listing_snapshots
UNION ALL SELECT 'maximum_nights' AS column_name, 'int' AS data_type, CAST(count(maximum_nights) AS BIGINT) AS non_null, CAST(count(maximum_nights) AS BIGINT) AS numeric_values FROM listing_snapshots
UNION ALL SELECT 'availability_30' AS column_name, 'int' AS data_type, CAST(count(availability_30) AS BIGINT) AS non_null, CAST(count(availability_30) AS BIGINT) AS numeric_values FROM listing_snapshots
UNION ALL SELECT 'availability_60' AS column_name, 'int' AS data_type, CAST(count(availability_60) AS BIGINT) AS non_null, CAST(count(availability_60) AS BIGINT) AS numeric_values FROM listing_snapshots
UNION ALL SELECT 'availability_90' AS column_name, 'int' AS data_type, CAST(count(availability_90) AS BIGINT) AS non_null, CAST(count(availability_90) AS BIGINT) AS numeric_values FROM listing_snapshots
UNION ALL SELECT 'availability_365' AS column_name, 'int' AS data_type, CAST(count(availability_365) AS BIGINT) AS non_null, CAST(count(availability_365) AS BIGINT) AS numeric_values FROM listing_snapshots
UNION ALL SELECT 'number_of_reviews' AS column_name, 'double' AS data_type, CAST(count(number_of_reviews) AS BIGINT) AS non_null, CAST(count(number_of_reviews) AS BIGINT) AS numeric_values FROM listing_snapshots
UNION ALL SELECT 'review_scores_rating' AS column_name, 'double' AS data_type, CAST(count(review_scores_rating) AS BIGINT) AS non_null, CAST(count(review_scores_rating) AS BIGINT) AS numeric_values FROM listing_snapshots
UNION ALL SELECT 'review_scores_accuracy' AS column_name, 'double' AS data_type, CAST(count(review_scores_accuracy) AS BIGINT) AS non_null, CAST(count(review_scores_accuracy) AS BIGINT) AS numeric_values FROM listing_snapshots
UNION ALL SELECT 'review_scores_cleanliness' AS column_name, 'double' AS data_type, CAST(count(review_scores_cleanliness) AS BIGINT) AS non_null, CAST(count(review_scores_cleanliness) AS BIGINT) AS numeric_values FROM listing_snapshots
UNION ALL SELECT 'review_scores_checkin' AS column_name, 'string' AS data_type, CAST(count(review_scores_checkin) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE regexp_full_match(regexp_replace(review_scores_checkin, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(regexp_replace(review_scores_checkin, '^\s+|\s+$', '', 'g'), '[+-]?(?i:nan)') OR regexp_full_match(regexp_replace(review_scores_checkin, '^\s+|\s+$', '', 'g'), '[+-]?(?i:infinity)')) AS BIGINT) AS numeric_values FROM listing_snapshots
UNION ALL SELECT 'review_scores_communication' AS column_name, 'double' AS data_type, CAST(count(review_scores_communication) AS BIGINT) AS non_null, CAST(count(review_scores_communication) AS BIGINT) AS numeric_values FROM listing_snapshots
UNION ALL SELECT 'review_scores_location' AS column_name, 'double' AS data_type, CAST(count(review_scores_location) AS BIGINT) AS non_null, CAST(count(review_scores_location) AS BIGINT) AS numeric_values FROM listing_snapshots
UNION ALL SELECT 'review_scores_value' AS column_name, 'double' AS data_type, CAST(count(review_scores_value) AS BIGINT) AS non_null, CAST(count(review_scores_value) AS BIGINT) AS numeric_values FROM listing_snapshots
UNION ALL SELECT 'instant_bookable' AS column_name, 'string' AS data_type, CAST(count(instant_bookable) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE regexp_full_match(regexp_replace(instant_bookable, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(regexp_replace(instant_bookable, '^\s+|\s+$', '', 'g'), '[+-]?(?i:nan)') OR regexp_full_match(regexp_replace(instant_bookable, '^\s+|\s+$', '', 'g'), '[+-]?(?i:infinity)')) AS BIGINT) AS numeric_values FROM listing_snapshots
UNION ALL SELECT 'reviews_per_month' AS column_name, 'double' AS data_type, CAST(count(reviews_per_month) AS BIGINT) AS non_null, CAST(count(reviews_per_month) AS BIGINT) AS numeric_values FROM listing_snapshots
