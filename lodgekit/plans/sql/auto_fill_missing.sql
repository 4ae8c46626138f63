WITH p AS (
  SELECT host_is_superhost, CASE WHEN regexp_full_match(regexp_replace(host_total_listings_count, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(host_total_listings_count, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(regexp_replace(host_total_listings_count, '^\s+|\s+$', '', 'g'), '[+-]?(?i:nan)') THEN CAST('NaN' AS DOUBLE) END AS host_total_listings_count,
         host_identity_verified, latitude, CASE WHEN regexp_full_match(regexp_replace(longitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(regexp_replace(longitude, '^\s+|\s+$', '', 'g'), '[+-]?(?i:nan)') THEN CAST('NaN' AS DOUBLE) END AS longitude, room_type,
         CASE WHEN regexp_full_match(regexp_replace(accommodates, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(accommodates, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(regexp_replace(accommodates, '^\s+|\s+$', '', 'g'), '[+-]?(?i:nan)') THEN CAST('NaN' AS DOUBLE) END AS accommodates, CAST(bedrooms AS DOUBLE) AS bedrooms,
         CAST(beds AS DOUBLE) AS beds, CAST(minimum_nights AS DOUBLE) AS minimum_nights, number_of_reviews,
         review_scores_rating, review_scores_accuracy, review_scores_cleanliness,
         CASE WHEN regexp_full_match(regexp_replace(review_scores_checkin, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(review_scores_checkin, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(regexp_replace(review_scores_checkin, '^\s+|\s+$', '', 'g'), '[+-]?(?i:nan)') THEN CAST('NaN' AS DOUBLE) END AS review_scores_checkin, review_scores_communication,
         review_scores_location, review_scores_value, instant_bookable, reviews_per_month,
         CASE WHEN regexp_full_match(split_part(bathrooms_text, ' ', 1), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(split_part(bathrooms_text, ' ', 1) AS DOUBLE) END AS bathrooms
  FROM listing_snapshots)
SELECT 'host_total_listings_count' AS column_name, CAST(quantile_disc(host_total_listings_count, 0.5) FILTER (WHERE host_total_listings_count IS NOT NULL AND NOT isnan(host_total_listings_count)) AS VARCHAR) AS fill_value, CASE WHEN count(*) FILTER (WHERE host_total_listings_count IS NOT NULL AND NOT isnan(host_total_listings_count)) = 0 THEN 0 ELSE count(*) FILTER (WHERE host_total_listings_count IS NULL OR isnan(host_total_listings_count)) END::BIGINT AS filled FROM p
UNION ALL SELECT 'latitude' AS column_name, CAST(quantile_disc(latitude, 0.5) FILTER (WHERE latitude IS NOT NULL AND NOT isnan(latitude)) AS VARCHAR) AS fill_value, CASE WHEN count(*) FILTER (WHERE latitude IS NOT NULL AND NOT isnan(latitude)) = 0 THEN 0 ELSE count(*) FILTER (WHERE latitude IS NULL OR isnan(latitude)) END::BIGINT AS filled FROM p
UNION ALL SELECT 'longitude' AS column_name, CAST(quantile_disc(longitude, 0.5) FILTER (WHERE longitude IS NOT NULL AND NOT isnan(longitude)) AS VARCHAR) AS fill_value, CASE WHEN count(*) FILTER (WHERE longitude IS NOT NULL AND NOT isnan(longitude)) = 0 THEN 0 ELSE count(*) FILTER (WHERE longitude IS NULL OR isnan(longitude)) END::BIGINT AS filled FROM p
UNION ALL SELECT 'accommodates' AS column_name, CAST(quantile_disc(accommodates, 0.5) FILTER (WHERE accommodates IS NOT NULL AND NOT isnan(accommodates)) AS VARCHAR) AS fill_value, CASE WHEN count(*) FILTER (WHERE accommodates IS NOT NULL AND NOT isnan(accommodates)) = 0 THEN 0 ELSE count(*) FILTER (WHERE accommodates IS NULL OR isnan(accommodates)) END::BIGINT AS filled FROM p
UNION ALL SELECT 'bedrooms' AS column_name, CAST(quantile_disc(bedrooms, 0.5) FILTER (WHERE bedrooms IS NOT NULL AND NOT isnan(bedrooms)) AS VARCHAR) AS fill_value, CASE WHEN count(*) FILTER (WHERE bedrooms IS NOT NULL AND NOT isnan(bedrooms)) = 0 THEN 0 ELSE count(*) FILTER (WHERE bedrooms IS NULL OR isnan(bedrooms)) END::BIGINT AS filled FROM p
UNION ALL SELECT 'beds' AS column_name, CAST(quantile_disc(beds, 0.5) FILTER (WHERE beds IS NOT NULL AND NOT isnan(beds)) AS VARCHAR) AS fill_value, CASE WHEN count(*) FILTER (WHERE beds IS NOT NULL AND NOT isnan(beds)) = 0 THEN 0 ELSE count(*) FILTER (WHERE beds IS NULL OR isnan(beds)) END::BIGINT AS filled FROM p
UNION ALL SELECT 'minimum_nights' AS column_name, CAST(quantile_disc(minimum_nights, 0.5) FILTER (WHERE minimum_nights IS NOT NULL AND NOT isnan(minimum_nights)) AS VARCHAR) AS fill_value, CASE WHEN count(*) FILTER (WHERE minimum_nights IS NOT NULL AND NOT isnan(minimum_nights)) = 0 THEN 0 ELSE count(*) FILTER (WHERE minimum_nights IS NULL OR isnan(minimum_nights)) END::BIGINT AS filled FROM p
UNION ALL SELECT 'number_of_reviews' AS column_name, CAST(quantile_disc(number_of_reviews, 0.5) FILTER (WHERE number_of_reviews IS NOT NULL AND NOT isnan(number_of_reviews)) AS VARCHAR) AS fill_value, CASE WHEN count(*) FILTER (WHERE number_of_reviews IS NOT NULL AND NOT isnan(number_of_reviews)) = 0 THEN 0 ELSE count(*) FILTER (WHERE number_of_reviews IS NULL OR isnan(number_of_reviews)) END::BIGINT AS filled FROM p
UNION ALL SELECT 'review_scores_rating' AS column_name, CAST(quantile_disc(review_scores_rating, 0.5) FILTER (WHERE review_scores_rating IS NOT NULL AND NOT isnan(review_scores_rating)) AS VARCHAR) AS fill_value, CASE WHEN count(*) FILTER (WHERE review_scores_rating IS NOT NULL AND NOT isnan(review_scores_rating)) = 0 THEN 0 ELSE count(*) FILTER (WHERE review_scores_rating IS NULL OR isnan(review_scores_rating)) END::BIGINT AS filled FROM p
UNION ALL SELECT 'review_scores_accuracy' AS column_name, CAST(quantile_disc(review_scores_accuracy, 0.5) FILTER (WHERE review_scores_accuracy IS NOT NULL AND NOT isnan(review_scores_accuracy)) AS VARCHAR) AS fill_value, CASE WHEN count(*) FILTER (WHERE review_scores_accuracy IS NOT NULL AND NOT isnan(review_scores_accuracy)) = 0 THEN 0 ELSE count(*) FILTER (WHERE review_scores_accuracy IS NULL OR isnan(review_scores_accuracy)) END::BIGINT AS filled FROM p
UNION ALL SELECT 'review_scores_cleanliness' AS column_name, CAST(quantile_disc(review_scores_cleanliness, 0.5) FILTER (WHERE review_scores_cleanliness IS NOT NULL AND NOT isnan(review_scores_cleanliness)) AS VARCHAR) AS fill_value, CASE WHEN count(*) FILTER (WHERE review_scores_cleanliness IS NOT NULL AND NOT isnan(review_scores_cleanliness)) = 0 THEN 0 ELSE count(*) FILTER (WHERE review_scores_cleanliness IS NULL OR isnan(review_scores_cleanliness)) END::BIGINT AS filled FROM p
UNION ALL SELECT 'review_scores_checkin' AS column_name, CAST(quantile_disc(review_scores_checkin, 0.5) FILTER (WHERE review_scores_checkin IS NOT NULL AND NOT isnan(review_scores_checkin)) AS VARCHAR) AS fill_value, CASE WHEN count(*) FILTER (WHERE review_scores_checkin IS NOT NULL AND NOT isnan(review_scores_checkin)) = 0 THEN 0 ELSE count(*) FILTER (WHERE review_scores_checkin IS NULL OR isnan(review_scores_checkin)) END::BIGINT AS filled FROM p
UNION ALL SELECT 'review_scores_communication' AS column_name, CAST(quantile_disc(review_scores_communication, 0.5) FILTER (WHERE review_scores_communication IS NOT NULL AND NOT isnan(review_scores_communication)) AS VARCHAR) AS fill_value, CASE WHEN count(*) FILTER (WHERE review_scores_communication IS NOT NULL AND NOT isnan(review_scores_communication)) = 0 THEN 0 ELSE count(*) FILTER (WHERE review_scores_communication IS NULL OR isnan(review_scores_communication)) END::BIGINT AS filled FROM p
UNION ALL SELECT 'review_scores_location' AS column_name, CAST(quantile_disc(review_scores_location, 0.5) FILTER (WHERE review_scores_location IS NOT NULL AND NOT isnan(review_scores_location)) AS VARCHAR) AS fill_value, CASE WHEN count(*) FILTER (WHERE review_scores_location IS NOT NULL AND NOT isnan(review_scores_location)) = 0 THEN 0 ELSE count(*) FILTER (WHERE review_scores_location IS NULL OR isnan(review_scores_location)) END::BIGINT AS filled FROM p
UNION ALL SELECT 'review_scores_value' AS column_name, CAST(quantile_disc(review_scores_value, 0.5) FILTER (WHERE review_scores_value IS NOT NULL AND NOT isnan(review_scores_value)) AS VARCHAR) AS fill_value, CASE WHEN count(*) FILTER (WHERE review_scores_value IS NOT NULL AND NOT isnan(review_scores_value)) = 0 THEN 0 ELSE count(*) FILTER (WHERE review_scores_value IS NULL OR isnan(review_scores_value)) END::BIGINT AS filled FROM p
UNION ALL SELECT 'reviews_per_month' AS column_name, CAST(quantile_disc(reviews_per_month, 0.5) FILTER (WHERE reviews_per_month IS NOT NULL AND NOT isnan(reviews_per_month)) AS VARCHAR) AS fill_value, CASE WHEN count(*) FILTER (WHERE reviews_per_month IS NOT NULL AND NOT isnan(reviews_per_month)) = 0 THEN 0 ELSE count(*) FILTER (WHERE reviews_per_month IS NULL OR isnan(reviews_per_month)) END::BIGINT AS filled FROM p
UNION ALL SELECT 'bathrooms' AS column_name, CAST(quantile_disc(bathrooms, 0.5) FILTER (WHERE bathrooms IS NOT NULL AND NOT isnan(bathrooms)) AS VARCHAR) AS fill_value, CASE WHEN count(*) FILTER (WHERE bathrooms IS NOT NULL AND NOT isnan(bathrooms)) = 0 THEN 0 ELSE count(*) FILTER (WHERE bathrooms IS NULL OR isnan(bathrooms)) END::BIGINT AS filled FROM p
UNION ALL SELECT 'host_is_superhost', (SELECT host_is_superhost FROM p WHERE host_is_superhost IS NOT NULL GROUP BY host_is_superhost ORDER BY count(*) DESC, host_is_superhost LIMIT 1), CASE WHEN count(host_is_superhost) = 0 THEN 0 ELSE count(*) - count(host_is_superhost) END::BIGINT FROM p
UNION ALL SELECT 'host_identity_verified', (SELECT host_identity_verified FROM p WHERE host_identity_verified IS NOT NULL GROUP BY host_identity_verified ORDER BY count(*) DESC, host_identity_verified LIMIT 1), CASE WHEN count(host_identity_verified) = 0 THEN 0 ELSE count(*) - count(host_identity_verified) END::BIGINT FROM p
UNION ALL SELECT 'room_type', (SELECT room_type FROM p WHERE room_type IS NOT NULL GROUP BY room_type ORDER BY count(*) DESC, room_type LIMIT 1), CASE WHEN count(room_type) = 0 THEN 0 ELSE count(*) - count(room_type) END::BIGINT FROM p
UNION ALL SELECT 'instant_bookable', (SELECT instant_bookable FROM p WHERE instant_bookable IS NOT NULL GROUP BY instant_bookable ORDER BY count(*) DESC, instant_bookable LIMIT 1), CASE WHEN count(instant_bookable) = 0 THEN 0 ELSE count(*) - count(instant_bookable) END::BIGINT FROM p
