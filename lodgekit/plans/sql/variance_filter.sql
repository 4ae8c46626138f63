WITH c AS (
WITH p AS (
  SELECT id, scrape_id, host_is_superhost,
         CASE WHEN regexp_full_match(regexp_replace(host_total_listings_count, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(host_total_listings_count, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(regexp_replace(host_total_listings_count, '^\s+|\s+$', '', 'g'), '[+-]?(?i:nan)') THEN CAST('NaN' AS DOUBLE) END AS host_total_listings_count,
         host_identity_verified, latitude,
         CASE WHEN regexp_full_match(regexp_replace(longitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(regexp_replace(longitude, '^\s+|\s+$', '', 'g'), '[+-]?(?i:nan)') THEN CAST('NaN' AS DOUBLE) END AS longitude,
         room_type,
         CASE WHEN regexp_full_match(regexp_replace(accommodates, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(accommodates, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(regexp_replace(accommodates, '^\s+|\s+$', '', 'g'), '[+-]?(?i:nan)') THEN CAST('NaN' AS DOUBLE) END AS accommodates,
         CAST(bedrooms AS DOUBLE) AS bedrooms, CAST(beds AS DOUBLE) AS beds,
         CASE WHEN regexp_full_match(regexp_replace(replace(replace(price, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(replace(replace(price, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price,
         CAST(minimum_nights AS DOUBLE) AS minimum_nights, number_of_reviews,
         review_scores_rating, review_scores_accuracy, review_scores_cleanliness,
         CASE WHEN regexp_full_match(regexp_replace(review_scores_checkin, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(review_scores_checkin, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(regexp_replace(review_scores_checkin, '^\s+|\s+$', '', 'g'), '[+-]?(?i:nan)') THEN CAST('NaN' AS DOUBLE) END AS review_scores_checkin,
         review_scores_communication, review_scores_location, review_scores_value,
         instant_bookable, reviews_per_month,
         CASE WHEN regexp_full_match(split_part(bathrooms_text, ' ', 1), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(split_part(bathrooms_text, ' ', 1) AS DOUBLE) END AS bathrooms
  FROM listing_snapshots
  WHERE host_is_superhost IN ('t', 'f')),
m AS (
  SELECT quantile_disc(bedrooms, 0.5) FILTER (WHERE bedrooms IS NOT NULL AND NOT isnan(bedrooms)) AS bedrooms,
         quantile_disc(bathrooms, 0.5) FILTER (WHERE bathrooms IS NOT NULL AND NOT isnan(bathrooms)) AS bathrooms,
         quantile_disc(beds, 0.5) FILTER (WHERE beds IS NOT NULL AND NOT isnan(beds)) AS beds,
         quantile_disc(review_scores_rating, 0.5) FILTER (WHERE review_scores_rating IS NOT NULL AND NOT isnan(review_scores_rating)) AS review_scores_rating,
         quantile_disc(review_scores_accuracy, 0.5) FILTER (WHERE review_scores_accuracy IS NOT NULL AND NOT isnan(review_scores_accuracy)) AS review_scores_accuracy,
         quantile_disc(review_scores_cleanliness, 0.5) FILTER (WHERE review_scores_cleanliness IS NOT NULL AND NOT isnan(review_scores_cleanliness)) AS review_scores_cleanliness,
         quantile_disc(review_scores_checkin, 0.5) FILTER (WHERE review_scores_checkin IS NOT NULL AND NOT isnan(review_scores_checkin)) AS review_scores_checkin,
         quantile_disc(review_scores_communication, 0.5) FILTER (WHERE review_scores_communication IS NOT NULL AND NOT isnan(review_scores_communication)) AS review_scores_communication,
         quantile_disc(review_scores_value, 0.5) FILTER (WHERE review_scores_value IS NOT NULL AND NOT isnan(review_scores_value)) AS review_scores_value,
         quantile_disc(review_scores_location, 0.5) FILTER (WHERE review_scores_location IS NOT NULL AND NOT isnan(review_scores_location)) AS review_scores_location,
         quantile_disc(reviews_per_month, 0.5) FILTER (WHERE reviews_per_month IS NOT NULL AND NOT isnan(reviews_per_month)) AS reviews_per_month
  FROM p)
SELECT p.id,
       p.scrape_id,
       p.host_is_superhost,
       p.host_total_listings_count,
       p.host_identity_verified,
       p.latitude,
       p.longitude,
       p.room_type,
       p.accommodates,
       coalesce(CASE WHEN isnan(p.bedrooms) THEN NULL ELSE p.bedrooms END, m.bedrooms) AS bedrooms,
       coalesce(CASE WHEN isnan(p.beds) THEN NULL ELSE p.beds END, m.beds) AS beds,
       p.price,
       p.minimum_nights,
       p.number_of_reviews,
       coalesce(CASE WHEN isnan(p.review_scores_rating) THEN NULL ELSE p.review_scores_rating END, m.review_scores_rating) AS review_scores_rating,
       coalesce(CASE WHEN isnan(p.review_scores_accuracy) THEN NULL ELSE p.review_scores_accuracy END, m.review_scores_accuracy) AS review_scores_accuracy,
       coalesce(CASE WHEN isnan(p.review_scores_cleanliness) THEN NULL ELSE p.review_scores_cleanliness END, m.review_scores_cleanliness) AS review_scores_cleanliness,
       coalesce(CASE WHEN isnan(p.review_scores_checkin) THEN NULL ELSE p.review_scores_checkin END, m.review_scores_checkin) AS review_scores_checkin,
       coalesce(CASE WHEN isnan(p.review_scores_communication) THEN NULL ELSE p.review_scores_communication END, m.review_scores_communication) AS review_scores_communication,
       coalesce(CASE WHEN isnan(p.review_scores_location) THEN NULL ELSE p.review_scores_location END, m.review_scores_location) AS review_scores_location,
       coalesce(CASE WHEN isnan(p.review_scores_value) THEN NULL ELSE p.review_scores_value END, m.review_scores_value) AS review_scores_value,
       p.instant_bookable,
       coalesce(CASE WHEN isnan(p.reviews_per_month) THEN NULL ELSE p.reviews_per_month END, m.reviews_per_month) AS reviews_per_month,
       coalesce(CASE WHEN isnan(p.bathrooms) THEN NULL ELSE p.bathrooms END, m.bathrooms) AS bathrooms,
       CASE WHEN p.bedrooms IS NULL OR isnan(p.bedrooms) THEN 1.0 ELSE 0.0 END AS bedrooms_na,
       CASE WHEN p.bathrooms IS NULL OR isnan(p.bathrooms) THEN 1.0 ELSE 0.0 END AS bathrooms_na,
       CASE WHEN p.beds IS NULL OR isnan(p.beds) THEN 1.0 ELSE 0.0 END AS beds_na,
       CASE WHEN p.review_scores_rating IS NULL OR isnan(p.review_scores_rating) THEN 1.0 ELSE 0.0 END AS review_scores_rating_na,
       CASE WHEN p.review_scores_accuracy IS NULL OR isnan(p.review_scores_accuracy) THEN 1.0 ELSE 0.0 END AS review_scores_accuracy_na,
       CASE WHEN p.review_scores_cleanliness IS NULL OR isnan(p.review_scores_cleanliness) THEN 1.0 ELSE 0.0 END AS review_scores_cleanliness_na,
       CASE WHEN p.review_scores_checkin IS NULL OR isnan(p.review_scores_checkin) THEN 1.0 ELSE 0.0 END AS review_scores_checkin_na,
       CASE WHEN p.review_scores_communication IS NULL OR isnan(p.review_scores_communication) THEN 1.0 ELSE 0.0 END AS review_scores_communication_na,
       CASE WHEN p.review_scores_value IS NULL OR isnan(p.review_scores_value) THEN 1.0 ELSE 0.0 END AS review_scores_value_na,
       CASE WHEN p.review_scores_location IS NULL OR isnan(p.review_scores_location) THEN 1.0 ELSE 0.0 END AS review_scores_location_na,
       CASE WHEN p.reviews_per_month IS NULL OR isnan(p.reviews_per_month) THEN 1.0 ELSE 0.0 END AS reviews_per_month_na
FROM p, m
WHERE p.price > 0 AND NOT isnan(p.price) AND p.minimum_nights <= 365
)
SELECT 'host_total_listings_count' AS column_name, var_samp(host_total_listings_count) FILTER (WHERE NOT isnan(host_total_listings_count)) AS variance, coalesce(var_samp(host_total_listings_count) FILTER (WHERE NOT isnan(host_total_listings_count)) > 0, false) AS kept FROM c
UNION ALL SELECT 'latitude' AS column_name, var_samp(latitude) FILTER (WHERE NOT isnan(latitude)) AS variance, coalesce(var_samp(latitude) FILTER (WHERE NOT isnan(latitude)) > 0, false) AS kept FROM c
UNION ALL SELECT 'longitude' AS column_name, var_samp(longitude) FILTER (WHERE NOT isnan(longitude)) AS variance, coalesce(var_samp(longitude) FILTER (WHERE NOT isnan(longitude)) > 0, false) AS kept FROM c
UNION ALL SELECT 'accommodates' AS column_name, var_samp(accommodates) FILTER (WHERE NOT isnan(accommodates)) AS variance, coalesce(var_samp(accommodates) FILTER (WHERE NOT isnan(accommodates)) > 0, false) AS kept FROM c
UNION ALL SELECT 'bedrooms' AS column_name, var_samp(bedrooms) FILTER (WHERE NOT isnan(bedrooms)) AS variance, coalesce(var_samp(bedrooms) FILTER (WHERE NOT isnan(bedrooms)) > 0, false) AS kept FROM c
UNION ALL SELECT 'beds' AS column_name, var_samp(beds) FILTER (WHERE NOT isnan(beds)) AS variance, coalesce(var_samp(beds) FILTER (WHERE NOT isnan(beds)) > 0, false) AS kept FROM c
UNION ALL SELECT 'minimum_nights' AS column_name, var_samp(minimum_nights) FILTER (WHERE NOT isnan(minimum_nights)) AS variance, coalesce(var_samp(minimum_nights) FILTER (WHERE NOT isnan(minimum_nights)) > 0, false) AS kept FROM c
UNION ALL SELECT 'number_of_reviews' AS column_name, var_samp(number_of_reviews) FILTER (WHERE NOT isnan(number_of_reviews)) AS variance, coalesce(var_samp(number_of_reviews) FILTER (WHERE NOT isnan(number_of_reviews)) > 0, false) AS kept FROM c
UNION ALL SELECT 'review_scores_rating' AS column_name, var_samp(review_scores_rating) FILTER (WHERE NOT isnan(review_scores_rating)) AS variance, coalesce(var_samp(review_scores_rating) FILTER (WHERE NOT isnan(review_scores_rating)) > 0, false) AS kept FROM c
UNION ALL SELECT 'review_scores_accuracy' AS column_name, var_samp(review_scores_accuracy) FILTER (WHERE NOT isnan(review_scores_accuracy)) AS variance, coalesce(var_samp(review_scores_accuracy) FILTER (WHERE NOT isnan(review_scores_accuracy)) > 0, false) AS kept FROM c
UNION ALL SELECT 'review_scores_cleanliness' AS column_name, var_samp(review_scores_cleanliness) FILTER (WHERE NOT isnan(review_scores_cleanliness)) AS variance, coalesce(var_samp(review_scores_cleanliness) FILTER (WHERE NOT isnan(review_scores_cleanliness)) > 0, false) AS kept FROM c
UNION ALL SELECT 'review_scores_checkin' AS column_name, var_samp(review_scores_checkin) FILTER (WHERE NOT isnan(review_scores_checkin)) AS variance, coalesce(var_samp(review_scores_checkin) FILTER (WHERE NOT isnan(review_scores_checkin)) > 0, false) AS kept FROM c
UNION ALL SELECT 'review_scores_communication' AS column_name, var_samp(review_scores_communication) FILTER (WHERE NOT isnan(review_scores_communication)) AS variance, coalesce(var_samp(review_scores_communication) FILTER (WHERE NOT isnan(review_scores_communication)) > 0, false) AS kept FROM c
UNION ALL SELECT 'review_scores_location' AS column_name, var_samp(review_scores_location) FILTER (WHERE NOT isnan(review_scores_location)) AS variance, coalesce(var_samp(review_scores_location) FILTER (WHERE NOT isnan(review_scores_location)) > 0, false) AS kept FROM c
UNION ALL SELECT 'review_scores_value' AS column_name, var_samp(review_scores_value) FILTER (WHERE NOT isnan(review_scores_value)) AS variance, coalesce(var_samp(review_scores_value) FILTER (WHERE NOT isnan(review_scores_value)) > 0, false) AS kept FROM c
UNION ALL SELECT 'reviews_per_month' AS column_name, var_samp(reviews_per_month) FILTER (WHERE NOT isnan(reviews_per_month)) AS variance, coalesce(var_samp(reviews_per_month) FILTER (WHERE NOT isnan(reviews_per_month)) > 0, false) AS kept FROM c
UNION ALL SELECT 'bathrooms' AS column_name, var_samp(bathrooms) FILTER (WHERE NOT isnan(bathrooms)) AS variance, coalesce(var_samp(bathrooms) FILTER (WHERE NOT isnan(bathrooms)) > 0, false) AS kept FROM c
UNION ALL SELECT 'bedrooms_na' AS column_name, var_samp(bedrooms_na) FILTER (WHERE NOT isnan(bedrooms_na)) AS variance, coalesce(var_samp(bedrooms_na) FILTER (WHERE NOT isnan(bedrooms_na)) > 0, false) AS kept FROM c
UNION ALL SELECT 'bathrooms_na' AS column_name, var_samp(bathrooms_na) FILTER (WHERE NOT isnan(bathrooms_na)) AS variance, coalesce(var_samp(bathrooms_na) FILTER (WHERE NOT isnan(bathrooms_na)) > 0, false) AS kept FROM c
UNION ALL SELECT 'beds_na' AS column_name, var_samp(beds_na) FILTER (WHERE NOT isnan(beds_na)) AS variance, coalesce(var_samp(beds_na) FILTER (WHERE NOT isnan(beds_na)) > 0, false) AS kept FROM c
UNION ALL SELECT 'review_scores_rating_na' AS column_name, var_samp(review_scores_rating_na) FILTER (WHERE NOT isnan(review_scores_rating_na)) AS variance, coalesce(var_samp(review_scores_rating_na) FILTER (WHERE NOT isnan(review_scores_rating_na)) > 0, false) AS kept FROM c
UNION ALL SELECT 'review_scores_accuracy_na' AS column_name, var_samp(review_scores_accuracy_na) FILTER (WHERE NOT isnan(review_scores_accuracy_na)) AS variance, coalesce(var_samp(review_scores_accuracy_na) FILTER (WHERE NOT isnan(review_scores_accuracy_na)) > 0, false) AS kept FROM c
UNION ALL SELECT 'review_scores_cleanliness_na' AS column_name, var_samp(review_scores_cleanliness_na) FILTER (WHERE NOT isnan(review_scores_cleanliness_na)) AS variance, coalesce(var_samp(review_scores_cleanliness_na) FILTER (WHERE NOT isnan(review_scores_cleanliness_na)) > 0, false) AS kept FROM c
UNION ALL SELECT 'review_scores_checkin_na' AS column_name, var_samp(review_scores_checkin_na) FILTER (WHERE NOT isnan(review_scores_checkin_na)) AS variance, coalesce(var_samp(review_scores_checkin_na) FILTER (WHERE NOT isnan(review_scores_checkin_na)) > 0, false) AS kept FROM c
UNION ALL SELECT 'review_scores_communication_na' AS column_name, var_samp(review_scores_communication_na) FILTER (WHERE NOT isnan(review_scores_communication_na)) AS variance, coalesce(var_samp(review_scores_communication_na) FILTER (WHERE NOT isnan(review_scores_communication_na)) > 0, false) AS kept FROM c
UNION ALL SELECT 'review_scores_value_na' AS column_name, var_samp(review_scores_value_na) FILTER (WHERE NOT isnan(review_scores_value_na)) AS variance, coalesce(var_samp(review_scores_value_na) FILTER (WHERE NOT isnan(review_scores_value_na)) > 0, false) AS kept FROM c
UNION ALL SELECT 'review_scores_location_na' AS column_name, var_samp(review_scores_location_na) FILTER (WHERE NOT isnan(review_scores_location_na)) AS variance, coalesce(var_samp(review_scores_location_na) FILTER (WHERE NOT isnan(review_scores_location_na)) > 0, false) AS kept FROM c
UNION ALL SELECT 'reviews_per_month_na' AS column_name, var_samp(reviews_per_month_na) FILTER (WHERE NOT isnan(reviews_per_month_na)) AS variance, coalesce(var_samp(reviews_per_month_na) FILTER (WHERE NOT isnan(reviews_per_month_na)) > 0, false) AS kept FROM c
