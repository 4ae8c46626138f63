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
),
d_host_is_superhost AS (SELECT host_is_superhost AS v, row_number() OVER (ORDER BY count(*) DESC, host_is_superhost) - 1 AS idx FROM c WHERE host_is_superhost IS NOT NULL GROUP BY host_is_superhost),
k_host_is_superhost AS (SELECT count(*) AS k FROM d_host_is_superhost),
d_host_identity_verified AS (SELECT host_identity_verified AS v, row_number() OVER (ORDER BY count(*) DESC, host_identity_verified) - 1 AS idx FROM c WHERE host_identity_verified IS NOT NULL GROUP BY host_identity_verified),
k_host_identity_verified AS (SELECT count(*) AS k FROM d_host_identity_verified),
d_room_type AS (SELECT room_type AS v, row_number() OVER (ORDER BY count(*) DESC, room_type) - 1 AS idx FROM c WHERE room_type IS NOT NULL GROUP BY room_type),
k_room_type AS (SELECT count(*) AS k FROM d_room_type),
d_instant_bookable AS (SELECT instant_bookable AS v, row_number() OVER (ORDER BY count(*) DESC, instant_bookable) - 1 AS idx FROM c WHERE instant_bookable IS NOT NULL GROUP BY instant_bookable),
k_instant_bookable AS (SELECT count(*) AS k FROM d_instant_bookable)
SELECT c.id, c.scrape_id,
       list_concat(list_transform(range(k_host_is_superhost.k - 1), lambda i: CASE WHEN i = d_host_is_superhost.idx THEN 1.0 ELSE 0.0 END), list_transform(range(k_host_identity_verified.k - 1), lambda i: CASE WHEN i = d_host_identity_verified.idx THEN 1.0 ELSE 0.0 END), list_transform(range(k_room_type.k - 1), lambda i: CASE WHEN i = d_room_type.idx THEN 1.0 ELSE 0.0 END), list_transform(range(k_instant_bookable.k - 1), lambda i: CASE WHEN i = d_instant_bookable.idx THEN 1.0 ELSE 0.0 END), [c.host_total_listings_count, c.latitude, c.longitude, c.accommodates, c.bedrooms, c.beds, c.minimum_nights, c.number_of_reviews, c.review_scores_rating, c.review_scores_accuracy, c.review_scores_cleanliness, c.review_scores_checkin, c.review_scores_communication, c.review_scores_location, c.review_scores_value, c.reviews_per_month, c.bathrooms, c.bedrooms_na, c.bathrooms_na, c.beds_na, c.review_scores_rating_na, c.review_scores_accuracy_na, c.review_scores_cleanliness_na, c.review_scores_checkin_na, c.review_scores_communication_na, c.review_scores_value_na, c.review_scores_location_na, c.reviews_per_month_na]) AS features
FROM c LEFT JOIN d_host_is_superhost ON c.host_is_superhost = d_host_is_superhost.v LEFT JOIN d_host_identity_verified ON c.host_identity_verified = d_host_identity_verified.v LEFT JOIN d_room_type ON c.room_type = d_room_type.v LEFT JOIN d_instant_bookable ON c.instant_bookable = d_instant_bookable.v, k_host_is_superhost, k_host_identity_verified, k_room_type, k_instant_bookable
WHERE c.host_total_listings_count IS NOT NULL AND NOT isnan(c.host_total_listings_count) AND c.latitude IS NOT NULL AND NOT isnan(c.latitude) AND c.longitude IS NOT NULL AND NOT isnan(c.longitude) AND c.accommodates IS NOT NULL AND NOT isnan(c.accommodates) AND c.bedrooms IS NOT NULL AND NOT isnan(c.bedrooms) AND c.beds IS NOT NULL AND NOT isnan(c.beds) AND c.minimum_nights IS NOT NULL AND NOT isnan(c.minimum_nights) AND c.number_of_reviews IS NOT NULL AND NOT isnan(c.number_of_reviews) AND c.review_scores_rating IS NOT NULL AND NOT isnan(c.review_scores_rating) AND c.review_scores_accuracy IS NOT NULL AND NOT isnan(c.review_scores_accuracy) AND c.review_scores_cleanliness IS NOT NULL AND NOT isnan(c.review_scores_cleanliness) AND c.review_scores_checkin IS NOT NULL AND NOT isnan(c.review_scores_checkin) AND c.review_scores_communication IS NOT NULL AND NOT isnan(c.review_scores_communication) AND c.review_scores_location IS NOT NULL AND NOT isnan(c.review_scores_location) AND c.review_scores_value IS NOT NULL AND NOT isnan(c.review_scores_value) AND c.reviews_per_month IS NOT NULL AND NOT isnan(c.reviews_per_month) AND c.bathrooms IS NOT NULL AND NOT isnan(c.bathrooms) AND c.bedrooms_na IS NOT NULL AND NOT isnan(c.bedrooms_na) AND c.bathrooms_na IS NOT NULL AND NOT isnan(c.bathrooms_na) AND c.beds_na IS NOT NULL AND NOT isnan(c.beds_na) AND c.review_scores_rating_na IS NOT NULL AND NOT isnan(c.review_scores_rating_na) AND c.review_scores_accuracy_na IS NOT NULL AND NOT isnan(c.review_scores_accuracy_na) AND c.review_scores_cleanliness_na IS NOT NULL AND NOT isnan(c.review_scores_cleanliness_na) AND c.review_scores_checkin_na IS NOT NULL AND NOT isnan(c.review_scores_checkin_na) AND c.review_scores_communication_na IS NOT NULL AND NOT isnan(c.review_scores_communication_na) AND c.review_scores_value_na IS NOT NULL AND NOT isnan(c.review_scores_value_na) AND c.review_scores_location_na IS NOT NULL AND NOT isnan(c.review_scores_location_na) AND c.reviews_per_month_na IS NOT NULL AND NOT isnan(c.reviews_per_month_na)
