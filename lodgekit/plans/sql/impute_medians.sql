WITH p AS (
  SELECT CAST(bedrooms AS DOUBLE) AS bedrooms, CASE WHEN regexp_full_match(split_part(bathrooms_text, ' ', 1), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(split_part(bathrooms_text, ' ', 1) AS DOUBLE) END AS bathrooms,
         CAST(beds AS DOUBLE) AS beds, review_scores_rating, review_scores_accuracy,
         review_scores_cleanliness, CASE WHEN regexp_full_match(regexp_replace(review_scores_checkin, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(review_scores_checkin, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(regexp_replace(review_scores_checkin, '^\s+|\s+$', '', 'g'), '[+-]?(?i:nan)') THEN CAST('NaN' AS DOUBLE) END AS review_scores_checkin,
         review_scores_communication, review_scores_value, review_scores_location, reviews_per_month
  FROM listing_snapshots)
SELECT 'bedrooms' AS column_name, quantile_disc(bedrooms, 0.5) FILTER (WHERE bedrooms IS NOT NULL AND NOT isnan(bedrooms)) AS median, CAST(count(*) FILTER (WHERE bedrooms IS NULL OR isnan(bedrooms)) AS BIGINT) AS filled FROM p
UNION ALL SELECT 'bathrooms' AS column_name, quantile_disc(bathrooms, 0.5) FILTER (WHERE bathrooms IS NOT NULL AND NOT isnan(bathrooms)) AS median, CAST(count(*) FILTER (WHERE bathrooms IS NULL OR isnan(bathrooms)) AS BIGINT) AS filled FROM p
UNION ALL SELECT 'beds' AS column_name, quantile_disc(beds, 0.5) FILTER (WHERE beds IS NOT NULL AND NOT isnan(beds)) AS median, CAST(count(*) FILTER (WHERE beds IS NULL OR isnan(beds)) AS BIGINT) AS filled FROM p
UNION ALL SELECT 'review_scores_rating' AS column_name, quantile_disc(review_scores_rating, 0.5) FILTER (WHERE review_scores_rating IS NOT NULL AND NOT isnan(review_scores_rating)) AS median, CAST(count(*) FILTER (WHERE review_scores_rating IS NULL OR isnan(review_scores_rating)) AS BIGINT) AS filled FROM p
UNION ALL SELECT 'review_scores_accuracy' AS column_name, quantile_disc(review_scores_accuracy, 0.5) FILTER (WHERE review_scores_accuracy IS NOT NULL AND NOT isnan(review_scores_accuracy)) AS median, CAST(count(*) FILTER (WHERE review_scores_accuracy IS NULL OR isnan(review_scores_accuracy)) AS BIGINT) AS filled FROM p
UNION ALL SELECT 'review_scores_cleanliness' AS column_name, quantile_disc(review_scores_cleanliness, 0.5) FILTER (WHERE review_scores_cleanliness IS NOT NULL AND NOT isnan(review_scores_cleanliness)) AS median, CAST(count(*) FILTER (WHERE review_scores_cleanliness IS NULL OR isnan(review_scores_cleanliness)) AS BIGINT) AS filled FROM p
UNION ALL SELECT 'review_scores_checkin' AS column_name, quantile_disc(review_scores_checkin, 0.5) FILTER (WHERE review_scores_checkin IS NOT NULL AND NOT isnan(review_scores_checkin)) AS median, CAST(count(*) FILTER (WHERE review_scores_checkin IS NULL OR isnan(review_scores_checkin)) AS BIGINT) AS filled FROM p
UNION ALL SELECT 'review_scores_communication' AS column_name, quantile_disc(review_scores_communication, 0.5) FILTER (WHERE review_scores_communication IS NOT NULL AND NOT isnan(review_scores_communication)) AS median, CAST(count(*) FILTER (WHERE review_scores_communication IS NULL OR isnan(review_scores_communication)) AS BIGINT) AS filled FROM p
UNION ALL SELECT 'review_scores_value' AS column_name, quantile_disc(review_scores_value, 0.5) FILTER (WHERE review_scores_value IS NOT NULL AND NOT isnan(review_scores_value)) AS median, CAST(count(*) FILTER (WHERE review_scores_value IS NULL OR isnan(review_scores_value)) AS BIGINT) AS filled FROM p
UNION ALL SELECT 'review_scores_location' AS column_name, quantile_disc(review_scores_location, 0.5) FILTER (WHERE review_scores_location IS NOT NULL AND NOT isnan(review_scores_location)) AS median, CAST(count(*) FILTER (WHERE review_scores_location IS NULL OR isnan(review_scores_location)) AS BIGINT) AS filled FROM p
UNION ALL SELECT 'reviews_per_month' AS column_name, quantile_disc(reviews_per_month, 0.5) FILTER (WHERE reviews_per_month IS NOT NULL AND NOT isnan(reviews_per_month)) AS median, CAST(count(*) FILTER (WHERE reviews_per_month IS NULL OR isnan(reviews_per_month)) AS BIGINT) AS filled FROM p
