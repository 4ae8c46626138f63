SELECT * FROM (VALUES
  ('host_is_superhost', 'categorical', 3),
  ('host_total_listings_count', 'numeric', 4),
  ('host_identity_verified', 'categorical', 5),
  ('latitude', 'numeric', 6),
  ('longitude', 'numeric', 7),
  ('room_type', 'categorical', 8),
  ('accommodates', 'numeric', 9),
  ('bedrooms', 'numeric', 10),
  ('beds', 'numeric', 11),
  ('minimum_nights', 'numeric', 13),
  ('number_of_reviews', 'numeric', 14),
  ('review_scores_rating', 'numeric', 15),
  ('review_scores_accuracy', 'numeric', 16),
  ('review_scores_cleanliness', 'numeric', 17),
  ('review_scores_checkin', 'numeric', 18),
  ('review_scores_communication', 'numeric', 19),
  ('review_scores_location', 'numeric', 20),
  ('review_scores_value', 'numeric', 21),
  ('instant_bookable', 'categorical', 22),
  ('reviews_per_month', 'numeric', 23),
  ('bathrooms', 'numeric', 24),
  ('bedrooms_na', 'numeric', 25),
  ('bathrooms_na', 'numeric', 26),
  ('beds_na', 'numeric', 27),
  ('review_scores_rating_na', 'numeric', 28),
  ('review_scores_accuracy_na', 'numeric', 29),
  ('review_scores_cleanliness_na', 'numeric', 30),
  ('review_scores_checkin_na', 'numeric', 31),
  ('review_scores_communication_na', 'numeric', 32),
  ('review_scores_value_na', 'numeric', 33),
  ('review_scores_location_na', 'numeric', 34),
  ('reviews_per_month_na', 'numeric', 35)
) AS t(column_name, role, position)
