SELECT id, scrape_id, host_is_superhost, host_total_listings_count, host_identity_verified,
       latitude, longitude, room_type, accommodates, bathrooms_text, bedrooms, beds, price,
       minimum_nights, number_of_reviews, review_scores_rating, review_scores_accuracy,
       review_scores_cleanliness, review_scores_checkin, review_scores_communication,
       review_scores_location, review_scores_value, instant_bookable, reviews_per_month
FROM listing_snapshots
