"""Column roles of the listings export, in the export's order."""

from __future__ import annotations

# Row identifiers carried through every job; never model features.
KEY_COLUMNS = ["id", "scrape_id"]

# The 22 model columns of the export, in export order.
MODEL_COLUMNS = [
    "host_is_superhost",
    "host_total_listings_count",
    "host_identity_verified",
    "latitude",
    "longitude",
    "room_type",
    "accommodates",
    "bathrooms_text",
    "bedrooms",
    "beds",
    "price",
    "minimum_nights",
    "number_of_reviews",
    "review_scores_rating",
    "review_scores_accuracy",
    "review_scores_cleanliness",
    "review_scores_checkin",
    "review_scores_communication",
    "review_scores_location",
    "review_scores_value",
    "instant_bookable",
    "reviews_per_month",
]

# Text columns whose values should be numbers; read as plain decimals or NaN.
NUMERIC_TEXT_COLUMNS = [
    "host_total_listings_count",
    "longitude",
    "accommodates",
    "review_scores_checkin",
]

# Categorical model inputs (text columns of the cleansed table), in schema order.
CATEGORICAL_COLUMNS = [
    "host_is_superhost",
    "host_identity_verified",
    "room_type",
    "instant_bookable",
]

# Columns that receive a missing-value flag and a median fill, in flag order.
IMPUTED_COLUMNS = [
    "bedrooms",
    "bathrooms",
    "beds",
    "review_scores_rating",
    "review_scores_accuracy",
    "review_scores_cleanliness",
    "review_scores_checkin",
    "review_scores_communication",
    "review_scores_value",
    "review_scores_location",
    "reviews_per_month",
]

SUPERHOST_CODES = ["t", "f"]
MAX_MINIMUM_NIGHTS = 365
LABEL = "price"

REVIEW_SCORE_COLUMNS = [
    "review_scores_rating",
    "review_scores_accuracy",
    "review_scores_cleanliness",
    "review_scores_checkin",
    "review_scores_communication",
    "review_scores_location",
    "review_scores_value",
]


def flag_name(column: str) -> str:
    return f"{column}_na"
