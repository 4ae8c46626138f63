"""Wide features of scrape records: where a listing lies, what it offers and what guests said."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgekit.functions.parsing import nan_to_null, parse_decimal, parse_price
from lodgekit.functions.text import amenity_list
from lodgekit.plans.cleaning import derived_path, price_positive, snapshots, stay_within_limit, superhost_valid
from lodgekit.plans.reviews import review_scores, reviews
from lodgekit.plans.snapshots import RECORD_KEYS, landmark_gaps, records
from lodgekit.sources import versioned
from lodgekit.sources.tables import read_table

HORIZONS = [30, 60, 90, 365]


def with_reviews_to_date(recs: DataFrame, scored_reviews: DataFrame) -> DataFrame:
    """``recs`` plus ``reviews_to_date`` and ``sentiment_mean`` as known at ``last_scraped``.

    Reviews are reduced to one row per listing and day, then added up along each listing's days
    in one window that holds the records too, so no review is paired with a record.  Reviews of
    the scrape day itself count.
    """
    per_day = (
        scored_reviews.dropDuplicates(["listing_id", "review_id"])
        .groupBy(F.col("listing_id").alias("id"), F.col("review_date").alias("day"))
        .agg(F.count("*").alias("n"), F.sum("matched").alias("matched"), F.sum("weight_sum").alias("weight"))
    )
    asked = recs.select("id", F.col("last_scraped").alias("day"), F.struct(*recs.columns).alias("record"))
    events = per_day.unionByName(asked, allowMissingColumns=True)
    to_date = (
        Window.partitionBy("id")
        .orderBy("day", F.col("record").isNotNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    known = events.select("record", *[F.sum(c).over(to_date).alias(c) for c in ("n", "matched", "weight")])
    return known.where(F.col("record").isNotNull()).select(
        "record.*",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("reviews_to_date"),
        F.when(F.col("matched") > 0, F.col("weight").cast("double") / F.col("matched")).alias("sentiment_mean"),
    )


def enriched_listing_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per cleansed scrape record with its price and features beyond the model columns.

    The cleaning rules are applied in the same scan that reads the features, because no median
    enters them; copies then collapse.  The table is written as a new version for this source.
    """
    kept = superhost_valid() & price_positive(parse_price("price")) & stay_within_limit()
    recs = records(
        snapshots(spark, tables_dir)
        .where(kept)
        .select(
            *RECORD_KEYS,
            "last_scraped",
            parse_price("price").alias("price"),
            F.col("neighbourhood_cleansed").alias("neighbourhood"),
            nan_to_null(F.col("latitude")).alias("lat"),
            parse_decimal("longitude").alias("lon"),
            *[(F.col(f"availability_{h}") / F.lit(float(h))).alias(f"free_{h}") for h in HORIZONS],
            "amenities",
        )
    )
    scored = review_scores(
        reviews(spark, tables_dir).select("review_id", "listing_id", "review_date", "comments"),
        read_table(spark, tables_dir, "sentiment_terms"),
    )
    features = with_reviews_to_date(recs, scored).select(
        *RECORD_KEYS,
        "price",
        "neighbourhood",
        F.array_min(landmark_gaps(spark, tables_dir, F.col("lat"), F.col("lon")))["d"].alias("landmark_km"),
        *[f"free_{h}" for h in HORIZONS],
        F.coalesce(F.array_sort(amenity_list("amenities")), F.array().cast("array<string>")).alias("amenities"),
        "reviews_to_date",
        "sentiment_mean",
    )
    return versioned.commit_new_version(spark, derived_path(spark, tables_dir, "enriched_features"), features)
