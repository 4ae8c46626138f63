"""Jobs over guest reviews: orphans, monthly activity, tone, and review-count checks.

A review may be delivered more than once; copies share ``review_id`` and are identical, so
every job counts a review once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgekit.functions.text import letter_tokens
from lodgekit.operators.broadcast import broadcast_if_small
from lodgekit.plans.cleaning import snapshots
from lodgekit.sources.tables import read_table

MAX_TERMS = 1_000_000
# Weights are summed as decimals, so weights that cancel out give exactly zero.
WEIGHT_TYPE = "decimal(18,9)"


def reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_reviews")


MAX_ORPHAN_LISTINGS = 1_000_000


def orphan_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews whose listing id appears in no snapshot (one row per review).

    The anti-join runs on distinct listing ids of both sides (partial aggregation first), so
    a listing with most of the reviews enters it once.  The orphan ids, few by nature and
    size-checked, are then broadcast to pick their reviews, and copies are dropped.
    """
    all_reviews = reviews(spark, tables_dir).select("review_id", "listing_id", "review_date")
    known = snapshots(spark, tables_dir).select(F.col("id").alias("listing_id")).distinct()
    orphan_ids = all_reviews.select("listing_id").distinct().join(known, "listing_id", "left_anti")
    orphans = all_reviews.join(broadcast_if_small(orphan_ids, MAX_ORPHAN_LISTINGS), "listing_id", "left_semi")
    return orphans.select("review_id", "listing_id", "review_date").dropDuplicates(["review_id"])


def monthly_review_counts(rows: DataFrame) -> DataFrame:
    """Distinct reviews per listing and calendar month of ``review_date``."""
    return rows.groupBy(
        "listing_id", F.trunc("review_date", "month").alias("month")
    ).agg(F.count_distinct("review_id").cast("bigint").alias("reviews"))


def review_monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per listing and month, copies counted once, late reviews by review date."""
    return monthly_review_counts(reviews(spark, tables_dir))


def review_scores(reviews_df: DataFrame, terms: DataFrame) -> DataFrame:
    """Per review row (copies included), its columns but ``comments``, plus ``matched`` terms and
    their ``weight_sum``.

    Comments are split into tokens and joined to the term list (broadcast when small enough).  The
    tokens of a row sit in one task, which adds them up before anything is shuffled.
    """
    carried = [c for c in reviews_df.columns if c != "comments"]
    tokens = reviews_df.withColumn("__row", F.monotonically_increasing_id()).select(
        "__row", *carried, F.explode_outer(letter_tokens("comments")).alias("term")
    )
    weights = terms.select(F.lower("term").alias("term"), F.col("weight").cast(WEIGHT_TYPE).alias("weight"))
    joined = tokens.join(broadcast_if_small(weights, MAX_TERMS), "term", "left")
    return joined.groupBy("__row", *carried).agg(
        F.count("weight").alias("matched"),
        F.coalesce(F.sum("weight"), F.lit(0)).alias("weight_sum"),
    ).drop("__row")


def review_sentiment_per_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tone of each listing's reviews from a weighted term list.

    Comments become lower-case letter runs; every occurrence of a listed term adds its
    weight.  Only ``(listing, review, count, sum)`` rows are shuffled: copies are dropped by an aggregation keyed by review (copies
    combine inside each task first) and listings are summed by a partial aggregation, so a
    listing holding most reviews is still combined per task before its total.
    """
    raw = reviews(spark, tables_dir).select("review_id", "listing_id", "comments")
    scored = review_scores(raw, read_table(spark, tables_dir, "sentiment_terms"))
    distinct = scored.dropDuplicates(["listing_id", "review_id"])
    per_listing = distinct.groupBy("listing_id").agg(
        F.count("*").cast("bigint").alias("reviews"),
        F.sum("matched").cast("bigint").alias("matched_terms"),
        F.sum("weight_sum").cast("double").alias("sentiment_sum"),
    )
    return per_listing.withColumn(
        "sentiment_mean",
        F.when(F.col("matched_terms") > 0, F.col("sentiment_sum") / F.col("matched_terms")),
    )


def review_count_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stated review count of each scrape record against reviews on file up to its date.

    Review copies are dropped and reviews reduced to counts per ``(listing, review_date)``
    by aggregations that combine inside each task before shuffling; scrape records are
    de-duplicated the same way.  One cumulative window per listing then runs over the union
    of both, holding at most one row per review day and per scrape, so no review is paired
    with the records of its listing and a listing with most of the reviews stays small.
    """
    per_day = (
        reviews(spark, tables_dir)
        .select(F.col("listing_id").alias("id"), "review_id", F.col("review_date").alias("day"))
        .dropDuplicates(["id", "review_id"])
        .groupBy("id", "day")
        .agg(F.count("*").alias("n"))
    )
    recs = (
        snapshots(spark, tables_dir)
        .select("id", "scrape_id", "last_scraped", "number_of_reviews")
        .dropDuplicates(["id", "scrape_id"])
    )
    events = per_day.select(
        "id",
        "day",
        F.lit(0).alias("kind"),
        F.col("n"),
        F.lit(None).cast("bigint").alias("scrape_id"),
        F.lit(None).cast("date").alias("last_scraped"),
        F.lit(None).cast("double").alias("stated"),
    ).unionByName(
        recs.select(
            "id",
            F.col("last_scraped").alias("day"),
            F.lit(1).alias("kind"),
            F.lit(0).cast("bigint").alias("n"),
            "scrape_id",
            "last_scraped",
            F.col("number_of_reviews").alias("stated"),
        )
    )
    # reviews on a record's own date sort before it (kind 0 < 1), so they are counted
    running = Window.partitionBy("id").orderBy("day", "kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    counted = events.withColumn("counted", F.sum("n").over(running)).filter(F.col("kind") == 1)
    return counted.select(
        "id",
        "scrape_id",
        "last_scraped",
        "stated",
        F.col("counted").cast("bigint").alias("counted"),
        (F.col("stated") - F.col("counted")).alias("gap"),
    )
