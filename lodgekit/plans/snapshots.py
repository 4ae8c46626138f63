"""Jobs over the history of listing snapshots: loads, copies, scrapes, prices and places.

Rows of ``listing_snapshots`` with equal ``(id, scrape_id)`` are copies of one scrape record;
jobs that count records collapse them, jobs that count rows keep them.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgekit.functions.geo import haversine_km
from lodgekit.functions.parsing import nan_to_null, parse_decimal, parse_decimal_or_nan, parse_price
from lodgekit.functions.text import amenity_list
from lodgekit.operators.broadcast import bounded_rows, broadcast_if_small
from lodgekit.operators.dedupe import collapse_deliveries, latest_per_key, merge_newest
from lodgekit.operators.filters import above
from lodgekit.operators.profile import (
    describe_column,
    null_profile,
    summary_stats,
    type_audit,
    value_counts,
)
from lodgekit.operators.quantiles import approx_quantiles, lower_median
from lodgekit.plans.cleaning import derived_path, snapshots
from lodgekit.sources import versioned
from lodgekit.sources.tables import read_table

RECORD_KEYS = ["id", "scrape_id"]
MAX_LANDMARKS = 10_000
MAX_NEIGHBOURHOODS = 100_000
MAX_SCRAPES = 100_000
MAX_PRICE_GROUPS = 1_000_000


def records(df: DataFrame) -> DataFrame:
    """One row per scrape record: copies of ``(id, scrape_id)`` collapsed.

    De-duplication is an aggregation, so copies collapse inside each task before the
    shuffle: even a record delivered a huge number of times reaches the shuffle at most
    once per task, and later per-listing steps see at most one row per scrape.
    """
    return df.dropDuplicates(RECORD_KEYS)


def positive_price_records(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    rows = records(snapshots(spark, tables_dir).select(*RECORD_KEYS, "price", *cols))
    rows = rows.withColumn("price", parse_price("price"))
    return rows.filter(above("price", 0.0))


# ---------------------------------------------------------------------------------------------
# loads and copies
# ---------------------------------------------------------------------------------------------


def dedupe_snapshot_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per scrape record with its earliest load time and number of deliveries.

    The de-duplicated snapshots (one full row per record, plus ``deliveries``) are written as
    a new version of a table of this source; the summary is read from it.
    """
    collapsed = collapse_deliveries(snapshots(spark, tables_dir), RECORD_KEYS)
    path = derived_path(spark, tables_dir, "deduplicated_snapshots")
    table = versioned.commit_new_version(spark, path, collapsed)
    return table.select(*RECORD_KEYS, "last_scraped", "loaded_at", "deliveries")


CURRENT_COLUMNS = [
    "id",
    "scrape_id",
    "last_scraped",
    "host_id",
    "room_type",
    "price",
    "number_of_reviews",
    "availability_365",
]


def with_active_flag(current: DataFrame) -> DataFrame:
    """``active`` is true for listings seen in the newest scrape of the table."""
    newest = current.agg(F.max("last_scraped")).first()[0]
    return current.select(
        *CURRENT_COLUMNS, (F.col("last_scraped") == F.lit(newest).cast("date")).alias("active")
    )


def upsert_current_listings(spark: SparkSession, snapshots_df: DataFrame, table_path: str) -> DataFrame:
    """Merge a load of snapshot rows into the current-listings table.

    The table keeps one row per id, the one with the greatest ``last_scraped``.  Every row given
    is merged, whenever it was loaded, so loads may come in any order or more than once.
    Each run commits a new version, so a rerun after a stop gives the same table.  A load that another
    run overtook is merged again, into the version that run left.
    """
    while True:
        version, current = versioned.read_version(spark, table_path)
        merged = merge_newest(current, snapshots_df.select(*CURRENT_COLUMNS), "id", "last_scraped")
        try:
            return versioned.commit_new_version(spark, table_path, merged, based_on=version)
        except versioned.VersionConflict:
            time.sleep(1)


def current_listings_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current row of every listing after merging all loads, with an ``active`` flag.

    Each state of a source has its own current table, so a replaced source leaves no listings behind.
    """
    path = derived_path(spark, tables_dir, "current_listings")
    return with_active_flag(upsert_current_listings(spark, snapshots(spark, tables_dir), path))


def late_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scrape: rows, rows landing 7 days or more after the scrape date, worst delay in days."""
    midnight = F.col("last_scraped").cast("timestamp_ntz")
    per_scrape = snapshots(spark, tables_dir).groupBy("scrape_id").agg(
        F.min("last_scraped").alias("last_scraped"),
        F.count("*").alias("row_count"),
        F.count_if(F.col("loaded_at") >= F.timestamp_add("DAY", F.lit(7), midnight)).alias(
            "late_rows"
        ),
        F.max("loaded_at").alias("__latest"),
    )
    delay_seconds = F.timestamp_diff(
        "SECOND", F.col("last_scraped").cast("timestamp_ntz"), F.col("__latest")
    )
    return per_scrape.select(
        "scrape_id",
        "last_scraped",
        F.col("row_count").cast("bigint"),
        F.col("late_rows").cast("bigint"),
        F.floor(delay_seconds / 86400).cast("int").alias("max_delay_days"),
    )


def snapshot_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scrape: its date, rows (copies included) and distinct listings."""
    return snapshots(spark, tables_dir).groupBy("scrape_id").agg(
        F.min("last_scraped").alias("last_scraped"),
        F.count("*").cast("bigint").alias("row_count"),
        F.count_distinct("id").cast("bigint").alias("listings"),
    )


def host_portfolio_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host and scrape: listings present, the stated listing count, and rows.

    The distinct count is planned as a two-level aggregation keyed first by
    ``(host_id, scrape_id, id)``, so even a host holding a large share of all rows is spread
    over many tasks before its per-scrape totals are combined.
    """
    stated = nan_to_null(parse_decimal_or_nan("host_total_listings_count"))
    return snapshots(spark, tables_dir).groupBy("host_id", "scrape_id").agg(
        F.count_distinct("id").cast("bigint").alias("listings"),
        F.max(stated).alias("stated_count"),
        F.count("*").cast("bigint").alias("row_count"),
    )


# ---------------------------------------------------------------------------------------------
# prices
# ---------------------------------------------------------------------------------------------


def price_change_between_scrapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing's price changes between consecutive scrape records.

    Records are collapsed (copies combined before the shuffle), then paired with the
    listing's next record by ``last_scraped`` in a window per listing that holds at most one
    row per scrape.
    """
    recs = records(
        snapshots(spark, tables_dir).select(*RECORD_KEYS, "last_scraped", "price")
    ).withColumn("price", parse_price("price"))
    by_listing = Window.partitionBy("id").orderBy("last_scraped")
    paired = recs.select(
        "id",
        F.col("last_scraped").alias("from_scraped"),
        F.lead("last_scraped").over(by_listing).alias("to_scraped"),
        F.col("price").alias("old_price"),
        F.lead("price").over(by_listing).alias("new_price"),
    )
    usable = (
        F.col("to_scraped").isNotNull()
        & F.col("old_price").isNotNull()
        & F.col("new_price").isNotNull()
        & ~F.isnan("old_price")
        & ~F.isnan("new_price")
        & (F.col("old_price") != F.col("new_price"))
    )
    change = F.when(
        F.col("old_price") != 0,
        F.lit(100.0) * (F.col("new_price") - F.col("old_price")) / F.col("old_price"),
    )
    return paired.filter(usable).withColumn("change_pct", change)


def neighbourhood_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scrape date and neighbourhood: priced records, exact lower median and mean price."""
    recs = positive_price_records(spark, tables_dir, "last_scraped", "neighbourhood_cleansed")
    stats = recs.groupBy("last_scraped", "neighbourhood_cleansed").agg(
        F.count("*").cast("bigint").alias("listings"),
        lower_median("price").alias("median_price"),
        F.avg("price").alias("mean_price"),
    )
    areas = read_table(spark, tables_dir, "neighbourhoods").select(
        F.col("neighbourhood").alias("neighbourhood_cleansed"), "neighbourhood_group"
    )
    joined = stats.join(broadcast_if_small(areas, MAX_NEIGHBOURHOODS), "neighbourhood_cleansed", "left")
    return joined.select(
        "last_scraped",
        F.col("neighbourhood_cleansed").alias("neighbourhood"),
        "neighbourhood_group",
        "listings",
        "median_price",
        "mean_price",
    )


def price_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of the parsed price of all rows."""
    return describe_column(snapshots(spark, tables_dir), parse_price("price"), "_price")


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of the positive price over all rows (rank error 1e-4)."""
    prices = snapshots(spark, tables_dir).select(parse_price("price").alias("price"))
    prices = prices.filter(above("price", 0.0))
    q = approx_quantiles(prices, "price", [0.01, 0.25, 0.5, 0.75, 0.99], accuracy=10000)
    return q.select("probability", F.col("value").alias("price"))


def approx_neighbourhood_median_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median positive price per neighbourhood over scrape records (rank error 1e-3)."""
    recs = positive_price_records(spark, tables_dir, "neighbourhood_cleansed")
    return recs.groupBy(F.col("neighbourhood_cleansed").alias("neighbourhood")).agg(
        F.count("*").cast("bigint").alias("records"),
        F.percentile_approx("price", 0.5, 1000).alias("median_price"),
    )


# ---------------------------------------------------------------------------------------------
# approximate distinct counts
# ---------------------------------------------------------------------------------------------

SMALL_COUNT = 200


def approx_distinct_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct listings and hosts per scrape (HyperLogLog++, 1% standard error).

    Sketches are merged per task, never raw ids.  Groups whose estimate is small are
    recounted exactly (only their rows, via a semi-join on the few group keys), so small
    counts are exact.
    """
    rows = snapshots(spark, tables_dir).select("scrape_id", "id", "host_id")
    est = rows.groupBy("scrape_id").agg(
        F.approx_count_distinct("id", 0.01).alias("listings_est"),
        F.approx_count_distinct("host_id", 0.01).alias("hosts_est"),
    )
    small = est.filter(
        (F.col("listings_est") < SMALL_COUNT) | (F.col("hosts_est") < SMALL_COUNT)
    ).select("scrape_id")
    exact = (
        rows.join(broadcast_if_small(small, MAX_SCRAPES), "scrape_id", "left_semi")
        .groupBy("scrape_id")
        .agg(F.count_distinct("id").alias("listings_x"), F.count_distinct("host_id").alias("hosts_x"))
    )
    joined = est.join(exact, "scrape_id", "left")
    pick = lambda e, x: F.when(F.col(e) < SMALL_COUNT, F.coalesce(F.col(x), F.col(e))).otherwise(F.col(e))
    return joined.select(
        "scrape_id",
        pick("listings_est", "listings_x").cast("bigint").alias("listings"),
        pick("hosts_est", "hosts_x").cast("bigint").alias("hosts"),
    )


# ---------------------------------------------------------------------------------------------
# profiles of the raw table
# ---------------------------------------------------------------------------------------------


def listing_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL, empty-text and NaN counts of every column, in one pass."""
    return null_profile(snapshots(spark, tables_dir))


def listing_summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, spread, extremes and approximate quartiles of each numeric column."""
    return summary_stats(snapshots(spark, tables_dir), exclude=["id", "scrape_id", "host_id"])


def listing_type_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored type and number-like values of every column, to find mis-typed columns."""
    return type_audit(snapshots(spark, tables_dir))


def minimum_nights_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of each minimum stay over all rows, most common first."""
    return value_counts(snapshots(spark, tables_dir).select("minimum_nights"), "minimum_nights")


def preview_listings(spark: SparkSession, tables_dir: str, rows: int = 20) -> DataFrame:
    """The first rows by ``(id, scrape_id)``: a bounded, repeatable look (planned as top-k)."""
    return (
        snapshots(spark, tables_dir)
        .select(*RECORD_KEYS, "name", "room_type", "price")
        .orderBy(*RECORD_KEYS)
        .limit(rows)
    )


def availability_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of free nights per horizon, and whether all horizons are fully blocked."""
    horizons = [30, 60, 90, 365]
    df = snapshots(spark, tables_dir)
    blocked = None
    for h in horizons:
        zero = F.col(f"availability_{h}") == 0
        blocked = zero if blocked is None else blocked & zero
    return df.select(
        *RECORD_KEYS,
        *[(F.col(f"availability_{h}") / F.lit(float(h))).alias(f"free_{h}") for h in horizons],
        blocked.alias("blocked"),
    )


# ---------------------------------------------------------------------------------------------
# amenities and places
# ---------------------------------------------------------------------------------------------


def amenity_rows(df: DataFrame) -> DataFrame:
    return df.select(*RECORD_KEYS, F.explode(amenity_list("amenities")).alias("amenity"))


def amenity_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per snapshot row and distinct amenity it lists."""
    return amenity_rows(snapshots(spark, tables_dir))


def amenity_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings and scrape records offering each amenity.

    Scrape records are de-duplicated (copies combined before the shuffle), then exploded;
    counts per ``(amenity, listing)`` and then per amenity are partial aggregations, so a
    near-universal amenity is combined inside each task before its totals are shuffled.
    """
    recs = records(snapshots(spark, tables_dir).select(*RECORD_KEYS, "amenities"))
    pairs = recs.select("id", F.explode(amenity_list("amenities")).alias("amenity"))
    per_listing = pairs.groupBy("amenity", "id").agg(F.count("*").alias("records"))
    return per_listing.groupBy("amenity").agg(
        F.count("*").cast("bigint").alias("listings"),
        F.sum("records").cast("bigint").alias("records"),
    )


def landmark_gaps(spark: SparkSession, tables_dir: str, lat: Column, lon: Column) -> Column:
    """Distance and id of every landmark from a position, as an array of structs.

    The landmark table is a fixed-size dimension: after a row-count check it is inlined as a
    literal array, which generated code scans with no join.  NULL where a coordinate is NULL.
    """
    marks = bounded_rows(
        read_table(spark, tables_dir, "landmarks").select("landmark_id", "latitude", "longitude"),
        MAX_LANDMARKS,
        "landmarks",
    )
    table = F.array(
        *[
            F.struct(
                F.lit(int(m["landmark_id"])).cast("bigint").alias("landmark_id"),
                F.lit(float(m["latitude"])).alias("lat"),
                F.lit(float(m["longitude"])).alias("lon"),
            )
            for m in marks
        ]
    ).cast("array<struct<landmark_id:bigint,lat:double,lon:double>>")
    gaps = F.transform(
        table,
        lambda m: F.struct(
            haversine_km(lat, lon, m["lat"], m["lon"]).alias("d"), m["landmark_id"].alias("landmark_id")
        ),
    )
    return F.when(lat.isNotNull() & lon.isNotNull(), gaps)


def landmark_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest landmark and landmarks within 2 km of each listing's latest position.

    Nothing is shuffled beyond picking each listing's latest row.
    """
    rows = snapshots(spark, tables_dir).select("id", "last_scraped", "latitude", "longitude")
    latest = latest_per_key(rows, "id", "last_scraped")
    located = latest.select("id", F.col("latitude").alias("lat"), parse_decimal("longitude").alias("lon"))
    with_d = located.withColumn("__d", landmark_gaps(spark, tables_dir, F.col("lat"), F.col("lon")))
    nearest = F.array_min("__d")
    return with_d.select(
        "id",
        nearest["landmark_id"].alias("nearest_landmark_id"),
        nearest["d"].alias("distance_km"),
        F.when(
            F.col("__d").isNotNull(), F.size(F.filter("__d", lambda x: x["d"] <= 2.0))
        ).cast("int").alias("within_2km"),
    )


# ---------------------------------------------------------------------------------------------
# supply and price quality
# ---------------------------------------------------------------------------------------------


def listing_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scrape: listings present, new since the previous scrape, continuing, and gone.

    Scrapes are numbered by date (a window over the few distinct scrapes only).  Each
    listing's scrape numbers are compared with its previous and next ones in one window per
    listing, then counted per scrape; a listing is gone from scrape k when it was in k-1
    and is not in k.  The first scrape has no new, continuing or gone counts to compare
    against, so all its listings count as new.
    """
    rows = snapshots(spark, tables_dir).select("id", "scrape_id", "last_scraped")
    scrapes = rows.select("scrape_id", "last_scraped").distinct()
    numbered = scrapes.withColumn(
        "k", F.row_number().over(Window.orderBy("last_scraped", "scrape_id"))
    )
    recs = records(rows.select("id", "scrape_id")).join(
        broadcast_if_small(numbered.select("scrape_id", "k"), MAX_SCRAPES), "scrape_id"
    )
    by_listing = Window.partitionBy("id").orderBy("k")
    marked = recs.select(
        "k",
        F.coalesce(F.lag("k").over(by_listing) != F.col("k") - 1, F.lit(True)).alias("is_new"),
        F.coalesce(F.lead("k").over(by_listing) != F.col("k") + 1, F.lit(True)).alias("leaves"),
    )
    present = marked.groupBy("k").agg(
        F.count("*").alias("listings"),
        F.count_if("is_new").alias("new_listings"),
    )
    gone = (
        marked.filter("leaves")
        .groupBy((F.col("k") + 1).alias("k"))
        .agg(F.count("*").alias("gone"))
    )
    return (
        numbered.join(present, "k", "left")
        .join(gone, "k", "left")
        .select(
            "scrape_id",
            "last_scraped",
            F.coalesce("listings", F.lit(0)).cast("bigint").alias("listings"),
            F.coalesce("new_listings", F.lit(0)).cast("bigint").alias("new_listings"),
            (F.coalesce("listings", F.lit(0)) - F.coalesce("new_listings", F.lit(0)))
            .cast("bigint")
            .alias("continuing"),
            F.coalesce("gone", F.lit(0)).cast("bigint").alias("gone"),
        )
    )


OUTLIER_FACTOR = 5.0


def price_outlier_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scrape records priced far from their market: at least 5x, or at most 1/5, the lower
    median positive price of the same scrape date, neighbourhood and room type.

    Group medians are one grouped exact aggregation; the per-group table (size-checked) is
    broadcast back to the records, so a group holding most records stays spread out.
    """
    recs = positive_price_records(
        spark, tables_dir, "last_scraped", "neighbourhood_cleansed", "room_type"
    )
    group = ["last_scraped", "neighbourhood_cleansed", "room_type"]
    medians = recs.groupBy(*group).agg(lower_median("price").alias("group_median"))
    joined = recs.join(broadcast_if_small(medians, MAX_PRICE_GROUPS), group)
    ratio = F.col("price") / F.col("group_median")
    return joined.select(
        *RECORD_KEYS,
        "price",
        "group_median",
        ratio.alias("ratio"),
    ).where((F.col("ratio") >= OUTLIER_FACTOR) | (F.col("ratio") <= 1 / OUTLIER_FACTOR))


# Distance bands to the nearest landmark, in km: [0, 1), [1, 2), [2, 5), [5, inf).
DISTANCE_BANDS = [(0.0, 1.0, "0-1 km"), (1.0, 2.0, "1-2 km"), (2.0, 5.0, "2-5 km"), (5.0, None, "5+ km")]


def price_by_landmark_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive prices of scrape records by distance band to the listing's nearest landmark.

    Distances come from :func:`landmark_distances` (one row per listing, latest position);
    listings without a readable longitude fall in no band and are left out.  Per band:
    records, listings, exact lower median price and mean price.  Records are collapsed and
    joined to the per-listing distances by listing id, at most one row per scrape each.
    """
    band = None
    for low, high, label in DISTANCE_BANDS:
        inside = F.col("distance_km") >= low
        if high is not None:
            inside = inside & (F.col("distance_km") < high)
        band = F.when(inside, F.lit(label)) if band is None else band.when(inside, F.lit(label))
    distances = landmark_distances(spark, tables_dir).filter(F.col("distance_km").isNotNull())
    banded = distances.select("id", band.alias("band"))
    recs = positive_price_records(spark, tables_dir).join(banded, "id")
    return recs.groupBy("band").agg(
        F.count("*").cast("bigint").alias("records"),
        F.count_distinct("id").cast("bigint").alias("listings"),
        lower_median("price").alias("median_price"),
        F.avg("price").alias("mean_price"),
    )
