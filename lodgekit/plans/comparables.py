"""Each listing's price against its nearest comparable listings.

Listings are comparable within a scrape, room type and capacity.  Such a group may hold any number
of records, so it is cut into strips of latitude of similar size.  A record first looks in its own
strip; its farthest find then tells which other strips could hold nearer ones, and only those are
searched.  The result is exact, and no task holds more than two strips.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgekit.functions.geo import EARTH_RADIUS_KM
from lodgekit.operators.broadcast import broadcast_if_small
from lodgekit.plans.cleaning import cleansed_rows, derived_path
from lodgekit.plans.snapshots import records
from lodgekit.sources import versioned

NEIGHBOURS = 10
STRIP_RECORDS = 2_000
MAX_STRIPS = 1_000_000
GROUP = ["scrape_id", "room_type", "accommodates"]
FOUND = "id bigint, scrape_id bigint, other bigint, metres bigint, other_price double"


def nearest(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
    """The nearest records of ``there`` for each of ``asked``: whole metres, ties to smaller ids."""
    there = there.sort_values("id")
    lat, lon = np.radians(there["latitude"].to_numpy()), np.radians(there["longitude"].to_numpy())
    ids, prices = there["id"].to_numpy(), there["price"].to_numpy()
    found = [pd.DataFrame({"id": [], "scrape_id": [], "other": [], "metres": [], "other_price": []})]
    step = max(1, (1 << 21) // max(1, len(there)))
    for at in range(0, len(asked) if len(there) else 0, step):
        part = asked.iloc[at : at + step]
        lat1, lon1 = (np.radians(part[c].to_numpy())[:, None] for c in ("latitude", "longitude"))
        a = np.sin((lat - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat) * np.sin((lon - lon1) / 2) ** 2
        metres = np.floor(2000 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(a)) + 0.5).astype(np.int64)
        metres[part["id"].to_numpy()[:, None] == ids] = np.iinfo(np.int64).max  # never its own comparable
        best = np.argsort(metres, axis=1, kind="stable")[:, :NEIGHBOURS]
        rows = np.repeat(np.arange(len(part)), best.shape[1])
        best = best.ravel()
        real = ids[best] != part["id"].to_numpy()[rows]
        rows, best = rows[real], best[real]
        found.append(
            pd.DataFrame(
                {
                    "id": part["id"].to_numpy()[rows],
                    "scrape_id": part["scrape_id"].to_numpy()[rows],
                    "other": ids[best],
                    "metres": metres[rows, best],
                    "other_price": prices[best],
                }
            )
        )
    return pd.concat(found[1:] or found)


def in_strips(recs: DataFrame, strip_records: int) -> DataFrame:
    """``recs`` plus ``strip``, a number for records of a group that lie at similar latitudes."""
    largest = recs.groupBy(*GROUP).count().agg(F.max("count")).first()[0] or 0
    parts = largest // strip_records + 1
    shares = [i / parts for i in range(1, parts)]
    if not shares:
        return recs.withColumn("strip", F.lit(0).cast("bigint"))
    groups = recs.groupBy(*GROUP).agg(
        F.percentile_approx("latitude", shares, 100 * parts).alias("cuts"),
        F.floor(F.count("*") / strip_records + 1).alias("strips"),
    )
    place = F.size(F.filter("cuts", lambda cut: cut < F.col("latitude")))
    placed = recs.join(broadcast_if_small(groups, MAX_STRIPS), GROUP)
    return placed.withColumn("strip", F.floor(place * F.col("strips") / parts)).drop("cuts", "strips")


def nearest_comparables(
    spark: SparkSession, recs: DataFrame, table_path: str, strip_records: int = STRIP_RECORDS
) -> DataFrame:
    """``FOUND`` rows: up to ten nearest comparables of every record, exact at any group size."""
    key = [*GROUP, "strip"]
    placed = versioned.commit_new_version(spark, f"{table_path}/strips", in_strips(recs, strip_records))

    def search(asked: DataFrame) -> DataFrame:
        there = placed.toDF(*placed.columns)  # columns of its own, as both sides come from one table
        return asked.groupBy(*key).cogroup(there.groupBy(*key)).applyInPandas(nearest, FOUND)

    own = versioned.commit_new_version(spark, f"{table_path}/own_strip", search(placed))
    reach = own.groupBy("id", "scrape_id").agg(F.max("metres").alias("reach"), F.count("*").alias("n"))
    bounds = placed.groupBy(*key).agg(F.min("latitude").alias("low"), F.max("latitude").alias("high"))
    bounds = broadcast_if_small(bounds.withColumnRenamed("strip", "there"), MAX_STRIPS)
    gap = F.greatest(F.col("low") - F.col("latitude"), F.col("latitude") - F.col("high"))
    within = F.radians(gap) * 1000 * EARTH_RADIUS_KM <= F.col("reach") + 1
    further = (
        placed.join(reach, ["id", "scrape_id"], "left")
        .join(bounds, GROUP)
        .where((F.col("strip") != F.col("there")) & (within | (F.coalesce("n", F.lit(0)) < NEIGHBOURS)))
        .select(*recs.columns, F.col("there").alias("strip"))
    )
    order = Window.partitionBy("id", "scrape_id").orderBy("metres", "other")
    found = own.unionByName(search(further)).withColumn("place", F.row_number().over(order))
    return found.where(F.col("place") <= NEIGHBOURS).drop("place")


def comparable_listing_prices(
    spark: SparkSession, tables_dir: str, strip_records: int = STRIP_RECORDS
) -> DataFrame:
    """Price of every cleansed record against the median of its ten nearest comparables."""
    rows = cleansed_rows(spark, tables_dir).select("id", *GROUP, "latitude", "longitude", "price")
    known = [F.col(c).isNotNull() & ~F.isnan(c) for c in ("latitude", "longitude", "accommodates")]
    recs = records(rows.where(known[0] & known[1] & known[2]))
    found = nearest_comparables(spark, recs, derived_path(spark, tables_dir, "comparables"), strip_records)
    near = found.groupBy("id", "scrape_id").agg(
        F.count("*").alias("n"),
        F.max("metres").alias("farthest_m"),
        F.sort_array(F.collect_list("other_price")).alias("prices"),
    )
    median = F.element_at("prices", F.ceil(F.col("n") / 2).cast("int"))
    return recs.join(near, ["id", "scrape_id"], "left").select(
        "id",
        "scrape_id",
        "price",
        F.coalesce("n", F.lit(0)).cast("int").alias("comparables"),
        "farthest_m",
        median.alias("median_price"),
        (F.col("price") / median).alias("price_ratio"),
    )
