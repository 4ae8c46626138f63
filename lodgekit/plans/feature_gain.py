"""Which groups of further features improve the linear price model."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.operators.least_squares import feature_moments
from lodgekit.plans import models
from lodgekit.plans.cleaning import cleansed_rows
from lodgekit.plans.market import HORIZONS, enriched_listing_features

# Numeric features of each group, and the prefix of its yes-or-no features.
NUMBERS = {
    "landmarks": ["landmark_km"],
    "availability": [f"free_{h}" for h in HORIZONS],
    "reviews": ["reviews_to_date", "sentiment_mean"],
}
FLAGS = {"neighbourhood": "n:", "amenities": "a:"}


def price_feature_group_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R-squared and RMSE of log price for the present features, plus each further group, plus all.

    All sets are solved from one pass over the encoded rows.  Every neighbourhood and amenity seen in
    training rows is a yes-or-no feature; a missing value of a further feature counts as 0.
    """
    df = cleansed_rows(spark, tables_dir)
    train = models.with_hash_bucket(df).where(F.col("__bucket") < models.TRAIN_PERCENT)
    stages = models.one_hot_stages(models.numeric_inputs(df), models.usable_categoricals(train))
    scored = Pipeline(stages=stages).fit(train).transform(models.with_hash_bucket(df))
    base = scored.select(
        "id",
        "scrape_id",
        F.when(F.col("__bucket") < models.TRAIN_PERCENT, "train").otherwise("test").alias("split"),
        F.log("price").alias("label"),
        vector_to_array("features").alias("base"),
    )
    added = [c for columns in NUMBERS.values() for c in columns]
    further = enriched_listing_features(spark, tables_dir).select(
        "id",
        "scrape_id",
        F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in added]).alias("added"),
        F.concat(
            F.array_compact(F.array(F.concat(F.lit(FLAGS["neighbourhood"]), "neighbourhood"))),
            F.transform("amenities", lambda a: F.concat(F.lit(FLAGS["amenities"]), a)),
        ).alias("flags"),
    )
    rows = base.join(further, ["id", "scrape_id"])
    seen = rows.where("split = 'train'").select(F.explode("flags").alias("flag")).distinct()
    names = sorted(r["flag"] for r in seen.collect())
    moments = feature_moments(
        rows, F.col("split"), F.concat("base", "added"), F.col("label"), F.col("flags"), names
    )
    if "train" not in moments:
        return spark.createDataFrame([], RESULT)
    total = len(moments["train"].means) - 1
    n_base = total - len(added) - len(names)
    labels = np.array(["base"] * n_base + [g for g, columns in NUMBERS.items() for _ in columns] + [
        group for name in names for group, prefix in FLAGS.items() if name.startswith(prefix)
    ])
    result = []
    for name in ["base", *FLAGS, *NUMBERS, "all"]:
        chosen = np.flatnonzero((labels == "base") | (labels == name) | (name == "all"))
        fit = moments["train"].solve(chosen)
        test = fit.scores(moments["test"]) if "test" in moments else (None, None)
        result.append((name, len(chosen) - n_base, fit.scores(moments["train"])[0], *test))
    return spark.createDataFrame(result, RESULT)


RESULT = "feature_set string, added_features int, train_r2 double, test_r2 double, test_rmse double"
