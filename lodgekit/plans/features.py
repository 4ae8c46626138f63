"""Feature, split and screening jobs over the cleansed listings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.functions.hashing import md5_hash_number
from lodgekit.functions.parsing import is_missing, leading_number, nan_to_null
from lodgekit.operators.broadcast import broadcast_if_small
from lodgekit.operators.columns import columns_by_type, double_columns, string_columns
from lodgekit.operators.encode import assembled_array, category_counts, fit_dictionaries, index_of, one_hot_block
from lodgekit.operators.impute import MedianImputer, group_median_fill, mode_value
from lodgekit.operators.metrics import regression_metrics as metrics_of
from lodgekit.operators.quantiles import bracketed_medians, lower_median
from lodgekit.operators.split import (
    hash_split_label,
    quantile_cuts,
    random_split_label,
    stratified_hash_split,
    stratum_of,
)
from lodgekit.plans.cleaning import (
    cleanse,
    cleansed_rows,
    derived_path,
    parse_model,
    price_positive,
    select_model,
    snapshots,
    stay_within_limit,
    superhost_valid,
    train_split,
    validated,
)
from lodgekit.plans.schema import CATEGORICAL_COLUMNS, IMPUTED_COLUMNS, KEY_COLUMNS, LABEL
from lodgekit.sources import versioned

KEYS = KEY_COLUMNS
MAX_CATEGORY_ROWS = 100_000


def numeric_features(df: DataFrame) -> list[str]:
    """Double columns other than the label, in schema order."""
    return double_columns(df.schema, exclude=[LABEL, "label"])


def clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed rows without writing the table (for jobs that only read them)."""
    return cleanse(spark, tables_dir)[0]


def unfilled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleansed rows with their gaps, for jobs that read no column with gaps: no medians are learned."""
    return validated(spark, tables_dir).filter(price_positive() & stay_within_limit())


# ---------------------------------------------------------------------------------------------
# model columns by type and label transforms
# ---------------------------------------------------------------------------------------------


def select_columns_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model roles from the cleansed schema: text is categorical, doubles but price numeric.

    Only the schema of the cleansing plan is analysed; no row is read.
    """
    from lodgekit.operators.columns import add_missing_flags

    plan = add_missing_flags(parse_model(select_model(snapshots(spark, tables_dir))), IMPUTED_COLUMNS)
    flagged = plan.schema
    chosen = columns_by_type(flagged, exclude=[*KEYS, LABEL])
    return spark.createDataFrame(chosen, "column_name string, role string, position int")


def log_price_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log-price training label of each cleansed row (NULL at or below zero)."""
    df = unfilled_rows(spark, tables_dir)
    return df.select(*KEYS, "price", F.log(F.col("price")).alias("label"))


def exp_back_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map log-scale predictions back to prices, with no bias correction.

    The stand-in log predictions are the log of each positive price rounded to 2 decimals.
    """
    from lodgekit.plans.cleaning import positive_price_rows

    rows = positive_price_rows(spark, tables_dir)
    logged = rows.select(*KEYS, F.round(F.log("price"), 2).alias("log_prediction"))
    return logged.withColumn("prediction", F.exp("log_prediction"))


# ---------------------------------------------------------------------------------------------
# encodings
# ---------------------------------------------------------------------------------------------


def index_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionaries of the four text model columns over all rows: index 0 most frequent."""
    return category_counts(snapshots(spark, tables_dir), CATEGORICAL_COLUMNS)


def one_hot_room_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Room type of each cleansed row as a k-1 slot one-hot array."""
    df = unfilled_rows(spark, tables_dir)
    labels = fit_dictionaries(df, ["room_type"])["room_type"]
    return df.select(
        *KEYS,
        "room_type",
        index_of("room_type", labels).alias("room_type_index"),
        one_hot_block("room_type", labels).alias("room_type_ohe"),
    )


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature array of each cleansed row: one-hot blocks, then numeric columns.

    Rows with a NULL or NaN numeric input are left out.
    """
    df = clean_rows(spark, tables_dir)
    dictionaries = fit_dictionaries(df, CATEGORICAL_COLUMNS)
    numeric = numeric_features(df)
    complete = F.lit(True)
    for c in numeric:
        complete = complete & ~is_missing(c)
    blocks = [one_hot_block(c, dictionaries[c]) for c in CATEGORICAL_COLUMNS]
    return df.filter(complete).select(*KEYS, assembled_array(blocks, numeric).alias("features"))


# ---------------------------------------------------------------------------------------------
# imputation variants and screening
# ---------------------------------------------------------------------------------------------


def train_only_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Medians learned on training listings only, stored as a fitted pipeline stage.

    Rows pass the three row rules, keep their gaps, and split by the listing-id hash.  The
    fitted stage is saved so that scoring reuses the same medians.
    """
    from pyspark.ml import Pipeline

    rows = parse_model(select_model(snapshots(spark, tables_dir))).filter(
        superhost_valid() & price_positive() & stay_within_limit()
    )
    train, test = rows.filter(train_split()), rows.filter(~train_split())
    model = Pipeline(stages=[MedianImputer(inputCols=IMPUTED_COLUMNS)]).fit(train)
    model.write().overwrite().save(derived_path(spark, tables_dir, "models", "train_medians"))
    medians = model.stages[0].getMedians()
    gaps = test.agg(*[F.count_if(is_missing(c)).alias(c) for c in IMPUTED_COLUMNS])
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(medians[c]).cast("double").alias("median"),
                F.col(c).cast("bigint").alias("test_filled"),
            )
            for c in IMPUTED_COLUMNS
        ]
    )
    return gaps.select(F.inline(entries))


def group_median_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Room counts filled with the median of the same neighbourhood and room type."""
    rows = snapshots(spark, tables_dir).filter(superhost_valid())
    rows = rows.select(
        *KEYS,
        "neighbourhood_cleansed",
        "room_type",
        F.col("bedrooms").cast("double").alias("bedrooms"),
        leading_number("bathrooms_text").alias("bathrooms"),
        F.col("beds").cast("double").alias("beds"),
    )
    return group_median_fill(
        rows, ["bedrooms", "bathrooms", "beds"], ["neighbourhood_cleansed", "room_type"]
    ).select(*KEYS, "neighbourhood_cleansed", "room_type", "bedrooms", "bathrooms", "beds")


def auto_fill_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill value of every model feature by type, and how many gaps it fills.

    Numbers take their exact lower median (written as decimal text), text its most frequent
    value (ties to the smallest).  Coordinates are nearly all different, so their medians are
    bracketed first; all other statistics come from one aggregation pass.
    """
    df = parse_model(select_model(snapshots(spark, tables_dir))).drop(LABEL)
    numeric = double_columns(df.schema)
    text = string_columns(df.schema)
    aggs = []
    spread = bracketed_medians(df, [c for c in numeric if c in ("latitude", "longitude")])
    for i, c in enumerate(numeric):
        median = F.lit(spread[c]).cast("double") if c in spread else lower_median(c)
        aggs += [median.alias(f"v{i}"), F.count_if(is_missing(c)).alias(f"g{i}")]
    for j, c in enumerate(text):
        aggs += [mode_value(c).alias(f"t{j}"), F.count_if(F.col(c).isNull()).alias(f"h{j}")]
    wide = df.agg(*aggs)

    def entry(name: str, value, gaps):
        value = value.cast("string")
        return F.struct(
            F.lit(name).alias("column_name"),
            value.alias("fill_value"),
            F.when(value.isNull(), F.lit(0)).otherwise(gaps).cast("bigint").alias("filled"),
        )

    entries = [entry(c, F.col(f"v{i}"), F.col(f"g{i}")) for i, c in enumerate(numeric)]
    entries += [entry(c, F.col(f"t{j}"), F.col(f"h{j}")) for j, c in enumerate(text)]
    return wide.select(F.inline(F.array(*entries)))


def variance_filter(spark: SparkSession, tables_dir: str, threshold: float = 0.0) -> DataFrame:
    """Sample variance of every numeric feature, and whether it stays (variance > threshold)."""
    df = clean_rows(spark, tables_dir)
    numeric = numeric_features(df)
    wide = df.agg(*[F.var_samp(nan_to_null(F.col(c))).alias(f"v{i}") for i, c in enumerate(numeric)])
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"v{i}").alias("variance"),
            F.coalesce(F.col(f"v{i}") > threshold, F.lit(False)).alias("kept"),
        )
        for i, c in enumerate(numeric)
    ]
    return wide.select(F.inline(F.array(*entries)))


# ---------------------------------------------------------------------------------------------
# derived features
# ---------------------------------------------------------------------------------------------


def review_score_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall review score banded low / moderate / high at its exact lower tertiles."""
    df = clean_rows(spark, tables_dir)
    t1, t2 = quantile_cuts(df, "review_scores_rating", [1 / 3, 2 / 3])
    score = F.col("review_scores_rating")
    band = (
        F.when(score <= F.lit(t1), F.lit("low"))
        .when(score <= F.lit(t2), F.lit("moderate"))
        .otherwise(F.lit("high"))
    )
    return df.select(*KEYS, "review_scores_rating", band.alias("band"))


SCALED_COLUMNS = [
    "accommodates",
    "bathrooms",
    "bedrooms",
    "beds",
    "minimum_nights",
    "number_of_reviews",
    "review_scores_rating",
]


def scaled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardised main numeric features and a log1p price target."""
    df = clean_rows(spark, tables_dir)
    stats = df.agg(
        *[
            agg(nan_to_null(F.col(c))).alias(f"{name}{i}")
            for i, c in enumerate(SCALED_COLUMNS)
            for name, agg in (("m", F.avg), ("s", F.stddev_samp))
        ]
    ).first()
    zs = []
    for i, c in enumerate(SCALED_COLUMNS):
        mean, sd = stats[f"m{i}"], stats[f"s{i}"]
        x = F.col(c)
        if sd is None:
            z = F.lit(None).cast("double")
        elif sd == 0:
            z = F.when(~is_missing(c), F.lit(0.0))
        else:
            z = F.when(~is_missing(c), (x - F.lit(mean)) / F.lit(sd))
        zs.append(z.alias(f"{c}_z"))
    return df.select(*KEYS, *zs, F.log1p("price").alias("price_log1p"))


def interaction_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capacity x bathrooms, bedrooms x beds, and capacity of entire homes."""
    df = clean_rows(spark, tables_dir)
    return df.select(
        *KEYS,
        (F.col("accommodates") * F.col("bathrooms")).alias("accommodates_x_bathrooms"),
        (F.col("bedrooms") * F.col("beds")).alias("bedrooms_x_beds"),
        F.when(F.col("room_type") == "Entire home/apt", F.col("accommodates"))
        .otherwise(F.lit(0.0))
        .alias("accommodates_if_entire"),
    )


# ---------------------------------------------------------------------------------------------
# splits and metrics
# ---------------------------------------------------------------------------------------------


def hash_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded hash split of the cleansed rows by listing id."""
    df = unfilled_rows(spark, tables_dir)
    return df.select(*KEYS, hash_split_label("id").alias("split"))


def random_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded random 80/20 split of the cleansed rows, layout dependent like ``randomSplit``."""
    df = cleansed_rows(spark, tables_dir)
    return df.select(*KEYS, random_split_label(0.8, 42).alias("split"))


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """80/20 split within price quintiles, ordered by the listing-id hash.

    The compact ``(id, scrape_id, price)`` rows are held for the three passes (cut points,
    hash histogram, labelling) and the labelled rows are written as a table, so the raw
    snapshots are parsed once.
    """
    from pyspark import StorageLevel

    df = unfilled_rows(spark, tables_dir).select(*KEYS, "price").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cuts = quantile_cuts(df, "price", [0.2, 0.4, 0.6, 0.8])
        staged = df.select(
            *KEYS,
            stratum_of(F.col("price"), cuts).alias("stratum"),
            md5_hash_number("id").alias("h"),
        )
        split = stratified_hash_split(staged, "stratum", "h", KEYS, train_share=0.8)
        path = derived_path(spark, tables_dir, "stratified_split")
        result = versioned.commit_new_version(spark, path, split.select(*KEYS, "stratum", "split"))
    finally:
        df.unpersist()
    return result


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, RMSE and R-squared of stand-in predictions: the mean price of each room type.

    The per-room-type means (one row per type, size-checked) are broadcast to the rows, since
    one room type holds most listings and a shuffled join would gather it into one task.
    """
    df = unfilled_rows(spark, tables_dir).select("room_type", "price")
    means = df.groupBy("room_type").agg(F.avg("price").alias("prediction"))
    scored = df.join(broadcast_if_small(means, MAX_CATEGORY_ROWS), "room_type", "left")
    return metrics_of(scored, "price", "prediction")


def rows_scored_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows going into the linear price pipeline per split, and rows it can score.

    A row is scorable when its four category values were seen in training rows and its
    numeric features are neither NULL nor NaN.
    """
    df = cleansed_rows(spark, tables_dir).withColumn("split", hash_split_label("id"))
    dictionaries = fit_dictionaries(df.filter(F.col("split") == "train"), CATEGORICAL_COLUMNS)
    usable = F.lit(True)
    for c in CATEGORICAL_COLUMNS:
        usable = usable & index_of(c, dictionaries[c]).isNotNull()
    for c in numeric_features(df.drop("split")):
        usable = usable & ~is_missing(c)
    return df.groupBy("split").agg(
        F.count("*").cast("bigint").alias("rows_in"),
        F.count_if(usable).cast("bigint").alias("rows_scored"),
    )
