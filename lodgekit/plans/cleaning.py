"""Cleaning of raw listing snapshots into the cleansed model table, and its inspection jobs.

The cleansing chain, in order:

1. keep the row keys and the 22 model columns;
2. parse text into numbers: price (``$1,250.00``), bathrooms (from ``bathrooms_text``), and the
   mis-typed numeric text columns; widen 32-bit integers to double;
3. keep rows whose superhost flag is exactly ``t`` or ``f``;
4. add a missing-value flag for each of the 11 imputable columns;
5. learn the exact lower median of each imputable column over the kept rows and fill gaps;
6. drop rows with a missing or non-positive price or a minimum stay above 365 nights;
7. write the table as Parquet, replacing earlier output.

Every per-row step is a single projection or filter, so Catalyst fuses them into one
whole-stage-generated pass over the scan; the medians are one aggregation whose result (11
numbers) is the only thing that reaches the driver.
"""

from __future__ import annotations

import weakref

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.config import output_path
from lodgekit.functions.hashing import hash_bucket
from lodgekit.functions.parsing import (
    leading_number,
    parse_decimal_or_nan,
    parse_price,
)
from lodgekit.operators.columns import add_missing_flags, widen_integers
from lodgekit.operators.filters import above, at_most, in_allowed
from lodgekit.operators.held import HeldRows
from lodgekit.operators.impute import fill_missing, learn_medians
from lodgekit.plans.schema import (
    IMPUTED_COLUMNS,
    KEY_COLUMNS,
    MAX_MINIMUM_NIGHTS,
    MODEL_COLUMNS,
    NUMERIC_TEXT_COLUMNS,
    SUPERHOST_CODES,
    flag_name,
)
from lodgekit.sources import versioned
from lodgekit.sources.tables import read_table

CLEANSED_TABLE = "cleansed_listings"
QUARANTINE_TABLE = "quarantined_listings"
TRAIN_SHARE_PERCENT = 80
SPLIT_SEED = 42


# ---------------------------------------------------------------------------------------------
# per-row building blocks
# ---------------------------------------------------------------------------------------------


def snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_snapshots")


def select_model(df: DataFrame) -> DataFrame:
    """Row keys and the 22 model columns, in export order, values unchanged."""
    return df.select(*KEY_COLUMNS, *MODEL_COLUMNS)


def parse_model(df: DataFrame) -> DataFrame:
    """Typed model columns: parsed price and bathrooms, numeric text read, ints widened.

    ``bathrooms_text`` is replaced by ``bathrooms`` at the end of the row.
    """
    parsed = df.withColumns(
        {
            "price": parse_price("price"),
            **{c: parse_decimal_or_nan(c) for c in NUMERIC_TEXT_COLUMNS},
            "bathrooms": leading_number("bathrooms_text"),
        }
    ).drop("bathrooms_text")
    return widen_integers(parsed)


def superhost_valid() -> Column:
    return in_allowed("host_is_superhost", SUPERHOST_CODES)


def price_positive(price: Column | None = None) -> Column:
    return above(price if price is not None else F.col("price"), 0.0)


def stay_within_limit() -> Column:
    return at_most("minimum_nights", MAX_MINIMUM_NIGHTS)


def parsed_price() -> Column:
    return parse_price("price")


def train_split(id_col: str = "id") -> Column:
    """True for training rows: MD5 hash number of ``'42:<id>'`` mod 100 below 80."""
    return hash_bucket(id_col, 100, SPLIT_SEED) < TRAIN_SHARE_PERCENT


def validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed model columns of the rows with a valid superhost flag, with missing flags."""
    rows = parse_model(select_model(snapshots(spark, tables_dir))).filter(superhost_valid())
    return add_missing_flags(rows, IMPUTED_COLUMNS)


def cleanse(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, dict[str, float]]:
    """The cleansed rows (lazy) and the medians learned for them.

    Medians are learned after validation and before the price and stay filters.
    """
    rows = validated(spark, tables_dir)
    medians = learn_medians(rows, IMPUTED_COLUMNS)
    cleansed = fill_missing(rows, medians).filter(price_positive() & stay_within_limit())
    return cleansed, medians


def medians_frame(spark: SparkSession, medians: dict[str, float]) -> DataFrame:
    return spark.createDataFrame(
        [(c, float(v)) for c, v in medians.items()], "column_name string, median double"
    )


# ---------------------------------------------------------------------------------------------
# jobs
# ---------------------------------------------------------------------------------------------


def clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleansed model table as a new version and return it.

    Each source has its own table, and earlier versions stay readable, so results that still
    read one are not disturbed.  The medians used are written beside it so that streaming
    scoring reuses them.
    """
    cleansed, medians = cleanse(spark, tables_dir)
    versioned.commit_new_version(
        spark, derived_path(spark, tables_dir, "cleaning_medians"), medians_frame(spark, medians).coalesce(1)
    )
    return versioned.commit_new_version(spark, derived_path(spark, tables_dir, CLEANSED_TABLE), cleansed)


def derived_path(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Where something derived from a source's snapshots is kept."""
    return output_path(spark, *parts, versioned.source_key(spark, tables_dir, "listing_snapshots"))


def cleansed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest cleansed table of this source; :func:`clean_listings` runs if there is none."""
    written = versioned.read_latest(spark, derived_path(spark, tables_dir, CLEANSED_TABLE))
    return clean_listings(spark, tables_dir) if written is None else written


def select_model_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 22 model columns with row keys, unchanged."""
    return select_model(snapshots(spark, tables_dir))


def drop_bathrooms_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model columns with ``bathrooms_text`` replaced by the parsed ``bathrooms`` at the end."""
    df = select_model(snapshots(spark, tables_dir))
    return df.withColumn("bathrooms", leading_number("bathrooms_text")).drop("bathrooms_text")


def widen_integer_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32-bit integer model columns widened to double."""
    df = widen_integers(select_model(snapshots(spark, tables_dir)))
    return df.select(*KEY_COLUMNS, "bedrooms", "beds", "minimum_nights")


def cast_checkin_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The check-in score text next to its numeric reading."""
    return snapshots(spark, tables_dir).select(
        *KEY_COLUMNS,
        F.col("review_scores_checkin").alias("checkin_text"),
        parse_decimal_or_nan("review_scores_checkin").alias("review_scores_checkin"),
    )


def missing_value_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per row, which of the 11 imputable columns are NULL or NaN before imputation."""
    df = parse_model(select_model(snapshots(spark, tables_dir)))
    return add_missing_flags(df, IMPUTED_COLUMNS).select(
        *KEY_COLUMNS, *[flag_name(c) for c in IMPUTED_COLUMNS]
    )


def impute_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower median of each imputable column over all rows, and how many gaps it fills.

    Medians and gap counts come from one aggregation; the job fails naming a column that
    has no value.
    """
    df = parse_model(select_model(snapshots(spark, tables_dir)))
    medians = learn_medians(df, IMPUTED_COLUMNS)
    gaps = df.agg(
        *[F.count_if(F.col(c).isNull() | F.isnan(c)).alias(c) for c in IMPUTED_COLUMNS]
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(medians[c]).cast("double").alias("median"),
                F.col(c).cast("bigint").alias("filled"),
            )
            for c in IMPUTED_COLUMNS
        ]
    )
    return gaps.select(F.inline(entries))


def superhost_null_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose superhost flag is NULL (empty or blank text is not NULL)."""
    return (
        snapshots(spark, tables_dir)
        .filter(F.col("host_is_superhost").isNull())
        .select(*KEY_COLUMNS, "loaded_at")
    )


def superhost_invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose superhost flag is present but not exactly ``t`` or ``f``."""
    flag = F.col("host_is_superhost")
    return (
        snapshots(spark, tables_dir)
        .filter(flag.isNotNull() & ~flag.isin(SUPERHOST_CODES))
        .select(*KEY_COLUMNS, "host_is_superhost")
    )


def valid_superhost_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose superhost flag is exactly ``t`` or ``f``."""
    return (
        snapshots(spark, tables_dir)
        .filter(superhost_valid())
        .select(*KEY_COLUMNS, "host_is_superhost")
    )


def positive_price_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a strictly positive parsed price."""
    df = snapshots(spark, tables_dir).select(*KEY_COLUMNS, parsed_price().alias("price"))
    return df.filter(price_positive())


def max_one_year_stay_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose minimum stay is at most 365 nights (longer stays are removed, not capped)."""
    return (
        snapshots(spark, tables_dir)
        .filter(stay_within_limit())
        .select(*KEY_COLUMNS, "minimum_nights")
    )


def parse_price_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price text next to its numeric reading."""
    return snapshots(spark, tables_dir).select(
        *KEY_COLUMNS, F.col("price").alias("price_text"), parsed_price().alias("price")
    )


def bathrooms_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bathroom description next to the number it starts with."""
    return snapshots(spark, tables_dir).select(
        *KEY_COLUMNS, "bathrooms_text", leading_number("bathrooms_text").alias("bathrooms")
    )


def zero_price_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a parsed price of exactly zero, before and after the positive-price rule."""
    price = parsed_price()
    return snapshots(spark, tables_dir).agg(
        F.count_if(price == 0).cast("bigint").alias("zero_rows"),
        F.count_if(price_positive(price) & (price == 0)).cast("bigint").alias(
            "zero_rows_after_filter"
        ),
    )


def min_nights_after_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of each minimum stay among rows passing the three row rules.

    One grouped count (partial aggregation before the shuffle); the rank is computed over
    the small per-value result.
    """
    from lodgekit.operators.profile import value_counts

    rows = snapshots(spark, tables_dir).filter(
        superhost_valid() & price_positive(parsed_price()) & stay_within_limit()
    )
    counts = value_counts(rows.select(F.col("minimum_nights").cast("double")), "minimum_nights")
    return counts


def cache_selected_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the model columns into memory for repeated passes and report how many rows they are.

    Later passes over :func:`select_model_columns` of the same source are served from memory while the
    returned report is in use; the rows are released with it.  Passes that end at a known point should
    open :func:`held_listings` in a ``with`` statement instead.
    """
    held = held_listings(spark, tables_dir)
    report = spark.createDataFrame([(held.count,)], "row_count bigint")
    weakref.finalize(report, held.close).atexit = False
    return report


def held_listings(spark: SparkSession, tables_dir: str) -> HeldRows:
    """The model columns of the snapshots, in memory until closed."""
    return HeldRows(select_model_columns(spark, tables_dir))


def cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows reaching and removed by each row rule of the cleansing, in rule order.

    One aggregation pass counts rows passing each prefix of the rules.
    """
    price = parsed_price()
    passed = snapshots(spark, tables_dir).agg(
        F.count("*").alias("n0"),
        F.count_if(superhost_valid()).alias("n1"),
        F.count_if(superhost_valid() & price_positive(price)).alias("n2"),
        F.count_if(superhost_valid() & price_positive(price) & stay_within_limit()).alias("n3"),
    )
    rules = ["superhost_valid", "price_positive", "max_365_nights"]
    steps = F.array(
        *[
            F.struct(
                F.lit(i).cast("int").alias("step"),
                F.lit(rule).alias("rule"),
                F.col(f"n{i - 1}").cast("bigint").alias("rows_in"),
                (F.col(f"n{i - 1}") - F.col(f"n{i}")).cast("bigint").alias("rows_removed"),
                F.col(f"n{i}").cast("bigint").alias("rows_out"),
            )
            for i, rule in enumerate(rules, start=1)
        ]
    )
    return passed.select(F.inline(steps))


def rejection_reason(price: Column) -> Column:
    """First failing row rule of the cleansing, NULL for rows that are kept."""
    return (
        F.when(~superhost_valid(), F.lit("superhost_invalid"))
        .when(~price_positive(price), F.lit("price_not_positive"))
        .when(~stay_within_limit(), F.lit("stay_over_365"))
    )


def quarantine_bad_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the cleansing rejects, with the first failing rule and the offending raw value.

    The rejected rows are written as a quarantine table beside the cleansed table.
    """
    raw = snapshots(spark, tables_dir)
    reason = rejection_reason(parse_price("price"))
    rejected = raw.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    raw_value = (
        F.when(F.col("reason") == "superhost_invalid", F.col("host_is_superhost"))
        .when(F.col("reason") == "price_not_positive", F.col("price"))
        .otherwise(F.col("minimum_nights").cast("string"))
    )
    result = rejected.select(
        *KEY_COLUMNS, "loaded_at", "reason", raw_value.alias("raw_value")
    )
    return versioned.commit_new_version(spark, derived_path(spark, tables_dir, QUARANTINE_TABLE), result)
