"""Table profiles computed in a single aggregation pass, whatever the column count.

Each profile aggregates every column at once (partial aggregates per task, one small final
merge) and then unpivots the one wide row into one row per column with ``inline``, so the
work stays on the executors and only the profile itself is returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgekit.functions.parsing import nan_to_null, reads_as_number

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)


def _unpivot(wide: DataFrame, entries: list[Column]) -> DataFrame:
    return wide.select(F.inline(F.array(*entries)))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per distinct value (NULL is a group), most common first.

    ``rank`` runs from 1 by count descending, ties by value ascending, with no gaps.  The
    grouped count shuffles only partial counts; the rank is a window over the per-value
    result, whose size is the number of distinct values.
    """
    counts = df.groupBy(column).agg(F.count("*").alias("count"))
    order = Window.orderBy(F.col("count").desc(), F.col(column).asc_nulls_first())
    return counts.withColumn("rank", F.row_number().over(order).cast("int"))


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: position, NULL count, empty-string count (text only), NaN count (doubles)."""
    aggs = []
    entries = []
    for position, field in enumerate(df.schema.fields, start=1):
        name, i = field.name, position
        col = F.col(f"`{name}`")
        aggs.append(F.count_if(col.isNull()).alias(f"n{i}"))
        is_text = isinstance(field.dataType, T.StringType)
        is_float = isinstance(field.dataType, (T.DoubleType, T.FloatType))
        if is_text:
            aggs.append(F.count_if(col == "").alias(f"e{i}"))
        if is_float:
            aggs.append(F.count_if(F.isnan(col)).alias(f"x{i}"))
        entries.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(i).cast("int").alias("position"),
                F.col(f"n{i}").cast("bigint").alias("null_count"),
                (F.col(f"e{i}") if is_text else F.lit(None)).cast("bigint").alias("empty_count"),
                (F.col(f"x{i}") if is_float else F.lit(None)).cast("bigint").alias("nan_count"),
            )
        )
    return _unpivot(df.agg(*aggs), entries)


def summary_stats(
    df: DataFrame, exclude: list[str] = (), accuracy: int = 10000
) -> DataFrame:
    """Per numeric column: n, mean, sample stddev, min, approximate quartiles, max.

    NULL and NaN are skipped.  Quartiles come from a Greenwald-Khanna sketch with relative
    rank error ``1 / accuracy``; the other statistics are exact.
    """
    aggs = []
    entries = []
    columns = [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude
    ]
    for i, name in enumerate(columns):
        v = nan_to_null(F.col(f"`{name}`").cast("double"))
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"m{i}"),
            F.stddev_samp(v).alias(f"s{i}"),
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
            F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"),
        ]
        entries.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"n{i}").cast("bigint").alias("n"),
                F.col(f"m{i}").alias("mean"),
                F.col(f"s{i}").alias("stddev"),
                F.col(f"lo{i}").alias("min_value"),
                F.col(f"q{i}")[0].cast("double").alias("q25"),
                F.col(f"q{i}")[1].cast("double").alias("q50"),
                F.col(f"q{i}")[2].cast("double").alias("q75"),
                F.col(f"hi{i}").alias("max_value"),
            )
        )
    return _unpivot(df.agg(*aggs), entries)


def describe_column(df: DataFrame, column: Column, prefix: str = "") -> DataFrame:
    """Count, mean, sample stddev, min and max of one numeric expression (NULL skipped)."""
    v = column.cast("double")
    return df.agg(
        F.count(v).cast("bigint").alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        F.min(v).alias(f"min{prefix}"),
        F.max(v).alias(f"max{prefix}"),
    )


def type_name(data_type: T.DataType) -> str:
    """Spark's simple type name; both timestamp flavours report as ``timestamp``."""
    if isinstance(data_type, T.TimestampNTZType):
        return "timestamp"
    return data_type.simpleString()


def type_audit(df: DataFrame) -> DataFrame:
    """Per column: stored type, non-NULL values, and values that read as numbers.

    Text counts as a number when, trimmed, it is a plain decimal, NaN or an infinity;
    numeric columns count every non-NULL value; other types count none.
    """
    aggs = []
    entries = []
    for i, field in enumerate(df.schema.fields):
        col = F.col(f"`{field.name}`")
        aggs.append(F.count(col).alias(f"c{i}"))
        if isinstance(field.dataType, T.StringType):
            numeric = F.count_if(F.coalesce(reads_as_number(col), F.lit(False))).alias(f"v{i}")
        elif isinstance(field.dataType, NUMERIC_TYPES + (T.DecimalType,)):
            numeric = F.count(col).alias(f"v{i}")
        else:
            numeric = F.lit(0).alias(f"v{i}")
        aggs.append(numeric)
        entries.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(type_name(field.dataType)).alias("data_type"),
                F.col(f"c{i}").cast("bigint").alias("non_null"),
                F.col(f"v{i}").cast("bigint").alias("numeric_values"),
            )
        )
    return _unpivot(df.agg(*aggs), entries)
