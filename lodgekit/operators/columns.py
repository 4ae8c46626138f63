"""Projection and type-repair operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgekit.functions.parsing import leading_number, missing_flag


def widen_integers(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Cast every 32-bit integer column (or the given ones) to double, in place.

    64-bit columns are left alone.  One projection, whatever the column count.
    """
    targets = [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.IntegerType) and (columns is None or f.name in columns)
    ]
    return df.withColumns({c: F.col(c).cast("double") for c in targets}) if targets else df


def replace_with_parsed(
    df: DataFrame, source: str, target: str, parse=leading_number
) -> DataFrame:
    """Append ``target`` parsed from ``source`` and drop the source text column."""
    return df.withColumn(target, parse(F.col(source))).drop(source)


def add_missing_flags(df: DataFrame, columns: list[str], suffix: str = "_na") -> DataFrame:
    """Append ``<c>_na`` = 1.0 where ``c`` is NULL or NaN, else 0.0, for each column."""
    return df.withColumns({f"{c}{suffix}": missing_flag(c) for c in columns})


def columns_by_type(
    schema: T.StructType,
    exclude: list[str] = (),
) -> list[tuple[str, str, int]]:
    """Model roles from a schema: text columns are categorical, doubles are numeric.

    Returns ``(column_name, role, position)`` in schema order; columns of other types and the
    excluded ones (keys, label) are skipped.  Depends only on the schema.
    """
    chosen = []
    for position, field in enumerate(schema.fields, start=1):
        if field.name in exclude:
            continue
        if isinstance(field.dataType, T.StringType):
            chosen.append((field.name, "categorical", position))
        elif isinstance(field.dataType, T.DoubleType):
            chosen.append((field.name, "numeric", position))
    return chosen


def double_columns(schema: T.StructType, exclude: list[str] = ()) -> list[str]:
    return [
        f.name
        for f in schema.fields
        if isinstance(f.dataType, T.DoubleType) and f.name not in exclude
    ]


def string_columns(schema: T.StructType, exclude: list[str] = ()) -> list[str]:
    return [
        f.name
        for f in schema.fields
        if isinstance(f.dataType, T.StringType) and f.name not in exclude
    ]


def literal(value, dtype: str) -> Column:
    return F.lit(value).cast(dtype)
