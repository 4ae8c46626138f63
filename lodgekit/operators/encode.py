"""Category dictionaries and the array forms of one-hot and assembled features.

Dictionaries index values 0..k-1 by falling frequency, ties by value in code-point order,
the ordering of MLlib's ``StringIndexer(stringOrderType="frequencyDesc")``.  They are learned
with one grouped count over all requested columns at once; only the dictionaries (bounded by
``max_categories``) reach the driver, and applying them is a literal map lookup in generated
code, with no join.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_MAX_CATEGORIES = 10_000


def category_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name, value, frequency, category_index`` for every non-NULL value."""
    pairs = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                    for c in columns
                ]
            )
        ).alias("p")
    ).select("p.*")
    counts = (
        pairs.filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count("*").cast("bigint").alias("frequency"))
    )
    order = Window.partitionBy("column_name").orderBy(F.col("frequency").desc(), F.col("value"))
    return counts.withColumn("category_index", (F.row_number().over(order) - 1).cast("int"))


def fit_dictionaries(
    df: DataFrame, columns: list[str], max_categories: int = DEFAULT_MAX_CATEGORIES
) -> dict[str, list[str]]:
    """Values of each column in index order; fails naming a column with too many values."""
    counts = category_counts(df, columns)
    sizes = counts.groupBy("column_name").count().collect()
    for row in sizes:
        if row["count"] > max_categories:
            raise ValueError(
                f"Column '{row['column_name']}' has {row['count']} categories, more than "
                f"{max_categories}; it cannot be encoded as a category."
            )
    rows = counts.select("column_name", "value", "category_index").collect()
    dictionaries: dict[str, list[str]] = {c: [] for c in columns}
    for row in sorted(rows, key=lambda r: (r["column_name"], r["category_index"])):
        dictionaries[row["column_name"]].append(row["value"])
    return dictionaries


def index_of(c: Column | str, labels: list[str]) -> Column:
    """Index of the value in ``labels``; NULL for NULL or unseen values."""
    col = F.col(c) if isinstance(c, str) else c
    if not labels:
        return F.lit(None).cast("int")
    mapping = F.create_map(*chain.from_iterable((F.lit(v), F.lit(i)) for i, v in enumerate(labels)))
    return F.element_at(mapping, col.cast("string")).cast("int")


def one_hot_array(index: Column, size: int) -> Column:
    """``size`` doubles with 1.0 at ``index`` (0.0 everywhere when it is NULL or ``size``)."""
    if size <= 0:
        return F.array().cast("array<double>")
    return F.array(
        *[F.when(index == i, F.lit(1.0)).otherwise(F.lit(0.0)) for i in range(size)]
    )


def one_hot_block(c: str, labels: list[str]) -> Column:
    """k-1 slot one-hot array of a category column (the last category has no slot)."""
    return one_hot_array(index_of(c, labels), len(labels) - 1)


def assembled_array(blocks: list[Column], numeric: list[str]) -> Column:
    """Concatenate one-hot arrays and numeric columns into one ``array<double>``."""
    parts = blocks + [F.array(*[F.col(c).cast("double") for c in numeric])]
    return F.concat(*parts) if len(parts) > 1 else parts[0]
