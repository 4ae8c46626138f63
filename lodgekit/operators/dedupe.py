"""De-duplication of repeated deliveries and newest-wins merges keyed by id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collapse_deliveries(
    df: DataFrame, keys: list[str], load_col: str = "loaded_at", count_col: str = "deliveries"
) -> DataFrame:
    """One full row per key with the number of input rows and the earliest load time.

    Copies of a record are identical apart from delivery, so any copy's values serve; the
    aggregation is partial per task before the shuffle on the keys.
    """
    others = [c for c in df.columns if c not in keys and c != load_col]
    collapsed = df.groupBy(*keys).agg(
        F.min(load_col).alias(load_col),
        F.count("*").alias(count_col),
        F.first(F.struct(*others)).alias("__row"),
    )
    return collapsed.select(*keys, "__row.*", load_col, count_col).select(
        *df.columns, count_col
    )


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Per key, the row with the greatest ``order_col`` (equal candidates must be identical).

    ``max_by`` is an ordinary aggregate: each task keeps one candidate per key before the
    shuffle, so the result does not depend on the order rows arrive in.
    """
    others = [c for c in df.columns if c != key]
    best = df.groupBy(key).agg(F.max_by(F.struct(*others), F.col(order_col)).alias("__row"))
    return best.select(key, "__row.*")


def merge_newest(current: DataFrame | None, incoming: DataFrame, key: str, order_col: str) -> DataFrame:
    """Newest-wins upsert: a stored row is replaced only by one of equal or newer order value.

    Since the merge keeps the maximum, merging loads in any order, or merging a load twice,
    gives the same table.
    """
    merged = incoming if current is None else current.unionByName(incoming)
    return latest_per_key(merged, key, order_col)
