"""Small dimension tables: broadcast or inline only behind a row-count check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_rows(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a dimension table after proving it has at most ``max_rows`` rows.

    Only ``max_rows + 1`` rows are ever fetched, so an oversized table fails fast instead of
    flooding the driver.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(
            f"{what} has more than {max_rows} rows; it is too large to ship to every task."
        )
    return rows


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast when the table is proven small; otherwise leave the join to the planner."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
