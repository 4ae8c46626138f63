"""Regression metrics in one aggregation pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(df: DataFrame, label: str = "price", prediction: str = "prediction") -> DataFrame:
    """One row: ``n``, ``rmse`` and ``r2`` (``1 - SSE/SST`` about the mean of the same rows).

    ``rmse`` and ``r2`` are NULL when there is no row; ``r2`` is NULL when SST is 0 and may be
    negative.  All three come from the same partial aggregates.
    """
    y, p = F.col(label), F.col(prediction)
    sums = df.agg(
        F.count("*").alias("n"),
        F.sum((y - p) * (y - p)).alias("sse"),
        F.var_pop(y).alias("var"),
    )
    sst = F.col("var") * F.col("n")
    return sums.select(
        F.col("n").cast("bigint").alias("n"),
        F.when(F.col("n") > 0, F.sqrt(F.col("sse") / F.col("n"))).alias("rmse"),
        F.when((F.col("n") > 0) & (sst != 0), F.lit(1.0) - F.col("sse") / sst).alias("r2"),
    )
