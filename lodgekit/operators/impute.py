"""Median and mode imputation, global and per group."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasInputCols, Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgekit.functions.parsing import is_missing, nan_to_null
from lodgekit.operators.broadcast import broadcast_if_small
from lodgekit.operators.quantiles import column_medians, lower_median, require_values


MAX_GROUPS = 1_000_000


def fill_missing(df: DataFrame, values: dict[str, float]) -> DataFrame:
    """Replace NULL and NaN of each column with its value, in place (one projection)."""
    return df.withColumns(
        {c: F.coalesce(nan_to_null(F.col(c)), F.lit(v).cast("double")) for c, v in values.items()}
    )


def learn_medians(df: DataFrame, columns: list[str]) -> dict[str, float]:
    """Exact lower medians; fails naming a column without any value."""
    medians = column_medians(df, columns)
    require_values(medians)
    return medians


def impute_medians(df: DataFrame, columns: list[str]) -> tuple[DataFrame, dict[str, float]]:
    """Learn the columns' lower medians on ``df`` and fill their gaps."""
    medians = learn_medians(df, columns)
    return fill_missing(df, medians), medians


def missing_counts(df: DataFrame, columns: list[str]) -> dict[str, int]:
    """NULL-or-NaN count per column in one pass."""
    row = df.agg(*[F.count_if(is_missing(c)).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def group_median_fill(
    df: DataFrame, columns: list[str], group_cols: list[str]
) -> DataFrame:
    """Fill NULLs with the lower median of the same group, falling back to the global one.

    Group medians come from one grouped aggregation (partial aggregation per task, so a hot
    group is combined before the shuffle); the global medians from one more pass.  The
    per-group table, one row per group, is broadcast back after a size check, so rows of a
    group holding most of the data are not gathered into one task by the join.
    """
    group_medians = df.groupBy(*group_cols).agg(
        *[lower_median(c).alias(f"__gm_{c}") for c in columns]
    )
    overall = column_medians(df, columns)
    joined = df.join(broadcast_if_small(group_medians, MAX_GROUPS), on=group_cols, how="left")
    filled = {
        c: F.coalesce(
            F.col(c),
            F.col(f"__gm_{c}"),
            F.lit(overall[c]).cast("double"),
        )
        for c in columns
    }
    return joined.withColumns(filled).drop(*[f"__gm_{c}" for c in columns])


def mode_value(c: Column | str) -> Column:
    """Most frequent non-NULL value, ties to the smallest (code-point order for text)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.mode(col, deterministic=True)


class MedianImputer(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage that learns exact lower medians on the rows it is fitted on.

    Fitting on training rows only keeps held-out rows from influencing the fill values; the
    fitted model stores the medians so scoring reuses them.
    """

    def __init__(self, inputCols: list[str] | None = None):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=inputCols)

    def _fit(self, dataset: DataFrame) -> "MedianImputerModel":
        medians = learn_medians(dataset, self.getInputCols())
        model = MedianImputerModel(inputCols=self.getInputCols())
        model._set(medians=[float(medians[c]) for c in self.getInputCols()])
        return self._copyValues(model)


class MedianImputerModel(Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fills NULL and NaN with the stored medians."""

    medians = Param(Params._dummy(), "medians", "learned lower medians, one per input column")

    def __init__(self, inputCols: list[str] | None = None):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=inputCols)

    def getMedians(self) -> dict[str, float]:
        return dict(zip(self.getInputCols(), self.getOrDefault(self.medians)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return fill_missing(dataset, self.getMedians())
