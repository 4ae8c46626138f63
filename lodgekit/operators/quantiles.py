"""Exact and approximate quantiles.

``lower_quantile`` is the exact discrete quantile: the smallest value ``v`` with at least a
share ``p`` of the values at or below ``v`` (for 1, 2, 3, 4 the lower median is 2).  It is
Spark's ``percentile_disc`` aggregate, whose buffer holds one count per *distinct* value, so
memory follows the number of distinct values rather than rows and partial aggregation runs
before the shuffle.  Use it for columns with bounded distinct values (counts, scores, prices);
use ``percentile_approx`` (bounded sketch) where a stated rank error is enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgekit.functions.parsing import nan_to_null


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def lower_quantile(column: str, p: float) -> Column:
    """Exact lower quantile of a column's non-NULL, non-NaN values (NULL when none)."""
    value = f"nanvl(CAST({_quoted(column)} AS DOUBLE), CAST(NULL AS DOUBLE))"
    return F.expr(f"percentile_disc({float(p)!r}) WITHIN GROUP (ORDER BY {value})")


def lower_median(column: str) -> Column:
    return lower_quantile(column, 0.5)


def column_medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Exact lower medians of several columns in one aggregation pass.

    Only the medians reach the driver: one number per column.
    """
    if not columns:
        return {}
    row = df.agg(*[lower_median(c).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


# Values that one exact quantile aggregate may hold; brackets with more are narrowed first.
MAX_BRACKET_VALUES = 1_000_000
BRACKET_ACCURACY = 10_000


def bracketed_medians(
    df: DataFrame, columns: list[str], max_values: int = MAX_BRACKET_VALUES
) -> dict[str, float | None]:
    """Exact lower medians of columns whose values are nearly all different.

    An approximate quantile with a known rank error brackets each median; counting the values
    below the bracket tells which of the few inside it is the median.  Memory is bounded by
    ``max_values``: while a bracket holds more, it is bracketed again, which narrows it a
    thousandfold a pass.
    """
    values = df.select(*[nan_to_null(F.col(_quoted(c)).cast("double")).alias(f"v{i}") for i, c in enumerate(columns)])
    counts = values.agg(*[F.count(c).alias(c) for c in values.columns]).first()
    # Per column: bracket, rank of the median among the values inside, and their number.
    state = {c: (float("-inf"), float("inf"), (counts[c] + 1) // 2, counts[c]) for c in values.columns if counts[c]}

    def inside(c: str, low: float, high: float) -> Column:
        return F.when((F.col(c) >= low) & (F.col(c) <= high), F.col(c))

    while wide := {c: s for c, s in state.items() if s[3] > max_values and s[0] < s[1]}:
        shares = {c: [max(0.0, min(1.0, rank / n + d / BRACKET_ACCURACY)) for d in (-2, 2)] for c, (_, _, rank, n) in wide.items()}
        edges = values.agg(
            *[F.percentile_approx(inside(c, *wide[c][:2]), shares[c], BRACKET_ACCURACY).alias(c) for c in wide]
        ).first()
        found = values.agg(
            *[F.count_if((F.col(c) >= wide[c][0]) & (F.col(c) < edges[c][0])).alias(f"below_{c}") for c in wide],
            *[F.count(inside(c, *edges[c])).alias(c) for c in wide],
        ).first()
        for c in wide:
            state[c] = (*edges[c], wide[c][2] - found[f"below_{c}"], found[c])
    exact = {
        c: F.expr(f"percentile_disc({(rank - 0.5) / n!r}) WITHIN GROUP (ORDER BY {c})") for c, (_, _, rank, n) in state.items()
    }
    if not exact:
        return dict.fromkeys(columns)
    narrowed = values.select(*[inside(c, *state[c][:2]).alias(c) for c in state])
    row = narrowed.agg(*[median.alias(c) for c, median in exact.items()]).first().asDict()
    return {c: row.get(f"v{i}") for i, c in enumerate(columns)}


def require_values(values: dict[str, float | None], what: str = "median") -> None:
    """Fail naming the first column that has no value to learn a statistic from."""
    for column, value in values.items():
        if value is None:
            raise ValueError(
                f"Cannot learn the {what} of column '{column}': it has no value that is "
                "neither NULL nor NaN."
            )


def approx_quantiles(
    df: DataFrame, column: str, probabilities: list[float], accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles with relative rank error ``1 / accuracy`` (Greenwald-Khanna).

    Returns one row per probability: ``probability``, ``value``.  Each value is one of the
    column's values; a bounded sketch per partition is merged, never the raw values.
    """
    arr = df.agg(
        F.percentile_approx(nan_to_null(F.col(column)), probabilities, accuracy).alias("q")
    )
    pairs = F.arrays_zip(
        F.array(*[F.lit(float(p)) for p in probabilities]).alias("probability"),
        F.col("q").alias("value"),
    )
    return arr.select(F.inline(pairs))
