"""Row filters and the predicates behind them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_allowed(c: Column | str, allowed: list[str]) -> Column:
    """True only for values exactly in ``allowed`` (NULL gives False, not NULL)."""
    col = _col(c)
    return col.isNotNull() & col.isin(allowed)


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def invalid_rows(df: DataFrame, column: str, allowed: list[str]) -> DataFrame:
    """Rows whose value is not NULL and outside ``allowed``."""
    col = F.col(column)
    return df.filter(col.isNotNull() & ~col.isin(allowed))


def keep_valid(df: DataFrame, column: str, allowed: list[str]) -> DataFrame:
    """Rows whose value is exactly one of ``allowed``; NULL rows are dropped."""
    return df.filter(in_allowed(column, allowed))


def above(c: Column | str, bound: float) -> Column:
    """Strictly above ``bound`` and not NaN (NULL gives False)."""
    col = _col(c)
    return F.coalesce(col.isNotNull() & ~F.isnan(col) & (col > bound), F.lit(False))


def at_most(c: Column | str, bound: float) -> Column:
    """At or below ``bound`` and not NaN (NULL gives False)."""
    col = _col(c)
    return F.coalesce(col.isNotNull() & (col <= bound), F.lit(False))


def filter_above(df: DataFrame, column: str, bound: float) -> DataFrame:
    return df.filter(above(column, bound))


def filter_at_most(df: DataFrame, column: str, bound: float) -> DataFrame:
    return df.filter(at_most(column, bound))
