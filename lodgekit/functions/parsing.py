"""Lenient number parsing that never raises, whatever the session's ANSI setting.

Spark's own string-to-double cast accepts more than a plain decimal (``5d``, ``Infinity``,
hexadecimal floats) and raises under ANSI mode.  These helpers first check the text against an
explicit pattern and only then ``try_cast`` it, so bad text becomes NULL and the accepted
grammar is the same on every engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with an optional point (or a leading point).  ``\z`` is the very end of the text,
# where ``$`` would let a line end follow.
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# The same with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
NAN_PATTERN = r"^[+-]?(?i:nan)\z"
INFINITY_PATTERN = r"^[+-]?(?i:infinity)\z"


def _null_double() -> Column:
    return F.lit(None).cast("double")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Strip leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_decimal(c: Column | str, trim: bool = True, pattern: str = NUMBER_PATTERN) -> Column:
    """Text read as a number of the given form, else NULL (no NaN, no infinities)."""
    text = trim_ws(c) if trim else _col(c)
    return F.when(text.rlike(pattern), text.try_cast("double")).otherwise(
        _null_double()
    )


def parse_decimal_or_nan(c: Column | str) -> Column:
    """Trimmed text read as a decimal number or NaN, else NULL."""
    text = trim_ws(c)
    return (
        F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
        .when(text.rlike(NAN_PATTERN), F.lit(float("nan")))
        .otherwise(_null_double())
    )


def reads_as_number(c: Column | str) -> Column:
    """True when trimmed text is a plain decimal, NaN or an infinity (NULL stays NULL)."""
    text = trim_ws(c)
    return (
        text.rlike(NUMBER_PATTERN)
        | text.rlike(NAN_PATTERN)
        | text.rlike(INFINITY_PATTERN)
    )


def parse_price(c: Column | str) -> Column:
    """Money text such as ``$1,250.00``: delete every ``$`` and ``,``, trim, read a plain decimal."""
    return parse_decimal(F.translate(_col(c), "$,", ""), pattern=PLAIN_DECIMAL_PATTERN)


def leading_number(c: Column | str) -> Column:
    """The text before the first space read as a plain decimal: ``1.5 shared baths`` gives 1.5."""
    return parse_decimal(F.substring_index(_col(c), " ", 1), trim=False, pattern=PLAIN_DECIMAL_PATTERN)


def is_missing(c: Column | str) -> Column:
    """True for NULL or NaN (never NULL itself)."""
    col = _col(c)
    return col.isNull() | F.isnan(col)


def missing_flag(c: Column | str) -> Column:
    """1.0 where the value is NULL or NaN, else 0.0."""
    return F.when(is_missing(c), F.lit(1.0)).otherwise(F.lit(0.0))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL so that aggregates skip it."""
    return F.nanvl(_col(c), _null_double())
