"""Text helpers: word tokens and amenity lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def letter_tokens(c: Column | str) -> Column:
    """Maximal runs of Unicode letters after lower-casing, as an array (empty for NULL)."""
    col = F.col(c) if isinstance(c, str) else c
    parts = F.split(F.lower(F.coalesce(col, F.lit(""))), r"[^\p{L}]+")
    return F.filter(parts, lambda t: t != "")


def amenity_list(c: Column | str) -> Column:
    """Distinct amenities of an export's amenities text, as an array of strings.

    Two forms occur: a JSON array of strings (escapes such as ``\\u2019`` decoded) and an
    older brace form ``{a,"b c"}`` whose items are split at commas outside double quotes and
    stripped of surrounding double quotes.  ``[]`` and ``{}`` list nothing.
    """
    col = F.col(c) if isinstance(c, str) else c
    text = F.trim(col)
    as_json = F.from_json(text, "array<string>")
    inner = F.regexp_replace(text, r"^\{|\}$", "")
    # split at commas that are followed by an even number of quotes (outside quotes)
    items = F.split(inner, r",(?=(?:[^\"]*\"[^\"]*\")*[^\"]*$)")
    brace_items = F.transform(items, lambda s: F.regexp_replace(s, r'^"|"$', ""))
    brace_items = F.when(inner == "", F.array().cast("array<string>")).otherwise(brace_items)
    listed = F.when(text.startswith("["), as_json).when(text.startswith("{"), brace_items)
    return F.array_distinct(F.filter(listed, lambda s: s.isNotNull()))
