"""Column expressions shared by every job; all are built from Spark built-in functions."""

from lodgekit.functions.parsing import (
    PLAIN_DECIMAL_PATTERN,
    is_missing,
    leading_number,
    missing_flag,
    parse_decimal,
    parse_decimal_or_nan,
    parse_price,
    trim_ws,
)
from lodgekit.functions.hashing import hash_bucket, md5_hash_number

__all__ = [
    "PLAIN_DECIMAL_PATTERN",
    "hash_bucket",
    "is_missing",
    "leading_number",
    "md5_hash_number",
    "missing_flag",
    "parse_decimal",
    "parse_decimal_or_nan",
    "parse_price",
    "trim_ws",
]
