"""Layout-independent hashing used for reproducible splits and folds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_hash_number(key: Column | str, seed: int = 42) -> Column:
    """First 8 hex digits of ``md5('<seed>:<key>')`` read as an unsigned 32-bit number.

    The value depends only on the key, never on partitioning or row order, and any engine
    with MD5 can reproduce it.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key_col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def hash_bucket(key: Column | str, buckets: int = 100, seed: int = 42) -> Column:
    """``md5_hash_number(key) mod buckets``."""
    return F.pmod(md5_hash_number(key, seed), F.lit(buckets))
