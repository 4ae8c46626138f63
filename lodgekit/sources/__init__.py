"""Readers and writers: Parquet tables, raw CSV export chunks and versioned tables."""

from lodgekit.sources.tables import read_table, write_overwrite

__all__ = ["read_table", "write_overwrite"]
