"""Parquet tables: read by name from a folder, write with overwrite semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its stored schema."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def write_overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing earlier output.

    The committer writes into a staging area and publishes on job commit, so a rerun after
    a stop replaces whatever a failed attempt left and leaves exactly one copy.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_reload(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` (replacing earlier output) and return the written table.

    Reading the table back cuts the lineage, so later passes start from storage instead of
    recomputing the plan.
    """
    write_overwrite(df, path)
    return spark.read.parquet(path)
