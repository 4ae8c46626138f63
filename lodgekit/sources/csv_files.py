"""CSV files whose quoted fields may span lines, as listings exports are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_csv_export(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    infer_schema: bool = False,
    sampling_ratio: float = 1.0,
    escape: str = '"',
) -> DataFrame:
    """Read CSV files with a header line; quoted fields may hold commas, quotes and newlines.

    Quotes inside quoted fields are escaped by doubling them (``escape='"'``); Spark's
    default backslash escape would shift the fields of a row holding ``""``.  Pass a schema
    for production reads: inference is an extra pass over the data, and one bad value makes a
    whole column text.  A multi-line file is read by one task, so many files read in
    parallel.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", escape)
        .option("mode", "PERMISSIVE")
    )
    if schema is not None:
        reader = reader.schema(schema)
    elif infer_schema:
        reader = reader.option("inferSchema", True).option("samplingRatio", sampling_ratio)
    return reader.csv(path)
