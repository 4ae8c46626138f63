"""Tables of vectors: which rows can be computed with, and their values as matrices."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Beyond this a vector's inner product or its whole-number form would leave the range of doubles or longs.
LARGEST = 1e15


def _computable(vector: Column) -> Column:
    within = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) <= LARGEST))
    return vector.isNotNull() & (F.size(vector) > 0) & within


def usable_vectors(table: DataFrame, key: str, vector: str) -> tuple[DataFrame, int]:
    """``key, vector`` of the rows that have a vector without gaps, and the vectors' length.

    Rows whose vector is null, empty or holds null, infinite, NaN or absurdly large entries
    (over ``LARGEST``) are left out, and so are rows whose vector has another length than most (ties:
    the longer).  The length is 0 if no row is left.
    """
    rows = table.select(F.col(key).alias("key"), F.col(vector).alias("vector")).where(
        _computable(F.col(vector))
    )
    most = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    found = most.first()
    length = found["length"] if found else 0
    return rows.where(F.size("vector") == length), length


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """The rows of an Arrow list column of equally long vectors, as doubles or longs."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    kind = np.int64 if values.dtype.kind == "i" else np.float64
    return values.astype(kind).reshape(-1, length)


def lists(values: np.ndarray) -> pa.Array:
    """A matrix as an Arrow list column, one list per row."""
    ends = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.ascontiguousarray(values).ravel()))


def column_totals(df: DataFrame, length: int, measure, rows: int, kind: str = "double") -> np.ndarray:
    """Sum over all tasks of ``measure(matrices)``, an array of ``rows`` rows of ``kind`` (double or long).

    ``df`` has one column ``vector``.  Every task sends one record per row of its result, and
    each row is summed in a task of its own, so only the total reaches the driver.
    """

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = measure(matrix(b.column(0), length) for b in batches if b.num_rows)
        if total is not None:
            names = ["row", "total"]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(rows)), lists(total)], names)

    def add(group: pa.Table) -> pa.Table:
        total = matrix(group.column(1).combine_chunks(), len(group.column(1)[0])).sum(axis=0)
        return pa.table({"row": group.column(0)[:1], "total": lists(total[None])})

    schema = f"row long, total array<{kind}>"
    sums = df.mapInArrow(partial, schema).groupBy("row").applyInArrow(add, schema).collect()
    return np.array([r["total"] for r in sorted(sums, key=lambda r: r["row"])])
