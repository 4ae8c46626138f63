"""Rows held in memory for repeated passes, loaded on opening and released on closing."""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class HeldRows:
    """``rows`` are in memory (or on executor disks) from the moment this exists until :meth:`close`.

    Use it in a ``with`` statement around the passes that share the rows.  A lost executor costs only the
    blocks it held; they are computed again when next read.
    """

    def __init__(self, rows: DataFrame):
        self.rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        self.count: int = self.rows.agg(F.count("*")).first()[0]  # reads, and so loads, every partition

    def close(self) -> None:
        self.rows.unpersist(blocking=True)

    def __enter__(self) -> HeldRows:
        return self

    def __exit__(self, *exc: object) -> None:
        self.close()


# Fewer rows than this are not worth another task; more than the second bound make a task slow and large.
LEAST_ROWS_PER_TASK = 20_000
MOST_ROWS_PER_TASK = 100_000


def tasks_for(count: int, cores: int) -> int:
    """Tasks that keep ``cores`` evenly busy with ``count`` rows, each within the bounds above."""
    if count < cores * LEAST_ROWS_PER_TASK:
        return max(1, count // LEAST_ROWS_PER_TASK)
    return cores * math.ceil(count / (cores * MOST_ROWS_PER_TASK))


def spread_rows(rows: DataFrame) -> DataFrame:
    """``rows`` dealt evenly to enough tasks for many passes over them.

    Compact files hold many rows, so reading them gives few and uneven tasks, and every later pass
    waits for the largest.  Few rows stay as they are.
    """
    tasks = tasks_for(rows.count(), rows.sparkSession.sparkContext.defaultParallelism)
    return rows if tasks == 1 else rows.repartition(tasks)
