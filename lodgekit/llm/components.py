"""Connected components of a link table, computed with joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgekit.llm.common import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links (a, b)`` with the smallest node it can reach.

    Returns ``node, root`` for the nodes that have links.  Each step points nodes at the
    smallest neighbour of their neighbours, first upwards and then downwards, which turns every
    component into a star around its smallest node in a number of steps that grows with the
    logarithm of its size.  A step keeps at most one row per input link, aggregates with
    map-side combining, and is written to the shared folder, so neither a large component nor
    a lost executor ends up in one task.
    """
    links = staged(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a > b")
        .distinct(),
        "links",
    )
    signature = _signature(links)
    while signature[0]:
        links = staged(_down(_up(links)), "links")
        after = _signature(links)
        if after == signature:
            break
        signature = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select("b", "b").distinct()
    )


def _signature(links: DataFrame) -> tuple:
    return tuple(
        links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    )


def _up(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour, or to itself if smallest."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    joined = links.join(least.withColumnRenamed("a", "b"), "b", "left")
    return joined.select("a", F.coalesce("least", "b").alias("b")).distinct()


def _down(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return least.select("a", F.col("least").alias("b")).union(moved).where("a > b").distinct()
