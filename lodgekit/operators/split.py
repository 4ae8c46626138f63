"""Train/test splits: random, key-hashed and exactly stratified.

The hashed forms depend only on the row key, never on partitioning or row order, so they can
be reproduced anywhere MD5 is available.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgekit.functions.hashing import md5_hash_number
from lodgekit.operators.broadcast import broadcast_if_small
from lodgekit.operators.quantiles import lower_quantile

BUCKET_BITS = 16


def random_split_label(weight_train: float = 0.8, seed: int = 42) -> Column:
    """'train' or 'test' from an independent seeded draw per row.

    The same Bernoulli draw ``randomSplit`` makes, in one pass instead of one scan per side;
    like it, membership depends on the layout and is repeatable on the same layout.
    """
    return F.when(F.rand(seed) < weight_train, F.lit("train")).otherwise(F.lit("test"))


def hash_split_label(key: str = "id", train_percent: int = 80, seed: int = 42) -> Column:
    """'train' when ``md5_hash_number(key) mod 100 < train_percent``, else 'test'."""
    bucket = F.pmod(md5_hash_number(key, seed), F.lit(100))
    return F.when(bucket < train_percent, F.lit("train")).otherwise(F.lit("test"))


def quantile_cuts(df: DataFrame, column: str, probabilities: list[float]) -> list[float]:
    """Exact lower quantiles of a column in one pass (a few numbers reach the driver)."""
    row = df.agg(*[lower_quantile(column, p).alias(f"q{i}") for i, p in enumerate(probabilities)]).first()
    return [row[f"q{i}"] for i in range(len(probabilities))]


def stratum_of(value: Column, cuts: list[float]) -> Column:
    """Number of cut points strictly below the value."""
    expr = F.lit(0)
    for cut in cuts:
        if cut is not None:
            expr = expr + F.when(F.lit(cut) < value, 1).otherwise(0)
    return expr.cast("int")


MAX_BROADCAST_KEYS = 1_000_000


def stratified_hash_split(
    df: DataFrame,
    stratum_col: str,
    hash_col: str,
    order_cols: list[str],
    train_share: float = 0.8,
) -> DataFrame:
    """Exact per-stratum split: the first ``round_half_up(share * n)`` rows by
    ``(hash, *order_cols)`` of each stratum are 'train', the rest 'test'.

    No step sorts a stratum or a group of copies in one task:

    1. one grouped count of ``(stratum, hash >> 16)`` buckets (at most 65,536 per stratum,
       whatever the data size) locates the bucket holding each stratum's boundary; rows of
       other buckets are labelled by comparing buckets;
    2. rows of a boundary bucket are collapsed to distinct keys with their copy counts
       (copies combine inside each task), ranked by a window over those few keys, and every
       key entirely before or after the boundary is labelled whole;
    3. the key the boundary cuts through (at most one per stratum) has its copies numbered
       per origin task (the task id salts the window) plus per-task offsets, and exactly the
       needed number of them become 'train'.  Copies are identical, so which copy lands on
       which side does not change the result.
    """
    keys = [stratum_col, hash_col, *order_cols]
    bucket = F.shiftright(F.col(hash_col), 32 - BUCKET_BITS)
    hist = (
        df.groupBy(stratum_col, bucket.alias("__b"))
        .agg(F.count("*").alias("n"))
        .collect()
    )
    per_stratum: dict[int, list[tuple[int, int]]] = {}
    for row in hist:
        per_stratum.setdefault(row[stratum_col], []).append((row["__b"], row["n"]))
    boundary: dict[int, tuple[int, int]] = {}
    for s, buckets in per_stratum.items():
        buckets.sort()
        k = int(train_share * sum(n for _, n in buckets) + 0.5)
        seen, chosen = 0, (-1, 0)
        for b, n in buckets:
            if k > 0 and seen + n >= k:
                chosen = (b, k - seen)
                break
            seen += n
        boundary[s] = chosen

    b_of = F.create_map(*[x for s, (b, _) in boundary.items() for x in (F.lit(s), F.lit(b))])
    r_of = F.create_map(*[x for s, (_, r) in boundary.items() for x in (F.lit(s), F.lit(r))])
    labelled = df.withColumn("__b", bucket).withColumn("__bb", F.element_at(b_of, F.col(stratum_col)))
    in_boundary = F.col("__b") == F.col("__bb")
    plain = labelled.filter(~in_boundary).withColumn(
        "split", F.when(F.col("__b") < F.col("__bb"), F.lit("train")).otherwise(F.lit("test"))
    )

    edge = labelled.filter(in_boundary).drop("__b", "__bb")
    before = Window.partitionBy(stratum_col).orderBy(hash_col, *order_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    key_counts = (
        edge.groupBy(*keys)
        .agg(F.count("*").alias("__c"))
        .withColumn("__before", F.coalesce(F.sum("__c").over(before), F.lit(0)))
        .withColumn(
            "__train",
            F.greatest(
                F.lit(0),
                F.least(F.col("__c"), F.element_at(r_of, F.col(stratum_col)) - F.col("__before")),
            ),
        )
        .select(*keys, "__c", "__train")
    )
    edge = edge.join(broadcast_if_small(key_counts, MAX_BROADCAST_KEYS), keys)
    whole = edge.filter((F.col("__train") == 0) | (F.col("__train") == F.col("__c"))).withColumn(
        "split", F.when(F.col("__train") == F.col("__c"), F.lit("train")).otherwise(F.lit("test"))
    )

    cut = (
        edge.filter((F.col("__train") > 0) & (F.col("__train") < F.col("__c")))
        .withColumn("__task", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id())
    )
    per_task = cut.groupBy(*keys, "__task").agg(F.count("*").alias("__k"))
    earlier_tasks = Window.partitionBy(*keys).orderBy("__task").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_task.withColumn(
        "__offset", F.coalesce(F.sum("__k").over(earlier_tasks), F.lit(0))
    ).drop("__k")
    local = Window.partitionBy(*keys, "__task").orderBy("__mid")
    numbered = cut.withColumn("__local", F.row_number().over(local)).join(
        broadcast_if_small(offsets, MAX_BROADCAST_KEYS), [*keys, "__task"]
    )
    split_copies = numbered.withColumn(
        "split",
        F.when(F.col("__offset") + F.col("__local") <= F.col("__train"), F.lit("train")).otherwise(
            F.lit("test")
        ),
    )
    columns = [*df.columns, "split"]
    return (
        plain.select(*columns)
        .unionByName(whole.select(*columns))
        .unionByName(split_copies.select(*columns))
    )
