"""Approximate nearest neighbours by inner product, with a hierarchical k-means tree.

The tree splits a bounded sample of the vectors into clusters of clusters; every vector of the table
is then put into the leaf it belongs to.  A query walks the tree best bin first: a priority queue holds
the branches passed by, and each time a leaf is done the walk goes on from the nearest of them.  How many
leaves a query visits is not guessed: for a sample of queries the true neighbours are found by comparing
them with every row, and visits are widened until those leaves hold the wanted share of them.

Inner products order vectors like distances once each vector gets one more entry that brings all of
them to the same length, so the tree clusters those.  Scores always come from the original vectors.

Leaves are packed into blocks of rows.  A block and the queries that visit it meet in one task, which holds
the block and streams the queries past it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgekit.llm.common import staged
from lodgekit.llm.vectors import lists, matrix, usable_vectors
from lodgekit.sources.tables import read_table

NEIGHBOURS = 20
WANTED_RECALL = 0.95
# Bounded samples: vectors that shape the tree, and queries that calibrate the visits.
TREE_SAMPLE, QUERY_SAMPLE = 50_000, 500
# A node splits into so many branches at most, with so many sampled vectors each at least on average.
BRANCHES, LEAF_SAMPLE, KMEANS_STEPS = 16, 100, 8
# Rows a task holds at most at a time; smaller tables are cut finer, to keep all tasks busy.
BLOCK_ROWS = 65_536
BLOCKS_PER_TASK_SLOT = 4
SCORES_AT_ONCE = 1 << 21


@dataclass
class Tree:
    """Clusters of clusters; node 0 is the root, and a node without children is a leaf."""

    radius: float  # the length all vectors are brought to
    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaf: list[int] = field(default_factory=list)  # number of the leaf, -1 for inner nodes
    leaves: int = 0

    def lifted(self, x: np.ndarray, queries: bool = False) -> np.ndarray:
        """Vectors with the entry that makes them equally long (zero for queries)."""
        rest = np.zeros(len(x)) if queries else np.sqrt(np.maximum(self.radius**2 - (x * x).sum(axis=1), 0))
        return np.column_stack([x, rest])

    def grow(self, x: np.ndarray, centre: np.ndarray, draw: np.random.Generator) -> int:
        node = len(self.centres)
        self.centres.append(centre)
        self.children.append([])
        self.leaf.append(-1)
        branches = min(BRANCHES, len(x) // LEAF_SAMPLE)
        centres, of = _kmeans(x, branches, draw) if branches > 1 else ([], None)
        if len(centres) < 2:
            self.leaf[node] = self.leaves
            self.leaves += 1
        else:
            self.children[node] = [self.grow(x[of == i], c, draw) for i, c in enumerate(centres)]
        return node

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        """The leaf each row falls into, taking the nearest child at every level."""
        points, found = self.lifted(x), np.zeros(len(x), np.int32)
        stack = [(0, np.arange(len(x)))]
        while stack:
            node, rows = stack.pop()
            if self.children[node]:
                nearest = _nearest(points[rows], np.array([self.centres[c] for c in self.children[node]]))
                stack += [(c, rows[nearest == i]) for i, c in enumerate(self.children[node])]
            else:
                found[rows] = self.leaf[node]
        return found

    def visits(self, queries: np.ndarray) -> Iterator[Iterator[int]]:
        """Per query, its leaves in the order of a best-bin-first walk."""
        centres = np.array(self.centres)
        points = self.lifted(queries, queries=True)
        for part in np.array_split(points, len(points) * len(centres) // SCORES_AT_ONCE + 1):
            away = (centres * centres).sum(axis=1) - 2 * part @ centres.T
            for row in away:
                yield self._walk(row.tolist())

    def _walk(self, away: list[float]) -> Iterator[int]:
        queue = [(away[0], 0)]
        while queue:
            node = heapq.heappop(queue)[1]
            while self.children[node]:
                node, *others = sorted(self.children[node], key=away.__getitem__)
                for other in others:
                    heapq.heappush(queue, (away[other], other))
            yield self.leaf[node]


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres * centres).sum(axis=1) - 2 * x @ centres.T).argmin(axis=1)


def _kmeans(x: np.ndarray, k: int, draw: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Centres and each row's cluster; empty clusters are dropped."""
    centres = np.unique(x[draw.choice(len(x), min(k, len(x)), replace=False)], axis=0)
    for _ in range(KMEANS_STEPS):
        of = _nearest(x, centres)
        centres = np.array([x[of == i].mean(axis=0) for i in np.unique(of)])
    of = _nearest(x, centres)
    used, of = np.unique(of, return_inverse=True)
    return centres[used], of


def _sample(rows: DataFrame, wanted: int, total: int) -> DataFrame:
    """About ``wanted`` of ``total`` rows, chosen by a hash of their key and so the same every time."""
    return rows.where(F.pmod(F.xxhash64("key"), F.lit(max(1, total))) < wanted)


def _held(rows: DataFrame, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys and vectors of a bounded number of rows."""
    table = rows.select("key", "vector").toArrow().combine_chunks()
    return table.column(0).to_numpy(), matrix(pa.concat_arrays(table.column(1).chunks), length)


def _best(
    scores: np.ndarray, queries: np.ndarray, asked: np.ndarray, vectors: np.ndarray, keys: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query, row, score)`` of the ``k`` best rows of each query, where ``scores`` is not -inf.

    Matrix products round differently from place to place, so they only make a choice with room for
    error; what it keeps is scored entry by entry, which gives equal vectors equal scores.
    """
    scores[asked[:, None] == keys] = -np.inf
    room = 1e-12 * np.sqrt((queries**2).sum(axis=1) * (vectors**2).sum(axis=1).max())
    last = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(scores), -np.inf)
    which, row = np.nonzero((scores >= (last - room)[:, None]) & (scores > -np.inf))
    exact = np.zeros(len(which))
    for theirs, ours in zip(queries.T, vectors.T):
        exact += theirs[which] * ours[row]
    order = np.lexsort((keys[row], -exact, which))
    which, row, exact = which[order], row[order], exact[order]
    repeated = np.zeros(len(which), bool)
    repeated[1:] = (which[1:] == which[:-1]) & (keys[row[1:]] == keys[row[:-1]]) & (exact[1:] == exact[:-1])
    which, row, exact = which[~repeated], row[~repeated], exact[~repeated]
    first = np.searchsorted(which, which)
    top = np.arange(len(which)) - first < k
    return which[top], row[top], exact[top]


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query over all tasks, with their rank."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "key")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def exact_neighbours(
    rows: DataFrame, length: int, asked: np.ndarray, points: np.ndarray, k: int
) -> DataFrame:
    """``query_id, rank, key, leaf, score`` of a bounded set of queries, compared with all rows.

    ``asked`` and ``points`` are the queries' keys and vectors, and ``rows`` has ``key, vector, leaf``.
    Each task keeps only the best rows it has met.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, vectors, leaves = np.empty(0, np.int64), np.empty((0, length)), np.empty(0, np.int32)
        best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        step = max(1, SCORES_AT_ONCE // len(points))
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                # The best so far take part again, each for its own query.
                held, back = np.unique(best[1], return_inverse=True)
                keys = np.append(keys[held], part.column(0).to_numpy())
                vectors = np.vstack([vectors[held], matrix(part.column(1), length)])
                leaves = np.append(leaves[held], part.column(2).to_numpy())
                scores = points @ vectors.T
                scores[:, : len(held)] = -np.inf
                scores[best[0], back] = best[2]
                best = _best(scores, points, asked, vectors, keys, k)
        which, row, score = best
        names = ["query_id", "key", "leaf", "score"]
        columns = [pa.array(c) for c in (asked[which], keys[row], leaves[row], score)]
        yield pa.RecordBatch.from_arrays(columns, names)

    return _ranked(rows.mapInArrow(scan, "query_id long, key long, leaf int, score double"), k)


def _leaves_to_visit(
    tree: Tree, rows: DataFrame, asked: np.ndarray, points: np.ndarray, k: int, recall: float
) -> int:
    """The fewest leaves per query that hold the wanted share of the sample queries' true neighbours."""
    truth: dict[int, list[int]] = {}
    for r in exact_neighbours(rows, points.shape[1], asked, points, k).select("query_id", "leaf").collect():
        truth.setdefault(r["query_id"], []).append(r["leaf"])
    if not truth:
        return tree.leaves
    hits = np.zeros(tree.leaves)
    for query, walk in zip(asked.tolist(), tree.visits(points)):
        place = {leaf: i for i, leaf in enumerate(walk)}
        near = truth.get(query, [])
        np.add.at(hits, [place[leaf] for leaf in near], 1 / max(1, len(near)))
    widened = np.cumsum(hits) / len(truth)
    return min(tree.leaves, int(np.searchsorted(widened, recall)) + 1)


def nearest_neighbours(
    table: DataFrame,
    is_query: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    k: int = NEIGHBOURS,
    recall: float = WANTED_RECALL,
) -> DataFrame:
    """The ``k`` rows with the largest inner product found for each row where ``is_query`` holds.

    Returns ``query_id, rank, <key>, score``, nearest first, ties to the smaller key.  All rows but the
    query's own are searched.  ``key`` is a whole number.  Vectors of zeros take no part, nor do rows
    without a key or a usable vector (see ``usable_vectors``).  Equal rows count once.  Of several
    query rows with one key the smallest vector asks, and no row with that key answers.
    """
    named = table.withColumn("_asks", is_query).where(F.col(key).isNotNull())
    rows, length = usable_vectors(named, key, vector)
    rows = rows.where(F.exists("vector", lambda x: x != 0)).withColumn("key", F.col("key").cast("bigint"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    total, radius = rows.agg(F.count("*"), F.max(norm)).first()
    result = f"query_id long, rank int, `{key}` long, score double"
    if not total:
        return table.sparkSession.createDataFrame([], result)

    sample = _held(_sample(rows, TREE_SAMPLE, total), length)[1]
    tree = Tree(radius)
    tree.grow(tree.lifted(sample), np.zeros(length + 1), np.random.default_rng(0))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = pa.array(tree.leaf_of(matrix(batch.column(1), length)))
            yield pa.RecordBatch.from_arrays([*batch.columns, leaf], ["key", "vector", "leaf"])

    stored = rows.schema["vector"].dataType.simpleString()
    placed = staged(rows.mapInArrow(place, f"key long, vector {stored}, leaf int"), "vectors-by-leaf")
    asking, _ = usable_vectors(named.where("_asks"), key, vector)
    asking = (
        asking.where((F.size("vector") == length) & F.exists("vector", lambda x: x != 0))
        .groupBy(F.col("key").cast("bigint").alias("key"))
        .agg(F.min("vector").alias("vector"))
    )
    n_queries = asking.count()
    if not n_queries:
        return table.sparkSession.createDataFrame([], result)
    tests = _held(_sample(asking, QUERY_SAMPLE, n_queries), length)
    wanted = _leaves_to_visit(tree, placed, *tests, k, recall)

    sizes = np.zeros(tree.leaves, np.int64)
    for r in placed.groupBy("leaf").count().collect():
        sizes[r["leaf"]] = r["count"]
    slots = table.sparkSession.sparkContext.defaultParallelism * BLOCKS_PER_TASK_SLOT
    first, parts = _blocks(sizes, min(BLOCK_ROWS, -(-total // slots)))

    def send_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, leaf = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            block = first[leaf] + keys % parts[leaf]
            columns = [pa.array(block), pa.array(np.zeros(len(keys), bool)), *batch.columns[:2], lists(leaf[:, None])]
            yield pa.RecordBatch.from_arrays(columns, names)

    def send_queries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, block, leaves = [], [], []
            for i, walk in enumerate(tree.visits(matrix(batch.column(1), length))):
                to: dict[int, list[int]] = {}
                rows_met = 0
                for n, leaf in enumerate(walk):
                    if n >= wanted and rows_met > k:
                        break
                    rows_met += sizes[leaf]
                    for b in range(first[leaf], first[leaf] + parts[leaf]):
                        to.setdefault(b, []).append(leaf)
                row += [i] * len(to)
                block += to
                leaves += to.values()
            for at in range(0, len(row), 10_000):
                some = batch.take(pa.array(row[at : at + 10_000], pa.int64()))
                here = pa.array(block[at : at + 10_000], pa.int64())
                visited = pa.array(leaves[at : at + 10_000], pa.list_(pa.int32()))
                columns = [here, pa.array(np.ones(len(here), bool)), *some.columns, visited]
                yield pa.RecordBatch.from_arrays(columns, names)

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, block = None, [], None
        for batch in batches:
            blocks, asks = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            change = np.flatnonzero((blocks[1:] != blocks[:-1]) | (asks[1:] != asks[:-1])) + 1
            for at, end in zip([0, *change], [*change, batch.num_rows]):
                if end == at:
                    continue
                if blocks[at] != current:
                    current, held, block = blocks[at], [], None
                part = batch.slice(at, end - at)
                if not asks[at]:
                    held.append(part)
                elif held:
                    block = block or _Block(held, length)
                    yield from block.answers(part, k)

    names = ["block", "asks", "key", "vector", "leaves"]
    schema = f"block long, asks boolean, key long, vector {stored}, leaves array<int>"
    sent = placed.mapInArrow(send_rows, schema).union(asking.mapInArrow(send_queries, schema))
    met = sent.repartition(int(first[-1] + parts[-1]), "block").sortWithinPartitions("block", "asks")
    found = met.mapInArrow(meet, "query_id long, key long, score double")
    return _ranked(found, k).select("query_id", "rank", F.col("key").alias(key), "score")


def _blocks(sizes: np.ndarray, block_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Each leaf's first block and number of blocks.

    Neighbouring small leaves share a block; a leaf of more than ``block_rows`` rows is split.
    """
    first, parts = np.zeros(len(sizes), np.int64), np.ones(len(sizes), np.int64)
    block, filled = 0, 0
    for leaf, size in enumerate(sizes):
        if filled and filled + size > block_rows:
            block, filled = block + 1, 0
        first[leaf] = block
        if size > block_rows:
            parts[leaf] = -(-size // block_rows)
            block, filled = block + parts[leaf], 0
        else:
            filled += size
    return first, parts


class _Block:
    """The rows of one block, leaf by leaf."""

    def __init__(self, batches: list[pa.RecordBatch], length: int):
        leaves = np.concatenate([b.column(4).flatten().to_numpy() for b in batches])
        order = np.argsort(leaves, kind="stable")
        self.length = length
        self.keys = np.concatenate([b.column(2).to_numpy() for b in batches])[order]
        self.vectors = np.concatenate([matrix(b.column(3), length) for b in batches])[order]
        leaves = leaves[order]
        if len(np.unique(self.keys)) < len(self.keys):
            number = np.unique(self.keys, return_inverse=True)[1]
            rows = np.column_stack([leaves, number, self.vectors])
            once = np.sort(np.unique(rows, axis=0, return_index=True)[1])
            self.keys, self.vectors, leaves = self.keys[once], self.vectors[once], leaves[once]
        self.leaves, starts = np.unique(leaves, return_index=True)
        self.bounds = np.append(starts, len(leaves))

    def answers(self, queries: pa.RecordBatch, k: int) -> Iterator[pa.RecordBatch]:
        """The best rows of this block for each query, in the leaves that it visits."""
        step = max(1, SCORES_AT_ONCE // len(self.keys))
        for at in range(0, queries.num_rows, step):
            part = queries.slice(at, step)
            asked, points = part.column(2).to_numpy(), matrix(part.column(3), self.length)
            visited = part.column(4)
            which = np.repeat(np.arange(len(asked)), visited.value_lengths().to_numpy())
            leaves = visited.flatten().to_numpy()
            scores = np.full((len(asked), len(self.keys)), -np.inf)
            for i, leaf in enumerate(self.leaves):
                rows, inside = which[leaves == leaf], slice(self.bounds[i], self.bounds[i + 1])
                if len(rows):
                    scores[rows, inside] = points[rows] @ self.vectors[inside].T
            query, row, score = _best(scores, points, asked, self.vectors, self.keys, k)
            columns = [pa.array(asked[query]), pa.array(self.keys[row]), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, ["query_id", "key", "score"])


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest embeddings of every embedding whose id is divisible by 20."""
    table = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(table, F.col("vec_id") % 20 == 0)
