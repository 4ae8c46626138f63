"""SimHash near-duplicates: group documents whose fingerprints differ in few bits.

Equal fingerprints collapse to one first.  The distinct ones form a binary trie, which is joined
with itself: a pair of nodes at the same depth carries the number of bits in which their
prefixes differ, and goes no deeper once that exceeds the budget.  The top of the trie is
walked symbolically: a fingerprint is sent to every pair of top-level nodes within the budget,
each pair is one group, and the rest of the walk runs inside it.  A group returns the links of
a spanning forest only, which loses no connection and never lists all pairs of a crowded group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.llm.common import sort_id, staged, whole_text
from lodgekit.llm.components import connected_components
from lodgekit.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42

# Distinct fingerprints that share a top-level node on average; with more fingerprints the
# split moves deeper, so groups keep their size.
NODE_FINGERPRINTS = 20_000
# Node pairs walked at a time inside a group, which bounds its memory.
PAIRS_AT_ONCE = 1 << 18

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash over word shingles, repeats included; zero for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(shingle_words, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in zip(starts, ends)], np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``digest`` of the text and ``bits``, the fingerprint as a signed 64-bit number, per document."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.array([fingerprint(t, shingle_words) for t in batch["text"]], np.uint64)
            yield batch[["doc_id", "digest"]].assign(bits=bits.view(np.int64))

    rows = docs.select(sort_id().alias("doc_id"), F.xxhash64(whole_text()).alias("digest"), "text")
    return rows.mapInPandas(run, "doc_id long, digest long, bits long")


def _first_with_bit(prints: np.ndarray, lo: np.ndarray, hi: np.ndarray, bit: int) -> np.ndarray:
    """Where the child with ``bit`` set begins in each node ``[lo, hi)`` of sorted prints."""
    mask = np.uint64(1 << bit)
    prefix = prints[lo] & ~np.uint64((1 << (bit + 1)) - 1)
    return np.clip(np.searchsorted(prints, prefix | mask), lo, hi)


def _crossings(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges of the given sizes: the range each element is in, and its place there."""
    which = np.repeat(np.arange(len(sizes)), sizes)
    return which, np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def trie_links(
    prints: np.ndarray, left: tuple[int, int], right: tuple[int, int], depth: int, max_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs at most ``max_bits`` bits apart, one from each node of sorted ``prints``.

    ``left`` and ``right`` are ranges that agree within themselves on the first ``depth`` bits;
    the same range twice asks for the pairs inside it.  Node pairs small enough are compared
    print by print, the others split into the pairs of their children.
    """
    apart = bin(int(prints[left[0]] ^ prints[right[0]]) >> (64 - depth)).count("1") if depth else 0
    stack = [(depth, np.array([[*left, *right, apart]], np.int64))]
    while stack:
        depth, pairs = stack.pop()
        pairs = pairs[(pairs[:, 0] < pairs[:, 1]) & (pairs[:, 2] < pairs[:, 3]) & (pairs[:, 4] <= max_bits)]
        if len(pairs) > PAIRS_AT_ONCE:
            stack += [(depth, half) for half in np.array_split(pairs, 2)]
            continue
        sizes = (pairs[:, 1] - pairs[:, 0]) * (pairs[:, 3] - pairs[:, 2])
        leaf = (sizes <= 4) | (depth == 64)
        if leaf.any():
            which, place = _crossings(sizes[leaf])
            lo1, _, lo2, hi2, _ = pairs[leaf][which].T
            a, b = lo1 + place // (hi2 - lo2), lo2 + place % (hi2 - lo2)
            close = (np.bitwise_count(prints[a] ^ prints[b]) <= max_bits) & (a < b)
            yield a[close], b[close]
        pairs = pairs[~leaf]
        if not len(pairs):
            continue
        lo1, hi1, lo2, hi2, apart = pairs.T
        mid1 = _first_with_bit(prints, lo1, hi1, 63 - depth)
        mid2 = _first_with_bit(prints, lo2, hi2, 63 - depth)
        other = lo1 != lo2  # a node paired with itself needs its mixed children only once
        children = [
            np.stack([lo1, mid1, lo2, mid2, apart], 1),
            np.stack([mid1, hi1, mid2, hi2, apart], 1),
            np.stack([lo1, mid1, mid2, hi2, apart + 1], 1),
            np.stack([mid1, hi1, lo2, mid2, apart + 1], 1)[other],
        ]
        stack.append((depth + 1, np.concatenate(children)))


def _merge(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hook the larger root of each link to the smaller until every link joins one tree."""
    while True:
        ra, rb = roots[a], roots[b]
        apart = ra != rb
        if not apart.any():
            return roots
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(roots, np.maximum(ra, rb), np.minimum(ra, rb))
        while (roots[roots] != roots).any():
            roots = roots[roots]


def near_links(prints: DataFrame, depth: int, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``bits`` at most ``max_bits`` apart.

    ``depth`` bits name the top-level nodes.  Every pair of nodes within the budget is a group
    that holds both nodes' fingerprints.
    """
    masks = [
        sum(1 << i for i in chosen)
        for n in range(min(max_bits, depth) + 1)
        for chosen in combinations(range(depth), n)
    ]
    node = F.shiftrightunsigned("bits", 64 - depth) if depth else F.lit(0).cast("bigint")
    near = F.explode(F.array(*[F.lit(m).cast("bigint") for m in masks]))
    sent = (
        prints.select("bits", node.alias("node"), near.alias("mask"))
        .withColumn("other", F.col("node").bitwiseXOR(F.col("mask")))
        .select("bits", F.least("node", "other").alias("low"), F.greatest("node", "other").alias("high"))
    )

    def walk(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(group["bits"].to_numpy().view(np.uint64))
        if key[0] == key[1]:
            left = right = (0, len(values))
        else:
            split = int(np.searchsorted(values, np.uint64(key[1] << (64 - depth))))
            left, right = (0, split), (split, len(values))
        roots = np.arange(len(values))
        if left[0] < left[1] and right[0] < right[1]:
            for a, b in trie_links(values, left, right, depth, max_bits):
                roots = _merge(roots, a, b)
        linked = np.flatnonzero(roots != np.arange(len(values)))
        signed = values.view(np.int64)
        return pd.DataFrame({"a": signed[linked], "b": signed[roots[linked]]})

    return sent.groupBy("low", "high").applyInPandas(walk, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``doc_id, bits, component_id`` per document.

    ``component_id`` is the smallest doc_id reachable over links of at most ``max_bits``
    differing bits.  Texts without words have fingerprint zero and link like any other.  A
    missing doc_id counts as one document after all others, and repeated rows stay repeated.
    """
    return _grouped(docs, shingle_words, max_bits).select("doc_id", "bits", "component_id")


def _grouped(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprinted documents with ``component_id`` and ``root``, which no two groups share."""
    marked = staged(with_fingerprints(docs, shingle_words), "fingerprints")
    prints = staged(marked.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    depth = max(4, (prints.count() // NODE_FINGERPRINTS).bit_length())
    roots = connected_components(near_links(prints.select("bits"), depth, max_bits))
    grouped = prints.join(roots.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "first", F.coalesce("root", "bits").alias("root")
    )
    firsts = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(grouped.join(firsts, "root").select("bits", "root", "component_id"), "bits")


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The document with the smallest doc_id of every near-duplicate group.

    Among documents that share that doc_id, or all lack one, a digest of the text decides; rows
    equal in both are one document.
    """
    key = ["_doc", "_digest"]
    first = _grouped(docs).groupBy("root").agg(F.min(F.struct("doc_id", "digest")).alias("first"))
    first = first.select(F.col("first.doc_id").alias("_doc"), F.col("first.digest").alias("_digest"))
    named = docs.withColumn("_doc", sort_id()).withColumn("_digest", F.xxhash64(whole_text()))
    return named.join(first, key, "left_semi").dropDuplicates(key).select(*docs.columns)


def simhash_near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicate_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
