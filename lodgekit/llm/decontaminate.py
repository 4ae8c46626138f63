"""Benchmark decontamination: find benchmark items, also slightly edited ones, inside documents.

Texts are compared as lower-cased words, or by characters in scripts written without spaces, and an item is found where a window of as many words
lies within a fifth of them in edit distance.  Windows and items are embedded by random walks
that turn edit distance into Hamming distance: both copy words from a reading point that moves
on or stays by a coin tossed for the step and the word, so after an edit the two readings fall
into step again.  Repeated bit sampling then looks windows up among the items, and the exact
edit distance confirms every hit.

Windows that share too few word triples with the items of their length to be in reach (each
edit destroys three at most) are not embedded; that rules out nearly all text and no match.  Word pairs take
their place for items so short that the allowed edits could destroy every triple.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.sources.tables import read_table

MIN_SIMILARITY = 0.8
# Items of fewer words are too short to tell from chance and are not searched for.
MIN_ITEM_WORDS = 5

# 40 samples of 3 embedded words find over nine in ten items with a tenth of their words edited,
# and every unedited one.
REPEATS = 40
SAMPLES = 3
# Items searched for in one pass over the documents; more items take more passes.
ITEMS_AT_ONCE = 50_000
WINDOWS_AT_ONCE = 1 << 13


# Thai, Lao, Myanmar, Khmer, kana, and Chinese characters: each counts as a word.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]")


def words_of(text: str | None) -> list[str]:
    text = (text or "").lower()
    return (text if text.isascii() else UNSPACED.sub(r" \g<0> ", text)).split()


def closest_stretch(items: np.ndarray, regions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row: the fewest edits that turn the item into some stretch of its region.

    Insertions, deletions and replacements cost one each.  Also returns where the stretch ends.
    """
    places = np.arange(regions.shape[1] + 1, dtype=np.int32)
    row = np.zeros((len(items), len(places)), np.int32)
    for i in range(items.shape[1]):
        step = np.empty_like(row)
        step[:, 0] = i + 1
        np.minimum(row[:, :-1] + (regions != items[:, i : i + 1]), row[:, 1:] + 1, out=step[:, 1:])
        row = np.minimum.accumulate(step - places, axis=1) + places
    ends = row.argmin(axis=1)
    return row[np.arange(len(row)), ends], ends


class ItemIndex:
    """Benchmark items by length, with their triples and sampled embeddings."""

    def __init__(self, items: list[tuple[int, str]], min_similarity: float = MIN_SIMILARITY):
        split = [(item_id, words_of(text)) for item_id, text in items]
        split = [(item_id, words) for item_id, words in split if len(words) >= MIN_ITEM_WORDS]
        self.word_ids: dict[str, int] = {}
        for word in chain.from_iterable(words for _, words in split):
            self.word_ids.setdefault(word, len(self.word_ids) + 1)
        self.max_edits = {n: int((1 - min_similarity) * n + 1e-9) for n in {len(w) for _, w in split}}
        self.by_size = {}
        rng = np.random.default_rng(20)
        for n in sorted(self.max_edits):
            members = [(i, [self.word_ids[w] for w in words]) for i, words in split if len(words) == n]
            texts = np.array([ids for _, ids in members], np.int64)
            walk = (
                rng.integers(1, 1 << 63, (2, 3 * n, REPEATS), np.uint64) | np.uint64(1),
                np.sort(np.argsort(rng.random((REPEATS, 3 * n)))[:, :SAMPLES]),
            )
            keys = self._sampled(texts, walk)
            gram = 3 if n - 2 > 3 * self.max_edits[n] else 2
            self.by_size[n] = ([i for i, _ in members], texts, gram, np.unique(self.grams(texts, gram)), walk, keys)
        self.all_grams = {
            gram: np.unique(np.concatenate([s[3] for s in self.by_size.values() if s[2] == gram]))
            for gram in {s[2] for s in self.by_size.values()}
        }

    def grams(self, ids: np.ndarray, gram: int) -> np.ndarray:
        """A number for each ``gram`` words in a row; zero if no item has one of the words."""
        base, places = len(self.word_ids) + 1, ids.shape[-1] - gram + 1
        number, known = np.zeros((*ids.shape[:-1], places), np.int64), True
        for i in range(gram):
            word = ids[..., i : i + places]
            number, known = number * base + word, known & (word > 0)
        return np.where(known, number, 0)

    @staticmethod
    def _sampled(texts: np.ndarray, walk: tuple) -> np.ndarray:
        """Embed each row by ``REPEATS`` walks and hash the sampled places: ``[repeat, row]``."""
        (times, plus), samples = walk
        n_rows, n = texts.shape
        padded = np.pad(texts, ((0, 0), (0, 1)))
        rows, at = np.arange(n_rows), np.zeros((REPEATS, n_rows), np.int64)
        keys = np.zeros((REPEATS, n_rows), np.uint64)
        for step in range(int(samples.max()) + 1):
            words = padded[rows, at].astype(np.uint64)
            taken = (samples == step).any(axis=1)
            keys[taken] = (keys[taken] ^ words[taken]) * np.uint64(0x9E3779B97F4A7C15)
            keys[taken] ^= keys[taken] >> np.uint64(29)
            coin = (words * times[step][:, None] + plus[step][:, None]) >> np.uint64(63)
            at = np.minimum(at + coin.astype(np.int64), n)
        return keys

    def find(self, texts: Iterable[str | None]) -> Iterator[tuple[int, int, int, int]]:
        """``(text number, item id, first word, edits)`` of the closest window per text and item."""
        split = [words_of(text) for text in texts]
        if not split or not self.by_size:
            return
        # Unknown words stand around each text, so one that lacks words of an item has windows too.
        gap = ("",) * max(1, *self.max_edits.values())
        sizes = np.array([len(words) for words in split])
        ends = np.cumsum(sizes + len(gap))
        begins = ends - sizes
        flat = chain(chain.from_iterable(chain(gap, words) for words in split), gap)
        ids = np.fromiter(map(self.word_ids.get, flat, repeat(0)), np.int64, int(ends[-1]) + len(gap))
        seen = {}
        for gram, known in self.all_grams.items():
            grams = self.grams(ids, gram)
            at = np.flatnonzero(grams)
            at = at[np.isin(grams[at], known)]
            seen[gram] = at, grams[at]
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for n, size in self.by_size.items():
            for start, item, edits in self._matches(ids, seen[size[2]], begins, ends, n, size):
                text = int(np.searchsorted(ends, start, "right"))
                found = (edits, start - int(begins[text]))
                best[text, item] = min(best.get((text, item), found), found)
        for (text, item), (edits, start) in sorted(best.items()):
            yield text, item, start, edits

    def _matches(self, ids, seen, begins, ends, n: int, size: tuple) -> Iterator[tuple[int, int, int]]:
        item_ids, texts, gram, own, walk, keys = size
        slack = self.max_edits[n]
        places = n - gram + 1  # grams in a window
        needed = max(1, places - gram * slack)
        hits = seen[0][np.isin(seen[1], own)]
        if len(hits) < needed:
            return
        # The first of enough close hits may be at any place of a window.
        close = hits[: len(hits) - needed + 1][hits[needed - 1 :] - hits[: len(hits) - needed + 1] < places]
        starts = np.unique((close[:, None] - np.arange(places)).ravel())
        starts = starts[(starts >= 0) & (starts < ends[-1]) & (starts + n <= len(ids))]
        inside = np.searchsorted(hits, starts + places) - np.searchsorted(hits, starts) >= needed
        text = np.searchsorted(ends, starts, "right")
        starts = starts[inside & (starts >= begins[text] - slack) & (starts + n <= ends[text] + slack)]
        for at in range(0, len(starts), WINDOWS_AT_ONCE):
            part = starts[at : at + WINDOWS_AT_ONCE]
            windows = ids[part[:, None] + np.arange(n)]
            sampled = self._sampled(windows, walk)
            pairs = [
                np.stack([place, order[first[place] + nth]])
                for order, first, count in _equal(sampled, keys)
                for nth in range(int(count.max()))
                for place in [np.flatnonzero(count > nth)]
            ]
            if not pairs:
                continue
            # Windows that start close together are confirmed as one region around them; a
            # stretch may be longer or shorter than its window, but stays in its text.
            w, i = np.concatenate(pairs, axis=1)
            own_text = np.searchsorted(ends, part, "right")
            near = np.stack([i, own_text[w], part[w] // (slack + 1)])
            w, i = np.stack([w, i])[:, np.unique(near, axis=1, return_index=True)[1]]
            around = part[w][:, None] + np.arange(-2 * slack, n + 2 * slack)
            same_text = np.searchsorted(ends, around, "right") == own_text[w][:, None]
            regions = np.where(same_text, ids[np.clip(around, 0, len(ids) - 1)], -1)
            edits, stops = closest_stretch(texts[i], regions)
            for near in np.flatnonzero(edits <= slack).tolist():
                start = max(int(around[near, 0]) + max(int(stops[near]) - n, 0), int(begins[own_text[w[near]]]))
                yield start, item_ids[i[near]], int(edits[near])


def _equal(sampled: np.ndarray, keys: np.ndarray) -> Iterator[tuple]:
    """Per repeat with any match: the items' key order, and each window's first match and count."""
    for mine, theirs in zip(sampled, keys):
        order = np.argsort(theirs)
        first = np.searchsorted(theirs[order], mine)
        count = np.searchsorted(theirs[order], mine, "right") - first
        if count.any():
            yield order, first, count


# The index a Python worker built last, so its later tasks need not build it again.
_built: dict[bytes, ItemIndex] = {}

LEAK = "array<struct<item_id: bigint, first_word: int, edits: int>>"


def with_leaks(docs: DataFrame, items: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``docs`` plus ``leaks``, the benchmark items found in each text, closest window each.

    Items (``item_id, text``) are a stated query set: they go to every task, at most
    ``ITEMS_AT_ONCE`` per pass.  Documents stream by without a shuffle, one row in, one row
    out.  Missing or empty texts have no leaks; items without a text or under
    ``MIN_ITEM_WORDS`` words are not searched; items repeating an id are all searched.
    """
    items = items.where(F.col("item_id").isNotNull() & F.col("text").isNotNull())
    rows = [tuple(row) for row in items.select("item_id", "text").toLocalIterator()]
    spark, columns = docs.sparkSession, [c for c in docs.columns if c != "leaks"]
    docs = docs.select(*columns).withColumn("leaks", F.lit(None).cast(LEAK))
    for at in range(0, len(rows), ITEMS_AT_ONCE):
        part = rows[at : at + ITEMS_AT_ONCE]
        held = spark.sparkContext.broadcast(part)
        name = hashlib.sha256(repr((part, min_similarity)).encode("utf-8", "surrogatepass")).digest()

        def run(batches: Iterable[pd.DataFrame], held=held, name=name) -> Iterator[pd.DataFrame]:
            if name not in _built:
                _built.clear()
                _built[name] = ItemIndex(held.value, min_similarity)
            index = _built[name]
            for batch in batches:
                leaks: list[list] = [[] if old is None else list(old) for old in batch["leaks"]]
                for text, item_id, first_word, edits in index.find(batch["text"]):
                    leaks[text].append({"item_id": item_id, "first_word": first_word, "edits": edits})
                yield batch.assign(leaks=pd.Series(leaks, batch.index, dtype=object))

        docs = docs.mapInPandas(run, docs.schema)
    return docs.withColumn("leaks", F.coalesce("leaks", F.array().cast(LEAK)))


def drop_leaking_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents in which no benchmark item is found."""
    return with_leaks(docs, items).where(F.size("leaks") == 0).select(*docs.columns)


def benchmark_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document and benchmark item found in it; clean documents have none."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    leaks = with_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    return leaks.select("doc_id", F.inline("leaks"))
