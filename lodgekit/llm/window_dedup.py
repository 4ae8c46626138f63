"""Exact substring de-duplication: remove every byte of a long string seen earlier.

A window is the ``window`` bytes (100) from some position on.  Sorting all suffixes to that depth,
most significant digit first, would put equal windows side by side, and a suffix leaves the
sort as soon as its digits so far are unique.  The passes here do that for many suffixes at a
time, in cells of neighbouring windows that share a digit:

1. Every window contains an anchor, the ``GRAM`` bytes in it with the smallest hash.
   Neighbouring windows mostly agree on their anchor, and equal windows always do, so the
   anchor is the first digit of a cell of about 35 windows.
2. The next digit is what all windows of a smaller cell, ``BLOCK`` windows at the same distance
   from the anchor, have in common: over 90 bytes.
3. The last is the whole window.

In each pass a cell whose digit is unique leaves, with all its windows.  Where the whole stretch of
text under two cells is equal, the later one consists of repeats.  Only a cell whose digit
recurs inside different stretches, so mainly one at the edge of a repeated passage, is split
for the next pass.

Digits are compared as 64-bit or 128-bit fingerprints: the order among them does not matter, only
which are equal.  Every task first settles what it can see itself and sends on one row per
digit, so a passage that a third of all documents hold makes as many rows as there are tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.llm.common import sort_id, whole_text
from lodgekit.sources.tables import read_table

WINDOW = 100
GRAM = 30
BLOCK = 6

# Bytes examined at a time; a longer text is examined whole.
BYTES_AT_ONCE = 1 << 20
ROWS_AT_ONCE = 1 << 18

# A cell is packed into one number that sorts by position: a digest of the text, which tells
# apart rows repeating a doc_id, the first window, the number of windows after it, and a note.
MARK_BITS, START_BITS, COUNT_BITS, NOTE_BITS = 15, 38, 8, 2
# The notes: the cell competes for the first place; its digit is known to recur in different
# stretches; all its windows are repeats; it has to be split.
COMPETES, RECURS, REPEATS, SPLIT = range(4)

_VALUES = np.random.default_rng(7).integers(0, 1 << 64, (2, 256), np.uint64, endpoint=False)
_BASES = (0x9E3779B97F4A7C15 // 8 * 8 + 3, 0xD1B54A32D192ED03 // 8 * 8 + 5)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class Powers:
    """Powers of both hash bases and of their inverses, extended on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones((2, 1), np.uint64)

    def reach(self, n: int) -> None:
        if self.up.shape[1] <= n:
            self.up = self._powers(_BASES, n + 1)
            self.down = self._powers([pow(base, -1, 1 << 64) for base in _BASES], n + 1)

    @staticmethod
    def _powers(bases: Iterable[int], n: int) -> np.ndarray:
        steps = np.array([[base] * n for base in bases], np.uint64)
        steps[:, 0] = 1
        return np.multiply.accumulate(steps, axis=1)


_powers = Powers()


class Stretch:
    """Several texts laid end to end, with fingerprints of any part of them in constant time."""

    def __init__(self, texts: list[bytes], window: int = WINDOW):
        self.window = window
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.ends = np.cumsum([len(text) for text in texts], dtype=np.int64)
        self.begins = self.ends - [len(text) for text in texts]
        _powers.reach(len(self.data))
        self._sums = np.zeros((2, len(self.data) + 1), np.uint64)
        for table in (0, 1):
            terms = _VALUES[table][self.data] * _powers.up[table, : len(self.data)]
            np.cumsum(terms, out=self._sums[table, 1:])

    def prints(self, table: int, start: np.ndarray | slice, stop: np.ndarray | slice) -> np.ndarray:
        sums = self._sums[table]
        return _mixed((sums[stop] - sums[start]) * _powers.down[table][start])

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Every window that ends inside its text, and the anchor of each."""
        n = len(self.data)
        if n < self.window:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        bits = np.uint64(max(20, n.bit_length()))
        ranked = self.prints(0, slice(0, n - GRAM + 1), slice(GRAM, n + 1)) >> bits << bits
        ranked |= np.arange(len(ranked), dtype=np.uint64)
        least = _sliding_min(ranked, self.window - GRAM + 1)
        whole = np.ones(n, bool)
        for begin, end in zip(self.begins.tolist(), self.ends.tolist()):
            whole[max(begin, end - self.window + 1) : end] = False
        starts = np.flatnonzero(whole)
        return starts, (least[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)

    def cells(self, starts: np.ndarray, anchor: np.ndarray, block: int | None) -> tuple[np.ndarray, ...]:
        """``first, count, digit, stretch`` of the cells that the given windows form.

        Without ``block`` a cell is all neighbouring windows of one anchor, else those within
        the same ``block`` distances from it.
        """
        distance = (anchor - starts) // block if block else np.zeros(len(starts), np.int64)
        new = np.ones(len(starts), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (distance[1:] != distance[:-1]) | (starts[1:] != starts[:-1] + 1)
        begins = np.flatnonzero(new)
        count = np.diff(np.append(begins, len(starts)))
        first, anchor, distance = starts[begins], anchor[begins], distance[begins]
        if block:
            common = anchor - distance * block
            digit = self.prints(0, common, common + self.window - block + 1) + distance.astype(np.uint64)
        else:
            digit = self.prints(0, anchor, anchor + GRAM)
        stretch = self.prints(1, first, first + count - 1 + self.window)
        # Equal stretches must also have their anchor and their windows in the same place.
        where = _mixed(((anchor - first) << 32 | count).astype(np.uint64))
        return first, count, digit.view(np.int64), _mixed(stretch + where).view(np.int64)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values, from running minima of fixed blocks."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def _stretches(rows: pd.DataFrame) -> Iterator[tuple[Stretch, slice]]:
    sizes = rows["data"].map(len).to_numpy()
    at = 0
    while at < len(rows):
        end = max(at + 1, at + int(np.searchsorted(np.cumsum(sizes[at:]), BYTES_AT_ONCE, "right")))
        yield Stretch(rows["data"].iloc[at:end].tolist()), slice(at, end)
        at = end


def _groups(order: np.ndarray, *digits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """In sorted order: where each group of equal digits begins, and the group of each row."""
    new = np.zeros(len(order), bool)
    new[:1] = True
    for digit in digits:
        ordered = digit[order]
        new[1:] |= ordered[1:] != ordered[:-1]
    return np.flatnonzero(new), np.cumsum(new) - 1


def _repeats(doc: np.ndarray, place: np.ndarray, *digits: np.ndarray) -> np.ndarray:
    """Marks rows for which an earlier place has the same digits."""
    order = np.lexsort((place, doc, *digits))
    begins, group = _groups(order, *digits)
    first = order[begins[group]]
    later = np.zeros(len(order), bool)
    later[order] = (doc[order] != doc[first]) | (place[order] != place[first])
    return later


def _in_several(digit: np.ndarray, stretch: np.ndarray) -> np.ndarray:
    """Marks rows whose digit stands in two or more different stretches."""
    order = np.lexsort((stretch, digit))
    begins, group = _groups(order, digit)
    ends = np.append(begins[1:], len(order))[: len(begins)] - 1
    several = np.zeros(len(order), bool)
    ordered = stretch[order]
    several[order] = (ordered[begins] != ordered[ends])[group]
    return several


def _tables(columns: list[str], arrays: list[np.ndarray]) -> Iterator[pd.DataFrame]:
    for at in range(0, len(arrays[0]), ROWS_AT_ONCE):
        yield pd.DataFrame({c: a[at : at + ROWS_AT_ONCE] for c, a in zip(columns, arrays)})


def _joined(parts: list[list[np.ndarray]], n: int) -> list[np.ndarray]:
    return [np.concatenate([p[i] for p in parts]) if parts else np.zeros(0, np.int64) for i in range(n)]


CELLS = "digit long, stretch long, doc long, cell long"


def cells_of(block: int | None):
    """A task function: digits of the cells in question, with what can be settled at once.

    Takes ``doc, mark, data`` and, after the first pass, ``split``: the cells to divide.
    """

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = []
        for rows in batches:
            docs, marks = rows["doc"].to_numpy(), rows["mark"].to_numpy()
            for text, at in _stretches(rows):
                starts, anchor = text.anchors()
                if block:
                    asked = np.zeros(len(text.data) + 1, np.int64)
                    for begin, cells in zip(text.begins.tolist(), rows["split"].iloc[at]):
                        first, count = _unpacked(cells)
                        asked[first + begin] += 1
                        np.subtract.at(asked, first + begin + count, 1)
                    asked = np.cumsum(asked)[starts] > 0
                    starts, anchor = starts[asked], anchor[asked]
                first, count, digit, stretch = text.cells(starts, anchor, block)
                of = np.searchsorted(text.ends, first, "right")
                cell = marks[at][of] << START_BITS | (first - text.begins[of])
                cell = (cell << COUNT_BITS | (count - 1)) << NOTE_BITS
                parts.append([digit, stretch, docs[at][of], cell])
        digit, stretch, doc, cell = _joined(parts, 4)
        repeats = _repeats(doc, cell, digit, stretch)
        firsts = np.flatnonzero(~repeats)
        several = firsts[_in_several(digit[firsts], stretch[firsts])]
        recurring = np.unique(digit[several])
        note = np.where(repeats, REPEATS, COMPETES)
        note[several] = SPLIT
        # What is settled only passes through the next step, so it is spread evenly over it.
        digit = np.where(note == COMPETES, digit, doc * 31 + cell)
        stretch = np.where(note == COMPETES, stretch, 0)
        zeros = np.zeros(len(recurring), np.int64)
        for arrays in ([digit, stretch, doc, cell | note], [recurring, zeros, zeros, zeros + RECURS]):
            yield from _tables(["digit", "stretch", "doc", "cell"], arrays)

    return run


def _unpacked(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First window in the text and number of windows of packed cells."""
    first = cells >> (COUNT_BITS + NOTE_BITS) & ((1 << START_BITS) - 1)
    return first, (cells >> NOTE_BITS & ((1 << COUNT_BITS) - 1)) + 1


def settle(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare cells across tasks; returns those that are repeats or have to be split."""
    parts = []
    for rows in batches:
        passed = rows["cell"] & 3 >= REPEATS
        yield rows.loc[passed, ["doc", "cell"]]
        parts.append([rows.loc[~passed, c].to_numpy() for c in ("digit", "stretch", "doc", "cell")])
    digit, stretch, doc, cell = _joined(parts, 4)
    rival = cell & 3 == COMPETES
    recurs = np.isin(digit[rival], digit[~rival])
    digit, stretch, doc, cell = digit[rival], stretch[rival], doc[rival], cell[rival]
    repeats = _repeats(doc, cell, digit, stretch)
    split = ~repeats & (recurs | _in_several(digit, stretch))
    yield from _tables(["doc", "cell"], [doc[repeats], cell[repeats] | REPEATS])
    yield from _tables(["doc", "cell"], [doc[split], cell[split] | SPLIT])


def _union(cells: np.ndarray) -> list[tuple[int, int]]:
    """Maximal byte runs under the windows of packed cells."""
    first, count = _unpacked(np.sort(cells))
    end = np.maximum.accumulate(first + count - 1 + WINDOW)
    new = np.ones(len(first), bool)
    new[1:] = first[1:] > end[:-1]
    begins = np.flatnonzero(new)
    return list(zip(first[begins].tolist(), end[np.append(begins[1:], len(first)) - 1].tolist()))


def with_repeats_removed(docs: DataFrame) -> DataFrame:
    """``doc_id, removed, kept``: byte runs removed from each text, and the remaining bytes.

    A byte goes if a 100-byte string over it also starts earlier: in a smaller doc_id, or
    further ahead in the same text.  Strings never cross documents, and are judged on the input.
    ``removed`` is an array of ``{start, end}`` in bytes, end excluded.  Missing texts are
    empty.  Rows repeating a doc_id do not count as repeats of each other where their texts are
    equal; a missing doc_id comes after all others.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    data = whole_text().cast("binary")
    mark = F.xxhash64(data).bitwiseAND((1 << MARK_BITS) - 1).alias("mark")
    # Every pass reads the texts; they share this one shuffle, as no key can be null.
    texts = docs.select(sort_id().alias("doc"), mark, data.alias("data")).repartition(parts, "doc", "mark")

    def by_text(cells: DataFrame, note: int, name: str) -> DataFrame:
        mark = F.shiftright("cell", START_BITS + COUNT_BITS + NOTE_BITS).alias("mark")
        cells = cells.where(F.col("cell").bitwiseAND(3) == note)
        return cells.groupBy("doc", mark).agg(F.collect_set("cell").alias(name)).hint("shuffle_hash")

    told, repeats = None, None
    for block in (None, BLOCK, 1):
        asked = texts if told is None else texts.join(by_text(told, SPLIT, "split"), ["doc", "mark"])
        cells = asked.mapInPandas(cells_of(block), CELLS).repartition(parts, "digit")
        told = cells.mapInPandas(settle, "doc long, cell long")
        repeats = told if repeats is None else repeats.union(told)
    spans = by_text(repeats, REPEATS, "spans")

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            removed, kept = [], []
            for data, spans in zip(rows["data"], rows["spans"]):
                runs = _union(spans) if spans is not None else []
                edges = [0, *(edge for run in runs for edge in run), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"start": a, "end": b} for a, b in runs])
            yield pd.DataFrame({"doc_id": rows["doc"], "removed": removed, "kept": kept})

    return texts.join(spans.hint("shuffle_hash"), ["doc", "mark"], "left").mapInPandas(
        cut, "doc_id long, removed array<struct<start: long, end: long>>, kept binary"
    )


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: bytes, bytes removed, removed runs and the SHA-256 of what is left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    n_removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, run: n + run["end"] - run["start"])
    return with_repeats_removed(docs).select(
        "doc_id",
        (F.octet_length("kept") + n_removed).cast("bigint").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
