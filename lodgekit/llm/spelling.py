"""Spelling variants: group words that differ by one edit under their most frequent form.

One edit changes the letter counts of a word by at most two: a replaced letter takes one away and
adds another, an inserted or deleted letter changes one count.  Words are therefore points in
the space of letter counts, held in k-d trees per word length, and a word's near words are found
by range searches that skip every box further away than that.  Only for the words found is the
order of the letters compared.

The top of each tree only deals words to tasks: it is cut from a small sample, and a word is
sent to every top-level box within reach.  Below it each task builds the rest of the tree over all
its words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.llm.common import fold_ascii, staged, whole_text
from lodgekit.sources.tables import read_table

LETTERS = "a-zÀ-ÿ"  # after A-Z are lower-cased
FIRST_CODE, N_CODES = 0x61, 0x100 - 0x61

MIN_LETTERS = 6
MIN_COUNT = 5
# A form must be this many times as frequent as the words it stands for.
FORM_RATIO = 5
# One run in this many loses a letter before counting (see ``counted_words``).
MISSPELL_EVERY = 199

# Words of one length that a task holds on average, and the sampled words per such cell that
# place the cuts between them.  Both steer the balance only, never which words are found.
CELL_WORDS = 5_000
SAMPLE_PER_CELL = 50
LEAF_WORDS = 48
# Table entries compared at a time.
AT_ONCE = 1 << 22


def counted_words(docs: DataFrame, misspell_every: int = MISSPELL_EVERY) -> DataFrame:
    """``word, n``: frequent words of all texts, with a known share of misspelled runs.

    Runs of letters are lower-cased (A-Z only).  A run whose CRC-32 together with its ``doc_id``
    divides by ``misspell_every`` loses one letter, which plants misspellings that can be
    checked; a missing doc_id reads as nothing.  Words under ``MIN_LETTERS`` letters or
    ``MIN_COUNT`` occurrences are left out.
    """
    runs = F.regexp_extract_all(
        fold_ascii(whole_text()), F.lit(f"[{LETTERS}]{{{MIN_LETTERS},}}"), F.lit(0)
    )
    name = F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.col("run"))
    code = F.crc32(name.cast("binary"))
    at = (F.col("code") % F.char_length("run")).cast("int")
    shorter = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.char_length("run")))
    word = F.when(F.col("code") % misspell_every == 0, shorter).otherwise(F.col("run"))
    return (
        docs.select("doc_id", F.explode(runs).alias("run"))
        .select("run", code.alias("code"))
        .select(word.alias("word"))
        .where(F.char_length("word") >= MIN_LETTERS)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= MIN_COUNT)
    )


def letter_codes(words: Iterable[str]) -> np.ndarray:
    """One row per word of equal length, one byte per letter (all letters are Latin-1)."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each word."""
    rows = np.repeat(np.arange(len(codes)), codes.shape[1])
    places = rows * N_CODES + codes.ravel() - FIRST_CODE
    counts = np.bincount(places, minlength=len(codes) * N_CODES)
    return counts.reshape(-1, N_CODES).astype(np.int32)


def _cut(points: np.ndarray) -> tuple[int, int] | None:
    """The letter and count that split the points most evenly; none if all are equal."""
    spread = points.var(axis=0)
    letter = int(spread.argmax())
    if not spread[letter]:
        return None
    values = np.sort(points[:, letter])
    middle = values[len(values) // 2]
    # The last count of the left side, on the side of the middle value that leaves it smaller.
    below, upto = np.searchsorted(values, middle), np.searchsorted(values, middle, "right")
    if below and (upto == len(values) or len(values) - below - below < 2 * upto - len(values)):
        return letter, int(values[below - 1])
    return letter, int(middle)


class TopTree:
    """The upper boxes of a k-d tree over letter counts; the leaves are numbered cells."""

    def __init__(self, sample: np.ndarray, cells: int):
        self.cells = 0
        self.root = self._grow(sample, cells)

    def _grow(self, points: np.ndarray, cells: int):
        cut = _cut(points) if cells > 1 and len(points) > 1 else None
        if cut is None:
            self.cells += 1
            return self.cells - 1
        left = points[:, cut[0]] <= cut[1]
        share = min(cells - 1, max(1, round(cells * left.mean())))
        return (*cut, self._grow(points[left], share), self._grow(points[~left], cells - share))

    def reach(self, counts: np.ndarray, budget: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each cell with the rows that lie at most ``budget`` away from its box.

        A row moves over to the other side of a cut by changing that letter's count; on a path
        that cuts one letter several times only the largest change counts.
        """
        stack = [(self.root, np.arange(len(counts)), np.zeros_like(counts))]
        while stack:
            node, rows, moved = stack.pop()
            if not len(rows):
                continue
            if isinstance(node, int):
                yield node, rows
                continue
            letter, last, left, right = node
            here = counts[rows, letter]
            for child, need in ((left, here - last), (right, last + 1 - here)):
                now = moved.copy()
                now[:, letter] = np.maximum(now[:, letter], need)
                near = now.sum(axis=1) <= budget
                stack.append((child, rows[near], now[near]))


def search(points: np.ndarray, asked: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs ``(asked, point)`` whose letter counts differ by exactly ``distance``.

    Splits the points into a k-d tree on the way down and takes along only those of the asked rows
    that a box can hold a match for.
    """
    used = points.any(axis=0) | asked.any(axis=0)
    longest = max(points[0].sum(), asked[0].sum())
    small = np.int8 if 2 * longest < 128 else np.int32  # holds every distance
    points, asked = points[:, used].astype(small), asked[:, used].astype(small)
    stack = [(np.arange(len(points)), np.arange(len(asked)))]
    while stack:
        inside, rows = stack.pop()
        box = points[inside]
        low, high = box.min(axis=0), box.max(axis=0)
        some = asked[rows]
        rows = rows[np.abs(some - np.clip(some, low, high)).sum(axis=1, dtype=small) <= distance]
        if not len(rows):
            continue
        cut = _cut(box) if len(inside) > LEAF_WORDS else None
        if cut is not None:
            left = box[:, cut[0]] <= cut[1]
            stack += [(inside[left], rows), (inside[~left], rows)]
            continue
        for part in np.array_split(rows, len(rows) * len(inside) // AT_ONCE + 1):
            away = np.zeros((len(inside), len(part)), small)
            for theirs, ours in zip(np.ascontiguousarray(asked[part].T), box.T):
                away += np.abs(theirs - ours[:, None])
            place, which = np.nonzero(away == distance)
            yield part[which], inside[place]


def one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """True where two words of equal length differ in one place."""
    return (a != b).sum(axis=1) == 1


def one_inserted(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """True where the longer word is the shorter one with a letter inserted."""
    head = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    tail = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= short.shape[1]


def _top_trees(words: DataFrame, cell_words: int) -> dict[int, TopTree]:
    """A top-level tree per word length that has more words than one cell should hold."""
    sizes = words.groupBy("length").count().where(F.col("count") > cell_words)
    cells = {r["length"]: -(-r["count"] // cell_words) for r in sizes.collect()}
    if not cells:
        return {}
    share = F.create_map(*[F.lit(v) for k in cells for v in (k, cell_words // SAMPLE_PER_CELL or 1)])
    sample = words.where(F.pmod(F.xxhash64("word"), share[F.col("length")]) == 0).select("word", "length")
    drawn = sample.where(F.col("length").isin(list(cells))).toPandas().groupby("length")["word"]
    return {length: TopTree(letter_counts(letter_codes(w)), cells[length]) for length, w in drawn}


def near_words(words: DataFrame, cell_words: int = CELL_WORDS) -> DataFrame:
    """``word, near, near_n`` for all words one edit apart, each pair in both directions.

    ``words`` holds distinct ``word``s of the letters this module counts, and their number ``n``.
    """
    words = words.select("word", "n", F.char_length("word").alias("length"))
    trees = _top_trees(words, cell_words)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, same in batch.groupby("length"):
                word, n = same["word"].to_numpy(object), same["n"].to_numpy()
                counts = letter_counts(letter_codes(word))
                tree, next_tree = trees.get(length), trees.get(length + 1)

                def sent(rows: np.ndarray, cell: int | np.ndarray, asks: bool, more: int = 0) -> pd.DataFrame:
                    to = {"length": length + more, "cell": cell, "asks": asks}
                    return pd.DataFrame({"word": word[rows], "n": n[rows], **to})

                home = np.zeros(len(word), np.int64)
                for cell, rows in tree.reach(counts, 0) if tree else []:
                    home[rows] = cell
                everyone = np.arange(len(word))
                yield sent(everyone, home, False)
                # A pair of equal length is looked for in the later of its two cells only.
                for cell, rows in tree.reach(counts, 2) if tree else []:
                    yield sent(rows[home[rows] < cell], cell, True)
                for cell, rows in next_tree.reach(counts, 1) if next_tree else [(0, everyone)]:
                    yield sent(rows, cell, True, 1)

    def match(group: pd.DataFrame) -> pd.DataFrame:
        own = group[~group["asks"]]
        found = []
        if len(own):
            length = int(own["length"].iloc[0])
            codes = letter_codes(own["word"])
            counts = letter_counts(codes)
            asking = group[group["asks"]]
            size = asking["word"].str.len()
            for rows, distance, check in (
                (own, 2, one_replaced),
                (asking[size == length], 2, one_replaced),
                (asking[size < length], 1, one_inserted),
            ):
                if not len(rows):
                    continue
                asked = codes if rows is own else letter_codes(rows["word"])
                for a, b in search(counts, counts if rows is own else letter_counts(asked), distance):
                    if rows is own:
                        a, b = a[a < b], b[a < b]
                    good = check(asked[a], codes[b])
                    found.append((rows.iloc[a[good]], own.iloc[b[good]]))
        pairs = [pair for one_way in found for pair in (one_way, one_way[::-1])]
        columns = {"word": (0, "word"), "near": (1, "word"), "near_n": (1, "n")}
        return pd.DataFrame(
            {name: [v for pair in pairs for v in pair[side][of]] for name, (side, of) in columns.items()},
            dtype=object,
        )

    dealt = words.mapInPandas(deal, "word string, n long, length int, cell long, asks boolean")
    # Few bytes but much work: a stated number of partitions keeps them from being merged.
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = dealt.repartition(max(tasks, sum(t.cells for t in trees.values())), "length", "cell")
    return dealt.groupBy("length", "cell").applyInPandas(match, "word string, near string, near_n long")


def _is_form(near_n: Column, n: Column) -> Column:
    return near_n >= FORM_RATIO * n


def spelling_groups(words: DataFrame, cell_words: int = CELL_WORDS) -> DataFrame:
    """Every word of ``words (word, n)`` with its form and the root its forms lead to.

    Returns ``word, form, root, n, n_near, form_n``.  ``form`` is the most frequent near word
    (ties: the first in code-point order) if it is ``FORM_RATIO`` times as frequent as the word,
    else null, and ``n_near`` counts the near words.  An empty table gives an empty result.
    """
    words = staged(words, "words")
    first = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near"))).alias("first")
    near = near_words(words, cell_words).groupBy("word").agg(first, F.count("*").alias("n_near"))
    best = -F.col("first.order")
    has_form = _is_form(best, F.col("n"))
    formed = staged(
        words.join(near, "word", "left").select(
            "word",
            F.when(has_form, F.col("first.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(has_form, best).alias("form_n"),
        ),
        "forms",
    )
    # Each step doubles how far a word sees along its forms.  Counts grow with every form, so
    # there are no circles and only a few steps.
    links = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while not links.isEmpty():
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = staged(links.join(onward, "root", "left").select("word", "root", "next"), "roots")
        links = stepped.select("word", F.coalesce("next", "root").alias("root"))
        if stepped.where("next is not null").isEmpty():
            break
    return formed.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling groups of the frequent words of all documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return spelling_groups(counted_words(docs))
