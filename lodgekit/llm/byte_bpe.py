"""Byte-level BPE: encode texts to token ids with a rank file, and decode them back.

A text is split by a pattern and every match is merged on its own, always the pair with the
lowest rank and, among equals, the leftmost.  A segment tree over the match's byte positions
holds the lowest pair rank of every span, so its root names the next merge and a merge updates
three leaves and their ancestors.  Matches of similar length are merged side by side, one row
of arrays each, and frequent matches are looked up instead of merged again.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession

from lodgekit.sources.tables import read_table

# The split pattern published with the rank file.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Matches and words remembered per Python worker before the memory is started afresh.
REMEMBERED = 600_000
# Characters split at a time and array cells merged at a time; both bound memory.
CHARS_AT_ONCE = 2_000_000
CELLS_AT_ONCE = 1 << 18

_NONE = np.int64(1) << 62

# Every white-space character with a space behind it.
_WHITE_THEN_SPACE = [
    chr(c) + " " for c in (*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBpe:
    """Encoder and decoder for one vocabulary, in which every single byte is a token."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._split = regex.compile(pattern).findall
        self._seen: dict[str, tuple[int, ...]] = {}
        self._words: dict[str, tuple[int, ...]] = {}
        self._byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = sorted(
            (ranks[token[:i]] << 32 | ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        )
        self._pairs, self._merged = np.array(pairs, np.int64).reshape(-1, 2).T.copy()

    def encode_batch(self, texts: list[str]) -> Iterator[list[int]]:
        """Token ids of each text, in order."""
        at = 0
        while at < len(texts):
            end, chars = at, 0
            while end < len(texts) and (end == at or chars + len(texts[end]) <= CHARS_AT_ONCE):
                chars += len(texts[end])
                end += 1
            yield from self._encode(texts[at:end])
            at = end

    def _encode(self, texts: list[str]) -> Iterator[list[int]]:
        """A match never runs across a space that follows a visible character.

        So such a text is cut there, and words seen before need not be split again.
        """
        if len(self._seen) + len(self._words) > REMEMBERED:
            self._seen, self._words = {}, {}
        cut = [t.split(" ") if not any(map(t.__contains__, _WHITE_THEN_SPACE)) else [t] for t in texts]
        heads = [self._split(words[0]) for words in cut]
        self._learn(set(chain.from_iterable(heads)))
        words = self._learn_words(set(chain.from_iterable(words[1:] for words in cut)))
        known = self._seen
        for head, (_, *rest) in zip(heads, cut):
            parts = chain(map(known.__getitem__, head), map(words.__getitem__, rest))
            yield list(chain.from_iterable(parts))

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def _learn_words(self, words: set[str]) -> dict[str, tuple[int, ...]]:
        """Remember the ids of words as they are encoded after a space.

        A word of letters is one match together with its space, and a single mark, digit or
        line end behind it is the next; only other words need the pattern.
        """
        new = words - self._words.keys()
        stems = {word: word if word.isalpha() else word[:-1] for word in new}
        plain = {word: stem for word, stem in stems.items() if stem.isalpha()}
        self._words.update(self._merged_ids({s: f" {s}" for s in plain.values() if s not in self._words}))
        split = {word: self._split(f" {word}") for word in new - plain.keys()}
        self._learn({word[-1] for word, stem in plain.items() if word is not stem})
        self._learn(set(chain.from_iterable(split.values())))
        known, ids = self._words, self._seen.__getitem__
        known.update({w: known[stem] + ids(w[-1]) for w, stem in plain.items() if w is not stem})
        known.update({w: tuple(chain.from_iterable(map(ids, matches))) for w, matches in split.items()})
        return known

    def _learn(self, matches: set[str]) -> None:
        self._seen.update(self._merged_ids({match: match for match in matches - self._seen.keys()}))

    def _merged_ids(self, matches: dict[str, str]) -> dict[str, tuple[int, ...]]:
        """Token ids of each match, under its name."""
        found: dict[str, tuple[int, ...]] = {}
        by_size: dict[int, list[tuple[str, bytes]]] = {}
        for name, match in matches.items():
            data = match.encode("utf-8", "surrogatepass")
            if (rank := self.ranks.get(data)) is not None:
                found[name] = (rank,)
            else:
                by_size.setdefault(max(2, (len(data) - 1).bit_length()), []).append((name, data))
        for bits, group in by_size.items():
            step = max(1, CELLS_AT_ONCE >> bits)
            for at in range(0, len(group), step):
                part = group[at : at + step]
                merged = self._merge([data for _, data in part], 1 << bits)
                found.update(zip((name for name, _ in part), merged))
        return found

    def _rank(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """Tree keys of pairs: the merged rank, then the position, so ties go to the left."""
        pair = left << 32 | right
        found = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
        known = (self._pairs[found] == pair) & (left >= 0) & (right >= 0)
        return np.where(known, self._merged[found] * width + at, _NONE)

    def _merge(self, pieces: list[bytes], width: int) -> list[tuple[int, ...]]:
        """Merge pieces of at most ``width`` (a power of two) bytes, all side by side."""
        n = len(pieces)
        sizes = np.fromiter(map(len, pieces), np.int64, n)
        data = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8)
        places = np.arange(width)
        # One more column on the right stands for the end; -1 marks cells without a token.
        tokens = np.full((n, width + 1), -1, np.int64)
        tokens[:, :width] = np.where(
            places < sizes[:, None], self._byte_ids[data].reshape(n, width), -1
        )
        after = np.tile(np.arange(1, width + 2), (n, 1))
        before = np.tile(np.arange(-1, width), (n, 1))
        tree = np.full((n, 2 * width), _NONE, np.int64)
        tree[:, width:] = self._rank(tokens[:, :-1], tokens[:, 1:], places, width)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = tree[:, level : 2 * level].reshape(n, -1, 2).min(axis=2)
            level //= 2

        def update(rows: np.ndarray, at: np.ndarray, keys: np.ndarray) -> None:
            node = at + width
            tree[rows, node] = keys
            while node[0] > 1:
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

        rows = np.flatnonzero(tree[:, 1] != _NONE)
        while len(rows):
            rank, at = np.divmod(tree[rows, 1], width)
            gone = after[rows, at]
            right = after[rows, gone]
            tokens[rows, at], tokens[rows, gone] = rank, -1
            after[rows, at] = right
            before[rows, np.minimum(right, width)] = at
            update(rows, gone, np.full(len(rows), _NONE))
            beyond = tokens[rows, np.minimum(right, width)]
            update(rows, at, self._rank(rank, beyond, at, width))
            left = before[rows, at]
            inner = left >= 0
            if inner.any():
                r, l = rows[inner], left[inner]
                update(r, l, self._rank(tokens[r, l], rank[inner], l, width))
            rows = rows[tree[rows, 1] != _NONE]
        live = tokens >= 0
        ids, ends = tokens[live].tolist(), np.cumsum(live.sum(axis=1)).tolist()
        return [tuple(ids[a:b]) for a, b in zip([0, *ends], ends)]


_loaded: dict[str, ByteBpe] = {}


def _vocabulary(spark: SparkSession, path: str):
    """A function that gives tasks the coder for a rank file, built once per Python worker.

    The file, about a megabyte for 50,000 tokens, is read here and broadcast, so it need not
    exist on the executors.
    """
    ranks = read_ranks(path)
    name = hashlib.sha256(repr(ranks).encode()).hexdigest()
    held = spark.sparkContext.broadcast(ranks)

    def coder() -> ByteBpe:
        if name not in _loaded:
            _loaded[name] = ByteBpe(held.value)
        return _loaded[name]

    return coder


def _rank_file(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def _texts(batch: pd.DataFrame) -> list[str]:
    return [text or "" for text in batch["text"]]


def _parts(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """A batch in pieces of about ``CHARS_AT_ONCE`` characters, at least one row each."""
    sizes = np.cumsum([len(text or "") for text in batch["text"]]) // CHARS_AT_ONCE
    for _, part in batch.groupby(sizes, sort=False):
        yield part


def encoded(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """``doc_id``, ``token_ids array<int>`` and ``text`` as it reads when decoded from the ids.

    Whole texts, no special tokens.  A missing or empty text has no tokens and decodes to an
    empty one.  One row in, one row out.
    """
    coder = _vocabulary(docs.sparkSession, _rank_file(rank_file))

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = coder()
        for part in (part for batch in batches for part in _parts(batch)):
            ids = [np.array(i, np.int32) for i in bpe.encode_batch(_texts(part))]
            texts = [bpe.decode(i.tolist()).decode("utf-8", "replace") for i in ids]
            yield pd.DataFrame({"doc_id": part["doc_id"], "token_ids": ids, "text": texts})

    schema = "doc_id long, token_ids array<int>, text string"
    return docs.select("doc_id", "text").mapInPandas(run, schema)


def round_trip_digests(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Encode every text, decode the ids, and return the count and both digests.

    The ids stay inside the task: only digests come back.
    """
    coder = _vocabulary(docs.sparkSession, _rank_file(rank_file))

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = coder()
        names = {rank: str(rank) for rank in bpe.tokens}
        for batch in batches:
            rows = [
                (
                    len(ids),
                    hashlib.sha256(",".join(map(names.__getitem__, ids)).encode()).hexdigest(),
                    hashlib.sha256(bpe.decode(ids)).hexdigest(),
                )
                for ids in bpe.encode_batch(_texts(batch))
            ]
            digests = pd.DataFrame(rows, batch.index, ["n_tokens", "ids_sha256", "decoded_sha256"])
            yield pd.concat([batch[["doc_id"]], digests], axis=1)

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def byte_bpe_round_trip(
    spark: SparkSession, tables_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded text, per document."""
    return round_trip_digests(read_table(spark, tables_dir, "documents"), rank_file)
