"""Token store: documents as raw token ids on disk, with constant-time access by doc_id.

The store is a folder of shards in ascending doc_id order.  A shard is two files:

* ``<name>.ids``: the token ids of its documents one after the other, little-endian unsigned
  integers of 2 bytes if the vocabulary fits, else 4, and nothing else;
* ``<name>.index``: NumPy arrays, one after the other: sizes and bits of a minimal perfect hash
  over the shard's keys; per key number a fingerprint of the key and its first document; and
  the place in the ids file where each document starts.

A lookup hashes the key to its number, compares the fingerprint, and reads one stretch of ids.
The manifest, one row per shard, says which files count: tasks write under names of their own
and report them, so a task that ran twice leaves a file nobody reads.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from lodgekit.config import output_path
from lodgekit.llm.common import sort_id, staged
from lodgekit.llm.perfect_hash import PerfectHash, mixed
from lodgekit.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
FINGERPRINT_SEED = 1000

# Words remembered per Python worker, and characters handed to the tokenizer at a time.
REMEMBERED = 1_000_000
CHARS_AT_ONCE = 1_000_000

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

MANIFEST = "shard int, name string, first_id long, last_id long, n_docs long, n_tokens long"


class WordEncoder:
    """Encodes texts with a tokenizer that folds case and never joins text across spaces.

    Distinct words go through the tokenizer once and are remembered as packed ids.  A mark after a
    word's last letter is always a token of its own, so words are learned without it.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        special = self._tokenizer.get_added_tokens_decoder()
        self._special = [token.content.encode().translate(_LOWER) for token in special.values()]
        # One special token stands between the words that are learned together.
        self._break_id, self._break = next((i, token.content) for i, token in special.items())
        # Lower-case ASCII letters pass the normaliser unchanged and are never split, so such words
        # go straight to the merges; the last token of each is marked as the end of a word.
        self._letters = Tokenizer.from_str(definition)
        self._letters.normalizer, self._letters.pre_tokenizer = None, WhitespaceSplit()
        suffix = self._letters.model.end_of_word_suffix
        self._ends = np.zeros(self._tokenizer.get_vocab_size(), bool)
        self._ends[[i for token, i in self._tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self._marks = {mark: self._whole(mark.decode()) for mark in (b".", b",", b";", b":", b"!", b"?")}
        self._words: dict[bytes, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Packed token ids of ``text``; special tokens count only where the text spells them out."""
        folded = text.encode("utf-8", "replace").translate(_LOWER)
        if any(token in folded for token in self._special):
            return self._whole(text)
        words = folded.split(b" ")
        if len(self._words) > REMEMBERED:
            self._words = {}
        self._learn(set(words).difference(self._words))
        return b"".join(map(self._words.__getitem__, words))

    def _whole(self, text: str) -> bytes:
        return self._ids(self._tokenizer, text).tobytes()

    def _ids(self, tokenizer: Tokenizer, text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)

    def _remember(self, words: list[bytes], ids: np.ndarray, starts: Iterable[int], ends: Iterable[int]) -> None:
        packed, width = ids.tobytes(), self.dtype.itemsize
        starts, ends = (np.array(list(at), np.int64) * width for at in (starts, ends))
        self._words.update((w, packed[a:b]) for w, a, b in zip(words, starts.tolist(), ends.tolist()))

    def _learn(self, words: set[bytes]) -> None:
        known = self._words
        letters = {word for word in words if word.isalpha()}
        others = words - letters
        marked = [word for word in others if word[-1:] in self._marks and word[-2:-1].isalpha()]
        others.difference_update(marked)
        for stem in {word[:-1] for word in marked}.difference(known):
            (letters if stem.isalpha() else others).add(stem)
        for part in _portions(letters):
            ids = self._ids(self._letters, b" ".join(part).decode())
            ends = np.flatnonzero(self._ends[ids]) + 1
            self._remember(part, ids, [0, *ends[:-1]], ends)
        for part in _portions(others):
            ids = self._ids(self._tokenizer, self._break.join([stem.decode() for stem in part]))
            breaks = np.flatnonzero(ids == self._break_id)
            self._remember(part, ids, [0, *(breaks + 1)], [*breaks, len(ids)])
        known.update((word, known[word[:-1]] + self._marks[word[-1:]]) for word in marked)


def _portions(words: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Words in lists of about ``CHARS_AT_ONCE`` characters."""
    part, size = [], 0
    for word in words:
        part.append(word)
        size += len(word) + 1
        if size >= CHARS_AT_ONCE:
            yield part
            part, size = [], 0
    if part:
        yield part


_encoders: dict[str, WordEncoder] = {}


def _encoder(definition: str) -> WordEncoder:
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = WordEncoder(definition)
    return _encoders[definition]


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder: a local path or a ``scheme://`` address."""
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else os.path.abspath(folder))


def _write_index(out, doc_ids: np.ndarray, starts: np.ndarray) -> None:
    keys, first = np.unique(doc_ids, return_index=True)
    hashed = PerfectHash.build(keys)
    number = hashed.numbers(keys)
    prints, firsts = np.zeros(len(keys), np.uint32), np.zeros(len(keys), np.int64)
    prints[number] = mixed(keys, FINGERPRINT_SEED).astype(np.uint32)
    firsts[number] = first
    for array in (hashed.sizes, hashed.words, prints, firsts, starts):
        np.save(out, array)


@dataclass
class Shard:
    """One shard opened for lookups; only the index is held in memory."""

    hashed: PerfectHash
    prints: np.ndarray
    firsts: np.ndarray
    starts: np.ndarray
    ids: object
    dtype: np.dtype

    @classmethod
    def open(cls, folder: str, name: str, dtype: str) -> Shard:
        system, path = _open(folder)
        with system.open_input_file(f"{path}/{name}.index") as index:
            sizes, words, prints, firsts, starts = (np.load(index) for _ in range(5))
        ids = system.open_input_file(f"{path}/{name}.ids")
        return cls(PerfectHash(sizes, words), prints, firsts, starts, ids, np.dtype(dtype))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Number of each key's first document in this shard, or -1 if the shard has none."""
        number = self.hashed.numbers(keys)
        known = number >= 0
        known[known] = self.prints[number[known]] == mixed(keys[known], FINGERPRINT_SEED).astype(np.uint32)
        return np.where(known, self.firsts[number] if len(self.firsts) else -1, -1)

    def read(self, document: int) -> np.ndarray:
        """Token ids of the shard's n-th document."""
        start, end = self.starts[document : document + 2].tolist()
        width = self.dtype.itemsize
        self.ids.seek(start * width)
        return np.frombuffer(self.ids.read((end - start) * width), self.dtype)


@dataclass(frozen=True)
class TokenStore:
    """A written store: its folder, the type of its ids and its manifest."""

    folder: str
    dtype: str
    manifest: DataFrame


def write_store(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID) -> TokenStore:
    """Encode every text and write the store to ``folder``.

    Documents are range-partitioned by doc_id, so shards follow each other in id order, and
    each task streams its documents to one file.  Missing and empty texts hold only
    ``end_id``.  Rows repeating a doc_id are stored one after the other under one key; a
    missing doc_id is stored last.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        held = spark.sparkContext.broadcast(file.read())
    dtype = WordEncoder(held.value).dtype

    def write(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, name = _encoder(held.value), uuid.uuid4().hex
        system, path = _open(folder)
        system.create_dir(path, recursive=True)
        end = np.array([end_id], encoder.dtype).tobytes()
        doc_ids, sizes = [], [0]
        with system.open_output_stream(f"{path}/{name}.ids") as out:
            for batch in batches:
                doc_ids.append(batch["doc_id"].to_numpy())
                for text in batch["text"]:
                    ids = encoder.encode(text or "") + end
                    sizes.append(len(ids) // encoder.dtype.itemsize)
                    out.write(ids)
        if len(sizes) == 1:
            return
        keys, starts = np.concatenate(doc_ids), np.cumsum(sizes, dtype=np.int64)
        with system.open_output_stream(f"{path}/{name}.index") as out:
            _write_index(out, keys, starts)
        shard = TaskContext.get().partitionId()
        row = (shard, name, int(keys[0]), int(keys[-1]), len(keys), int(starts[-1]))
        yield pd.DataFrame([row], columns=["shard", "name", "first_id", "last_id", "n_docs", "n_tokens"])

    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        docs.select(sort_id().alias("doc_id"), "text")
        .repartitionByRange(shards, "doc_id")
        .sortWithinPartitions("doc_id")
    )
    return TokenStore(folder, dtype.str, staged(ordered.mapInPandas(write, MANIFEST), "token-shards"))


def look_up(store: TokenStore, keys: DataFrame) -> DataFrame:
    """What the store holds for each ``doc_id`` of ``keys``, read from its files.

    Returns ``doc_id, start, n_tokens, ids_crc32``: the ids of all documents before it, its own,
    and the CRC-32 of its ids as little-endian unsigned 32-bit integers.  A key met several
    times is answered with its stored documents in turn; unknown keys have no row.
    """
    folder, dtype = store.folder, store.dtype
    # One row per shard, so at most as many as tasks wrote the store.
    shards = sorted(tuple(row) for row in store.manifest.collect())
    last_ids = np.array([shard[3] for shard in shards], np.int64)
    before = np.concatenate([[0], np.cumsum([shard[5] for shard in shards], dtype=np.int64)])

    def route(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = np.searchsorted(last_ids, batch["doc_id"].to_numpy())
            yield batch.assign(at=at)[at < len(last_ids)]

    def read(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        shard = Shard.open(folder, shards[key[0]][1], dtype)
        rows = rows[["doc_id"]].sort_values("doc_id", ignore_index=True)
        rows["document"] = shard.find(rows["doc_id"].to_numpy()) + rows.groupby("doc_id").cumcount()
        found = []
        for doc_id, document in rows[rows["document"] >= 0].itertuples(index=False):
            ids = shard.read(document)
            start = int(before[key[0]] + shard.starts[document])
            found.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
        return pd.DataFrame(found, columns=["doc_id", "start", "n_tokens", "ids_crc32"])

    routed = keys.select(sort_id().alias("doc_id")).mapInPandas(route, "doc_id long, at long")
    # Keys are few bytes but many reads, so they are spread by shard rather than by size.
    parts = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return routed.repartition(parts, "at").groupBy("at").applyInPandas(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def token_store(
    spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Write all documents to a new store in the shared folder and read each one back by key."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    store = write_store(docs, output_path(spark, "corpus", f"tokens-{uuid.uuid4().hex}"), tokenizer_file)
    return look_up(store, docs)
