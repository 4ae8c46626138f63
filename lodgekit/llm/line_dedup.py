"""Line de-duplication: keep a repeated line only in the first document that holds it.

Lines are compared by a key (white space stripped at both ends, A-Z lower-cased), reduced to a
128-bit hash with the document and position it came from; the text itself is never sorted.
The hashes are range-partitioned and sorted by document and position inside each key, so one
pass streams past the first occurrence of every key and marks the later ones.  What returns to
each document is a run-length compressed bitmap of its lines, applied in place.

A line that a large share of all documents holds would put its whole key into one range.  A
frequency sketch finds the few such keys first; their first document comes from an ordinary
aggregate, which combines inside each task, and their rows are spread over many ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgekit.llm.common import WHITE_SPACE, fold_ascii, replace_text, sort_id, staged, whole_text
from lodgekit.sources.tables import read_table

MIN_KEY_CHARS = 10
# A key is spread over ranges if it holds at least this share of all keyed lines, so at most
# 1 / FREQUENT_SHARE keys are; the sketch tracks ten times as many to find them all.
FREQUENT_SHARE = 0.001
SPREAD = 256

_ROW = ["_doc", "_digest"]


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _identified(docs: DataFrame) -> DataFrame:
    """Documents with a row identity that also tells apart rows repeating a doc_id."""
    return docs.withColumns({"_doc": sort_id(), "_digest": F.xxhash64(whole_text())})


def keyed_lines(docs: DataFrame, min_key_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """One row per line long enough to compare: row identity, position and 128-bit key hash."""
    lines = _identified(docs).select(*_ROW, F.posexplode(_lines(whole_text())).alias("pos", "line"))
    return (
        lines.select(*_ROW, "pos", F.trim("line", F.lit(WHITE_SPACE)).alias("line"))
        .where(F.char_length("line") >= min_key_chars)
        .select(*_ROW, "pos", fold_ascii(F.col("line")).alias("key"))
        .select(*_ROW, "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )


def _frequent_firsts(keys: DataFrame) -> DataFrame:
    """First document of each very frequent key: at most ``1 / FREQUENT_SHARE`` rows."""
    tracked = round(1 / FREQUENT_SHARE)
    top = keys.agg(
        F.expr(f"approx_top_k(h1, {tracked}, {10 * tracked})").alias("top"), F.count("*").alias("n")
    )
    frequent = top.select(F.explode("top").alias("t"), "n").where(
        F.col("t.count") >= F.greatest(F.lit(2), F.col("n") * FREQUENT_SHARE)
    )
    return (
        keys.join(F.broadcast(frequent.select(F.col("t.item").alias("h1"))), "h1", "left_semi")
        .groupBy("h1", "h2")
        .agg(F.min("_doc").alias("frequent_first"))
    )


def _runs(positions: Column) -> Column:
    """Run-length form of a sorted position array: ``array<struct<start, end>>``, end included."""
    starts = F.filter(
        positions, lambda x, i: F.coalesce(F.get(positions, i - 1) != x - 1, F.lit(True))
    )
    ends = F.filter(
        positions, lambda x, i: F.coalesce(F.get(positions, i + 1) != x + 1, F.lit(True))
    )
    return F.arrays_zip(starts.alias("start"), ends.alias("end"))


def dropped_lines(docs: DataFrame, min_key_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """The lines each document loses, as a compressed bitmap.

    Returns ``_doc, _digest`` (the row identity) and ``dropped array<struct<start, end>>``, the
    zero runs of the document's keep bitmap.  Documents that keep every line have no row.
    """
    keys = staged(keyed_lines(docs, min_key_chars), "line-keys")
    firsts = _frequent_firsts(keys)
    rows = keys.join(F.broadcast(firsts), ["h1", "h2"], "left").withColumn(
        "spread",
        F.when(F.col("frequent_first").isNotNull(), F.pmod(F.hash("_doc"), F.lit(SPREAD))).otherwise(0),
    )
    group = ["h1", "h2", "spread"]
    ordered = rows.repartitionByRange(*group).sortWithinPartitions(*group, "_doc", "pos")
    so_far = Window.partitionBy(*group).orderBy("_doc", "pos")
    first = F.coalesce("frequent_first", F.first("_doc").over(so_far))
    return (
        ordered.withColumn("first", first)
        .where("_doc > first")
        .groupBy(*_ROW)
        .agg(F.array_sort(F.collect_set("pos")).alias("positions"))
        .select(*_ROW, _runs(F.col("positions")).alias("dropped"))
    )


def _kept_text(text: Column, dropped: Column) -> Column:
    """The lines outside the dropped runs, joined again."""
    lines, runs = _lines(text), F.size(dropped)

    def between(i: Column) -> Column:
        start = F.coalesce(F.get(dropped, i - 1)["end"] + 1, F.lit(0))
        end = F.coalesce(F.get(dropped, i)["start"], F.size(lines))
        return F.slice(lines, start + 1, end - start)

    return F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), runs), between)), "\n")


def with_kept_lines(docs: DataFrame, min_key_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """``docs`` plus ``n_lines``, ``n_dropped`` and ``kept_text``.

    A key of at least ``min_key_chars`` code points that two or more documents hold keeps its
    lines only in the smallest doc_id; there all of them stay, repeats included.  Shorter and
    unshared lines stay everywhere.  A missing or empty text is one empty line.  Rows repeating
    a doc_id count as the same document, and a missing doc_id as one document after all others.
    """
    # Only the texts move here, hashed by document; the bitmaps are the side held in memory.
    bitmaps = dropped_lines(docs, min_key_chars).hint("shuffle_hash")
    joined = _identified(docs).join(bitmaps, _ROW, "left")
    text, dropped = whole_text(), F.col("dropped")
    n_dropped = F.aggregate(dropped, F.lit(0), lambda n, run: n + run["end"] - run["start"] + 1)
    return joined.withColumns(
        {
            "n_lines": (F.char_length(text) - F.char_length(F.replace(text, F.lit("\n"))) + 1).cast("bigint"),
            "n_dropped": F.coalesce(n_dropped, F.lit(0)).cast("bigint"),
            "kept_text": F.when(dropped.isNull(), text).otherwise(_kept_text(text, dropped)),
        }
    ).drop(*_ROW, "dropped")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines gone from their texts; every document stays."""
    kept = with_kept_lines(docs)
    return replace_text(kept, F.col("kept_text")).select(*docs.columns)


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: lines before, lines dropped and the SHA-256 of the text that is left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_kept_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )
