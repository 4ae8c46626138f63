"""Quality rules: clean a text line by line, then reject it if too much of it was lost.

Every line is judged alone.  It fails if it is navigation (many separators between few words),
symbol noise, shouting, one word said over and over, a boilerplate notice, or a long line
without a single sentence end.
Failing lines are removed, and a document that loses more than a set share of its words to them
is rejected, because what is left no longer reads as the page did.  Fixed base rules on length
and repetition reject a document before the line rules are asked.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.llm.common import WHITE_SPACE, replace_text
from lodgekit.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
SEPARATORS = "|>»·•"
# Characters with the Unicode property Sentence_Terminal, as code points and ranges.
SENTENCE_TERMINAL = (
    "0021 002E 003F 0589 061D-061F 06D4 0700-0702 07F9 0837 0839 083D-083E 0964-0965 104A-104B "
    "1362 1367-1368 166E 1735-1736 1803 1809 1944-1945 1AA8-1AAB 1B5A-1B5B 1B5E-1B5F 1B7D-1B7E "
    "1C3B-1C3C 1C7E-1C7F 203C-203D 2047-2049 2E2E 2E3C 2E53-2E54 3002 A4FF A60E-A60F A6F3 A6F7 "
    "A876-A877 A8CE-A8CF A92F A9C8-A9C9 AA5D-AA5F AAF0-AAF1 ABEB FE52 FE56-FE57 FF01 FF0E FF1F "
    "FF61 10A56-10A57 10F55-10F59 10F86-10F89 11047-11048 110BE-110C1 11141-11143 111C5-111C6 "
    "111CD 111DE-111DF 11238-11239 1123B-1123C 112A9 1144B-1144C 115C2-115C3 115C9-115D7 "
    "11641-11642 1173C-1173E 11944 11946 11A42-11A43 11A9B-11A9C 11C41-11C42 11EF7-11EF8 "
    "16A6E-16A6F 16AF5 16B37-16B38 16B44 16E98 1BC9F 1DA88"
)
# The ellipsis, the Tibetan shads and the Khmer full stops end sentences too.
SENTENCE_END = re.compile(
    "[…\u0f0d-\u0f11\u17d4\u17d5"
    + "".join("-".join(re.escape(chr(int(c, 16))) for c in r.split("-")) for r in SENTENCE_TERMINAL.split())
    + "]"
)

# Notices that web pages repeat around their content.
BOILERPLATE = re.compile(
    r"all rights reserved|cookies? policy|(?:accept|uses?|enable) (?:all )?cookies|"
    r"enable javascript|privacy policy|terms of (?:use|service)|lorem ipsum|click here|"
    r"(?:sign up|subscribe) (?:for|to) (?:our|the)|log ?in to (?:comment|reply)|"
    r"back to top|skip to (?:main )?content",
    re.IGNORECASE,
)

MIN_WORDS = 20
WINDOW_WORDS = 8
MAX_REPEATED_PERCENT = 30


@dataclass(frozen=True)
class LineRules:
    """Thresholds of the line rules; shares are per word of the line."""

    separator_share: float = 0.3
    symbol_share: float = 0.5
    capital_share: float = 0.7
    stutter_share: float = 0.5
    judged_words: int = 5
    unpunctuated_words: int = 30
    boilerplate_words: int = 25
    max_lost_share: float = 0.4


def failed_rule(line: str, rules: LineRules = LineRules()) -> str | None:
    """The first rule a line fails, or None.  Lines without words pass: they cost nothing."""
    words = line.split()
    n_words = len(words)
    if n_words == 0:
        return None
    if n_words <= rules.boilerplate_words and BOILERPLATE.search(line):
        return "boilerplate"
    if n_words < rules.judged_words:
        return None
    if sum(map(line.count, SEPARATORS)) > rules.separator_share * n_words:
        return "navigation"
    if sum(map(line.count, SYMBOLS)) > rules.symbol_share * n_words:
        return "symbols"
    if line.isupper() or _capital_share(line) > rules.capital_share:
        return "shouting"
    if sum(map(str.__eq__, words, words[1:])) > rules.stutter_share * n_words:
        return "stutter"
    if n_words >= rules.unpunctuated_words and not SENTENCE_END.search(line):
        return "punctuation"
    return None


def _capital_share(line: str) -> float:
    """Share of capitals among cased letters; unwritten for lines that start with a small one."""
    lower = line.lower()
    cased = sum(a != b for a, b in zip(line.upper(), lower)) if len(lower) == len(line) else 0
    return sum(a != b for a, b in zip(line, lower)) / cased if cased else 0.0


def clean_lines(text: str, rules: LineRules = LineRules()) -> tuple[str, float]:
    """The text without failing lines, and the share of its words they held."""
    lines = text.split("\n")
    failed = [failed_rule(line, rules) is not None for line in lines]
    if not any(failed):
        return text, 0.0
    lost = sum(len(line.split()) for line, bad in zip(lines, failed) if bad)
    return "\n".join(l for l, bad in zip(lines, failed) if not bad), lost / len(text.split())


def repeated_window_words(words: list, size: int = WINDOW_WORDS) -> int:
    """Words inside any ``size``-word window (a power of two) that occurs twice or more.

    Windows are numbered by doubling: equal pairs of equal halves get equal numbers, so the
    comparison is exact and takes ``log2(size)`` sorts.
    """
    if len(words) <= size:
        return 0
    number: dict = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    if len(number) == len(words):
        return 0
    width = 1
    while width < size:
        ids = np.unique(ids[:-width] * (ids.max() + 1) + ids[width:], return_inverse=True)[1]
        width *= 2
    repeated = np.flatnonzero(np.bincount(ids)[ids] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + size, -1)
    return int((np.cumsum(edges[:-1]) > 0).sum())


def judge(text: str | None, rules: LineRules = LineRules()) -> tuple:
    """Counts, base verdict, final verdict and cleaned text of one document.

    A missing text is empty: it has no words, so it fails the base rules.
    """
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    n_words = len(words)
    seen: set[str] = set()
    n_dup_lines = 0
    for line in text.split("\n"):
        if line in seen:
            n_dup_lines += 1
        elif line.strip(WHITE_SPACE):
            seen.add(line)
    n_repeat = repeated_window_words(words)
    base_failed = n_words < MIN_WORDS or 100 * n_repeat > MAX_REPEATED_PERCENT * n_words
    cleaned, lost = clean_lines(text, rules)
    return (
        n_words,
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        n_dup_lines,
        n_repeat,
        base_failed,
        not base_failed and lost <= rules.max_lost_share,
        cleaned,
    )


VERDICTS = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
    "base_failed": "boolean",
    "kept": "boolean",
}


def judged(docs: DataFrame, rules: LineRules = LineRules(), with_text: bool = True) -> DataFrame:
    """``docs`` plus the columns of ``VERDICTS`` and, unless turned off, ``clean_text``.

    One row in, one row out, in one pass without a shuffle.  ``text`` itself is returned
    only with ``clean_text``.  Input columns named like a verdict are replaced.
    """
    names = [*VERDICTS, "clean_text"]
    carried = [c for c in docs.columns if c not in names and (with_text or c != "text")]
    added = names if with_text else names[:-1]

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [judge(text, rules)[: len(added)] for text in batch["text"]]
            yield pd.concat([batch[carried], pd.DataFrame(rows, batch.index, added)], axis=1)

    fields = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in carried]
    fields += [f"{c} {VERDICTS.get(c, 'string')}" for c in added]
    return docs.mapInPandas(run, ", ".join(fields))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """Documents that pass, without their failing lines."""
    kept = judged(docs).where("kept")
    return replace_text(kept, F.col("clean_text")).select(*docs.columns)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict per document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return judged(docs, with_text=False).select("doc_id", *VERDICTS)
