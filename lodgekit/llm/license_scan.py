"""Licence scan: recognise licence sentences, then match their sequence against licence rules.

A text is cut into sentences, each reduced to its lower-case words.  Sentences found in
``SENTENCES`` become identifiers; everything else drops out, so a document is left with a
short sequence.  ``RULES`` are tried in order, longest texts first, and a matched stretch is
used up: the sentences of a full licence are not reported again as a shorter notice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.llm.common import whole_text
from lodgekit.sources.tables import read_table

_GPL_TERMS = "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"


def _gpl_header(version: str) -> list[str]:
    """Wordings of a GPL header whose terms run on into the version, without a stop mark between."""
    return [f"{_GPL_TERMS} {version}", f"this program is free software {_GPL_TERMS} {version}"]


# Licence sentences by identifier, as words without marks.  A notice may have several wordings.
# Texts are cut at colons and semicolons too, so no sentence here may run across one.
SENTENCES = {
    "mit-grant": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    ],
    "keep-notice": [
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    ],
    "as-is": [
        "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    ],
    "bsd-grant": [
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    ],
    "bsd-source": [
        "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    ],
    "bsd-binary": [
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    ],
    "bsd-names": [
        "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    ],
    "apache-notice": [
        "licensed under the apache license version 2 0",
        "licensed under the apache license version 2 0 the license",
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
        "this work is licensed under the apache license version 2 0",
        "released under the apache license version 2 0",
    ],
    "apache-compliance": [
        "you may not use this file except in compliance with the license",
    ],
    "gpl-3-notice": [
        "this work is licensed under the gnu general public license version 3",
        "licensed under the gnu general public license version 3",
        "released under the gnu general public license version 3",
        *_gpl_header("version 3"),
        *_gpl_header("version 3 of the license"),
    ],
    "gpl-2-notice": [
        "this work is licensed under the gnu general public license version 2",
        "licensed under the gnu general public license version 2",
        "released under the gnu general public license version 2",
        *_gpl_header("version 2"),
        *_gpl_header("version 2 of the license"),
    ],
    "gpl-3-freedom": _gpl_header("either version 3 of the license or at your option any later version"),
    "gpl-2-freedom": _gpl_header("either version 2 of the license or at your option any later version"),
    "gpl-terms": [_GPL_TERMS, f"this program is free software {_GPL_TERMS}"],
    "3-or-later": ["either version 3 of the license or at your option any later version"],
    "2-or-later": ["either version 2 of the license or at your option any later version"],
    "3-only": ["version 3", "version 3 of the license"],
    "2-only": ["version 2", "version 2 of the license"],
    "mit-notice": [
        "released under the mit license",
        "licensed under the mit license",
        "this work is licensed under the mit license",
    ],
    "cc-by-nc-notice": [
        "licensed under cc by nc 4 0",
        "this work is licensed under cc by nc 4 0",
        "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
    ],
    "cc-by-sa-notice": [
        "licensed under cc by sa 4 0",
        "this work is licensed under cc by sa 4 0",
        "this work is licensed under a creative commons attribution sharealike 4 0 international license",
    ],
    "cc-by-notice": [
        "licensed under cc by 4 0",
        "this work is licensed under cc by 4 0",
        "this work is licensed under a creative commons attribution 4 0 international license",
    ],
    "rights-reserved": ["all rights reserved"],
}

# Licences and the sentence sequence that states each, in the order they are tried.
RULES = (
    ("MIT", ("mit-grant", "keep-notice", "as-is")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("GPL-3.0-or-later", ("gpl-terms", "3-or-later")),
    ("GPL-3.0-or-later", ("gpl-3-freedom",)),
    ("GPL-2.0-or-later", ("gpl-terms", "2-or-later")),
    ("GPL-2.0-or-later", ("gpl-2-freedom",)),
    ("GPL-3.0-only", ("gpl-terms", "3-only")),
    ("GPL-2.0-only", ("gpl-terms", "2-only")),
    ("Apache-2.0", ("apache-notice", "apache-compliance")),
    ("Apache-2.0", ("apache-notice",)),
    ("GPL-3.0-only", ("gpl-3-notice",)),
    ("GPL-2.0-only", ("gpl-2-notice",)),
    ("MIT", ("mit-notice",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-notice",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-notice",)),
    ("CC-BY-4.0", ("cc-by-notice",)),
    ("All-Rights-Reserved", ("rights-reserved",)),
)

# Unknown sentences (headings, names, list marks) that may stand between two of one licence.
MAX_GAP = 3

# A sentence ends at a stop mark before white space, or at a line without letters and digits:
# an empty one, also inside a block comment.
_SENTENCE_END = r"(?<=[.!?:;])\s+|\n(?:[^\p{L}\p{N}\n]*+\n)++"


def normalised(sentence: Column) -> Column:
    """Lower-case words and numbers with single spaces between.

    "Neither the name of <holder>" is left out before "nor the names of": any holder may stand
    there, and one like "Example Inc." ends the sentence before it.
    """
    words = F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))
    return F.regexp_replace(words, "^neither the names? of .*? (?=nor the names of )", "")


def _known_sentences(spark: SparkSession) -> DataFrame:
    rows = [(text, name) for name, texts in SENTENCES.items() for text in texts]
    return spark.createDataFrame(rows, "words string, sentence string")


def licence_sentences(docs: DataFrame) -> DataFrame:
    """Known sentences per document: row identity, place in the text and identifier.

    Sentences may run over line ends.  A line of such a sentence is also looked up by itself,
    because the line before a notice often lacks a stop mark.
    """
    rows = docs.select("doc_id", F.xxhash64(whole_text()).alias("_digest"), whole_text().alias("text"))
    sentences = rows.select("doc_id", "_digest", F.posexplode(F.split("text", _SENTENCE_END)).alias("at", "whole"))
    lines = F.when(
        F.contains("whole", F.lit("\n")), F.concat(F.array("whole"), F.split("whole", "\n"))
    ).otherwise(F.array("whole"))
    parts = sentences.select("doc_id", "_digest", "at", F.posexplode(lines).alias("line", "part"))
    shortest = min(len(text) for texts in SENTENCES.values() for text in texts)
    words = parts.where(F.char_length("part") >= shortest).withColumn("words", normalised(F.col("part")))
    return words.join(F.broadcast(_known_sentences(docs.sparkSession)), "words").select(
        "doc_id", "_digest", "at", "line", "sentence"
    )


def licences(docs: DataFrame) -> DataFrame:
    """One row per document and licence it states: ``doc_id, licence, n_statements``.

    Documents that state none, such as missing or empty texts, have no row.  Rows repeating a
    document give one result.
    """
    found = licence_sentences(docs).groupBy("doc_id", "_digest").agg(
        F.array_sort(F.collect_set(F.struct("at", "line", "sentence"))).alias("found")
    )
    near = lambda x, i: F.coalesce(x["at"] - F.get("found", i - 1)["at"] <= MAX_GAP + 1, F.lit(True))
    named = F.transform("found", lambda x, i: F.concat(F.when(near(x, i), "").otherwise("/ "), x["sentence"], F.lit(" ")))
    left = found.select("doc_id", F.concat(F.lit(" "), F.array_join(named, "")).alias("left"), F.array().cast("array<string>").alias("stated"))

    def apply(rows: DataFrame, rule: tuple) -> DataFrame:
        licence, sequence = rule
        pattern = " ".join(sequence) + " "
        rest = F.replace("left", F.lit(pattern), F.lit("/ "))
        # Every use of a rule shortens the sequence by the same length.
        times = ((F.length("left") - F.length(rest)) / (len(pattern) - 2)).cast("int")
        return rows.select("doc_id", rest.alias("left"), F.concat("stated", F.array_repeat(F.lit(licence), times)).alias("stated"))

    stated = reduce(apply, RULES, left)
    return stated.select("doc_id", F.explode("stated").alias("licence")).groupBy("doc_id", "licence").agg(
        F.count("*").alias("n_statements")
    )


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences stated in every document."""
    return licences(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
