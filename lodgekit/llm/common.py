"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgekit.config import output_path
from lodgekit.sources.tables import write_and_reload

# The six ASCII white-space characters: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\x0b\x0c\r"

# A missing doc_id counts as one document that sorts after all others.
LAST_ID = (1 << 63) - 1


def fold_ascii(text: Column) -> Column:
    """Lower-case A-Z only; ``lower`` does just that when every character is ASCII."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def sort_id(doc_id: Column | str = "doc_id") -> Column:
    """The id documents are ordered by."""
    return F.coalesce(F.col(doc_id) if isinstance(doc_id, str) else doc_id, F.lit(LAST_ID)).cast(
        "bigint"
    )


def whole_text(text: Column | str = "text") -> Column:
    """The text, with a missing one read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    Later passes then start from storage instead of repeating the work, and a lost executor
    costs only the tasks it was running.
    """
    path = output_path(df.sparkSession, "corpus", f"{name}-{uuid.uuid4().hex}")
    return write_and_reload(df.sparkSession, df, path)


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with a new text, and ``n_chars`` kept in step where that column exists."""
    docs = docs.withColumn("text", text)
    if "n_chars" in docs.columns:
        docs = docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return docs
