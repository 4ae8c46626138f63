"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface, plus a function of
``(spark, tables_dir)`` that applies it to a whole table with production settings.  Unless a
docstring says otherwise, documents are rows with ``doc_id bigint`` and ``text string``; any
other columns pass through untouched.
"""
