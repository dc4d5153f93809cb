"""Small input tables for the tests of text operators.  All rows are made up for the tests."""

from __future__ import annotations

import os

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score string, size string, keep string"

PROSE = "the quick brown fox jumps over the lazy dog and runs back home before the rain starts again tonight"


def documents(spark, rows):
    """rows: (doc_id, text) or (doc_id, text, lang, source); further columns clash with names that operators add."""
    full = [(r[0], r[1], *(r[2:] or ("en", "a")), len(r[1] or ""), "x", "y", "z") for r in rows]
    return spark.createDataFrame(full, DOCUMENTS)


def odd_rows():
    """Null ids, null, empty, blank and very long texts, repeated rows."""
    return [(1, None), (2, ""), (3, " \t\n "), (4, PROSE), (5, PROSE), (5, PROSE), (None, PROSE), (None, None),
            (6, "word " * 30_000), (7, "x" * 200_000), (8, "Ünïcode – текст 文字 \U0001F600\nsecond line here"),
            (9, PROSE + " indeed", None, None)]


def texts_of(data_root, spark, name="odd"):
    """``doc_id`` and text of a table of documents that lies below the test data."""
    path = os.path.join(data_root, name, "documents.parquet")
    return {r.doc_id: r.text for r in spark.read.parquet(path).select("doc_id", "text").collect()}
