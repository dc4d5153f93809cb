"""What several text operators share: table access, words, bounded samples."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shoppulse.sources.tables import read_table

#: White space that separates words, as a Spark trim set and as a Java pattern of words.
WHITE = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"
#: Lower-cases A-Z in UTF-8 bytes and leaves every other character alone.
ASCII_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents that no model learns from."""
    return F.coalesce(F.expr(f"crc32(cast(`{doc_id}` as string)) % 4 = 2"), F.lit(False))


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """All rows if there are at most ``max_rows``, else about that many.

    Rows are chosen by a hash of ``key``, so the choice does not depend on how
    the table is stored.  The count reads the filter columns only.
    """
    rows = df.count()
    if rows <= max_rows:
        return df
    slots = 1 << 30
    return df.where(F.expr(f"pmod(xxhash64(`{key}`, 'sample'), {slots})") < int(slots * max_rows / rows))


def as_bytes(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of a string column, without decoding them."""
    return column.cast(pa.binary()).to_pylist()


def slices(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what a task makes of them stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
