"""Drop lines that an earlier document already holds.

Line hashes are dealt out by range over (hash, document, position), so a line
that a third of all documents share is spread over many tasks.  Each task
streams its sorted rows and marks every line whose hash it has seen in a
smaller document.  What remains open is the first key of a task, which an
earlier task may have begun; one small row per task settles it.  The marks
become one compressed keep bitmap per document, and texts are read again only
where the bitmaps are applied.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from shoppulse import session
from shoppulse.llm.common import ASCII_LOWER, WHITE, as_bytes, slices

#: Shorter lines ("Yes.", "}") repeat by chance and are never dropped.
MIN_CHARS = 10

_KEYS = pa.schema([("hi", pa.int64()), ("lo", pa.int64()), ("doc_id", pa.int64()), ("line", pa.int64())])
_MARKS = pa.schema([("kind", pa.int8()), *_KEYS])
_DROP, _HEAD, _TAIL = 0, 1, 2
_LINE_BITS = 31


def line_keys(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """128-bit hash, document and position of every line with ``min_chars`` or more.

    The key of a line is the line without white space at its ends and with A-Z
    in lower case.  ``line`` holds the checksum of the whole text above the
    position, so that rows with the same ``doc_id`` are told apart.
    """
    white = WHITE.encode()

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            digests, ids, lines = [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1))):
                first = zlib.crc32(text) << _LINE_BITS
                for i, line in enumerate(text.translate(ASCII_LOWER).split(b"\n")):
                    key = line.strip(white)
                    if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars):
                        digests.append(xxhash.xxh3_128_digest(key))
                        ids.append(doc_id)
                        lines.append(first + i)
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(ids, pa.int64()),
                 pa.array(lines, pa.int64())], schema=_KEYS)

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).dropna()
    return rows.mapInArrow(keys, "hi long, lo long, doc_id long, line long")


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marks of one range of sorted keys; state between batches is one key."""
    first_key = key = None
    first_doc = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        hi, lo, doc, line = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        starts = np.ones(len(hi), bool)
        starts[1:] = (hi[1:] != hi[:-1]) | (lo[1:] != lo[:-1])
        starts[0] = (hi[0], lo[0]) != key
        if first_key is None:
            first_key = (hi[0], lo[0])
        at = np.maximum.accumulate(np.where(starts, np.arange(len(hi)), -1))
        first = np.where(at < 0, first_doc, doc[at])
        key, first_doc = (hi[-1], lo[-1]), first[-1]
        drop = doc != first
        head = ~drop & (hi == first_key[0]) & (lo == first_key[1])
        for kind, which in ((_DROP, drop), (_HEAD, head)):
            n = int(which.sum())
            if n:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, kind, np.int8)), *(pa.array(x[which]) for x in (hi, lo, doc, line))],
                    schema=_MARKS)
    if key is not None:
        yield pa.RecordBatch.from_arrays(
            [pa.array([x], f.type) for x, f in zip((_TAIL, *key, first_doc, 0), _MARKS)], schema=_MARKS)


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = []
        for dropped in batch.column(2).to_pylist():
            keep = np.ones(8 * (max(dropped) // 8 + 1), bool)  # whole bytes
            keep[dropped] = False
            packed.append(zlib.compress(np.packbits(keep).tobytes(), 1))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(packed, pa.binary())],
                                         names=["doc_id", "checksum", "keep"])


def keep_bitmaps(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id, checksum, keep``: one bitmap for each document that loses lines.

    A line found in several documents stays only in the one with the smallest
    ``doc_id``, there as often as it occurs.  Bit i (most significant first)
    is 1 if line i stays; lines past the last bit stay.  ``keep`` is
    zlib-compressed.

    Documents without ``doc_id`` or text have no bitmap and take nothing from
    others.  Rows that share a ``doc_id`` count as one document, which keeps all
    its copies of a line; each of its different texts (``checksum`` is the text's
    CRC-32) has its own bitmap.  Other columns are not read.
    """
    # Dealing out by range samples its input first: hash the lines only once.
    keys = session.cut_lineage(line_keys(documents, min_chars), "line-keys")
    order = ["hi", "lo", "doc_id", "line"]
    marks = session.cut_lineage(
        keys.repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(_mark, "kind byte, hi long, lo long, doc_id long, line long"), "line-marks")
    begun = marks.where(F.col("kind") == _TAIL).groupBy("hi", "lo").agg(F.min("doc_id").alias("first_doc"))
    open_heads = marks.where(F.col("kind") == _HEAD).join(begun, ["hi", "lo"]).where("doc_id > first_doc")
    dropped = marks.where(F.col("kind") == _DROP).select("doc_id", "line").union(
        open_heads.select("doc_id", "line"))
    return (dropped.groupBy("doc_id", F.shiftright("line", _LINE_BITS).alias("checksum"))
            .agg(F.collect_list(F.col("line").bitwiseAND((1 << _LINE_BITS) - 1)).alias("lines"))
            .mapInArrow(_bitmaps, "doc_id long, checksum long, keep binary"))


def kept_lines(text: str | None, keep: bytes | None) -> tuple[list[str], int]:
    """The lines that a bitmap keeps, and how many lines the text had."""
    lines = (text or "").split("\n")
    if keep is None:
        return lines, len(lines)
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))
    gone = set(np.flatnonzero(bits[:len(lines)] == 0).tolist())
    return [x for i, x in enumerate(lines) if i not in gone], len(lines)


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``documents`` with only the kept lines in ``text``, and ``n_lines`` and ``n_dropped``.

    A null text counts as one empty line.  Columns of ``documents`` named like
    the new ones are replaced.
    """
    schema = "struct<text: string, n_lines: bigint, n_dropped: bigint>"

    @F.arrow_udf(schema)
    def apply(text: pa.Array, keep: pa.Array) -> pa.Array:
        kept = [kept_lines(t.as_py(), k.as_py()) for t, k in zip(text, keep)]
        return pa.StructArray.from_arrays(
            [pa.array(["\n".join(x) for x, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64()),
             pa.array([n - len(x) for x, n in kept], pa.int64())], names=["text", "n_lines", "n_dropped"])

    rest = [c for c in documents.columns if c.lower() not in ("text", "n_lines", "n_dropped")]
    joined = documents.join(bitmaps, (documents.doc_id.cast("long") == bitmaps.doc_id)
                            & (F.crc32(documents.text.cast("string").cast("binary")) == bitmaps.checksum), "left")
    return (joined.select(*[documents[c] for c in rest], apply(documents.text.cast("string"), bitmaps.keep).alias("__kept"))
            .select(*[F.col(f"`{c}`") for c in rest], "__kept.*"))


def drop_repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Documents without the lines that an earlier document holds, with line counts."""
    return apply_bitmaps(documents, keep_bitmaps(documents, min_chars))
