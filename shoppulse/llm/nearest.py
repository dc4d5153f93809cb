"""Nearest vectors by cosine, found over one-bit codes of randomly rotated vectors.

After a random rotation the signs of a unit vector are a code of one bit per
dimension.  With one stored number per vector, the code estimates the inner
product with any query without bias, and the error shrinks with the square
root of the dimension.  Each task scans its packed codes against a block of
queries, keeps the vectors whose estimate plus error bound reaches the k-th
best estimate minus its bound, and computes exact cosines for those alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from shoppulse import session

#: Vectors and queries in one block; one task holds one block of each at a time.
ROW_BLOCK = 8192
QUERY_BLOCK = 1024
#: Width of the error bound in standard deviations.
BOUND = 3.0
#: Bits of a rotated query's components.
QUERY_BITS = 4
_BLOCK = "dim int, ids binary, vectors binary"


def rotation(dim: int, seed: int = 42) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    width = -(-bits.shape[1] // 64) * 64
    padded = np.zeros((len(bits), width), bool)
    padded[:, :bits.shape[1]] = bits
    return np.packbits(padded, axis=1).view(np.uint64)


def encode(units: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of rotated unit vectors, and the inner product of each with its code."""
    turned = units @ turn
    return pack_bits(turned > 0), np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])


def estimates(codes: np.ndarray, fit: np.ndarray, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of encoded vectors with a rotated unit query, and their error bounds.

    The query is rounded to a few bits, so that each of its bit planes meets
    the codes in one AND and one bit count.
    """
    dim, low = len(query), query.min()
    step = max((query.max() - low) / (2 ** QUERY_BITS - 1), 1e-12)
    rounded = np.rint((query - low) / step).astype(np.int64)
    ones = np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
    inner = np.zeros(len(codes))
    for b in range(QUERY_BITS):
        plane = pack_bits((rounded >> b & 1)[None, :].astype(bool))
        inner += np.bitwise_count(codes & plane).sum(axis=1, dtype=np.int64) << b
    total = low * dim + step * rounded.sum()
    inner = (2 * (low * ones + step * inner) - total) / np.sqrt(dim)
    error = np.sqrt(np.maximum(1 - fit * fit, 0) / max(dim - 1, 1)) + step / 2
    return inner / fit, BOUND * error / fit


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int) -> list[tuple[int, int, float]]:
    """``query, vector, cosine`` of each query's ``k`` nearest vectors in one block."""
    turn = rotation(vectors.shape[1])
    units, asked = unit(vectors.astype(float)), unit(queries.astype(float))
    codes, fit = encode(units, turn)
    found = []
    for query_id, query, turned in zip(query_ids.tolist(), asked, asked @ turn):
        near, error = estimates(codes, fit, turned)
        sure = np.where(ids == query_id, -np.inf, near - error)
        least = np.partition(sure, -k)[-k] if len(ids) > k else -np.inf
        chosen = np.flatnonzero((near + error >= least) & (ids != query_id))
        # A sum along each row is the same for equal vectors; a matrix product may not be.
        cosine = (units[chosen] * query).sum(axis=1)
        if len(chosen) > k:
            top = cosine >= np.partition(cosine, -k)[-k]
            chosen, cosine = chosen[top], cosine[top]
        order = np.lexsort((ids[chosen], -cosine))[:k]
        found += [(query_id, int(ids[i]), float(c)) for i, c in zip(chosen[order], cosine[order])]
    return found


def _packed(vectors: DataFrame, size: int) -> DataFrame:
    """Vectors of equal length in blocks of at most ``size``; unusable ones are left out."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[list[int], list[np.ndarray]]] = {}

        def block(dim: int) -> pa.RecordBatch:
            ids, rows = held.pop(dim)
            return pa.RecordBatch.from_arrays(
                [pa.array([dim], pa.int32()), pa.array([np.array(ids, np.int64).tobytes()], pa.binary()),
                 pa.array([np.array(rows).tobytes()], pa.binary())], names=["dim", "ids", "vectors"])

        for batch in batches:
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
                values = vector.values
                if values is None or values.null_count or not len(values):
                    continue
                values = values.to_numpy()
                if np.isfinite(values).all() and values.any():
                    ids, rows = held.setdefault(len(values), ([], []))
                    ids.append(vec_id)
                    rows.append(values)
                    if len(ids) == size:
                        yield block(len(values))
        for dim in list(held):
            yield block(dim)

    return vectors.mapInArrow(pack, _BLOCK)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors of each query by cosine.

    Both tables have ``vec_id, embedding`` (an array of floats or doubles).  A
    query is not its own neighbour; equal cosines go to the smaller ``vec_id``.
    Vectors that are null, empty, zero or hold null or non-finite components
    take no part, nor do rows without ``vec_id``, and only vectors of the
    query's length are compared.  Repeated queries are answered once.

    Every block of queries meets every block of vectors, whatever a vector's
    neighbourhood looks like; a block returns at most ``k`` rows per query.
    """
    kind = vectors.schema["embedding"].dataType.elementType.typeName()
    kind = kind if kind == "float" else "double"
    rows, asked = (
        x.where("vec_id is not null").select(F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{kind}>"))
        for x in (vectors, queries))
    rows = session.cut_lineage(_packed(rows, ROW_BLOCK), "vector-blocks")
    asked = session.cut_lineage(
        _packed(asked.dropDuplicates(["vec_id"]), QUERY_BLOCK).toDF("query_dim", "query_ids", "queries"), "query-blocks")
    dtype = np.float32 if kind == "float" else np.float64

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim, ids, own, query_ids, wanted in zip(*(c.to_pylist() for c in batch.columns)):
                found = search_block(
                    np.frombuffer(ids, np.int64), np.frombuffer(own, dtype).reshape(-1, dim),
                    np.frombuffer(query_ids, np.int64), np.frombuffer(wanted, dtype).reshape(-1, dim), k)
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)],
                                                     names=["query_id", "vec_id", "score"])

    # Vector blocks are dealt over slots and each query block goes to all of them.
    slots = max(1, min(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows.count()))
    rows = rows.withColumn("slot", F.expr(f"pmod(xxhash64(ids), {slots})"))
    asked = asked.withColumn("query_slot", F.explode(F.expr(f"sequence(0L, {slots - 1}L)")))
    # Merged, because the planner takes the query blocks for as small as before they were repeated for every
    # slot, and would gather all of them on the driver.  The right side, which a task holds, is one slot's vectors.
    found = (asked.join(rows.hint("merge"), (rows.slot == asked.query_slot) & (rows.dim == asked.query_dim))
             .select("dim", "ids", "vectors", "query_ids", "queries")
             .mapInArrow(search, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
