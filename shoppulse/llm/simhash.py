"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints that differ in at most ``d`` bits share at least
``8 - d`` of their 8 bytes at the same positions.  The inverted index therefore
lists a fingerprint under every choice of ``8 - d`` positional bytes: two
fingerprints meet in a list exactly when their tally of shared positional
bytes reaches the guaranteed minimum, and the lists stay short where those of
single bytes would hold a 256th of the corpus each.  Pairs that meet are
verified by their differing bits.  A list links its members as a forest, never
as all pairs, and long lists are split into cells that are compared in blocks.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shoppulse import session
from shoppulse.llm.common import ASCII_LOWER, as_bytes, slices
from shoppulse.operators.components import connected_components

SEED = 42
#: Members of an index list that one task compares at once; longer lists are split, not cut.
LIST_BLOCK = 20_000
#: One fingerprint in so many is counted to find the long lists.
LIST_SAMPLE = 64


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of the word shingles of a UTF-8 text, repeats included.

    A bit is set if it is set in over half of the shingles' XXH64 hashes.  A
    text with fewer words is one shingle; one without words has fingerprint 0.
    """
    words = text.translate(ASCII_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = ends - [len(w) for w in words]
    k = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - k + 1].tolist(), ends[k - 1:].tolist()
    digest, counts = xxhash.xxh64_digest, np.zeros(64, np.int64)
    for i in range(0, len(starts), 1 << 16):  # bounded memory for very long texts
        hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts[i:i + (1 << 16)], ends[i:i + (1 << 16)])])
        counts += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(starts)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle_words: int, columns: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``columns`` and ``fingerprint`` (long, its 64 bits) of every row; null texts count as empty."""
    rows = documents.withColumns({"doc_id": F.col("doc_id").cast("long"), "text": F.col("text").cast("string")}).select(
        *dict.fromkeys([*columns, "text"]))
    names = [*columns, "fingerprint"]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = np.array([fingerprint(x or b"", shingle_words) for x in as_bytes(batch.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays([*map(batch.column, columns), pa.array(prints.view(np.int64))], names=names)

    return rows.mapInArrow(hashed, StructType([*(rows.schema[c] for c in columns), StructField("fingerprint", LongType())]))


def _byte_choices(max_bits: int) -> list[tuple[int, ...]]:
    """Every choice of the positional bytes that two linked fingerprints must share."""
    return list(itertools.combinations(range(8), 8 - max_bits))


def _as_long(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _lists(prints: DataFrame, max_bits: int) -> DataFrame:
    """``prints`` once for each choice of bytes, with the list's key (choice, masked bytes)."""
    masks = [_as_long(sum(0xFF << 8 * p for p in choice)) for choice in _byte_choices(max_bits)]
    return (prints.select("*", F.posexplode(F.lit(masks)).alias("choice", "mask"))
            .select("fingerprint", "node", F.col("choice").cast("byte"),
                    F.expr("fingerprint & mask").alias("bytes")))


def _forest(prints: list[int] | np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links (by position) that connect what verified pairs connect, fewer than members."""
    left, found = np.arange(1, len(prints)), []
    prints, reached = np.asarray(prints, np.uint64), [0]
    while left.size:
        if not reached:
            reached, left = [left[0]], left[1:]
            continue
        at = reached.pop()
        near = np.bitwise_count(prints[left] ^ prints[at]) <= max_bits
        hits = left[near]
        found += [(at, x) for x in hits]
        reached += hits.tolist()
        left = left[~near]
    return found


def _link(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Verified links of sorted index lists (fingerprint, node, choice, bytes, cell)."""
    choices = {sum(1 << p for p in c): i for i, c in enumerate(_byte_choices(max_bits))}
    least = 8 - max_bits
    first_choice = np.full(256, -1, np.int16)  # by the bytes that a pair shares
    for shared in range(256):
        own = [p for p in range(8) if shared >> p & 1]
        if len(own) >= least:
            first_choice[shared] = choices[sum(1 << p for p in own[:least])]
    held: list[np.ndarray] | None = None

    def links(columns: list[np.ndarray]) -> pa.RecordBatch:
        prints, nodes, choice, masked, cell = columns
        prints = prints.view(np.uint64)
        new = np.flatnonzero(np.r_[True, (choice[1:] != choice[:-1]) | (masked[1:] != masked[:-1])
                                   | (cell[1:] != cell[:-1])])
        sizes = np.diff(np.r_[new, len(prints)])
        a = new[sizes == 2]
        a = a[np.bitwise_count(prints[a] ^ prints[a + 1]) <= max_bits]
        b = a + 1
        more = [(s + x, s + y) for s, n in zip(new[sizes > 2].tolist(), sizes[sizes > 2].tolist())
                for x, y in _forest(prints[s:s + n], max_bits)]
        if more:
            x, y = np.array(more).T
            a, b = np.r_[a, x], np.r_[b, y]
        # A pair meets in several lists.  The first of them connects it already.
        same = ((prints[a] ^ prints[b]).astype("<u8").view(np.uint8).reshape(-1, 8) == 0)
        tally = np.packbits(same, axis=1, bitorder="little").ravel()
        own = first_choice[tally] == choice[a]
        return pa.RecordBatch.from_arrays([pa.array(nodes[a[own]]), pa.array(nodes[b[own]])], names=["a", "b"])

    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if held is not None:
            columns = [np.r_[x, y] for x, y in zip(held, columns)]
        if not len(columns[0]):
            continue
        # The last list may go on in the next batch.
        last = np.flatnonzero((columns[2] != columns[2][-1]) | (columns[3] != columns[3][-1])
                              | (columns[4] != columns[4][-1]))
        cut = last[-1] + 1 if last.size else 0
        held = [x[cut:] for x in columns]
        if cut:
            yield links([x[:cut] for x in columns])
    if held is not None:
        yield links(held)


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect all ``node``s whose fingerprints differ in at most ``max_bits`` bits.

    ``prints`` has a row per distinct ``fingerprint`` and its ``node``.  The
    links span the same components as all near pairs would.
    """
    # Long lists are found on a sample.  It only decides how work is split.
    sample = prints.where(F.expr(f"pmod(xxhash64(fingerprint), {LIST_SAMPLE}) = 0"))
    long_lists = (_lists(sample, max_bits).groupBy("choice", "bytes").count()
                  .where(F.col("count") * LIST_SAMPLE > LIST_BLOCK)
                  .select("choice", "bytes", F.ceil(F.col("count") * LIST_SAMPLE / LIST_BLOCK).alias("blocks")))
    long_lists = session.cut_lineage(long_lists, "long-lists")
    # A member of block b meets every other block in the cell of both.
    cells = F.expr("if(blocks is null, array(0L), transform(sequence(0L, blocks - 1), x -> "
                   "least(x, pmod(xxhash64(fingerprint), blocks)) * blocks "
                   "+ greatest(x, pmod(xxhash64(fingerprint), blocks))))")
    key = ["choice", "bytes", "cell"]
    return (_lists(prints, max_bits).join(long_lists, ["choice", "bytes"], "left")
            .select("fingerprint", "node", "choice", "bytes", F.explode(cells).alias("cell"))
            .repartition(*key).sortWithinPartitions(*key)
            .mapInArrow(lambda batches: _link(batches, max_bits), "a long, b long"))


def near_duplicates(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document row.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits (0 to 7); ``component_id`` is the smallest ``doc_id`` reachable over
    links.  Null, empty and blank texts have fingerprint 0 and are linked like
    any other.  A row without ``doc_id`` joins the component of its
    fingerprint, which is null if no row with a ``doc_id`` has it.  Other
    columns are not read.
    """
    if not 0 <= max_bits <= 7:
        raise ValueError(f"max_bits must be 0 to 7, got {max_bits}")
    prints = session.cut_lineage(fingerprints(documents, shingle_words), "fingerprints")
    # Exact copies share a fingerprint: one row of each enters the index.
    distinct = session.cut_lineage(
        prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
        "distinct-fingerprints")
    found = connected_components(near_links(distinct, max_bits))
    classes = distinct.join(found, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(classes, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def first_of_groups(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Exactly one row of every group of near-duplicates, with all columns.

    Groups follow from the texts alone, so different texts stay apart even if
    they share a ``doc_id`` or have none.  The row with the smallest ``doc_id``
    is kept, one without only if the whole group has none, and any one of the
    rows that share that ``doc_id`` and its fingerprint.
    """
    prints = session.cut_lineage(
        fingerprints(documents, shingle_words).groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")),
        "distinct-fingerprints")
    found = connected_components(near_links(prints.select("fingerprint", F.col("fingerprint").alias("node")), max_bits))
    key = ["fingerprint", "id"]
    own_id = F.expr("coalesce(doc_id, 9223372036854775807L)").alias("id")  # rows without one come last
    first = (prints.select("fingerprint", own_id).join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
             .groupBy(F.coalesce("component", "fingerprint")).agg(F.min(F.struct("id", "fingerprint")).alias("first"))
             .select("first.*"))
    return (fingerprints(documents, shingle_words, documents.columns).select("*", own_id)
            .join(first, key, "left_semi").dropDuplicates(key).select(*documents.columns))
