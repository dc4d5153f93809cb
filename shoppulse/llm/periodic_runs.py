"""Find stretches of words that repeat with a period, and keep one period of each.

Two suffixes of a text that share many words and begin few words apart mark a
periodic stretch.  Like Kruskal's algorithm, the search unites suffixes that
are neighbours in sorted order by decreasing length of their common prefix.
Every class keeps its positions in order.  When a union makes two positions
neighbours and their distance is at most the common length, a run begins at
the first; nothing between them can share as much, so the distance is the
smallest period.

Only texts in which some six words in a row occur twice can hold a run of
twelve words or more; all others are passed on at once.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from shoppulse.llm.word_pieces import text_slices

#: Words in the shortest run that counts.
MIN_WORDS = 12


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all suffixes in sorted order, and how many words each shares with the one before."""
    n = len(words)
    ranks = [np.append(np.unique(words, return_inverse=True)[1], -1)]
    size = 1
    while ranks[-1].max(initial=0) + 1 < n:  # until all suffixes differ
        behind = np.minimum(np.arange(n) + size, n)
        pairs = ranks[-1][:n] * np.int64(n + 1) + ranks[-1][behind] + 1
        ranks.append(np.append(np.unique(pairs, return_inverse=True)[1], -1))
        size *= 2
    order = np.argsort(ranks[-1][:n])
    shared = np.zeros(max(n - 1, 0), np.int64)
    for rank in reversed(ranks):
        same = rank[np.minimum(order[:-1] + shared, n)] == rank[np.minimum(order[1:] + shared, n)]
        shared += same * size
        size //= 2
    return order, np.append(0, shared)[:n]


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run of at least ``min_words``, in order.

    A run is at least twice as long as its smallest period and cannot be
    extended to either side.
    """
    order, shared = sorted_suffixes(words)
    edges = np.flatnonzero(shared >= (min_words + 1) // 2)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    owner = np.arange(len(words)).tolist()
    classes: dict[int, list[int]] = {}
    runs = []
    values = words.tolist()

    def seed(at: int, other: int, common: int) -> None:
        period = other - at
        if period <= common and period + common >= min_words and (at == 0 or values[at - 1] != values[other - 1]):
            runs.append((at, period + common, period))

    for first, second, common in zip(order[edges - 1].tolist(), order[edges].tolist(), shared[edges].tolist()):
        large, small = owner[first], owner[second]
        members, joining = classes.pop(large, [first]), classes.pop(small, [second])
        if len(members) < len(joining):
            large, small, members, joining = small, large, joining, members
        for at in joining:
            insort(members, at)
        for at in joining:
            i = bisect_left(members, at)
            if i and owner[members[i - 1]] == large:
                seed(members[i - 1], at, common)
            if i + 1 < len(members) and owner[members[i + 1]] == large:
                seed(at, members[i + 1], common)
        for at in joining:
            owner[at] = large
        classes[large] = members
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _may_repeat(words: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """For every row (its words end where the next begin) whether ``size`` words in a row may occur in it twice."""
    found = np.zeros(len(rows) - 1, bool)
    if len(words) < size:
        return found
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    mixed = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        mixed = (mixed ^ words[i:i + len(mixed)].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    within = row[:len(mixed)] == row[size - 1:]
    mixed, row = mixed[within], row[:len(within)][within]
    mixed = mixed * np.uint64(0xD6E8FEB86659FD93) + row.astype(np.uint64)
    order = np.argsort(mixed)
    again = mixed[order][1:] == mixed[order][:-1]
    found[row[order][1:][again]] = True
    return found


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _collapse(texts: pa.Array, min_words: int) -> tuple[pa.Array, pa.Array, pa.Array]:
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    flat = split.flatten()
    filled = pc.binary_length(flat).to_numpy() > 0
    counts = np.append(0, np.cumsum(filled))
    rows = counts[np.append(0, np.cumsum(pc.list_value_length(split).to_numpy()))]
    flat = flat.filter(pa.array(filled))
    words = flat.dictionary_encode().indices.to_numpy()
    keep = np.ones(len(words), bool)
    runs: list[list[tuple[int, int, int]]] = [[]] * len(texts)
    for i in np.flatnonzero(_may_repeat(words, rows, (min_words + 1) // 2)).tolist():
        runs[i] = find_runs(words[rows[i]:rows[i + 1]], min_words)
        for start, length, period in runs[i]:
            keep[rows[i] + start + period:rows[i] + start + length] = False
    left = np.append(0, np.cumsum(keep))[rows]
    kept = pa.LargeListArray.from_arrays(pa.array(left, pa.int64()), flat.filter(pa.array(keep)))
    table = np.array([run for found in runs for run in found], np.int64).reshape(-1, 3)
    found = pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum([len(x) for x in runs])), pa.int32()),
        pa.StructArray.from_arrays([pa.array(c) for c in table.T], fields=list(_RUN)))
    return pa.array(np.diff(rows), pa.int64()), found, pc.binary_join(kept, " ")


def collapse_runs(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` of every row.

    Words are separated by ASCII white space and numbered from 0.  ``runs``
    lists ``start, length, period`` of every run (see ``find_runs``) by start,
    then period.  ``collapsed`` joins the words that stay by one space: those
    that no run holds behind its first period.  Null, empty and blank texts have
    no words and an empty ``collapsed``.  Each row counts by itself, also
    repeated rows and rows without ``doc_id``.  Other columns are not read.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *_collapse(batch.column(1), min_words)],
                names=["doc_id", "n_words", "runs", "collapsed"])

    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(collapse, "doc_id long, n_words long, "
                                  "runs array<struct<start: long, length: long, period: long>>, collapsed string"))


def run_summary(collapsed: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest one, and hashes of all runs and of the words that stay.

    Of runs of equal length the first counts, then the one with the smaller
    period; without runs ``start, length, period, exponent_milli`` are null.
    ``exponent_milli`` is the length in thousandths of the period.
    """
    longest = F.expr("array_max(transform(runs, r -> struct(r.length as length, -r.start as back, -r.period as short)))")
    listed = F.expr("concat_ws('', transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')))")
    return (collapsed.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                             F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
            .selectExpr("doc_id", "n_runs", "-longest.back as start", "longest.length as length",
                        "-longest.short as period", "1000 * longest.length div -longest.short as exponent_milli",
                        "runs_sha256", "collapsed_sha256"))
