"""Mix sources to target weights by copying whole documents.

A source whose target is 1.4 times its size gives every document one copy and
a second one with probability 0.4.  Rounding each document by itself would miss
the target by chance.  Pivotal rounding meets it: two fractional documents
exchange words, in a random direction that keeps both expectations, until one
of them is whole.  Tasks round bounded groups of a source's documents this way
and pass on one fractional document each; a tree of groups combines those until
a single one per source is left.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from shoppulse import session
from shoppulse.llm.common import WORD

#: Weights of the sources in order, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
#: Size of the mix as a share of the input, and the most copies of a document.
SHARE = 1.5
MOST = 2
#: Documents that one group rounds.
GROUP_ROWS = 4096


def row_key(documents: DataFrame) -> Column:
    """``doc_id``, or a hash of text and source for rows without one."""
    return F.coalesce(documents.doc_id.cast("long"),
                      F.xxhash64(documents.text.cast("string"), documents.source.cast("string")))


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _ranked(sources: DataFrame) -> DataFrame:
    """``sources`` with their position by code point, null last, without a sort in one task."""
    ordered = session.cut_lineage(
        sources.orderBy(F.col("source").asc_nulls_last()).withColumn("slot", F.monotonically_increasing_id()),
        "sources")
    part = F.shiftright("slot", 33)
    before = (ordered.groupBy(part.alias("part")).count()  # one row per partition
              .select("part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before")))
    return ordered.join(before, part == F.col("part")).select(
        "source", "source_size", "n_docs",
        (F.col("before") + F.expr("slot & 8589934591")).alias("source_rank"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most: int = MOST) -> DataFrame:
    """``source, source_size, n_docs, source_rank, target``: words each source gives.

    ``sizes`` has ``source, size``.  Sources share ``share`` times all words by
    weight; none gives more than ``most`` times its own, and what it cannot
    give is shared among the others.
    """
    if not 0 <= share <= most:
        raise ValueError(f"share must be between 0 and {most}, got {share}")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("source_rank") % len(weights) + 1).cast("int"))
    ranked = session.cut_lineage(
        _ranked(sources).withColumn("weight", weight).withColumn("most", F.lit(float(most)) * F.col("source_size")),
        "ranked-sources")
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:  # each pass fills at least one more source, or is the last
        above = F.col("most") <= F.lit(level) * F.col("weight")
        row = ranked.agg(F.count(F.when(above, 1)).alias("full"),
                         F.sum(F.when(above, F.col("most")).otherwise(0.0)).alias("given"),
                         F.sum(F.when(above, 0.0).otherwise(F.col("weight"))).alias("open")).first()
        if row["full"] == full or not row["open"]:
            break
        full, level = row["full"], max(level, (share * total - row["given"]) / row["open"])
    return ranked.select("source", "source_size", "n_docs", "source_rank",
                         F.least("most", F.lit(level) * F.col("weight")).alias("target"))


def pivotal_rounding(sizes: np.ndarray, parts: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Round fractional copies so that their words keep their sum.

    Goes through the documents in the given order.  At most one entry of the
    result is neither 0 nor 1.
    """
    parts = parts.astype(float).copy()
    held = -1
    for i, chance in enumerate(random.random(len(parts))):
        if not 0 < parts[i] < 1:
            continue
        if held < 0:
            held = i
            continue
        a, b, p, q = float(sizes[held]), float(sizes[i]), parts[held], parts[i]
        up, down = min(a * (1 - p), b * q), min(a * p, b * (1 - q))  # words that can move either way
        moved = up if chance * (up + down) < down else -down
        # Both are snapped to whole numbers that rounding errors only nearly reach.
        parts[held], parts[i] = (_snap(p + moved / a), _snap(q - moved / b))
        if parts[held] in (0.0, 1.0):
            held = i if 0 < parts[i] < 1 else -1
    return parts


def _snap(part: float) -> float:
    return round(part) * 1.0 if abs(part - round(part)) < 1e-9 else part


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                most: int = MOST, seed: int = 42, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``doc_id, size, source_size, target, copies, taken, row_key`` of every document row.

    ``size`` counts words, ``target`` is the source's (see ``source_targets``)
    and ``taken`` is ``copies`` times ``size``.  The taken words of a source
    differ from its target by at most half of one document.  Null is a source
    of its own, ordered last.  Documents without words get only the
    whole copies that every document of their source gets.  Equal
    input gives equal results, however it is stored.  Other columns are not
    read; with no documents the result is empty.  ``row_key`` tells rows without
    ``doc_id`` apart (see ``repeat_documents``).
    """
    sizes = session.cut_lineage(
        documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string"),
                         word_count(F.col("text")).alias("size"), row_key(documents).alias("row_key")), "sizes")
    targets = session.cut_lineage(source_targets(sizes, weights, share, most), "targets")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    groups = F.ceil(F.col("n_docs") / group_rows)
    rows = (sizes.join(targets, sizes.source.eqNullSafe(targets.source))
            .select("doc_id", "row_key", "size", "source_size", "target", "source_rank",
                    F.floor(ratio).alias("whole"), (ratio - F.floor(ratio)).alias("part"),
                    F.expr(f"pmod(xxhash64(row_key, {seed}), ceil(n_docs / {group_rows}))").alias("group")))
    level_groups = targets.agg(F.max(groups)).first()[0] or 1
    schema = ("doc_id long, row_key long, size long, source_size long, target double, source_rank long, whole long, "
              "part double, `group` long")

    def rounded(level: int, last: bool):
        def apply(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            # Large documents first: what stays fractional at the end is small.
            rows = rows.sort_values(["size", "row_key"], ascending=[False, True], ignore_index=True)
            words = rows["size"] > 0
            part = np.where(words, rows["part"], 0.0)
            random = np.random.default_rng([seed, level, int(key[0]), int(key[1])])
            part = pivotal_rounding(rows["size"].to_numpy(), part, random)
            rows["part"] = np.round(part) if last else part
            return rows
        return apply

    done, level = [], 0
    while True:
        last = level_groups <= 1
        rows = session.cut_lineage(
            rows.groupBy("source_rank", "group").applyInPandas(rounded(level, last), schema), "rounded")
        if last:
            done.append(rows)
            break
        done.append(rows.where("part in (0, 1)"))
        rows = rows.where("part not in (0, 1)").withColumn("group", F.expr(f"group div {group_rows}"))
        level, level_groups = level + 1, math.ceil(level_groups / group_rows)
    decided = done[0]
    for more in done[1:]:
        decided = decided.union(more)
    copies = (F.col("whole") + F.col("part")).cast("long")
    return decided.select("doc_id", "size", "source_size", "target", copies.alias("copies"),
                          (copies * F.col("size")).alias("taken"), "row_key")


def repeat_documents(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """``documents`` with every row as often as ``mix`` takes it; repeated rows are taken equally often."""
    copies = mix.groupBy("row_key").agg(F.max("copies").cast("int").alias("copies")).where("copies > 0")
    columns = [documents[c] for c in documents.columns]
    return (documents.join(copies, row_key(documents) == copies.row_key)
            .select(*columns, F.explode(F.array_repeat(F.lit(0), copies.copies)).alias("__copy")).drop("__copy"))
