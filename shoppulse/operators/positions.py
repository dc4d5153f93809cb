"""Rows at given positions of a sorted table, without gathering it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from shoppulse import session


class SortedRows:
    """A table sorted into ranges and stored once; the number of rows per range tells where each position lies."""

    def __init__(self, df: DataFrame, *order: Column | str):
        self.rows = session.cut_lineage(df.orderBy(*order).withColumn("_slot", F.monotonically_increasing_id()), "sorted")
        self.counts = [(r["range"], r["count"]) for r in self.rows.groupBy(
            F.shiftright("_slot", 33).alias("range")).count().orderBy("range").collect()]
        self.total = sum(n for _, n in self.counts)

    def between(self, first: int, end: int) -> DataFrame:
        """Rows at positions ``first`` (from 0) up to but without ``end``."""
        wanted, before = F.lit(False), 0
        for part, count in self.counts:
            low, high = max(first - before, 0), min(end - before, count)
            if low < high:
                wanted = wanted | F.col("_slot").between((part << 33) + low, (part << 33) + high - 1)
            before += count
        return self.rows.where(wanted).drop("_slot")
