"""Delivery lateness: how far a record's time lies behind records delivered before it.

``lateness = max(time of records with a smaller delivery position) - own time``,
floored at 0.  The running maximum is computed without a global sort:
positions are cut into ranges of ``chunk_size``; the maximum of each range
feeds a prefix maximum over the ranges (one row per range), and a window
inside each range finishes it.  Work and memory per task stay bounded by the
range size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

CHUNK_SIZE = 1 << 20


def running_lateness(df: DataFrame, position: str, time_ms: str,
                     chunk_size: int = CHUNK_SIZE, latest_before: int | None = None) -> DataFrame:
    """Add ``lateness`` (ms) to rows with distinct ``position`` values.

    ``latest_before`` is the largest time among records delivered before all of ``df``.
    """
    chunked = df.withColumn("_chunk", F.floor(F.col(position) / F.lit(chunk_size)))
    chunk_max = chunked.groupBy("_chunk").agg(F.max(time_ms).alias("_cmax"))
    # One row per range of positions: small enough for an unpartitioned window.
    before = chunk_max.select(
        "_chunk", F.max("_cmax").over(Window.orderBy("_chunk").rowsBetween(
            Window.unboundedPreceding, -1)).alias("_prior_chunks"))
    inside = Window.partitionBy("_chunk").orderBy(position).rangeBetween(
        Window.unboundedPreceding, -1)
    prior = F.greatest(F.col("_prior_chunks"), F.max(time_ms).over(inside),
                       F.lit(latest_before).cast("bigint"))
    late = F.greatest(F.coalesce(prior - F.col(time_ms), F.lit(0)), F.lit(0))
    return (chunked.join(before, "_chunk", "left")
            .withColumn("lateness", late.cast("bigint"))
            .drop("_chunk", "_prior_chunks"))
