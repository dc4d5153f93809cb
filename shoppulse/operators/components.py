"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shoppulse import session


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a, b`` of one type).

    A component is named by its smallest node (text compares by code point).
    Links alternate between two steps until nothing changes: every node hands
    its larger neighbours, then its smaller ones, over to the smallest
    neighbour.  The number of links never grows, each step reduces a node's
    neighbours before the shuffle, and every round is written to the shared
    folder, so no round repeats another.
    Links with a null end are left out; a node linked only to itself stays alone.
    """
    stars = session.cut_lineage(
        links.where("a is not null and b is not null and a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = _signature(stars)
    while seen[0]:
        both = stars.union(stars.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = session.cut_lineage(small.union(smallest.select("a", "m")).distinct(), "links")
        now = _signature(stars)
        if now == seen:
            break
        seen = now
    roots = stars.select(F.col("b").alias("node")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))


def _signature(links: DataFrame) -> tuple[int, int]:
    """Size and order-free checksum of a set of links."""
    row = links.agg(F.count("*").alias("n"),
                    F.coalesce(F.expr("bit_xor(xxhash64(a, b))"), F.lit(0)).alias("x")).first()
    return row["n"], row["x"]
