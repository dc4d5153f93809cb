"""Database change log: keep wanted row changes and flatten their after-images.

An entry is kept when it is a decodable ``ROWDATA`` entry of the shop
database whose ``(table_name, event_type)`` has a route.  Each element of
``rows`` becomes one message holding its after-image as a JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from shoppulse import schemas

SHOP_DATABASE = "shop"
ROW_DATA = "ROWDATA"

# (table_name, event_type) -> topic of the routed message.
ROUTES = [
    ("order_info", "INSERT", "order"),
    ("order_detail", "INSERT", "order_detail"),
    ("user_info", "INSERT", "user"),
    ("user_info", "UPDATE", "user"),
]


def route_topic(routes=ROUTES) -> Column:
    """Topic of an entry by exact, case-sensitive table and operation; NULL when unrouted."""
    expr = None
    for table, op, topic in routes:
        cond = (F.col("table_name") == table) & (F.col("event_type") == op)
        expr = F.when(cond, F.lit(topic)) if expr is None else expr.when(cond, F.lit(topic))
    return expr


def row_count() -> Column:
    """Number of elements of ``rows``; 0 when it is NULL."""
    return F.when(F.col("rows").isNull(), F.lit(0)).otherwise(F.size("rows"))


def is_row_change(database: str = SHOP_DATABASE) -> Column:
    return ((F.col("database") == database) & (F.col("entry_type") == ROW_DATA)
            & (row_count() > 0))


def kept_entries(entries: DataFrame, database: str = SHOP_DATABASE, routes=ROUTES) -> DataFrame:
    """Entries that route somewhere, with their ``topic``."""
    return (entries.where(is_row_change(database))
            .withColumn("topic", route_topic(routes))
            .where(F.col("topic").isNotNull()))


def repeats_column(after: Column) -> Column:
    """True when an after-image names a column twice."""
    names = F.transform(after, lambda p: p["name"])
    return F.size(F.array_distinct(names)) != F.size(names)


def image_map(after: Column) -> Column:
    """The after-image as a ``map<string,string>``; NULL when a name repeats."""
    named = F.filter(after, lambda p: p["name"].isNotNull())
    return F.when(~repeats_column(after), F.map_from_entries(named))


def change_rows(entries: DataFrame, database: str = SHOP_DATABASE, routes=ROUTES) -> DataFrame:
    """One row per element of ``rows`` of a kept entry (copies of an entry kept).

    Columns: ``seq, exec_time, topic, pos`` (1-based), ``repeated`` and ``m``,
    the after-image as a map (NULL when ``repeated``).
    """
    empty = F.array().cast(schemas.AFTER_IMAGE)
    return (kept_entries(entries, database, routes)
            .select("seq", "exec_time", "topic", F.posexplode("rows").alias("pos0", "row"))
            .select("seq", "exec_time", "topic", (F.col("pos0") + 1).cast("int").alias("pos"),
                    F.coalesce(F.col("row.after"), empty).alias("after"))
            .select("seq", "exec_time", "topic", "pos",
                    repeats_column(F.col("after")).alias("repeated"),
                    image_map(F.col("after")).alias("m"),
                    "after"))


def messages(rows: DataFrame) -> DataFrame:
    """``seq, pos, topic, value``: routed messages, one per distinct ``(seq, pos)``."""
    return (rows.where(~F.col("repeated"))
            .select("seq", "pos", "topic", F.to_json("m").alias("value"))
            .dropDuplicates(["seq", "pos"]))


def quarantined_images(rows: DataFrame) -> DataFrame:
    """After-images that name a column twice, kept aside as they arrived."""
    return (rows.where(F.col("repeated"))
            .select("seq", "pos", "topic", "after")
            .dropDuplicates(["seq", "pos"]))


def entry_kind_summary(entries: DataFrame, database: str = SHOP_DATABASE) -> DataFrame:
    """Per entry kind: distinct entries, their rows, and the messages routed on."""
    routed = (F.when(is_row_change(database) & route_topic().isNotNull(),
                     F.size(F.filter("rows", lambda r: ~repeats_column(
                         F.coalesce(r["after"], F.array().cast(schemas.AFTER_IMAGE))))))
              .otherwise(F.lit(0)))
    kind = ["database", "entry_type", "table_name", "event_type"]
    per_entry = (entries
                 .select(*kind, "seq", row_count().alias("n_rows"), routed.alias("n_msgs"))
                 .groupBy(*kind, "seq")
                 .agg(F.max("n_rows").alias("n_rows"), F.max("n_msgs").alias("n_msgs")))
    return (per_entry.groupBy(*kind)
            .agg(F.count("*").alias("entries"),
                 F.sum("n_rows").cast("bigint").alias("row_count"),
                 F.sum("n_msgs").cast("bigint").alias("messages")))
