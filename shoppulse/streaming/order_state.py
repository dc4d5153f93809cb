"""What the order stream knows about single orders, days and buyers.

A later message can move an order to another day or buyer.  The ingest job
therefore looks up what it stored for each order of a micro-batch and publishes
a feed of changes with the old and the new state.  Reports and first-order flags
follow that feed: they read only the days and buyers that it names.

Below the ingest job's output folder:

* ``changes``   -- the feed, one row per order that a micro-batch changed
* ``by_id``     -- the current state of every order, in buckets of its id
* ``by_day``    -- the same by creation date, with a mark where an order has left a day

The first-order job keeps ``by_buyer``, in buckets of the buyer.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shoppulse.operators import orders
from shoppulse.operators.keyed import first_per_key
from shoppulse.sources import sinks

#: Folders over which orders and buyers are spread.  Fixed for the life of a table.
BUCKETS = 64

_STATE = ["id", "user_id", "create_time", "create_date", "create_hour", "total_amount", "seq", "pos"]
_STATE_SCHEMA = ("id string, user_id string, create_time string, create_date string, create_hour string, "
                 "total_amount decimal(18,2), seq bigint, pos int")
_BATCH = ", batch string, attempt string"
CHANGES = _STATE_SCHEMA + ", old_user_id string, old_create_date string" + _BATCH
BY_ID = _STATE_SCHEMA + _BATCH + ", bucket int"
BY_DAY = ("id string, create_hour string, total_amount decimal(18,2), seq bigint, pos int, gone boolean"
          + _BATCH + ", create_date string")
BY_BUYER = "id string, user_id string, create_time string, seq bigint, pos int, gone boolean" + _BATCH + ", bucket int"
_POSITION = ["seq", "pos"]


def _bucket(key: str) -> Column:
    return F.expr(f"cast(pmod(xxhash64({key}), {BUCKETS}) as int)")


def _touched(table: DataFrame, path: str, schema: str) -> DataFrame:
    """Stored rows of the buckets that ``table`` touches; no other folder is read."""
    spark = table.sparkSession
    if not sinks.table_exists(spark, path):
        return spark.createDataFrame([], schema).drop(*sinks.BOOKKEEPING)
    listed = [r[0] for r in table.select("bucket").distinct().collect()]  # at most BUCKETS numbers
    return sinks.read_rows(spark, path, schema).where(F.col("bucket").isin(listed))


def _write(df: DataFrame, path: str, batch: str, schema: str, key: list[str], partition: str) -> None:
    sinks.write_batch(df.repartition(partition), path, batch, [partition])
    sinks.merge_batches(df.sparkSession, path, schema, key, _POSITION, partition_by=[partition])


def publish_changes(table: DataFrame, out_dir: str, batch: str) -> None:
    """Record the orders of a micro-batch and publish those that are new or replace an earlier message.

    The feed is written first and everything else follows from it, so a replayed
    batch ends where the first attempt would have.
    """
    spark, by_id = table.sparkSession, os.path.join(out_dir, "by_id")
    changes = os.path.join(out_dir, "changes")
    if not sinks.batch_committed(spark, changes, batch):
        new = table.select(*_STATE).withColumn("bucket", _bucket("id"))
        known = (first_per_key(_touched(new, by_id, BY_ID), ["id"], _POSITION, "max")
                 .select("id", F.struct(*_STATE).alias("old")))
        later = F.col("old").isNull() | (F.struct(*_POSITION) > F.struct("old.seq", "old.pos"))
        sinks.write_batch(new.join(known, "id", "left").where(later).select(
            *_STATE, F.col("old.user_id").alias("old_user_id"), F.col("old.create_date").alias("old_create_date")),
            changes, batch)
    feed = sinks.read_batch(spark, changes, batch, CHANGES).drop(*sinks.BOOKKEEPING)
    here = feed.select("id", "create_date", "create_hour", "total_amount", *_POSITION, F.lit(False).alias("gone"))
    left = feed.where("old_create_date <> create_date").select(
        "id", F.col("old_create_date").alias("create_date"), F.lit(None).cast("string").alias("create_hour"),
        F.lit(None).cast("decimal(18,2)").alias("total_amount"), *_POSITION, F.lit(True).alias("gone"))
    _write(here.unionByName(left), os.path.join(out_dir, "by_day"), batch, BY_DAY, ["create_date", "id"], "create_date")
    _write(feed.select(*_STATE, _bucket("id").alias("bucket")), by_id, batch, BY_ID, ["id"], "bucket")


def orders_of_days(spark: SparkSession, out_dir: str, days: list[str]) -> DataFrame:
    """``create_date, id, create_hour, total_amount`` of the current orders of some days; only those days are read."""
    path = os.path.join(out_dir, "by_day")
    if not sinks.table_exists(spark, path):
        return spark.createDataFrame([], BY_DAY).drop(*sinks.BOOKKEEPING)
    rows = sinks.read_rows(spark, path, BY_DAY).where(F.col("create_date").isin(days))
    return first_per_key(rows, ["create_date", "id"], _POSITION, "max").where("not gone")


def _by_buyer(feed: DataFrame) -> DataFrame:
    """Each change under the order's buyer, and under a former buyer who lost the order (``gone``)."""
    buyers = F.array(F.struct("user_id", F.lit(False).alias("gone")),
                     F.struct(F.col("old_user_id").alias("user_id"), F.lit(True).alias("gone")))
    moved = F.expr("old_user_id is distinct from user_id").alias("moved")
    return (feed.select("id", "create_time", *_POSITION, moved, F.inline(buyers))
            .where("user_id is not null and (moved or not gone)").drop("moved"))


def changed_buyers(feed: DataFrame, table_dir: str, batch: str) -> DataFrame:
    """First order and number of orders of every buyer that gained, lost or changed an order.

    Reads and extends only the buckets of these buyers.  A buyer who lost the
    last order has no first order and 0 orders.
    """
    path = os.path.join(table_dir, "_by_buyer")  # hidden from readers of the buyer table
    # A feed can name an order several times; its latest message counts.
    new = first_per_key(_by_buyer(feed), ["user_id", "id"], _POSITION, "max")
    _write(new.withColumn("bucket", _bucket("user_id")), path, batch, BY_BUYER, ["user_id", "id"], "bucket")
    new = sinks.read_batch(feed.sparkSession, path, batch, BY_BUYER)
    buyers = new.select("user_id").distinct()
    stored = _touched(new, path, BY_BUYER).join(buyers, "user_id", "left_semi")
    current = first_per_key(stored, ["user_id", "id"], _POSITION, "max").where("not gone")
    return (buyers.join(orders.buyer_first_orders(current), "user_id", "left")
            .withColumn("orders", F.coalesce("orders", F.lit(0)).cast("bigint")))
