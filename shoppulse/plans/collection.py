"""Log collection, change routing and the delivery audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoppulse.functions import epoch_millis, utc_date
from shoppulse.operators import changes, lateness, logs
from shoppulse.plans import common
from shoppulse.sources import tables


def collect_app_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct log stamped with its receive time and routed to a topic."""
    return logs.collect_logs(common.raw_logs(spark, data_dir)).select(
        "log_id", "topic", "log_date", "value")


def log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logs that are not JSON objects or lack a text device id."""
    return logs.log_rejects(common.raw_logs(spark, data_dir))


def log_routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and topic: distinct logs routed and the extra copies delivered."""
    routed = logs.route_logs(common.raw_logs(spark, data_dir), with_value=False)
    return (routed.groupBy("log_date", "topic")
            .agg(F.countDistinct("log_id").alias("logs"), F.count("*").alias("_rows"))
            .select("log_date", "topic", "logs",
                    (F.col("_rows") - F.col("logs")).alias("copies")))


def route_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON message per after-image of a wanted row change."""
    return changes.messages(common.change_rows(spark, data_dir))


def change_routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kind of change entry: entries, rows, and messages routed on."""
    return changes.entry_kind_summary(tables.change_entries(spark, data_dir))


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and day: rows delivered, distinct records, repeated deliveries."""
    a = (tables.app_logs(spark, data_dir)
         .select(F.lit("app_logs").alias("source"),
                 utc_date(epoch_millis(F.col("received_at"))).alias("day"),
                 F.col("log_id").alias("k")))
    c = (tables.change_entries(spark, data_dir)
         .select(F.lit("change_entries").alias("source"),
                 utc_date(epoch_millis(F.col("exec_time"))).alias("day"),
                 F.col("seq").alias("k")))
    return (a.unionByName(c).groupBy("source", "day")
            .agg(F.count("*").alias("delivered"), F.countDistinct("k").alias("distinct_keys"))
            .withColumn("repeated", F.col("delivered") - F.col("distinct_keys")))


def late_log_report(spark: SparkSession, data_dir: str,
                    chunk_size: int = lateness.CHUNK_SIZE) -> DataFrame:
    """Per day: how late logs arrive relative to logs delivered before them.

    A log's lateness is the largest receive time among smaller log ids minus
    its own; the counts size stream watermarks.
    """
    per_log = log_lateness(spark, data_dir, chunk_size)
    return (per_log.groupBy("log_date")
            .agg(F.count("*").alias("logs"),
                 F.count_if(F.col("lateness") > 10_000).alias("late_10s"),
                 F.count_if(F.col("lateness") > 172_800_000).alias("late_48h"),
                 F.max("lateness").alias("max_lateness_ms")))


def log_lateness(spark: SparkSession, data_dir: str,
                 chunk_size: int = lateness.CHUNK_SIZE) -> DataFrame:
    """``log_id, ms, log_date, lateness`` for every distinct log."""
    distinct = (tables.app_logs(spark, data_dir)
                .select("log_id", epoch_millis(F.col("received_at")).alias("ms"))
                .groupBy("log_id").agg(F.max("ms").alias("ms")))
    return (lateness.running_lateness(distinct, "log_id", "ms", chunk_size)
            .withColumn("log_date", utc_date(F.col("ms"))))


def archive_logs(spark: SparkSession, data_dir: str, archive_dir: str,
                 first_day: str | None = None, last_day: str | None = None, by_topic: bool = False) -> None:
    """Write every stamped, routed log as a JSON line below ``archive_dir/log_date=...``.

    With ``by_topic`` each day has a folder per topic, so that readers of one topic open no other.
    """
    from shoppulse.sources import sinks
    routed = (logs.collect_logs(common.raw_logs(spark, data_dir, first_day, last_day))
              .where(F.col("topic") != logs.REJECTED))
    sinks.append_json(routed.select("log_id", "topic", "value", "log_date"), archive_dir,
                      ["log_date", "topic"] if by_topic else ["log_date"])
