"""Active-device and first-seen tables that are kept between hourly loads.

Each load reads only the logs that came after the last one and adds a batch to
the tables.  A load counts once its row in ``commits`` is written, after all
others, so an interrupted load leaves nothing that readers see, and repeating a
finished one finds no new logs.  ``compact`` merges the batches into a new
generation of the tables; readers and loads then go on with that one.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shoppulse import schemas, session
from shoppulse.functions import epoch_millis, utc_date, utc_hour
from shoppulse.operators import logs as app_logs
from shoppulse.operators.keyed import first_per_key
from shoppulse.operators.lateness import running_lateness
from shoppulse.sources import sinks, tables

_BATCH = ", batch string, attempt string"
_LAUNCH = [c for c in schemas.DAU_COLUMNS if c not in ("log_date", "mid", "log_hour", "ts")]
TABLES = {
    "active_devices": ", ".join(f"{c} {'bigint' if c == 'ts' else 'string'}" for c in schemas.DAU_COLUMNS)
                      + ", log_id bigint" + _BATCH,
    "first_seen": "mid string, first_date string, first_ts bigint, log_id bigint, first_uid string, "
                  "active_days bigint" + _BATCH,
    "loads": "load_hour string, log_date string, before_skip bigint, after_skip bigint, inserted bigint, "
             "moved bigint, new_devices bigint" + _BATCH,
    "commits": "last_log_id bigint, latest_ms bigint" + _BATCH,
}
REPORT = ["load_hour", "log_date", "before_skip", "after_skip", "inserted", "moved", "new_devices"]


def _generation(spark: SparkSession, tables_dir: str) -> int:
    """The newest generation that is complete; 0 for new tables."""
    done = sinks.committed_folders(spark, os.path.join(tables_dir, "generation=*", "commits", "batch=*", "attempt=*"))
    return max([int(p.split("generation=")[1].split("/")[0]) for p in done], default=0)


def _folder(tables_dir: str, generation: int, name: str) -> str:
    return os.path.join(tables_dir, f"generation={generation}", name)


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Rows of a table that committed loads wrote."""
    generation = _generation(spark, tables_dir)

    def rows(table: str) -> DataFrame:
        path = _folder(tables_dir, generation, table)
        if not sinks.table_exists(spark, path):
            return spark.createDataFrame([], TABLES[table])
        return spark.read.schema(TABLES[table]).parquet(path)

    if name == "commits":
        return rows(name)
    return rows(name).join(rows("commits").select("batch"), "batch", "left_semi").drop("batch", "attempt")


def active_devices(spark: SparkSession, tables_dir: str, first_date: str = "", last_date: str = "9999") -> DataFrame:
    """The stored first launch of every device and day; other days' folders are not read."""
    rows = _read(spark, tables_dir, "active_devices").where(F.col("log_date").between(first_date, last_date))
    return first_per_key(rows, ["log_date", "mid"], ["ts", "log_id"]).select(*schemas.DAU_COLUMNS, "log_id")


def first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``mid, first_date, first_ts, first_uid, active_days`` of every stored device."""
    return _merged_first_seen(_read(spark, tables_dir, "first_seen")).drop("log_id")


def _merged_first_seen(rows: DataFrame) -> DataFrame:
    first = ["first_date", "first_ts", "log_id", "first_uid"]
    return (rows.groupBy("mid").agg(F.min(F.struct(*first)).alias("f"), F.sum("active_days").alias("active_days"))
            .select("mid", *[f"f.{c}" for c in first], "active_days"))


def _with_load_hour(logs: DataFrame, latest_before: int | None) -> DataFrame:
    """``log_id, latest, load_hour``: a log is loaded in the hour of the latest log delivered up to it."""
    times = logs.select("log_id", epoch_millis(F.col("received_at")).alias("ts"))
    return (running_lateness(times, "log_id", "ts", latest_before=latest_before)
            .groupBy("log_id").agg(F.max(F.col("ts") + F.col("lateness")).alias("latest"))
            .withColumn("load_hour", F.concat_ws(" ", utc_date(F.col("latest")), utc_hour(F.col("latest")))))


def load(logs: DataFrame, tables_dir: str, through: str | None = None) -> None:
    """Add the logs that no load has read yet, up to load hour ``through`` (``yyyy-MM-dd HH``).

    A backlog of several hours is added in one run, with the same report rows
    and tables as hour by hour.  Run one load at a time.
    """
    spark = logs.sparkSession
    before = _read(spark, tables_dir, "commits").agg(F.max("last_log_id").alias("id"), F.max("latest_ms").alias("ms")).first()
    new = logs if before["id"] is None else logs.where(F.col("log_id") > before["id"])
    hours = _with_load_hour(new, before["ms"])
    if through is not None:
        hours = hours.where(F.col("load_hour") <= through)
    end = hours.agg(F.max("log_id").alias("id"), F.max("latest").alias("ms")).first()
    if end["id"] is None:
        return
    launches = session.cut_lineage(
        app_logs.startup_logs(new).dropDuplicates(["log_id"]).join(hours.select("log_id", "load_hour"), "log_id"), "launches")
    first_date = launches.agg(F.min("log_date")).first()[0] or "9999"

    launch = F.struct("ts", "log_id", *_LAUNCH).alias("first")
    stored = active_devices(spark, tables_dir, first_date).select(
        "log_date", "mid", F.lit("").alias("load_hour"), F.lit(0).cast("bigint").alias("n"), launch)
    groups = (launches.groupBy("log_date", "mid", "load_hour").agg(F.count("*").alias("n"), F.min(launch).alias("first"))
              .unionByName(stored))
    # A device's day has at most one row per hour in which its logs arrived.
    earlier = Window.partitionBy("log_date", "mid").orderBy("load_hour").rowsBetween(Window.unboundedPreceding, -1)
    groups = session.cut_lineage(
        groups.withColumn("seen_ts", F.min("first.ts").over(earlier)).where("load_hour <> ''")
        .withColumn("inserted", F.col("seen_ts").isNull())
        .withColumn("moved", F.coalesce(F.col("first.ts") < F.col("seen_ts"), F.lit(False))), "device-loads")

    batch = f"to-{end['id']}"
    folder = [tables_dir, _generation(spark, tables_dir)]
    changed = groups.where("inserted or moved")
    sinks.write_batch(
        changed.select("log_date", "mid", "first.*").withColumn("log_hour", utc_hour(F.col("ts")))
        .select(*schemas.DAU_COLUMNS, "log_id"), _folder(*folder, "active_devices"), batch, ["log_date"])
    sinks.write_batch(
        _merged_first_seen(changed.select(
            "mid", F.col("log_date").alias("first_date"), F.col("first.ts").alias("first_ts"), "first.log_id",
            F.col("first.uid").alias("first_uid"), F.col("inserted").cast("bigint").alias("active_days"))),
        _folder(*folder, "first_seen"), batch)
    sinks.write_batch(_load_report(launches, groups, first_seen(spark, tables_dir)), _folder(*folder, "loads"), batch)
    sinks.write_batch(spark.createDataFrame([tuple(end)], "last_log_id bigint, latest_ms bigint"),
                      _folder(*folder, "commits"), batch)


def _load_report(launches: DataFrame, groups: DataFrame, known: DataFrame) -> DataFrame:
    """Per load hour and date: launches before and after the skip of seen devices, and what they changed."""
    key = ["load_hour", "log_date"]
    # Only where an earlier launch came late do single logs decide which ones pass the skip.
    passed = (launches.join(groups.where("moved").select(*key, "mid", "seen_ts"), [*key, "mid"])
              .where("ts < seen_ts").groupBy(*key).agg(F.count("*").alias("passed")))
    new = (groups.where("inserted").join(known, "mid", "left_anti")
           .groupBy("mid").agg(F.min(F.struct(*key)).alias("k"))
           .groupBy("k.load_hour", "k.log_date").agg(F.count("*").alias("new_devices")))
    counts = groups.groupBy(*key).agg(
        F.sum("n").alias("before_skip"), F.sum(F.when(F.col("inserted"), F.col("n")).otherwise(0)).alias("unseen"),
        F.count_if("inserted").alias("inserted"), F.count_if("moved").alias("moved"))
    return (counts.join(passed, key, "left").join(new, key, "left")
            .withColumn("after_skip", F.col("unseen") + F.coalesce("passed", F.lit(0)))
            .withColumn("new_devices", F.coalesce("new_devices", F.lit(0))).select(*REPORT))


def load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every load so far read, skipped and changed, per load hour and log date."""
    return _read(spark, tables_dir, "loads").groupBy("load_hour", "log_date").agg(
        *[F.sum(c).alias(c) for c in REPORT[2:]])


def day_report(spark: SparkSession, tables_dir: str, date: str) -> DataFrame:
    """``name, hour, value`` of one day from the stored tables, without reading logs.

    ``active`` is given in total (no hour) and per hour of the first launch, ``new`` in total.
    """
    session.parse_date(date)
    hourly = (active_devices(spark, tables_dir, date, date).rollup("log_hour").agg(
        F.count("*").alias("value"), F.grouping("log_hour").alias("is_total")))
    new = first_seen(spark, tables_dir).agg(F.count_if(F.col("first_date") == date).alias("value"))
    return (hourly.select(F.lit("active").alias("name"), F.col("log_hour").alias("hour"), "value")
            .unionByName(new.select(F.lit("new").alias("name"), F.lit(None).cast("string").alias("hour"), "value")))


def compact(spark: SparkSession, tables_dir: str) -> None:
    """Merge all batches into a new generation of the tables.

    Readers see the same rows before and after.  Run it between loads.  Older
    generations stay until their owner removes them.
    """
    folder = [tables_dir, _generation(spark, tables_dir) + 1]
    batch = f"merged-{uuid.uuid4().hex}"
    sinks.write_batch(active_devices(spark, tables_dir), _folder(*folder, "active_devices"), batch, ["log_date"])
    sinks.write_batch(_merged_first_seen(_read(spark, tables_dir, "first_seen")), _folder(*folder, "first_seen"), batch)
    sinks.write_batch(load_report(spark, tables_dir), _folder(*folder, "loads"), batch)
    sinks.write_batch(_read(spark, tables_dir, "commits").agg(F.max("last_log_id").alias("last_log_id"),
                                                              F.max("latest_ms").alias("latest_ms")),
                      _folder(*folder, "commits"), batch)


def load_active_devices(spark: SparkSession, data_dir: str, tables_dir: str | None = None,
                        through: str | None = None) -> DataFrame:
    """Load all new logs below ``data_dir`` into the kept tables and report on every load.

    Without ``tables_dir`` new tables are begun in the shared folder.
    """
    tables_dir = tables_dir or session.fresh_dir(spark, "device-tables")
    load(tables.app_logs(spark, data_dir), tables_dir, through)
    return load_report(spark, tables_dir)
