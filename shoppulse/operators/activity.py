"""Daily active devices and the figures derived from them.

The daily-active-device (DAU) table holds each device's first launch of every
UTC day: one row per ``(log_date, mid)``, the launch with the smallest
``(ts, log_id)``.  Taking a minimum is idempotent, so exact copies of a log
need no separate de-duplication pass; the aggregate is partial before the
shuffle, so a hot device costs one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from shoppulse import schemas
from shoppulse.functions import utc_hour

_ROW_FIELDS = ["ts", "log_id", "uid", "appid", "area", "os", "ch", "log_type", "vs"]


def first_launches(startups: DataFrame, keep_log_id: bool = False) -> DataFrame:
    """The DAU rows: earliest ``(ts, log_id)`` launch per ``(log_date, mid)``."""
    best = (startups
            .groupBy("log_date", "mid")
            .agg(F.expr(f"min(struct({', '.join(_ROW_FIELDS)}))").alias("r")))
    cols = ["mid", *[f"r.{c} AS {c}" for c in
                     ["uid", "appid", "area", "os", "ch", "log_type", "vs"]], "log_date"]
    out = best.selectExpr(*cols, "r.ts AS ts", *(["r.log_id AS log_id"] if keep_log_id else []))
    return out.withColumn("log_hour", utc_hour(F.col("ts"))).select(
        *schemas.DAU_COLUMNS, *(["log_id"] if keep_log_id else []))


def first_launch_times(startups: DataFrame) -> DataFrame:
    """``log_date, mid, ts``: only the time of each DAU row.

    Enough for counts by day and hour, and a plain hash aggregate.
    """
    return (startups.groupBy("log_date", "mid").agg(F.min("ts").alias("ts"))
            .withColumn("log_hour", utc_hour(F.col("ts"))))


def day_device_pairs(startups: DataFrame) -> DataFrame:
    """Distinct ``(log_date, mid)``: one row per DAU row, without the row itself.

    Daily counts and first dates both start from this one aggregate, so a
    plan that needs both shuffles the startup logs once (the exchange is
    reused).
    """
    return startups.select("log_date", "mid").distinct()


def dau_counts(startups: DataFrame) -> DataFrame:
    """``log_date, dau``: distinct devices with a startup log per day."""
    return day_device_pairs(startups).groupBy("log_date").agg(F.count("*").alias("dau"))


def first_dates(startups: DataFrame, key: str) -> DataFrame:
    """``<key>, first_date``: the first UTC day on which each key launched."""
    if key == "mid":
        source = day_device_pairs(startups)
    else:
        source = startups.where(F.col(key).isNotNull()).select("log_date", key).distinct()
    return source.groupBy(key).agg(F.min("log_date").alias("first_date"))


def new_per_day(startups: DataFrame, key: str, name: str) -> DataFrame:
    """``log_date, <name>``: keys whose first-ever launch day is ``log_date``."""
    return (first_dates(startups, key)
            .groupBy(F.col("first_date").alias("log_date"))
            .agg(F.count("*").alias(name)))


def device_first_seen(dau: DataFrame) -> DataFrame:
    """Per device: first date, its launch time and account, and active days."""
    return (dau.groupBy("mid")
            .agg(F.min(F.struct("log_date", "ts", "uid")).alias("f"),
                 F.count("*").alias("active_days"))
            .select("mid", F.col("f.log_date").alias("first_date"),
                    F.col("f.ts").alias("first_ts"), F.col("f.uid").alias("first_uid"),
                    "active_days"))


def hourly_counts(times: DataFrame) -> DataFrame:
    """``log_date, log_hour, ct`` from first-launch times."""
    return times.groupBy("log_date", "log_hour").agg(F.count("*").alias("ct"))


def launch_activity(startups: DataFrame) -> DataFrame:
    """Per day and hour: launches (distinct logs) and active devices."""
    return (startups.groupBy("log_date", F.col("log_hour").alias("hour"))
            .agg(F.countDistinct("log_id").alias("launches"),
                 F.countDistinct("mid").alias("active")))


def unseen_devices(startups: DataFrame, seen: DataFrame) -> DataFrame:
    """Startup logs not already covered by a stored first launch of their day.

    ``seen`` holds ``log_date, mid, ts, log_id`` of stored DAU rows.  A log is
    skipped when its device already has a launch that day at or before it;
    an earlier launch passes and later replaces the stored row.  Run before
    grouping an incremental batch.
    """
    s = seen.select("log_date", "mid", F.col("ts").alias("_seen_ts"),
                    F.col("log_id").alias("_seen_id"))
    covered = ((F.col("_seen_ts") < F.col("ts"))
               | ((F.col("_seen_ts") == F.col("ts")) & (F.col("_seen_id") <= F.col("log_id"))))
    return startups.alias("n").join(
        s.alias("o"),
        (F.col("n.log_date") == F.col("o.log_date")) & (F.col("n.mid") == F.col("o.mid"))
        & covered, "left_anti")


def dedup_counts(startups: DataFrame, seen: DataFrame) -> DataFrame:
    """Per day: startup rows of a batch before and after the seen-device skip."""
    before = startups.groupBy("log_date").agg(F.count("*").alias("before"))
    after = unseen_devices(startups, seen).groupBy("log_date").agg(F.count("*").alias("after"))
    return (before.join(after, "log_date", "left")
            .select("log_date", "before", F.coalesce("after", F.lit(0)).alias("after")))


def dau_table(startups: DataFrame) -> DataFrame:
    """The DAU table in its published column order."""
    return first_launches(startups).select(*schemas.DAU_COLUMNS)


def device_retention(startups: DataFrame) -> DataFrame:
    """``first_date, days_later, devices, returned, share``: devices active again after their first day.

    A device's active days are gathered as a set: one shuffle, and never more
    entries than calendar days, however often the device launches.
    """
    days = startups.groupBy("mid").agg(F.collect_set("log_date").alias("days"))
    later = (days.select(F.array_min("days").alias("first_date"), F.explode("days").alias("day"))
             .groupBy("first_date", F.date_diff(F.col("day").cast("date"), F.col("first_date").cast("date"))
                      .alias("days_later"))
             .agg(F.count("*").alias("returned")))
    # Every device returns after 0 days, so that row counts them all.
    devices = F.max(F.when(F.col("days_later") == 0, F.col("returned"))).over(Window.partitionBy("first_date"))
    return (later.withColumn("devices", devices)
            .select("first_date", "days_later", "devices", "returned",
                    (F.col("returned") / F.col("devices")).alias("share")))
