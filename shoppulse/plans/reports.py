"""Dashboard reports: headline totals, hourly comparisons and daily histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoppulse import session
from shoppulse.functions import utc_date
from shoppulse.operators import activity, alerts
from shoppulse.plans import common
from shoppulse.sources import tables

# Display names of the three headline figures, in dashboard order:
# daily active devices, new devices, order amount.
TOTAL_NAMES = [("dau", "新增日活"), ("new_mid", "新增设备"), ("order_amount", "新增交易额")]

METRICS = ("dau", "order_amount")


def _day_dau(spark, data_dir, date):
    s = common.startups(spark, data_dir, first_day=date, last_day=date)
    return s.agg(F.countDistinct("mid").cast("double").alias("value"))


def _day_new_devices(spark, data_dir, date):
    firsts = activity.first_dates(common.startups(spark, data_dir, last_day=date), "mid")
    return firsts.agg(F.count_if(F.col("first_date") == date).cast("double").alias("value"))


def _day_order_amount(spark, data_dir, date):
    o = common.order_table(spark, data_dir).where(F.col("create_date") == date)
    return o.agg(F.sum("total_amount").cast("double").alias("value"))


def realtime_totals(spark: SparkSession, data_dir: str, date: str | None = None) -> DataFrame:
    """Three rows: DAU, new devices and order amount of ``date``."""
    date = session.report_date(spark, data_dir, date)
    parts = [_day_dau(spark, data_dir, date), _day_new_devices(spark, data_dir, date),
             _day_order_amount(spark, data_dir, date)]
    out = None
    for pos, ((key, name), part) in enumerate(zip(TOTAL_NAMES, parts), start=1):
        row = part.select(F.lit(pos).alias("position"), F.lit(key).alias("id"),
                          F.lit(name).alias("name"), "value")
        out = row if out is None else out.unionByName(row)
    return out


def _dau_by_hour(spark, data_dir, date, prev):
    times = activity.first_launch_times(common.startups(spark, data_dir, prev, date))
    return times.select(F.col("log_date").alias("day"), F.col("log_hour").alias("hour"),
                        F.lit(1).alias("v"))


def _amount_by_hour(spark, data_dir, date, prev):
    o = common.order_table(spark, data_dir).where(F.col("create_date").isin(date, prev))
    return o.select(F.col("create_date").alias("day"), F.col("create_hour").alias("hour"),
                    F.col("total_amount").alias("v"))


def hourly_dau_comparison(spark: SparkSession, data_dir: str, date: str | None = None) -> DataFrame:
    """DAU per first-launch hour of ``date`` beside the day before; 24 rows."""
    date = session.report_date(spark, data_dir, date)
    prev = session.day_before(date)
    per = (_dau_by_hour(spark, data_dir, date, prev).groupBy("hour")
           .agg(F.count_if(F.col("day") == date).alias("today"),
                F.count_if(F.col("day") == prev).alias("yesterday")))
    return (common.hours(spark).join(per, "hour", "left")
            .select("hour", F.coalesce("today", F.lit(0)).cast("bigint").alias("today"),
                    F.coalesce("yesterday", F.lit(0)).cast("bigint").alias("yesterday")))


def hourly_order_amount_comparison(spark: SparkSession, data_dir: str,
                                   date: str | None = None) -> DataFrame:
    """Order amount per creation hour of ``date`` beside the day before; 24 rows."""
    date = common.order_report_date(spark, data_dir, date)
    prev = session.day_before(date)
    per = (_amount_by_hour(spark, data_dir, date, prev).groupBy("hour")
           .agg(F.sum(F.when(F.col("day") == date, F.col("v"))).alias("today"),
                F.sum(F.when(F.col("day") == prev, F.col("v"))).alias("yesterday")))
    return (common.hours(spark).join(per, "hour", "left")
            .select("hour", F.coalesce(F.col("today").cast("double"), F.lit(0.0)).alias("today"),
                    F.coalesce(F.col("yesterday").cast("double"), F.lit(0.0))
                    .alias("yesterday")))


def hourly_maps_report(spark: SparkSession, data_dir: str, metric: str = "dau",
                       date: str | None = None) -> DataFrame:
    """One row of sparse hour-to-value maps for ``date`` and the day before."""
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}, got {metric!r}")
    date = session.report_date(spark, data_dir, date)
    prev = session.day_before(date)
    if metric == "dau":
        per = (_dau_by_hour(spark, data_dir, date, prev).groupBy("day", "hour")
               .agg(F.count("*").cast("double").alias("v")))
    else:
        per = (_amount_by_hour(spark, data_dir, date, prev).groupBy("day", "hour")
               .agg(F.sum("v").cast("double").alias("v")))

    def hour_map(day: str):
        # At most 24 entries per day, so the global aggregate stays small.
        entries = F.filter(F.collect_list(F.struct("day", "hour", "v")),
                           lambda e: e["day"] == day)
        return F.map_from_entries(F.array_sort(
            F.transform(entries, lambda e: F.struct(e["hour"].alias("k"), e["v"].alias("v")))))

    maps = per.agg(hour_map(date).alias("today"), hour_map(prev).alias("yesterday"))
    return maps.select(F.lit(metric).alias("metric"), "today", "yesterday",
                       F.to_json(F.struct("today", "yesterday")).alias("report"))


def daily_kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per day with DAU, new devices, orders, order amount and alerts."""
    s = common.startups(spark, data_dir)
    dau = activity.dau_counts(s).select(
        F.col("log_date").alias("day"), "dau", F.lit(None).cast("bigint").alias("new_devices"),
        F.lit(None).cast("bigint").alias("orders"),
        F.lit(None).cast("decimal(38,2)").alias("amount"),
        F.lit(None).cast("bigint").alias("alerts"))
    new = activity.new_per_day(s, "mid", "new_devices").select(
        F.col("log_date").alias("day"), F.lit(None).cast("bigint").alias("dau"),
        "new_devices", F.lit(None).cast("bigint").alias("orders"),
        F.lit(None).cast("decimal(38,2)").alias("amount"),
        F.lit(None).cast("bigint").alias("alerts"))
    od = (common.order_table(spark, data_dir).groupBy(F.col("create_date").alias("day"))
          .agg(F.count("*").alias("orders"),
               F.sum("total_amount").cast("decimal(38,2)").alias("amount"))
          .select("day", F.lit(None).cast("bigint").alias("dau"),
                  F.lit(None).cast("bigint").alias("new_devices"), "orders", "amount",
                  F.lit(None).cast("bigint").alias("alerts")))
    al = (alerts.alert_summary_from_panes(common.pane_table(spark, data_dir))
          .groupBy(utc_date(F.col("ts")).alias("day")).agg(F.count("*").alias("alerts"))
          .select("day", F.lit(None).cast("bigint").alias("dau"),
                  F.lit(None).cast("bigint").alias("new_devices"),
                  F.lit(None).cast("bigint").alias("orders"),
                  F.lit(None).cast("decimal(38,2)").alias("amount"), "alerts"))
    parts = dau.unionByName(new).unionByName(od).unionByName(al)
    return (parts.groupBy("day")
            .agg(F.coalesce(F.sum("dau"), F.lit(0)).cast("bigint").alias("dau"),
                 F.coalesce(F.sum("new_devices"), F.lit(0)).cast("bigint").alias("new_devices"),
                 F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
                 F.sum("amount").cast("decimal(38,2)").alias("order_amount"),
                 F.coalesce(F.sum("alerts"), F.lit(0)).cast("bigint").alias("alerts")))


def province_activity_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and province: active devices beside orders and order amount."""
    s = common.startups(spark, data_dir)
    dau = activity.first_launches(s).select("log_date", "area")
    dau_per = dau.groupBy(F.col("log_date").alias("day"), F.col("area").alias("slug")).agg(
        F.count("*").alias("dau"))
    o = common.order_table(spark, data_dir)
    ord_per = (o.groupBy(F.col("create_date").alias("day"), F.col("province_id").alias("pid"))
               .agg(F.count("*").alias("orders"), F.sum("total_amount").alias("amount")))
    days = dau_per.select("day").unionByName(ord_per.select("day")).distinct()
    # The report has a row for every day and province, active or not.
    grid = days.crossJoin(tables.provinces(spark, data_dir).selectExpr(
        "province_id", "name", "slug", "CAST(province_id AS STRING) AS pid"))
    zero = F.lit(0).cast("decimal(38,2)")
    return (grid.join(dau_per, ["day", "slug"], "left")
            .join(ord_per, ["day", "pid"], "left")
            .select("day", "province_id", "name",
                    F.coalesce(F.col("dau"), F.lit(0)).cast("bigint").alias("dau"),
                    F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce(F.col("amount"), zero).cast("decimal(38,2)").alias("amount")))
