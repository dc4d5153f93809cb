"""Queries that follow an account through the app: its visits, and the launch before an order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shoppulse.functions import order_time
from shoppulse.functions.scalars import DAY_MS
from shoppulse.operators import logs
from shoppulse.operators.alerts import CLICK, COUPON
from shoppulse.plans import common


def app_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each account's launches and actions on a device, grouped into visits.

    A log more than ``gap_minutes`` after the one before it begins a new visit.
    """
    # Half a millisecond more than the gap: logs exactly that far apart still belong together.
    gap = f"{gap_minutes * 60_000_000 + 500} microseconds"
    rows = logs.device_logs(common.raw_logs(spark, data_dir)).dropDuplicates(["log_id"])
    return (rows.withColumn("at", F.timestamp_millis("ts")).groupBy("mid", "uid", F.session_window("at", gap))
            .agg(F.min("at").alias("started_at"), F.max("at").alias("ended_at"), F.count_if("is_launch").alias("launches"),
                 F.count_if(~F.col("is_launch")).alias("events"),
                 F.count_if(~F.col("is_launch") & (F.col("evid") == COUPON)).alias("claims"),
                 F.count_if(~F.col("is_launch") & (F.col("evid") == CLICK)).alias("clicks"))
            .drop("session_window"))


def order_revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, buyers and amount per creation date and channel of the buyer's last launch before ordering.

    The launch is looked up within the order's day first, then among the last
    launches of earlier days, so an account's whole history is never one group.
    """
    launch = "struct(ts, log_id, ch)"
    launches = (common.startups(spark, data_dir).where("uid is not null").dropDuplicates(["log_id"])
                .selectExpr("uid as user_id", f"ts div {DAY_MS} as day", "ts", f"{launch} as launch",
                            "cast(null as string) as id", "cast(null as string) as create_date",
                            "cast(null as decimal(18,2)) as total_amount"))
    placed = F.expr("timestampdiff(SECOND, timestamp_ntz'1970-01-01 00:00:00', t) * 1000")
    orders = (common.order_table(spark, data_dir).withColumn("t", order_time(F.col("create_time"))).withColumn("ts", placed)
              .selectExpr("user_id", f"ts div {DAY_MS} as day", "ts", "cast(null as struct<ts: bigint, log_id: bigint, ch: string>) as launch",
                          "id", "create_date", "total_amount"))
    # Launches of the order's own millisecond count too: a range frame takes in all rows of equal time.
    until_now = Window.partitionBy("user_id", "day").orderBy("ts").rangeBetween(Window.unboundedPreceding, 0)
    earlier_days = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    both = launches.unionByName(orders)
    by_day = (both.groupBy("user_id", "day").agg(F.max("launch").alias("last"))
              .select("user_id", "day", F.max("last").over(earlier_days).alias("earlier")))
    credited = (both.withColumn("same_day", F.max("launch").over(until_now)).where("id is not null")
                .join(by_day.where("user_id is not null and day is not null"), ["user_id", "day"], "left")
                .withColumn("launch", F.when(F.col("user_id").isNotNull() & F.col("ts").isNotNull(), F.coalesce("same_day", "earlier"))))
    return (credited.groupBy("create_date", F.col("launch").isNotNull().alias("credited"), F.col("launch.ch").alias("ch"))
            .agg(F.count("*").alias("orders"), F.countDistinct("user_id").alias("buyers"),
                 F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(38,2)").alias("amount")))
