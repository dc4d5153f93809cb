"""Coupon-abuse alert queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoppulse import session
from shoppulse.functions import order_time, utc_date
from shoppulse.operators import alerts
from shoppulse.operators.components import connected_components
from shoppulse.plans import common


def device_window_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and sliding window: coupon accounts and items, event count, click flag."""
    return alerts.windows_from_panes(common.pane_table(spark, data_dir))


def alert_candidate_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every device window meeting the abuse rule, with its event names."""
    ev = common.event_table(spark, data_dir)
    return (alerts.attach_events(alerts.alert_windows(ev), ev)
            .select("window_start", "mid", "alert_id", "ts", "uids", "item_ids", "events"))


def coupon_abuse_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored alerts: one per device and minute."""
    return alerts.coupon_alerts(common.event_table(spark, data_dir))


def alert_rows(spark: SparkSession, data_dir: str, min_accounts: int = alerts.MIN_ACCOUNTS) -> DataFrame:
    """Stored alerts without their event lists (enough for summaries)."""
    return alerts.alert_summary_from_panes(common.pane_table(spark, data_dir), min_accounts=min_accounts)


def alerts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: stored alerts, alerting devices and accounts involved.

    One pass over the alerts exploded by account (every alert names at least
    three), with three distinct counts.
    """
    named = (alert_rows(spark, data_dir)
             .select(utc_date(F.col("ts")).alias("alert_date"), "alert_id", "mid",
                     F.explode("uids").alias("uid")))
    return (named.groupBy("alert_date")
            .agg(F.countDistinct("alert_id").alias("alerts"),
                 F.countDistinct("mid").alias("devices"),
                 F.countDistinct("uid").alias("accounts")))


def alert_device_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per alerting device: alerts, first and last alert time, accounts and items.

    The alerts are exploded once into tagged account and item members, so a
    single aggregate per device gives every figure.
    """
    tagged = F.concat(
        F.transform("uids", lambda u: F.struct(F.lit("u").alias("k"), u.alias("v"))),
        F.transform("item_ids", lambda i: F.struct(F.lit("i").alias("k"), i.alias("v"))))
    members = (alert_rows(spark, data_dir)
               .select("mid", "alert_id", "ts", F.explode(tagged).alias("x"))
               .select("mid", "alert_id", "ts", "x.k", "x.v"))
    return (members.groupBy("mid")
            .agg(F.countDistinct("alert_id").alias("alerts"), F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts"),
                 F.countDistinct(F.when(F.col("k") == "u", F.col("v"))).alias("accounts"),
                 F.countDistinct(F.when(F.col("k") == "i", F.col("v"))).alias("items")))


def alerted_account_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account named in an alert: alerts, devices, and its orders and amount."""
    a = alert_rows(spark, data_dir)
    named = (a.select("alert_id", "mid", F.explode("uids").alias("uid"))
             .groupBy("uid").agg(F.countDistinct("alert_id").alias("alerts"),
                                 F.countDistinct("mid").alias("devices")))
    bought = (common.order_table(spark, data_dir)
              .groupBy(F.col("user_id").alias("uid"))
              .agg(F.count("*").alias("orders"),
                   F.sum("total_amount").cast("decimal(38,2)").alias("order_amount")))
    return (named.join(bought, "uid", "left")
            .select("uid", "alerts", "devices",
                    F.coalesce(F.col("orders"), F.lit(0)).alias("orders"), "order_amount"))


def coupon_claims_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and item: coupon claims, claiming devices and claiming accounts.

    Shows which items abusive devices target.  Claims are distinct logs;
    accounts skip NULL uids.  Copies of a log count once.
    """
    claims = common.events(spark, data_dir).where(F.col("evid") == alerts.COUPON)
    return (claims.groupBy("log_date", F.col("itemid").alias("item_id"))
            .agg(F.countDistinct("log_id").alias("claims"),
                 F.countDistinct("mid").alias("devices"),
                 F.countDistinct("uid").alias("accounts")))


def alert_precision_by_account(spark: SparkSession, data_dir: str,
                               min_accounts: int = alerts.MIN_ACCOUNTS) -> DataFrame:
    """Per alert day: accounts named in alerts, and the share that ordered afterwards.

    Helps to tune ``min_accounts``, the number of accounts that raises an
    alert.  An account ordered after its first alert of a day exactly if its
    latest order did, so one time per buyer decides.
    """
    named = (alert_rows(spark, data_dir, min_accounts)
             .select(utc_date(F.col("ts")).alias("alert_date"), "ts", F.explode("uids").alias("uid"))
             .groupBy("alert_date", "uid").agg(F.min("ts").alias("ts")))
    bought = (common.order_table(spark, data_dir).groupBy(F.col("user_id").alias("uid"))
              .agg(F.max(order_time(F.col("create_time"))).alias("last_order")))
    alerted_at = F.expr("timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, cast(ts as decimal(16,0)) / 1000)")
    return (named.join(bought, "uid", "left").groupBy("alert_date")
            .agg(F.count("*").alias("accounts"), F.count_if(F.col("last_order") > alerted_at).alias("ordered"))
            .withColumn("share", F.col("ordered") / F.col("accounts")))


def coupon_abuse_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that claim coupons together, grouped through the devices that raised alerts.

    Each account is linked to the smallest account of its device, which
    connects the same accounts as all pairs would.  A ring is named by its
    smallest account.  The empty account links nothing.
    """
    found = session.cut_lineage(alert_rows(spark, data_dir).select("alert_id", "mid", "uids"), "alerts")
    named = found.select("mid", F.explode("uids").alias("uid")).where("uid <> ''").distinct()
    devices = (named.groupBy("mid").agg(F.min("uid").alias("first_uid"))
               .join(found.groupBy("mid").agg(F.countDistinct("alert_id").alias("alerts")), "mid"))
    links = named.join(devices, "mid").select(F.col("uid").alias("a"), F.col("first_uid").alias("b"))
    components = connected_components(links)
    # An account that shares its devices with nobody is a ring of its own.
    rings = (named.select("uid").distinct().join(components, F.col("uid") == F.col("node"), "left")
             .select("uid", F.coalesce("component", "uid").alias("ring_id")))
    accounts = rings.groupBy("ring_id").agg(F.count("*").alias("ring_accounts"))
    raised = (devices.join(rings, F.col("first_uid") == F.col("uid")).groupBy("ring_id")
              .agg(F.count("*").alias("ring_devices"), F.sum("alerts").alias("ring_alerts")))
    return (rings.join(accounts, "ring_id").join(raised, "ring_id")
            .select("uid", "ring_id", "ring_accounts", "ring_devices", "ring_alerts"))
