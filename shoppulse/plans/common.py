"""Inputs shared by the query plans, with filters placed where they prune scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoppulse import session
from shoppulse.operators import changes, logs, orders, sales
from shoppulse.sources import tables


def raw_logs(spark: SparkSession, data_dir: str, first_day: str | None = None,
             last_day: str | None = None) -> DataFrame:
    """App logs, optionally limited to received days ``first_day..last_day``.

    The day bounds become a range filter on ``received_at`` that Parquet
    row-group statistics can skip on.
    """
    df = tables.app_logs(spark, data_dir)
    if first_day is not None:
        df = df.where(F.col("received_at") >= F.lit(session.day_bounds(first_day)[0]))
    if last_day is not None:
        df = df.where(F.col("received_at") < F.lit(session.day_bounds(last_day)[1]))
    return df


def startups(spark: SparkSession, data_dir: str, first_day: str | None = None,
             last_day: str | None = None) -> DataFrame:
    return logs.startup_logs(raw_logs(spark, data_dir, first_day, last_day))


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.event_logs(raw_logs(spark, data_dir))


def event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed behaviour logs, parsed once and materialised in the shared folder.

    The alert plans read events in several branches (panes, pruning, event
    lists); materialising the narrow typed projection keeps the JSON parse
    to one pass.
    """
    return session.cut_lineage(events(spark, data_dir), "events")


def pane_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and 5-second pane: coupon accounts and items, logs, clicks.

    Materialised once in the shared folder: the alert summaries read it in
    several branches and never need the individual events.
    """
    from shoppulse.operators import alerts
    return session.cut_lineage(alerts.pane_profiles(events(spark, data_dir)), "panes")


def change_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.change_rows(tables.change_entries(spark, data_dir))


def order_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.ingest_orders(change_rows(spark, data_dir))


def order_report_date(spark: SparkSession, data_dir: str, date: str | None) -> str:
    """The given date, validated, or the last day on which an accepted order was created."""
    if date is not None:
        session.parse_date(date)
        return date
    accepted = change_rows(spark, data_dir).where(
        (F.col("topic") == "order") & orders.order_reject_reason().isNull())
    last = accepted.agg(F.max(orders.order_day(F.col("m").getItem("create_time")))).first()[0]
    if last is None:
        raise ValueError("no orders to take a report date from")
    return last.isoformat()


def sale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return sale_rows_of(tables.change_entries(spark, data_dir))


def sale_rows_of(entries: DataFrame) -> DataFrame:
    """The sale rows that the given change entries lead to."""
    rows = changes.change_rows(entries)
    lines = sales.order_lines(sales.order_details(rows), orders.ingest_orders(rows))
    return sales.sale_details(lines, sales.latest_users(rows))


def hours(spark: SparkSession) -> DataFrame:
    """The 24 hour texts ``00``..``23``."""
    return spark.range(24).select(F.lpad(F.col("id").cast("string"), 2, "0").alias("hour"))
