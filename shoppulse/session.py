"""Session-level helpers: shared folders, materialised intermediates, report dates."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the cluster's shared folder.

    Jobs write intermediate tables and stream checkpoints there, never to a
    machine-local temporary folder.  The folder is the session setting
    ``spark.checkpoint.dir``; failing that, the checkpoint folder set on the
    SparkContext; failing that, ``shoppulse-shared`` below the SQL warehouse
    folder (shared storage on a cluster).
    """
    sc = spark.sparkContext
    base = (spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
            or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "shoppulse-shared"))
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return os.path.join(base, *parts)


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder below the shared folder for one run."""
    return shared_dir(spark, *parts, uuid.uuid4().hex)


def cut_lineage(df: DataFrame, name: str = "materialized") -> DataFrame:
    """Write ``df`` once as Parquet below the shared folder and read it back.

    The result has no lineage to recompute: a lost executor re-reads files
    instead of re-running the plan, and later branches scan a columnar table.
    (An uncached ``checkpoint()`` would run the plan twice.)
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def parse_date(text: str) -> dt.date:
    """Validate a ``yyyy-MM-dd`` report date."""
    try:
        return dt.date.fromisoformat(text)
    except (TypeError, ValueError) as exc:
        raise ValueError(f"report date must be yyyy-MM-dd, got {text!r}") from exc


def day_before(text: str) -> str:
    return (parse_date(text) - dt.timedelta(days=1)).isoformat()


def day_bounds(text: str) -> tuple[dt.datetime, dt.datetime]:
    """UTC start (inclusive) and end (exclusive) of a calendar day."""
    d = parse_date(text)
    start = dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)
    return start, start + dt.timedelta(days=1)


def latest_log_date(spark: SparkSession, data_dir: str) -> str:
    """Default report date: the last UTC day on which app logs were received.

    One aggregate over a single column of the log table.
    """
    from shoppulse.sources import tables
    row = tables.app_logs(spark, data_dir).agg(
        F.max(F.unix_millis("received_at")).alias("ms")).first()
    if row is None or row["ms"] is None:
        raise ValueError("no app logs to take a report date from")
    return _day_of(row["ms"])


def log_day_range(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """First and last UTC day on which app logs were received."""
    from shoppulse.sources import tables
    row = tables.app_logs(spark, data_dir).agg(
        F.min(F.unix_millis("received_at")).alias("lo"),
        F.max(F.unix_millis("received_at")).alias("hi")).first()
    if row is None or row["lo"] is None:
        raise ValueError("no app logs to take a date range from")
    return _day_of(row["lo"]), _day_of(row["hi"])


def _day_of(ms: int) -> str:
    return dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc).date().isoformat()


def report_date(spark: SparkSession, data_dir: str, date: str | None) -> str:
    """The given date, validated, or the latest log day when none is given."""
    if date is None:
        return latest_log_date(spark, data_dir)
    parse_date(date)
    return date
