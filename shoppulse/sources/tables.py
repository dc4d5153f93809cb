"""Batch readers for the raw tables.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Readers
return only the raw columns; callers project and filter, and Catalyst pushes
both into the scan (``ReadSchema`` / ``PushedFilters``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def app_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``log_id, received_at, body``: one row per delivered log line."""
    return read_table(spark, data_dir, "app_logs").select("log_id", "received_at", "body")


def change_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """``seq, exec_time, database, entry_type, table_name, event_type, rows``."""
    return read_table(spark, data_dir, "change_entries").select(
        "seq", "exec_time", "database", "entry_type", "table_name", "event_type", "rows")


def provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed province dimension."""
    return read_table(spark, data_dir, "provinces").select(
        "province_id", "name", "slug", "region", "iso_code")
