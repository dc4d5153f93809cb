"""Rebuilding and exporting the daily-active-device table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from shoppulse import schemas, session
from shoppulse.operators import activity, logs
from shoppulse.plans import collection, common
from shoppulse.sources import sinks

DAU_KEY = ["log_date", "mid"]
DAU_ORDER = ["ts", "log_id"]

ARCHIVE_SCHEMA = T.StructType(schemas.ROUTED_LOG.fields + [T.StructField("log_date", T.StringType())])


def read_archive(spark: SparkSession, archive_dir: str, start_date: str,
                 end_date: str) -> DataFrame:
    """Archived logs of ``start_date..end_date``; files of other dates are not read."""
    session.parse_date(start_date)
    session.parse_date(end_date)
    return (spark.read.schema(ARCHIVE_SCHEMA)
            .option("basePath", archive_dir).json(archive_dir)
            .where((F.col("log_date") >= start_date) & (F.col("log_date") <= end_date)))


def dau_from_archive(spark: SparkSession, archive_dir: str, start_date: str,
                     end_date: str) -> DataFrame:
    """DAU rows (with ``log_id``) of the given dates, rebuilt from the archive."""
    routed = read_archive(spark, archive_dir, start_date, end_date).where(
        F.col("topic") == logs.STARTUP)
    starts = logs.startup_logs_from_routed(routed.select("log_id", "value"))
    return activity.first_launches(starts, keep_log_id=True).where(
        (F.col("log_date") >= start_date) & (F.col("log_date") <= end_date))


def merge_dau(rows: DataFrame, table_dir: str, batch_name: str) -> None:
    """Merge DAU rows into the keyed DAU table as batch ``batch_name``.

    Readers keep, per ``(log_date, mid)``, the earliest ``(ts, log_id)`` over
    all batches, so rows outside the range stay and repeated rows change
    nothing.  A batch name is written once.
    """
    sinks.write_batch(rows.select(*schemas.DAU_COLUMNS, "log_id"), table_dir, batch_name,
                      ["log_date"])


def backfill_dau(spark: SparkSession, data_dir: str, start_date: str | None = None,
                 end_date: str | None = None, archive_dir: str | None = None,
                 table_dir: str | None = None) -> DataFrame:
    """Rebuild DAU rows of ``start_date..end_date`` from the log archive.

    Without ``archive_dir`` the logs of those days are archived first into a
    new shared folder.  With ``table_dir`` the rows are also merged into that
    DAU table.  Dates default to the whole range of received logs.
    """
    if start_date is None or end_date is None:
        first, last = session.log_day_range(spark, data_dir)
        start_date = start_date or first
        end_date = end_date or last
    if archive_dir is None:
        archive_dir = session.fresh_dir(spark, "archive")
        collection.archive_logs(spark, data_dir, archive_dir, start_date, end_date, by_topic=True)
    rows = dau_from_archive(spark, archive_dir, start_date, end_date)
    if table_dir is not None:
        merge_dau(rows, table_dir, f"backfill-{start_date}-{end_date}-{uuid.uuid4().hex}")
    return rows.select(*schemas.DAU_COLUMNS)


def export_dau_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """DAU rows as keyed JSON documents: ``doc_id`` = mid_log_date."""
    dau = activity.dau_table(common.startups(spark, data_dir))
    doc = F.to_json(F.struct(*schemas.DAU_COLUMNS), {"ignoreNullFields": "false"})
    return dau.select(F.concat_ws("_", "mid", "log_date").alias("doc_id"), doc.alias("doc"))


def write_documents(docs: DataFrame, path: str, version: int) -> None:
    """Write documents as ``version``; an empty input writes nothing.

    Readers keep the highest version of each ``doc_id``, so a later rewrite
    replaces a document and a repeated write of one version changes nothing.
    A NULL ``doc`` deletes the document.
    """
    if docs.isEmpty():
        return
    sinks.write_batch(docs.withColumn("version", F.lit(version).cast("bigint")), path, version)


DOCUMENT_TABLE = "doc_id string, doc string, version bigint, batch string, attempt string"


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: the latest version of each ``doc_id``, unless that deleted it."""
    return (sinks.read_keyed(spark, path, ["doc_id"], ["version"], schema=DOCUMENT_TABLE)
            .where(F.col("doc").isNotNull()).select("doc_id", "doc"))
