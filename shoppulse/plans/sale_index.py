"""The sale search index, brought up to date one day of database changes at a time.

Besides the sale documents an index keeps, below ``_tables``:

* ``orders``, ``lines``, ``users`` -- the latest message of each id, so that a
  refresh reads only its own day of the change log;
* ``sales`` -- the sale rows by day;
* ``words`` -- for each day and word of a product name, the sale lines that have it.

A refresh finds the lines that the day's messages can have changed, computes
those, and stores what differs.  ``sales`` is written last and decides what
counts as known, so a refresh that was broken off is completed by the next one.
"""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoppulse import schemas, session
from shoppulse.functions import keyword_words
from shoppulse.operators import changes, sale_state, sales
from shoppulse.operators.keyed import first_per_key
from shoppulse.plans import backfill, common
from shoppulse.sources import sinks, tables

_BATCH = ", batch string, attempt string"
_POSITION = "seq bigint, pos int" + _BATCH
_TYPES = {"user_age": "int", "user_level": "int", "sku_price": "decimal(18,2)", "sku_num": "bigint"}
#: Columns, key, order and partition of every stored table.
TABLES = {
    "orders": ("id string, user_id string, province_id string, create_date string, create_hour string, " + _POSITION,
               ["id"], sale_state.POSITION, None),
    "lines": ("order_detail_id string, order_id string, sku_id string, sku_name string, sku_tm_id string, "
              "sku_price decimal(18,2), sku_num bigint, " + _POSITION, ["order_detail_id"], sale_state.POSITION, None),
    "users": ("id string, user_gender string, user_age int, user_level int, " + _POSITION, ["id"], sale_state.POSITION, None),
    "words": ("word string, order_detail_id string, removed boolean, version bigint" + _BATCH + ", dt string",
              ["dt", "word", "order_detail_id"], ["version"], ["dt"]),
    "sales": (", ".join(f"{c} {_TYPES.get(c, 'string')}" for c in schemas.SALE_COLUMNS if c != "dt")
              + ", removed boolean, version bigint" + _BATCH + ", dt string",
              ["dt", "order_detail_id"], ["version"], ["dt"]),
    "days": ("day string, version bigint" + _BATCH, ["day"], ["version"], None),
}


def _path(index_dir: str, name: str) -> str:
    return os.path.join(index_dir, "_tables", name)


def _stored(spark: SparkSession, index_dir: str, name: str, day: str | None = None) -> DataFrame:
    """The current rows of a table, of one day if given; only that day's folders are read."""
    schema, key, order, partition = TABLES[name]
    path = _path(index_dir, name)
    if not sinks.table_exists(spark, path):
        rows = spark.createDataFrame([], schema).drop(*sinks.BOOKKEEPING)
    else:
        rows = sinks.read_rows(spark, path, schema)
        if day is not None:
            rows = rows.where(F.col("dt") == day)
        rows = first_per_key(rows, key, order, "max")
    return rows.where("not removed") if partition else rows


def _store(df: DataFrame, index_dir: str, name: str, version: int) -> None:
    schema, key, order, partition = TABLES[name]
    path = _path(index_dir, name)
    sinks.write_batch(df, path, f"refresh-{version}", partition)
    sinks.merge_batches(df.sparkSession, path, schema, key, order, partition_by=partition)


def _apply(entries: DataFrame, index_dir: str, day: str) -> DataFrame:
    """Bring the stored tables up to date with some entries; returns the changed sale rows."""
    spark, version = entries.sparkSession, time.time_ns() // 1000
    new = sale_state.SaleState(*[session.cut_lineage(part, "sale-messages")
                                 for part in sale_state.state_of(changes.change_rows(entries))])
    for name, part in new._asdict().items():
        _store(part, index_dir, name, version)
    after = sale_state.SaleState(*[_stored(spark, index_dir, name) for name in new._fields])
    ids = session.cut_lineage(sale_state.touched_lines(after, new), "touched-lines")
    old_rows = session.cut_lineage(
        _stored(spark, index_dir, "sales").join(ids, "order_detail_id", "left_semi"), "old-sales")
    new_rows = session.cut_lineage(sale_state.sale_rows(after, ids), "new-sales")
    changed = session.cut_lineage(sales.sale_changes(old_rows, new_rows), "sale-changes")
    if not changed.isEmpty():
        old_words, new_words = sale_state.name_words(old_rows), sale_state.name_words(new_rows)
        _store(_versions(new_words.exceptAll(old_words), old_words.exceptAll(new_words), version),
               index_dir, "words", version)
        kept = changed.where("change <> 'removed'").select(*schemas.SALE_COLUMNS)
        gone = (old_rows.select(*schemas.SALE_COLUMNS).join(changed.select("order_detail_id"), "order_detail_id", "left_semi")
                .join(kept.select("dt", "order_detail_id"), ["dt", "order_detail_id"], "left_anti"))
        backfill.write_documents(sale_documents(changed), index_dir, version)
        _store(_versions(kept, gone, version), index_dir, "sales", version)
    _store(spark.createDataFrame([(day, version)], "day string, version bigint"), index_dir, "days", version)
    return changed


def _versions(present: DataFrame, gone: DataFrame, version: int) -> DataFrame:
    return (present.withColumn("removed", F.lit(False)).unionByName(gone.withColumn("removed", F.lit(True)))
            .withColumn("version", F.lit(version).cast("bigint")))


def refresh_sale_index(spark: SparkSession, data_dir: str, date: str | None = None,
                       index_dir: str | None = None) -> DataFrame:
    """Sale rows that the changes committed on ``date`` added, changed or removed.

    A line is added on the day its order is committed, if that is later than
    its own, and changed when only its buyer's profile changed.  The date
    defaults to the last day on which an order was created.

    With ``index_dir`` the rows are also applied to that index, and what is
    already there does not count as changed.  Days since its last refresh (for a
    new index: all earlier ones) are applied first.  Run one refresh at a time.
    """
    date = common.order_report_date(spark, data_dir, date)
    start, end = session.day_bounds(date)
    entries = tables.change_entries(spark, data_dir)
    day = entries.where((F.col("exec_time") >= F.lit(start)) & (F.col("exec_time") < F.lit(end)))
    if index_dir is not None:
        last = _stored(spark, index_dir, "days").agg(F.max("day")).first()[0]
        missed = entries.where(F.col("exec_time") < F.lit(start))
        if last is not None:
            missed = missed.where(F.col("exec_time") >= F.lit(session.day_bounds(last)[1]))
        behind = last is None or session.parse_date(last) + dt.timedelta(days=1) < session.parse_date(date)
        if behind and not missed.isEmpty():
            _apply(missed, index_dir, session.day_before(date))
        return _apply(day, index_dir, date)
    before = sale_state.state_of(changes.change_rows(entries.where(F.col("exec_time") < F.lit(start))))
    new = sale_state.state_of(changes.change_rows(day))
    before, new = [sale_state.SaleState(*[session.cut_lineage(p, "sale-messages") for p in state]) for state in (before, new)]
    after = sale_state.merged(before, new)
    ids = session.cut_lineage(sale_state.touched_lines(after, new), "touched-lines")
    return sales.sale_changes(sale_state.sale_rows(before, ids), sale_state.sale_rows(after, ids))


def sale_documents(changed: DataFrame) -> DataFrame:
    """``doc_id, doc``: the JSON document of every changed sale row, NULL to delete it."""
    doc = F.to_json(F.struct(*schemas.SALE_COLUMNS), {"ignoreNullFields": "false"})
    return changed.select(F.col("order_detail_id").alias("doc_id"),
                          F.when(F.col("change") != "removed", doc).alias("doc"))


def sale_word_index(spark: SparkSession, data_dir: str, index_dir: str | None = None) -> DataFrame:
    """Per day and word of a product name, the sale lines that have it; from a kept index if one is given."""
    if index_dir is not None:
        return sale_state.word_index(_stored(spark, index_dir, "words"))
    return sale_state.word_index(sale_state.name_words(common.sale_rows(spark, data_dir)))


def indexed_sales(spark: SparkSession, index_dir: str, date: str, keyword: str = "") -> DataFrame:
    """Sale rows of ``date`` whose product name holds every word of ``keyword``, from the index alone.

    Reads the day's entries for those words and the day's sale rows.  A keyword
    without words finds every row of the day.
    """
    session.parse_date(date)
    rows = _stored(spark, index_dir, "sales", date).select(*schemas.SALE_COLUMNS)
    words = set(spark.range(1).select(keyword_words(keyword)).first()[0])
    if not words:
        return rows
    hits = (_stored(spark, index_dir, "words", date).where(F.col("word").isin(*words))
            .groupBy("order_detail_id").count().where(F.col("count") == len(words)))
    return rows.join(hits, "order_detail_id", "left_semi").select(*schemas.SALE_COLUMNS)
