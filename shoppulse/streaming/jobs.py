"""The streaming jobs.

Each ``start_*`` function wires a stream from its source to its sinks and
returns the running ``StreamingQuery``; ``read_*`` functions read the
resulting keyed tables, one row per key.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from shoppulse import schemas
from shoppulse.functions import (
    create_date_part, create_hour_part, epoch_millis, utc_date, utc_hour)
from shoppulse.operators import alerts, changes, logs, orders, sales
from shoppulse.operators.keyed import first_per_key
from shoppulse.operators.lateness import running_lateness
from shoppulse.sources import sinks, streams
from shoppulse.streaming import order_state

EVERY = "5 seconds"

# Published keys are stored by ranges of so many delivery positions (log ids, change seqs).
KEY_RANGE = 1_000_000

# So many tasks at most write the rows that a micro-batch adds to one folder of a partitioned table.
WRITERS = 8


def _upsert(batch: DataFrame, path: str, batch_name: str, schema: str, key: list[str], order: list[str],
            keep: str = "max", partition_by: list[str] | None = None) -> None:
    """Add a micro-batch to a keyed table and keep the number of files that its readers open small.

    Rows of one folder are gathered first.  Otherwise every task would write a file into every folder.
    """
    if partition_by:
        batch = batch.repartition(*partition_by, F.expr(f"pmod(xxhash64({', '.join(key)}), {WRITERS})"))
    sinks.write_batch(batch, path, batch_name, partition_by)
    sinks.merge_batches(batch.sparkSession, path, schema, key, order, keep, partition_by)


def _writer(df: DataFrame, name: str, checkpoint_dir: str, every: str | None,
            mode: str = "append"):
    w = (df.writeStream.queryName(name).outputMode(mode)
         .option("checkpointLocation", os.path.join(checkpoint_dir, name)))
    return w.trigger(processingTime=every) if every else w.trigger(availableNow=True)


def _named(write, name: str, checkpoint_dir: str):
    """``write(batch, batch_name)`` as the writer of a job's micro-batches.

    Batch numbers begin at 0 again with a new checkpoint.  The name therefore
    starts with the id that Spark keeps in the checkpoint, so that a replayed
    batch is recognised and another run's batch is not mistaken for it.
    """
    run: list[str] = []

    def write_named(batch: DataFrame, batch_id: int) -> None:
        if not run:
            metadata = os.path.join(checkpoint_dir, name, "metadata")
            run.append(batch.sparkSession.read.schema("id string").json(metadata).first()["id"])
        write(batch, f"{run[0]}-{batch_id}")
    return write_named


def _unpublished(batch: DataFrame, keys_dir: str, position: str, key: list[str]) -> DataFrame:
    """Rows of a micro-batch whose ``key`` no earlier batch has published, each once.

    Of the stored keys, only those between the batch's first and last delivery
    position are compared, and only in the ranges that the batch touches, so an
    entry may arrive any time late.  Files of other positions are skipped by
    their statistics.  Call ``_publish_keys`` after everything else of the batch
    is written.
    """
    spark, key_range = batch.sparkSession, F.expr(f"{position} div {KEY_RANGE}")
    fresh = batch.dropDuplicates(key).withColumn("key_range", key_range)
    if not sinks.table_exists(spark, keys_dir):
        return fresh
    first, last, touched = batch.agg(F.min(position), F.max(position), F.collect_set(key_range)).first()
    seen = (sinks.read_rows(spark, keys_dir, _keys_schema(fresh, key))
            .where(F.col("key_range").isin(touched) & F.col(position).between(first, last)).select(*key))
    return fresh.join(seen, key, "left_anti")


def _keys_schema(fresh: DataFrame, key: list[str]) -> str:
    types = dict(fresh.dtypes)
    return ", ".join(f"{c} {types[c]}" for c in key) + ", batch string, attempt string, key_range bigint"


def _publish_keys(fresh: DataFrame, keys_dir: str, key: list[str], batch_name: str) -> None:
    _upsert(fresh.select(*key, "key_range"), keys_dir, batch_name, _keys_schema(fresh, key), ["key_range", *key], [],
            partition_by=["key_range"])


# -- app logs -------------------------------------------------------------

def start_log_routing(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                      every: str | None = EVERY, max_files: int | None = None) -> StreamingQuery:
    """Stamp, archive and route app logs continuously.

    Copies of a log id are dropped, however late they arrive.
    Each micro-batch writes its routed logs to ``topics`` (by topic), its
    archive lines to ``archive`` (by log date) and rejected bodies to
    ``rejects``, each under its own batch folder.
    """
    raw = streams.app_logs(spark, source, max_files)
    keys_dir = os.path.join(out_dir, "keys")

    def write(batch: DataFrame, batch_name: str) -> None:
        # Copies go first: bodies are parsed once, and the search for copies moves no stamped values.
        batch = (logs.parse_logs(_unpublished(batch, keys_dir, "log_id", ["log_id"]))
                 .select("log_id", "received_at", "body", logs.topic().alias("topic"), "log_date",
                         logs.stamped_value().alias("value"),
                         logs.reject_reason().alias("reason"), "key_range").persist())
        ok = batch.where(F.col("topic") != logs.REJECTED)
        sinks.write_json_batch(ok.select("log_id", "value", "log_date", "topic"),
                               os.path.join(out_dir, "topics"), batch_name, ["topic"])
        sinks.write_json_batch(ok.select("log_id", "topic", "value", "log_date"),
                               os.path.join(out_dir, "archive"), batch_name, ["log_date"])
        sinks.write_batch(batch.where(F.col("reason").isNotNull())
                          .select("log_id", "received_at", "reason", "body"),
                          os.path.join(out_dir, "rejects"), batch_name)
        sinks.write_batch(batch.where(F.col("topic") == logs.REJECTED)
                          .select("log_id", "log_date", "body"),
                          os.path.join(out_dir, "rejected_bodies"), batch_name)
        _publish_keys(batch, keys_dir, ["log_id"], batch_name)
        batch.unpersist()

    return (_writer(raw, "log_routing", checkpoint_dir, every)
            .foreachBatch(_named(write, "log_routing", checkpoint_dir)).start())


def read_routed(spark: SparkSession, out_dir: str) -> DataFrame:
    """Routed logs written by ``start_log_routing``: ``log_id, topic, log_date, value``."""
    topics = (spark.read.schema("log_id bigint, value string, log_date string")
              .option("basePath", os.path.join(out_dir, "topics"))
              .json(os.path.join(out_dir, "topics")))
    rejected = spark.read.parquet(os.path.join(out_dir, "rejected_bodies")).select(
        "log_id", F.lit(logs.REJECTED).alias("topic"), "log_date",
        F.lit(None).cast("string").alias("value"))
    return topics.select("log_id", "topic", "log_date", "value").unionByName(rejected)


def start_daily_active_devices(spark: SparkSession, source: str, table_dir: str,
                               checkpoint_dir: str, every: str | None = EVERY,
                               max_files: int | None = None,
                               retention: str = "48 hours") -> StreamingQuery:
    """Maintain the DAU table: earliest launch per device and UTC day.

    The state store holds, per day and device, the earliest launch seen so
    far and the time of its micro-batch.  Devices whose earliest launch is not
    of this micro-batch were seen before, and are skipped.  Day state is
    dropped once the watermark (latest receive time minus ``retention``) has
    passed the day's end; logs later than that are dropped and restored by
    ``backfill_dau``.  Per batch the query progress reports the startup rows
    read and the device rows left after the skip (see ``dedup_counts``).
    """
    starts = (logs.startup_logs(streams.app_logs(spark, source, max_files))
              .observe("startup_counts", F.count(F.lit(1)).alias("startup_rows"))
              .withColumn("event_time", F.timestamp_millis("ts"))
              .withColumn("batch_time", F.current_timestamp()))
    firsts = (starts.withWatermark("event_time", retention)
              .groupBy(F.window("event_time", "1 day"), "mid")
              .agg(F.min(F.struct("ts", "log_id", "uid", "appid", "area", "os", "ch",
                                  "log_type", "vs", "batch_time")).alias("r"))
              .where(F.col("r.batch_time") == F.current_timestamp())
              .observe("device_counts", F.count(F.lit(1)).alias("device_rows")))
    rows = firsts.select(
        "mid", *[F.col(f"r.{c}").alias(c) for c in
                 ["uid", "appid", "area", "os", "ch", "log_type", "vs"]],
        utc_date(epoch_millis(F.col("window.start"))).alias("log_date"),
        utc_hour(F.col("r.ts")).alias("log_hour"),
        F.col("r.ts").alias("ts"), F.col("r.log_id").alias("log_id"))

    def write(batch: DataFrame, batch_name: str) -> None:
        _upsert(batch, table_dir, batch_name, DAU_TABLE, ["log_date", "mid"], ["ts", "log_id"], "min", ["log_date"])

    writer = (_writer(rows, "daily_active_devices", checkpoint_dir, every, mode="update")
              .foreachBatch(_named(write, "daily_active_devices", checkpoint_dir)))
    return _with_state_on_disk(spark, writer)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_STATE_ON_DISK = {
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A micro-batch stores what it changed, not all files of the state.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Old state is dropped along with the next rows, not by an empty micro-batch of its own.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def _with_state_on_disk(spark: SparkSession, writer) -> StreamingQuery:
    """Start a query that keeps its state in RocksDB, so that it may outgrow the executors' memory.

    A query takes the settings when it starts, and keeps the state store of its checkpoint.
    """
    before = {name: spark.conf.get(name, None) for name in _STATE_ON_DISK}
    try:
        for name, value in _STATE_ON_DISK.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


DAU_TABLE = ("mid string, uid string, appid string, area string, os string, ch string, "
             "log_type string, vs string, log_hour string, ts bigint, log_id bigint, "
             "batch string, attempt string, log_date string")


def read_dau(spark: SparkSession, table_dir: str) -> DataFrame:
    """The DAU table: per ``(log_date, mid)`` the earliest ``(ts, log_id)`` row."""
    return sinks.read_keyed(spark, table_dir, ["log_date", "mid"], ["ts", "log_id"],
                            keep="min", schema=DAU_TABLE).select(*schemas.DAU_COLUMNS)


def dedup_counts(query: StreamingQuery) -> list[dict]:
    """Per finished batch of the DAU job: startup rows read, and device rows left
    after skipping devices already seen that day with an earlier launch."""
    out = []
    for p in query.recentProgress:
        if not p.numInputRows:
            continue
        starts, devices = (p.observedMetrics.get(n) for n in ("startup_counts", "device_counts"))
        ops = p.stateOperators
        out.append({"batch_id": p.batchId,
                    "startup_rows": starts["startup_rows"] if starts else 0,
                    "device_rows": devices["device_rows"] if devices else 0,
                    "dropped_late": ops[0].numRowsDroppedByWatermark if ops else 0})
    return out


PENDING_EVENTS = "log_id bigint, ts bigint, mid string, uid string, evid string, itemid string"


def start_coupon_alerts(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
                        every: str | None = EVERY, max_files: int | None = None,
                        lateness_ms: int = 10_000, window_ms: int = alerts.WINDOW_MS,
                        slide_ms: int = alerts.SLIDE_MS,
                        min_accounts: int = alerts.MIN_ACCOUNTS) -> StreamingQuery:
    """Raise coupon-abuse alerts over sliding windows, each emitted once final.

    A log is ignored if it lies more than ``lateness_ms`` behind any log with a
    smaller id, also one of its own micro-batch.  A window is therefore final
    once the latest receive time has passed its end by ``lateness_ms``; until
    then a late click still vetoes it.  Spark's watermark is no such rule: it
    moves between micro-batches only.

    Each micro-batch keeps the events that open windows can still hold beside
    the checkpoint, at most a window's length and the allowed lateness.  The
    next one adds its own events and evaluates the windows that closed, by the
    batch plan over panes.  Alerts are written keyed by ``alert_id``; the reader
    keeps the latest window per id, the one-alert-per-device-minute rule.
    """
    parsed = logs.parse_logs(streams.app_logs(spark, source, max_files))
    rows = parsed.select("log_id", "ts", F.when(logs.topic() == logs.EVENT, logs.mid_text()).alias("mid"),
                         *[F.col(f"j.{c}").alias(c) for c in ("uid", "evid", "itemid")])
    pending_dir = os.path.join(checkpoint_dir, "coupon_alerts_pending")
    clock_dir = os.path.join(checkpoint_dir, "coupon_alerts_clock")
    written: list[str] = []

    def write(batch: DataFrame, batch_name: str) -> None:
        run, number = batch_name.rsplit("-", 1)
        before = f"{run}-{int(number) - 1}"
        clock = sinks.read_batch(spark, clock_dir, before, "latest bigint").first()
        latest_before = clock["latest"] if clock else None
        batch = batch.persist()
        latest = batch.agg(F.max("ts")).first()[0]
        latest = max((t for t in (latest, latest_before) if t is not None), default=None)
        if latest is not None:
            times = batch.groupBy("log_id").agg(F.max("ts").alias("ts"))
            late = (running_lateness(times, "log_id", "ts", latest_before=latest_before)
                    .where(F.col("lateness") > lateness_ms).select("log_id"))
            timely = batch.where(F.col("mid").isNotNull()).join(late, "log_id", "left_anti")
            closed = -1 if latest_before is None else latest_before - lateness_ms
            still_open = sinks.read_batch(spark, pending_dir, before, PENDING_EVENTS).where(
                F.col("ts") > closed - window_ms)
            sinks.write_batch(still_open.unionByName(timely), pending_dir, batch_name)
            events = sinks.read_batch(spark, pending_dir, batch_name, PENDING_EVENTS)
            # An alert's ts is the last millisecond of its window.
            final = alerts.alert_windows(events, window_ms, slide_ms, min_accounts).where(
                (F.col("ts") >= closed) & (F.col("ts") < latest - lateness_ms))
            found = alerts.attach_events(alerts.throttle(final), events, window_ms, slide_ms).select(
                *schemas.ALERT_COLUMNS).persist()
            if not found.isEmpty():
                _upsert(found, table_dir, batch_name, ALERT_TABLE, ["alert_id"], ["ts"])
            found.unpersist()
            sinks.write_batch(spark.createDataFrame([(latest,)], "latest bigint"), clock_dir, batch_name)
            # A replay repeats the last batch and needs the one before it, nothing older.
            written.append(batch_name)
            if len(written) > 2:
                old = written.pop(0)
                for folder in (pending_dir, clock_dir):
                    sinks.drop_batch(spark, folder, old)
        batch.unpersist()

    return (_writer(rows, "coupon_alerts", checkpoint_dir, every)
            .foreachBatch(_named(write, "coupon_alerts", checkpoint_dir)).start())


def read_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stored alerts: per ``alert_id`` the window that ends last."""
    return sinks.read_keyed(spark, table_dir, ["alert_id"], ["ts"], keep="max",
                            schema=ALERT_TABLE).select(*schemas.ALERT_COLUMNS)


ALERT_TABLE = ("alert_id string, mid string, uids array<string>, item_ids array<string>, "
               "events array<string>, ts bigint, batch string, attempt string")


# -- change log -----------------------------------------------------------

def _change_rows(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    return changes.change_rows(streams.change_entries(spark, source, max_files))


def start_change_routing(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                         every: str | None = EVERY, max_files: int | None = None) -> StreamingQuery:
    """Filter and flatten change entries into order, order-detail and user messages.

    Redelivered entries are dropped, however late they arrive.  Each
    batch publishes its messages under ``topics`` (by topic) and quarantines
    after-images that repeat a column name under ``quarantine``.
    """
    rows = _change_rows(spark, source, max_files)
    keys_dir = os.path.join(out_dir, "keys")

    def write(batch: DataFrame, batch_name: str) -> None:
        batch = _unpublished(batch, keys_dir, "seq", ["seq", "pos"]).persist()
        msgs = (batch.where(~F.col("repeated"))
                .select("seq", "pos", "topic", F.to_json("m").alias("value")))
        sinks.write_json_batch(msgs, os.path.join(out_dir, "topics"), batch_name, ["topic"])
        sinks.write_batch(batch.where(F.col("repeated")).select("seq", "pos", "topic", "after"),
                          os.path.join(out_dir, "quarantine"), batch_name)
        _publish_keys(batch, keys_dir, ["seq", "pos"], batch_name)
        batch.unpersist()

    return (_writer(rows, "change_routing", checkpoint_dir, every)
            .foreachBatch(_named(write, "change_routing", checkpoint_dir)).start())


def read_messages(spark: SparkSession, out_dir: str) -> DataFrame:
    path = os.path.join(out_dir, "topics")
    return (spark.read.schema("seq bigint, pos int, value string").option("basePath", path)
            .json(path).select("seq", "pos", "topic", "value"))


ORDER_TABLE_ORDER = ["seq", "pos"]


def start_order_ingest(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                       every: str | None = EVERY, max_files: int | None = None) -> StreamingQuery:
    """Maintain the order table (``orders``, by create date), its rejects and a feed of changes.

    Each batch keeps the latest accepted message per order id; across batches
    the reader does the same, so redelivered entries and replays change nothing.
    The feed tells later jobs which days and buyers a batch touched (see
    ``order_state``).
    """
    rows = _change_rows(spark, source, max_files)

    def write(batch: DataFrame, batch_name: str) -> None:
        batch = batch.persist()
        table = orders.shape_orders(orders.accepted_order_fields(batch), *ORDER_TABLE_ORDER).persist()
        _upsert(table, os.path.join(out_dir, "orders"), batch_name, ORDER_TABLE, ["id"], ORDER_TABLE_ORDER,
                partition_by=["create_date"])
        order_state.publish_changes(table, out_dir, batch_name)
        table.unpersist()
        sinks.write_batch(orders.order_rejects(batch), os.path.join(out_dir, "rejects"), batch_name)
        batch.unpersist()

    return (_writer(rows, "order_ingest", checkpoint_dir, every)
            .foreachBatch(_named(write, "order_ingest", checkpoint_dir)).start())


ORDER_TABLE = ", ".join(
    [f"{c} decimal(18,2)" if c == "total_amount" else f"{c} string"
     for c in schemas.ORDER_COLUMNS if c != "create_date"]
    + ["seq bigint", "pos int", "batch string, attempt string", "create_date string"])


def read_orders(spark: SparkSession, out_dir: str, keep_position: bool = False) -> DataFrame:
    t = sinks.read_keyed(spark, os.path.join(out_dir, "orders"), ["id"], ORDER_TABLE_ORDER,
                         schema=ORDER_TABLE)
    return t if keep_position else t.select(*schemas.ORDER_COLUMNS)


def read_order_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return (spark.read.parquet(os.path.join(out_dir, "rejects"))
            .select("seq", "pos", "reason").dropDuplicates(["seq", "pos"]))


def start_user_upserts(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
                       every: str | None = EVERY, max_files: int | None = None) -> StreamingQuery:
    """Keep the current-user table: a stored user is replaced only by a larger (seq, pos)."""
    rows = _change_rows(spark, source, max_files)

    def write(batch: DataFrame, batch_name: str) -> None:
        _upsert(sales.latest_users_with_position(batch), table_dir, batch_name, USER_TABLE, ["id"], ["seq", "pos"])

    return (_writer(rows, "user_upserts", checkpoint_dir, every)
            .foreachBatch(_named(write, "user_upserts", checkpoint_dir)).start())


USER_TABLE = ("id string, login_name string, user_gender string, user_age int, "
              "user_level int, create_time string, operate_time string, seq bigint, pos int, "
              "batch string, attempt string")


def read_users(spark: SparkSession, table_dir: str) -> DataFrame:
    return sinks.read_keyed(spark, table_dir, ["id"], ["seq", "pos"],
                            schema=USER_TABLE).select(*schemas.USER_FIELDS)


def start_first_orders(spark: SparkSession, orders_dir: str, table_dir: str,
                       checkpoint_dir: str, every: str | None = EVERY) -> StreamingQuery:
    """Remember every buyer's first order, with no expiry.

    The source is the feed of changes that ``start_order_ingest`` publishes.
    Each batch recomputes the buyers that it names from their own orders, kept in
    buckets of buyers, and writes them as a batch; the reader keeps the one
    written last per buyer.
    """
    source = streams.read_files(spark, os.path.join(orders_dir, "changes"), order_state.CHANGES)

    def write(batch: DataFrame, batch_name: str) -> None:
        buyers = order_state.changed_buyers(batch, table_dir, batch_name)
        _upsert(buyers.withColumn("written_at", F.lit(time.time_ns() // 1000)), table_dir, batch_name, BUYER_TABLE,
                ["user_id"], ["written_at"])

    return (_writer(source, "first_orders", checkpoint_dir, every)
            .foreachBatch(_named(write, "first_orders", checkpoint_dir)).start())


BUYER_TABLE = ("user_id string, first_order_id string, first_create_time string, "
               "orders bigint, written_at bigint, batch string, attempt string")


def read_buyers(spark: SparkSession, table_dir: str) -> DataFrame:
    return (sinks.read_keyed(spark, table_dir, ["user_id"], ["written_at"], schema=BUYER_TABLE)
            .where("orders > 0").select("user_id", "first_order_id", "first_create_time", "orders"))


def _order_side(rows: DataFrame) -> DataFrame:
    """Accepted order messages with their commit time and position."""
    return rows.where((F.col("topic") == "order") & orders.order_reject_reason().isNull()).select(
        F.col("m").getItem("id").alias("o_id"), F.col("m").getItem("user_id").alias("user_id"),
        F.col("m").getItem("province_id").alias("province_id"),
        F.col("m").getItem("create_time").alias("create_time"),
        F.col("exec_time").alias("o_time"), F.col("seq").alias("o_seq"),
        F.col("pos").alias("o_pos"))


def _line_side(rows: DataFrame) -> DataFrame:
    """Order-line messages with their commit time and position."""
    wanted = (F.col("topic") == "order_detail") & ~F.col("repeated") & F.col("m").getItem("id").isNotNull()
    return rows.where(wanted).select(
        F.col("m").getItem("id").alias("order_detail_id"),
        F.col("m").getItem("order_id").alias("order_id"),
        *[F.col("m").getItem(c).alias(c) for c in ["sku_id", "sku_name", "sku_tm_id"]],
        F.col("m").getItem("sku_price").try_cast("decimal(18,2)").alias("sku_price"),
        F.col("m").getItem("sku_num").try_cast("bigint").alias("sku_num"),
        F.col("exec_time").alias("d_time"), F.col("seq").alias("d_seq"),
        F.col("pos").alias("d_pos"))


def _committed_together(bound_minutes: int):
    bound = F.expr(f"INTERVAL {int(bound_minutes)} MINUTES")
    return (F.col("d_time") >= F.col("o_time") - bound) & (F.col("d_time") <= F.col("o_time") + bound)


def _line_rows(joined: DataFrame, linked) -> DataFrame:
    return joined.select(
        "order_detail_id", "order_id", "sku_id", "sku_name", "sku_tm_id", "sku_price", "sku_num",
        "user_id", "province_id", create_date_part(F.col("create_time")).alias("create_date"),
        create_hour_part(F.col("create_time")).alias("create_hour"),
        *LINE_POSITION, linked.alias("linked"))


LINE_POSITION = ["d_seq", "d_pos", "o_seq", "o_pos"]


def start_order_lines(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
                      every: str | None = EVERY, max_files: int | None = None,
                      bound_minutes: int = 10, allowed_lateness: str = "10 minutes"
                      ) -> StreamingQuery:
    """Join order lines to their orders as both stream in.

    A line joins an order message whose entry committed within
    ``bound_minutes`` of the line's entry.  Both sides carry a watermark of
    ``allowed_lateness`` on commit time, which bounds the join state; entries
    later than that are dropped, and ``repair_order_lines`` restores them.
    """
    def entries() -> DataFrame:
        return _change_rows(spark, source, max_files).withWatermark("exec_time", allowed_lateness)

    joined = _line_side(entries()).join(
        _order_side(entries()), (F.col("order_id") == F.col("o_id")) & _committed_together(bound_minutes), "inner")
    rows = _line_rows(joined, F.lit(True))

    def write(batch: DataFrame, batch_name: str) -> None:
        _upsert(batch, table_dir, batch_name, LINE_TABLE, ["order_detail_id"], LINE_POSITION)

    return (_writer(rows, "order_lines", checkpoint_dir, every)
            .foreachBatch(_named(write, "order_lines", checkpoint_dir)).start())


def repair_order_lines(spark: SparkSession, entries: DataFrame, table_dir: str,
                       bound_minutes: int = 10) -> None:
    """Correct the order-line table from all stored change entries.

    It adds lines whose entries came too late for the stream, and takes back
    lines that joined a message which a later one of the same id replaced
    (``linked`` false).  Only rows that differ from the table are written, so a
    second run changes nothing.
    """
    rows = changes.change_rows(entries)
    lines = first_per_key(_line_side(rows), ["order_detail_id"], ["d_seq", "d_pos"], "max")
    current = first_per_key(_order_side(rows), ["o_id"], ["o_seq", "o_pos"], "max")
    right = _line_rows(lines.join(current, F.col("order_id") == F.col("o_id"), "left"),
                       F.coalesce(_committed_together(bound_minutes), F.lit(False)))
    stored = _stored_lines(spark, table_dir).where("linked").select(
        "order_detail_id", F.struct(*LINE_POSITION).alias("stored"))
    differs = (F.when(F.col("linked"), ~F.struct(*LINE_POSITION).eqNullSafe(F.col("stored")))
               .otherwise(F.col("stored").isNotNull()))
    changed = right.join(stored, "order_detail_id", "left").where(differs).drop("stored")
    sinks.write_batch(changed, table_dir, f"repair-{uuid.uuid4().hex}")


LINE_TABLE = ("order_detail_id string, order_id string, sku_id string, sku_name string, "
              "sku_tm_id string, sku_price decimal(18,2), sku_num bigint, user_id string, "
              "province_id string, create_date string, create_hour string, d_seq bigint, "
              "d_pos int, o_seq bigint, o_pos int, linked boolean, batch string, attempt string")


def _stored_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    return sinks.read_keyed(spark, table_dir, ["order_detail_id"], LINE_POSITION, schema=LINE_TABLE)


def read_order_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per line, its latest message joined to its order's latest joined message."""
    return _stored_lines(spark, table_dir).where("linked").select(*schemas.ORDER_LINE_COLUMNS)


#: So many buyers of a micro-batch are looked up by name in the user table's files; for more it is read whole.
FEW_BUYERS = 1000


def start_sale_details(spark: SparkSession, lines_dir: str, users_dir: str, table_dir: str,
                       checkpoint_dir: str, every: str | None = EVERY) -> StreamingQuery:
    """Build sale rows as order lines arrive, enriched from the current-user table.

    Each batch joins its new lines to the user table as it stands at that
    moment and writes the rows partitioned by ``dt``.  A user update after a
    line was enriched does not rewrite the line.
    """
    source = streams.read_files(spark, lines_dir, LINE_TABLE)

    def write(batch: DataFrame, batch_name: str) -> None:
        # One version of a line per batch: rows are joined back to their positions by line.
        batch = first_per_key(batch, ["order_detail_id"], LINE_POSITION, "max")
        # Only the buyers of the batch are merged and joined.
        buyers = [r[0] for r in batch.select("user_id").distinct().limit(FEW_BUYERS + 1).collect()]
        users = read_users(spark, users_dir)
        if len(buyers) <= FEW_BUYERS:
            users = users.where(F.col("id").isin([b for b in buyers if b is not None]))
        rows = sales.sale_details(batch.select(*schemas.ORDER_LINE_COLUMNS), users)
        keys = batch.select("order_detail_id", *LINE_POSITION, "linked")
        _upsert(rows.join(keys, "order_detail_id"), table_dir, batch_name, SALE_TABLE, ["order_detail_id"], LINE_POSITION,
                partition_by=["dt"])

    return (_writer(source, "sale_details", checkpoint_dir, every)
            .foreachBatch(_named(write, "sale_details", checkpoint_dir)).start())


SALE_TABLE = ("order_detail_id string, order_id string, user_id string, sku_id string, "
              "user_gender string, user_age int, user_level int, sku_price decimal(18,2), "
              "sku_name string, sku_tm_id string, sku_num bigint, province_id string, "
              "d_seq bigint, d_pos int, o_seq bigint, o_pos int, linked boolean, "
              "batch string, attempt string, dt string")


def read_sale_details(spark: SparkSession, table_dir: str) -> DataFrame:
    return (sinks.read_keyed(spark, table_dir, ["order_detail_id"], LINE_POSITION, schema=SALE_TABLE)
            .where("linked").select(*schemas.SALE_COLUMNS))


def start_realtime_reports(spark: SparkSession, dau_dir: str, orders_dir: str, table_dir: str,
                           checkpoint_dir: str, every: str | None = EVERY) -> StreamingQuery:
    """Keep hourly DAU and order amount up to date for every day new rows touch.

    The sources are the DAU table's new files and the order job's feed of
    changes, which names an order's old day too.  Each batch recomputes the 24
    hours of the days it touches from the tables (not from counters), so a late,
    earlier launch moves a device's hour.  No other day is read.
    """
    dau_days = streams.read_files(spark, dau_dir, DAU_TABLE).select(
        F.col("log_date").alias("day"))
    order_days = streams.read_files(spark, os.path.join(orders_dir, "changes"), order_state.CHANGES).select(
        F.explode(F.array("create_date", "old_create_date")).alias("day")).where("day is not null")
    days = dau_days.unionByName(order_days)

    def write(batch: DataFrame, batch_name: str) -> None:
        _upsert(hourly_report(spark, dau_dir, orders_dir, batch).withColumn("written_at", F.lit(time.time_ns() // 1000)),
                table_dir, batch_name, REPORT_TABLE, ["day", "hour"], ["written_at"], partition_by=["day"])

    return (_writer(days, "realtime_reports", checkpoint_dir, every)
            .foreachBatch(_named(write, "realtime_reports", checkpoint_dir)).start())


def hourly_report(spark: SparkSession, dau_dir: str, orders_dir: str,
                  days: DataFrame) -> DataFrame:
    """``day, hour, dau, order_amount`` for the distinct ``days``, all 24 hours each."""
    # A short list of days, so that only their folders are read, and the new rows that name them only once.
    listed = [r["day"] for r in days.select("day").distinct().collect()]
    dau = (read_dau(spark, dau_dir).where(F.col("log_date").isin(listed))
           .groupBy(F.col("log_date").alias("day"), F.col("log_hour").alias("hour"))
           .agg(F.count("*").alias("dau")))
    amt = (order_state.orders_of_days(spark, orders_dir, listed)
           .groupBy(F.col("create_date").alias("day"), F.col("create_hour").alias("hour"))
           .agg(F.sum("total_amount").alias("order_amount")))
    grid = spark.createDataFrame([(day, f"{h:02d}") for day in listed for h in range(24)], "day string, hour string")
    return (grid.join(dau, ["day", "hour"], "left").join(amt, ["day", "hour"], "left")
            .select("day", "hour", F.coalesce(F.col("dau"), F.lit(0)).cast("bigint").alias("dau"),
                    F.coalesce(F.col("order_amount"), F.lit(0)).cast("decimal(38,2)")
                    .alias("order_amount")))


REPORT_TABLE = "hour string, dau bigint, order_amount decimal(38,2), written_at bigint, batch string, attempt string, day string"


def read_reports(spark: SparkSession, table_dir: str) -> DataFrame:
    return (sinks.read_keyed(spark, table_dir, ["day", "hour"], ["written_at"], schema=REPORT_TABLE)
            .select("day", "hour", "dau", "order_amount"))
