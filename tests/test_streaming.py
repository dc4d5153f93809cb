"""Stream jobs over files landed one micro-batch at a time (all rows made up for the tests)."""

import datetime as dt
import os
import time

import pytest

from shoppulse.sources import streams
from shoppulse.streaming import jobs, order_state
from tests.builders import at, body, entries, entry, logs, order

D = dt.datetime(2025, 6, 10, tzinfo=dt.timezone.utc)


def land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)
    time.sleep(0.05)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def start(log_id, when, mid, uid="1"):
    return (log_id, when, body(type="startup", mid=mid, uid=uid))


def test_dau_earliest_wins_across_batches_and_restart(spark, tmp_path):
    src, out, ck = (str(tmp_path / p) for p in ("src", "out", "ck"))
    land(logs(spark, [start(2, D.replace(hour=9), "m1", "late"), start(3, D.replace(hour=9), "m2")]), src)
    run(jobs.start_daily_active_devices(spark, src, out, ck, every=None, max_files=1))
    land(logs(spark, [start(1, D.replace(hour=7, minute=10), "m1", "early"),
                      start(4, D.replace(hour=11), "m2")]), src)
    q = jobs.start_daily_active_devices(spark, src, out, ck, every=None, max_files=1)
    run(q)
    rows = {r.mid: (r.uid, r.log_hour) for r in jobs.read_dau(spark, out).collect()}
    assert rows == {"m1": ("early", "07"), "m2": ("1", "09")}
    counts = jobs.dedup_counts(q)
    assert (counts[-1]["startup_rows"], counts[-1]["device_rows"]) == (2, 1)
    land(logs(spark, [start(5, D.replace(hour=12), "m1"), start(6, D.replace(hour=12), "m2")]), src)
    q = jobs.start_daily_active_devices(spark, src, out, ck, every=None, max_files=1)
    run(q)
    assert (jobs.dedup_counts(q)[0]["startup_rows"], jobs.dedup_counts(q)[0]["device_rows"]) == (2, 0)
    before = sorted(map(tuple, jobs.read_dau(spark, out).collect()))
    run(jobs.start_daily_active_devices(spark, src, out, ck, every=None, max_files=1))
    assert sorted(map(tuple, jobs.read_dau(spark, out).collect())) == before


def test_late_click_still_vetoes(spark, tmp_path):
    src, out, ck = (str(tmp_path / p) for p in ("src", "out", "ck"))
    ev = lambda i, sec, uid, evid="coupon": (i, at(sec), body(type="event", mid="m1", uid=uid,
                                                               evid=evid, itemid=1))
    land(logs(spark, [ev(1, 1, "a"), ev(2, 2, "b"), ev(3, 3, "c"),
                      ev(4, 10, "x", "addCart"), ev(5, 14, "y", "addCart")]), src)
    # Exactly 10 s behind the newest log: still in time.
    land(logs(spark, [ev(6, 4, "d", "clickItem"), ev(7, 400, "z", "addCart")]), src)
    land(logs(spark, [ev(8, 3600, "z", "addCart")]), src)
    run(jobs.start_coupon_alerts(spark, src, out, ck, every=None, max_files=1))
    assert jobs.read_alerts(spark, out).count() == 0


def test_alerts_emitted_once_final(spark, tmp_path):
    src, out, ck = (str(tmp_path / p) for p in ("src", "out", "ck"))
    ev = lambda i, sec, uid, evid="coupon": (i, at(sec), body(type="event", mid="m1", uid=uid,
                                                               evid=evid, itemid=1))
    land(logs(spark, [ev(1, 1, "a"), ev(2, 2, "b")]), src)
    land(logs(spark, [ev(3, 3, "c"), ev(3, 3, "c")]), src)
    land(logs(spark, [ev(9, 3600, "z", "addCart")]), src)
    run(jobs.start_coupon_alerts(spark, src, out, ck, every=None, max_files=1))
    got = jobs.read_alerts(spark, out).collect()
    assert len(got) == 5
    assert all(r.events == ["coupon", "coupon", "coupon"] for r in got)


def test_log_late_within_its_own_batch_is_ignored(spark, tmp_path):
    src, out, ck = (str(tmp_path / p) for p in ("src", "out", "ck"))
    ev = lambda i, sec, uid, evid="coupon": (i, at(sec), body(type="event", mid="m1", uid=uid,
                                                               evid=evid, itemid=1))
    # The click trails log 4 by 10.001 s, so it does not veto; account d trails by exactly 10 s and counts.
    land(logs(spark, [ev(1, 1, "a"), ev(2, 2, "b"), ev(3, 3, "c"), ev(4, 15, "x", "addCart"),
                      ev(5, 4.999, "y", "clickItem"), ev(6, 5, "d")]), src)
    run(jobs.start_coupon_alerts(spark, src, out, ck, every=None))
    # Only the window that ends at second 5 is final, 10 s before the newest log.
    assert [r.uids for r in jobs.read_alerts(spark, out).collect()] == [["a", "b", "c"]]
    land(logs(spark, [(7, at(3600), "{}")]), src)
    run(jobs.start_coupon_alerts(spark, src, out, ck, every=None))
    got = jobs.read_alerts(spark, out).collect()
    assert got and max(got, key=lambda r: len(r.uids)).uids == ["a", "b", "c", "d"]
    assert all("clickItem" not in r.events for r in got)


def test_repair_restores_late_lines_and_takes_back_replaced_ones(spark, tmp_path):
    src, out, ck = (str(tmp_path / p) for p in ("src", "out", "ck"))
    line = lambda seq, key, oid, when: entry(seq, "order_detail", "INSERT", [{"id": key, "order_id": oid}], exec_time=when)
    buy = lambda seq, oid, when: entry(seq, "order_info", "INSERT", [order(oid, "7", "2025-06-10 07:00:00")], exec_time=when)
    steps = [[buy(1, "o1", at(0)), line(2, "d1", "o1", at(5)), buy(3, "o2", at(0)), line(4, "d2", "o2", at(5))],
             [buy(5, "o2", at(86_400))],                                      # replaces o2, far from d2
             [buy(6, "o3", at(86_400)), line(7, "d3", "o3", at(86_400))],
             [buy(8, "o4", at(60)), line(9, "d4", "o4", at(61))]]             # a day late
    for step in steps:
        land(entries(spark, step), src)
        run(jobs.start_order_lines(spark, src, out, ck, every=None))
    lines = lambda: sorted(r.order_detail_id for r in jobs.read_order_lines(spark, out).collect())
    assert lines() == ["d1", "d2", "d3"]
    stored = entries(spark, [e for step in steps for e in step])
    jobs.repair_order_lines(spark, stored, out)
    assert lines() == ["d1", "d3", "d4"]
    count = spark.read.parquet(out).count()
    jobs.repair_order_lines(spark, stored, out)
    assert lines() == ["d1", "d3", "d4"] and spark.read.parquet(out).count() == count


def test_user_upsert_out_of_order(spark, tmp_path):
    src, out, ck = (str(tmp_path / p) for p in ("src", "out", "ck"))
    land(entries(spark, [entry(8, "user_info", "UPDATE", [{"id": "5", "user_level": "2"}])]), src)
    land(entries(spark, [entry(2, "user_info", "INSERT", [{"id": "5", "user_level": "1"}])]), src)
    run(jobs.start_user_upserts(spark, src, out, ck, every=None, max_files=1))
    assert [(r.id, r.user_level) for r in jobs.read_users(spark, out).collect()] == [("5", 2)]


def test_redelivered_entries_publish_once(spark, tmp_path):
    src, out, ck = (str(tmp_path / p) for p in ("src", "out", "ck"))
    e = entry(3, "order_detail", "INSERT", [{"id": "d1"}, {"id": "d2"}])
    land(entries(spark, [e]), src)
    land(entries(spark, [e, entry(4, "user_info", "DELETE", [{"id": "1"}])]), src)
    run(jobs.start_change_routing(spark, src, out, ck, every=None, max_files=1))
    msgs = sorted((r.seq, r.pos, r.topic) for r in jobs.read_messages(spark, out).collect())
    assert msgs == [(3, 1, "order_detail"), (3, 2, "order_detail")]


def test_order_ingest_replay_changes_nothing(spark, tmp_path):
    src, out, ck = (str(tmp_path / p) for p in ("src", "out", "ck"))
    land(entries(spark, [entry(1, "order_info", "INSERT", [order("1", "7", "2025-06-10 07:00:00"),
                                                          order("2", "7", "2025-06-10")])]), src)
    run(jobs.start_order_ingest(spark, src, out, ck, every=None, max_files=1))
    first = sorted(map(tuple, jobs.read_orders(spark, out).collect()))
    land(entries(spark, [entry(1, "order_info", "INSERT", [order("1", "7", "2025-06-10 07:00:00"),
                                                          order("2", "7", "2025-06-10")])]), src)
    run(jobs.start_order_ingest(spark, src, out, ck, every=None, max_files=1))
    assert sorted(map(tuple, jobs.read_orders(spark, out).collect())) == first
    assert [r.reason for r in jobs.read_order_rejects(spark, out).collect()] == ["bad_create_time"]


def test_log_routing_copies_in_two_batches(spark, tmp_path):
    src, out, ck = (str(tmp_path / p) for p in ("src", "out", "ck"))
    land(logs(spark, [start(1, at(0), "m1"), (2, at(1), "{bad")]), src)
    land(logs(spark, [start(1, at(0), "m1"), (3, at(2), body(type="event", mid="m1"))]), src)
    run(jobs.start_log_routing(spark, src, out, ck, every=None, max_files=1))
    got = sorted((r.log_id, r.topic) for r in jobs.read_routed(spark, out).collect())
    assert got == [(1, "startup"), (2, "rejected"), (3, "event")]
    archive = os.path.join(out, "archive")
    assert any(d.startswith("batch=") for d in os.listdir(archive))


def test_only_published_keys_near_the_batch_are_read(spark, tmp_path):
    keys = str(tmp_path / "keys")
    logs_from = lambda first: spark.range(first, first + 10).toDF("log_id")
    for number, first in enumerate((0, 100)):
        jobs._publish_keys(jobs._unpublished(logs_from(first), keys, "log_id", ["log_id"]), keys, ["log_id"], f"run-{number}")
    fresh = jobs._unpublished(logs_from(105), keys, "log_id", ["log_id"])
    assert sorted(r.log_id for r in fresh.collect()) == list(range(110, 115))
    assert "GreaterThanOrEqual(log_id,105)" in fresh._jdf.queryExecution().executedPlan().toString()


def test_log_routing_keeps_logs_without_id_and_late_copies_apart(spark, tmp_path):
    """Logs without an id count as one per micro-batch; a copy is dropped however far back its first delivery lies."""
    src, out, ck = (str(tmp_path / p) for p in ("src", "out", "ck"))
    steps = [[start(7, at(0), "m1"), (None, at(0), "{}"), (None, at(0), "{}")], [start(5_000_000, at(1), "m1")],
             [start(7, at(0), "m1"), start(5_000_001, at(2), "m1"), (None, at(2), "{}")], [(None, at(3), None)], []]
    for step in steps:
        land(logs(spark, step), src)
        run(jobs.start_log_routing(spark, src, out, ck, every=None))
    got = [(r.log_id, r.topic) for r in jobs.read_routed(spark, out).collect()]
    assert sorted(got, key=str) == [(5_000_000, "startup"), (5_000_001, "startup"), (7, "startup"),
                                    (None, "event"), (None, "event"), (None, "rejected")]


def test_new_checkpoint_adds_its_rows(spark, tmp_path):
    out = str(tmp_path / "out")
    for run_no, user in enumerate(("5", "6")):
        src, ck = str(tmp_path / f"src{run_no}"), str(tmp_path / f"ck{run_no}")
        land(entries(spark, [entry(run_no, "user_info", "INSERT", [{"id": user}])]), src)
        run(jobs.start_user_upserts(spark, src, out, ck, every=None))
    assert sorted(r.id for r in jobs.read_users(spark, out).collect()) == ["5", "6"]


def test_very_late_entry_is_published_once(spark, tmp_path):
    src, out, ck = (str(tmp_path / p) for p in ("src", "out", "ck"))
    late = entry(7, "user_info", "INSERT", [{"id": "1"}], exec_time=at(0))
    for e in (entry(5_000_000, "user_info", "INSERT", [{"id": "2"}], exec_time=at(1)), late, late):
        land(entries(spark, [e]), src)
    run(jobs.start_change_routing(spark, src, out, ck, every=None, max_files=1))
    assert sorted(r.seq for r in jobs.read_messages(spark, out).collect()) == [7, 5_000_000]


def test_newest_line_of_a_batch_wins(spark, tmp_path):
    lines, users, out, ck = (str(tmp_path / p) for p in ("lines", "users", "out", "ck"))
    row = {"order_detail_id": "d1", "order_id": "o1", "user_id": "1", "create_date": "2025-06-10", "o_seq": 1, "o_pos": 1,
           "d_pos": 1, "linked": True}
    versions = spark.createDataFrame([row | {"d_seq": 9, "sku_name": "new"}, row | {"d_seq": 2, "sku_name": "old"}], jobs.LINE_TABLE)
    land(versions.drop("batch", "attempt"), os.path.join(lines, "batch=a", "attempt=b"))
    run(jobs.start_sale_details(spark, lines, users, out, ck, every=None))
    assert [r.sku_name for r in jobs.read_sale_details(spark, out).collect()] == ["new"]


def test_reports_and_buyers_follow_an_order_that_moves(spark, tmp_path):
    """An order moves to another day, then to another buyer; each batch reads the touched days and buyers only."""
    src, placed, buyers, dau, report, ck = (str(tmp_path / p) for p in ("src", "placed", "buyers", "dau", "report", "ck"))
    buy = lambda seq, oid, user, day, amount: entry(
        seq, "order_info", "INSERT", [order(oid, user, f"2025-06-{day} 07:00:00", amount)])
    steps = [[buy(1, "o1", "7", 10, "5.00"), buy(2, "o2", "7", 11, "2.00"), buy(3, "o3", "8", 12, "1.00")],
             [buy(4, "o1", "7", 12, "6.00")], [buy(5, "o1", "9", 12, "6.00"), buy(3, "o3", "8", 12, "1.00")],
             [buy(2, "o2", "8", 10, "9.00")]]  # an old message, delivered again with other content, changes nothing
    seen = []
    os.makedirs(dau)
    for step in steps:
        land(entries(spark, step), src)
        run(jobs.start_order_ingest(spark, src, placed, ck, every=None))
        run(jobs.start_first_orders(spark, placed, buyers, ck, every=None))
        run(jobs.start_realtime_reports(spark, dau, placed, report, ck, every=None))
        seen.append(({r.user_id: (r.first_order_id, r.orders) for r in jobs.read_buyers(spark, buyers).collect()},
                     {r.day[-2:]: float(r.order_amount) for r in jobs.read_reports(spark, report).where("hour = '07'").collect()}))
    assert seen == [({"7": ("o1", 2), "8": ("o3", 1)}, {"10": 5.0, "11": 2.0, "12": 1.0}),
                    ({"7": ("o2", 2), "8": ("o3", 1)}, {"10": 0.0, "11": 2.0, "12": 7.0}),
                    ({"7": ("o2", 1), "8": ("o3", 1), "9": ("o1", 1)}, {"10": 0.0, "11": 2.0, "12": 7.0})] + seen[2:3]
    changed = spark.read.parquet(os.path.join(placed, "changes")).count()
    assert changed == 5
    plan = order_state.orders_of_days(spark, placed, ["2025-06-12"])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [create_date" in plan or "PartitionFilters: [isnotnull(create_date" in plan


def test_changes_are_read_once_for_new_and_former_buyers(spark, tmp_path):
    users = [("new", "7", None), ("same", "7", "7"), ("moved", "8", "7"), ("left", None, "7"), ("got", "8", None), ("none", None, None)]
    land(spark.createDataFrame([{"id": i, "user_id": now, "old_user_id": old, "seq": 1, "pos": 1} for i, now, old in users],
                               order_state.CHANGES), str(tmp_path))
    rows = order_state._by_buyer(spark.read.parquet(str(tmp_path)))
    assert sorted((r.id, r.user_id, r.gone) for r in rows.collect()) == [
        ("got", "8", False), ("left", "7", True), ("moved", "7", True), ("moved", "8", False), ("new", "7", False), ("same", "7", False)]
    assert rows._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_an_order_without_buyer_counts_for_nobody(spark, tmp_path):
    src, placed, buyers, ck = (str(tmp_path / p) for p in ("src", "placed", "buyers", "ck"))
    seen = []
    for seq, user in enumerate(("7", None, "8")):
        land(entries(spark, [entry(seq, "order_info", "INSERT", [order("o1", user, "2025-06-10 07:00:00")])] * 2), src)
        run(jobs.start_order_ingest(spark, src, placed, ck, every=None))
        run(jobs.start_first_orders(spark, placed, buyers, ck, every=None))
        seen.append([(r.user_id, r.orders) for r in jobs.read_buyers(spark, buyers).collect()])
    assert seen == [[("7", 1)], [], [("8", 1)]]


def test_a_report_reads_the_new_rows_only_for_their_days(spark, tmp_path):
    dau, placed, named = (str(tmp_path / p) for p in ("dau", "placed", "named"))
    os.makedirs(dau)
    land(spark.createDataFrame([("2025-06-10",), ("2025-06-11",), ("2025-06-10",), (None,)], "day string"), named)
    report = jobs.hourly_report(spark, dau, placed, spark.read.parquet(named))
    assert sorted((r.day or "", r.hour, r.dau, int(r.order_amount)) for r in report.collect()) == [
        (day, f"{hour:02d}", 0, 0) for day in ("", "2025-06-10", "2025-06-11") for hour in range(24)]
    assert named not in report._jdf.queryExecution().toString()


def test_device_state_is_kept_on_disk(spark, tmp_path):
    src, out, ck = (str(tmp_path / p) for p in ("src", "out", "ck"))
    land(logs(spark, [start(1, D.replace(hour=9), "m1")]), src)
    query = jobs.start_daily_active_devices(spark, src, out, ck, every=None)
    run(query)
    assert "rocksdbPutCount" in str(query.lastProgress.stateOperators[0].customMetrics)
    assert "RocksDB" not in spark.conf.get(jobs.STATE_STORE)


def test_a_micro_batch_adds_few_files_to_a_day(spark, tmp_path):
    src, out, ck = (str(tmp_path / p) for p in ("src", "out", "ck"))
    land(logs(spark, [start(i, D.replace(hour=9), f"m{i}") for i in range(200)]), src)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 24)
    try:
        run(jobs.start_daily_active_devices(spark, src, out, ck, every=None))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    files = [f for _, _, names in os.walk(out) for f in names if f.endswith(".parquet")]
    assert len(files) <= jobs.WRITERS and jobs.read_dau(spark, out).count() == 200
    assert len(os.listdir(out)) == 1, "no batch without rows"


def test_kafka_messages_give_the_rows_of_the_files(spark):
    """The rows only: there is no broker to test against.  All messages are made up."""
    columns = "value binary, partition int, offset bigint, timestamp timestamp"
    log = spark.createDataFrame([(bytearray(body(type="startup", mid="m").encode()), 3, 7, at(0))], columns)
    got = streams.logs_of_messages(log)
    assert got.dtypes == logs(spark, []).dtypes
    assert tuple(got.first())[::2] == (7 * 4096 + 3, body(type="startup", mid="m"))
    rows = entries(spark, [entry(3, "order_info", "INSERT", [order("o1", "7", "2025-06-10 07:00:00")])])
    sent = rows.selectExpr("cast(to_json(struct(*)) as binary) as value").union(spark.sql("select cast('{' as binary)"))
    assert streams.entries_of_messages(sent).collect() == rows.collect()
    with pytest.raises(ValueError):
        streams.app_logs(spark, "kafka://no-topic")
