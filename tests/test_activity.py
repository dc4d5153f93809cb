from shoppulse.operators import activity, logs as L
from shoppulse.plans import backfill, collection
from tests.builders import at, body, logs, write_tables
import datetime as dt

D = dt.datetime(2025, 6, 10, tzinfo=dt.timezone.utc)


def start(log_id, when, mid, uid="1", **kw):
    return (log_id, when, body(type="startup", mid=mid, uid=uid, **kw))


def test_first_launch_keeps_earliest_and_its_hour(spark):
    df = logs(spark, [start(2, D.replace(hour=9), "m1", uid="b"),
                      start(1, D.replace(hour=7, minute=10), "m1", uid="a"),
                      start(3, D.replace(hour=7, minute=10), "m1", uid="c")])
    rows = activity.dau_table(L.startup_logs(df)).collect()
    assert len(rows) == 1
    assert (rows[0].log_hour, rows[0].uid) == ("07", "a")


def test_midnight_splits_days(spark):
    df = logs(spark, [start(1, D - dt.timedelta(seconds=1), "m1"),
                      start(2, D + dt.timedelta(seconds=1), "m1")])
    rows = sorted(activity.dau_table(L.startup_logs(df)).collect(), key=lambda r: r.log_date)
    assert [(r.log_date, r.log_hour) for r in rows] == [("2025-06-09", "23"), ("2025-06-10", "00")]


def test_unseen_devices_and_counts(spark):
    from tests.builders import at
    new = L.startup_logs(logs(spark, [start(5, at(50), "m1"), start(6, at(10), "m2"),
                                      start(7, at(30), "m3"), start(8, at(30), "m3")]))
    seen = spark.createDataFrame(
        [("2025-06-10", "m1", int(at(20).timestamp() * 1000), 1),
         ("2025-06-10", "m2", int(at(20).timestamp() * 1000), 2)],
        "log_date string, mid string, ts bigint, log_id bigint")
    kept = sorted((r.mid, r.log_id) for r in activity.unseen_devices(new, seen).collect())
    assert kept == [("m2", 6), ("m3", 7), ("m3", 8)]
    counts = activity.dedup_counts(new, seen).collect()
    assert [(r.log_date, r.before, r.after) for r in counts] == [("2025-06-10", 4, 3)]


def test_first_per_key_and_previous_day(spark):
    from pyspark.sql import functions as F
    from shoppulse.functions import previous_day
    from shoppulse.operators.keyed import first_per_key
    df = spark.createDataFrame([("a", 2, "x"), ("a", 1, "y"), ("a", 1, "y"), ("b", 5, "z")],
                               "k string, t int, v string")
    assert sorted(map(tuple, first_per_key(df, ["k"], ["t"]).collect())) == [("a", 1, "y"), ("b", 5, "z")]
    assert sorted(map(tuple, first_per_key(df, ["k"], ["t"], "max").collect())) == [("a", 2, "x"), ("b", 5, "z")]
    days = spark.createDataFrame([("2024-03-01",), ("2024-01-01",), ("bad",)], "d string")
    assert [r[0] for r in days.select(previous_day(F.col("d"))).collect()] == [
        "2024-02-29", "2023-12-31", None]


def test_rebuild_opens_only_archived_launches(spark, tmp_path):
    data = write_tables(str(tmp_path), app_logs=logs(spark, [
        start(1, D.replace(hour=9), "m1"), start(2, D.replace(hour=8), "m1"), (3, D.replace(hour=7), body(type="event", mid="m1"))]))
    archive = str(tmp_path / "archive")
    collection.archive_logs(spark, data, archive, by_topic=True)
    assert backfill.read_archive(spark, archive, "2025-06-10", "2025-06-10").count() == 3
    rows = backfill.dau_from_archive(spark, archive, "2025-06-10", "2025-06-10")
    assert [(r.mid, r.log_hour) for r in rows.collect()] == [("m1", "08")]
    filters = rows._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: ")[1].splitlines()[0]
    assert "isnotnull(topic#" in filters
