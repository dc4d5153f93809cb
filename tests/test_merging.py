"""Tables of many small batches: merged level by level, with the same rows.  All rows are made up for the tests."""

import os

from shoppulse.sources import sinks

SCHEMA = "k bigint, v bigint, batch string, attempt string, day string"


def files_read(df):
    return len(df.inputFiles())


def test_readers_open_few_files_after_many_batches(spark, tmp_path):
    path = str(tmp_path / "table")
    want = {}
    for i in range(30):
        rows = [(k, i * 10 + k, f"2025-06-0{k % 2 + 1}") for k in range(i % 4, i % 4 + 3)]
        want |= {k: (v, day) for k, v, day in rows}
        sinks.write_batch(spark.createDataFrame(rows, "k bigint, v bigint, day string").coalesce(1), path, f"run-{i}", ["day"])
        if i == 14:
            sinks.write_batch(spark.createDataFrame([(99, 1, "2025-06-01")], "k bigint, v bigint, day string"),
                              path, "backfill-abc", ["day"])
            want[99] = (1, "2025-06-01")
        before = spark.read.schema(SCHEMA).parquet(path)
        sinks.merge_batches(spark, path, SCHEMA, ["k"], ["v"], partition_by=["day"], fan=3)
        got = sinks.read_keyed(spark, path, ["k"], ["v"], schema=SCHEMA)
    assert {r.k: (r.v, r.day) for r in got.collect()} == want
    assert files_read(got) <= 2 * 3 * 3 < files_read(before)
    day = sinks.scan_day(spark, path, "day", "2025-06-02", ["k"], ["v"], schema=SCHEMA)
    assert {r.k for r in day.collect()} == {k for k, (_, d) in want.items() if d == "2025-06-02"}
    # Streams that read the table's folders as their source still find every batch, and no merged rows.
    assert spark.read.schema(SCHEMA).parquet(path).count() == 30 * 3 + 1


def test_a_broken_merge_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "table")
    for i in range(3):
        sinks.write_batch(spark.createDataFrame([(i, i, "d")], "k bigint, v bigint, day string"), path, i, ["day"])
    os.makedirs(os.path.join(path, "_merged", "folder=left-behind"))
    assert sinks.read_keyed(spark, path, ["k"], ["v"], schema=SCHEMA).count() == 3
    sinks.merge_batches(spark, path, SCHEMA, ["k"], [], partition_by=["day"], fan=2)
    assert sinks.read_keyed(spark, path, ["k"], ["v"], schema=SCHEMA).count() == 3


def test_json_lines_are_stored_compressed(spark, tmp_path):
    """The log bodies are made up."""
    rows = spark.range(2000).selectExpr("id", """concat('{"mid":"device-', id, '","type":"startup","os":"android"}') as value""",
                                        "'startup' as topic").coalesce(1)
    text = sum(len(r.value) for r in rows.collect())
    sinks.write_json_batch(rows, str(tmp_path / "batches"), 0, ["topic"])
    sinks.append_json(rows, str(tmp_path / "archive"), ["topic"])
    for folder in ("batches", "archive"):
        files = [f for f in (tmp_path / folder).rglob("part-*")]
        assert sum(f.stat().st_size for f in files) < text / 4
        stored = spark.read.schema("id bigint, value string, topic string").json([str(f.parent) for f in files])
        assert stored.select("id", "value").exceptAll(rows.select("id", "value")).isEmpty() and stored.count() == 2000
