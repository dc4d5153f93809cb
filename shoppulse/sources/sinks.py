"""Idempotent sinks on plain files.

Parquet has no upsert, so keyed tables are *merge-on-read*: every write lands
in a new ``batch=<id>/attempt=<uuid>`` folder and readers keep one row per
key with a min/max over an ordering struct.  A batch whose earlier attempt
already committed (its ``_SUCCESS`` marker exists) is not written again, so a
replayed micro-batch changes nothing and no existing file is ever removed.
An attempt that died before committing leaves only hidden temporary files,
which readers skip.

Small batches would make readers open ever more files.  ``merge_batches``
therefore merges every ten into one larger folder, ten of those into one of the
next level, and so on, while jobs go on writing.  A list of live folders
(``_live``) tells readers which merged folders stand for which batches; the
batches themselves stay, for streams that read them as their source.
``compact`` rewrites a table as one merged batch into a new folder.  Archives and topics are append-only JSON lines,
compressed and partitioned by a column.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoppulse.operators.keyed import first_per_key

# Folder levels every keyed table carries above its own partitions.
BOOKKEEPING = ["batch", "attempt"]

# Log bodies repeat their keys, so their lines shrink to a fraction.
_JSON_CODEC = "gzip"


def _batch_path(path: str, batch_id: int | str) -> str:
    return os.path.join(path, f"batch={batch_id}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose write finished."""
    fs, marker = _fs(spark, os.path.join(pattern, "_SUCCESS"))
    return [str(f.getPath().getParent()) for f in fs.globStatus(marker) or []]


def batch_committed(spark: SparkSession, path: str, batch_id: int | str) -> bool:
    """True when some attempt of the batch finished writing."""
    return bool(committed_folders(spark, os.path.join(_batch_path(path, batch_id), "attempt=*")))


def _attempt_path(df: DataFrame, path: str, batch_id: int | str) -> str | None:
    if batch_committed(df.sparkSession, path, batch_id):
        return None
    return os.path.join(_batch_path(path, batch_id), f"attempt={uuid.uuid4().hex}")


def write_batch(df: DataFrame, path: str, batch_id: int | str,
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` as batch ``batch_id`` of the keyed table at ``path``, once."""
    out = _attempt_path(df, path, batch_id)
    if out is None:
        return
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(out)


def write_json_batch(df: DataFrame, path: str, batch_id: int | str,
                     partition_by: list[str]) -> None:
    """Write ``df`` as JSON lines, batch ``batch_id``, once."""
    out = _attempt_path(df, path, batch_id)
    if out is not None:
        df.write.mode("errorifexists").partitionBy(*partition_by).json(out, compression=_JSON_CODEC)


def read_batch(spark: SparkSession, path: str, batch_id: int | str, schema) -> DataFrame:
    """The rows of one committed batch; none if it was never written."""
    if not batch_committed(spark, path, batch_id):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(os.path.join(_batch_path(path, batch_id), "attempt=*"))


def drop_batch(spark: SparkSession, path: str, batch_id: int | str) -> None:
    """Remove one batch.  Only for intermediate batches that the caller wrote itself."""
    fs, folder = _fs(spark, _batch_path(path, batch_id))
    fs.delete(folder, True)


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def _sequence(batch: str) -> tuple[str, int]:
    """A batch name as the run that wrote it and its number there."""
    run, _, number = batch.rpartition("-")
    return (run, int(number)) if number.isdigit() else (batch, 0)


def _live_list(spark: SparkSession, path: str) -> dict:
    """The newest list: merged ``folders`` with their level, and the last batch of each run ``through`` which they reach."""
    fs, pattern = _fs(spark, os.path.join(path, "_live", "*"))
    newest = max((f.getPath() for f in fs.globStatus(pattern) or []), key=lambda p: int(p.getName()), default=None)
    if newest is None:
        return {"version": 0, "folders": {}, "through": {}}
    stream = fs.open(newest)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _unmerged(spark: SparkSession, path: str, live: dict) -> list[str]:
    """Names of the batches that no merged folder stands for yet."""
    fs, pattern = _fs(spark, os.path.join(path, "batch=*"))
    names = [f.getPath().getName().removeprefix("batch=") for f in fs.globStatus(pattern) or []]
    return [n for n in names if _sequence(n)[1] > live["through"].get(_sequence(n)[0], -1)]


def _read_folders(spark: SparkSession, path: str, batches: list[str], merged: list[str], schema) -> DataFrame:
    """Rows of some batches and merged folders, without the bookkeeping columns."""
    # An explicit schema keeps partition values as written (no date inference).
    reader = spark.read.schema(schema) if schema is not None else spark.read
    parts = []
    if batches:
        parts.append(reader.option("basePath", path).parquet(*[_batch_path(path, b) for b in batches]))
    if merged:
        base = os.path.join(path, "_merged")
        parts.append(reader.option("basePath", base).parquet(*[os.path.join(base, m) for m in merged]))
    parts = [p.drop(*BOOKKEEPING, "folder") for p in parts]
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def read_rows(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All stored versions of all rows, from as few folders as hold them."""
    live = _live_list(spark, path)
    batches = _unmerged(spark, path, live) if live["version"] else []
    if not batches and not live["folders"]:
        return (spark.read.schema(schema) if schema is not None else spark.read).parquet(path).drop(*BOOKKEEPING)
    return _read_folders(spark, path, batches, list(live["folders"]), schema)


def _one_per_key(rows: DataFrame, key: list[str], order: list[str], keep: str) -> DataFrame:
    return first_per_key(rows, key, order, keep) if order else rows.dropDuplicates(key)


def merge_batches(spark: SparkSession, path: str, schema, key: list[str], order: list[str], keep: str = "max",
                  partition_by: list[str] | None = None, fan: int = 10) -> None:
    """Merge folders of equal level wherever there are ``fan`` of them.

    Readers find the same rows before and after, in at most ``fan`` folders per
    level.  Only the job that writes the table's numbered batches may call
    this; others may go on adding batches.  A merge that is broken off changes
    nothing.
    """
    live = _live_list(spark, path)
    level = 0
    batches = _unmerged(spark, path, live)
    while True:
        merged = [] if level == 0 else [f for f, at in live["folders"].items() if at == level]
        if len(batches if level == 0 else merged) < fan:
            return
        rows = _one_per_key(_read_folders(spark, path, [] if level else batches, merged, schema), key, order, keep)
        folder = f"folder={uuid.uuid4().hex}"
        writer = rows.hint("rebalance", *(partition_by or [])).write
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(os.path.join(path, "_merged", folder))
        through = dict(live["through"])
        for run, number in map(_sequence, [] if level else batches):
            through[run] = max(number, through.get(run, -1))
        folders = {f: at for f, at in live["folders"].items() if f not in merged} | {folder: level + 1}
        live = {"version": live["version"] + 1, "folders": folders, "through": through}
        fs, target = _fs(spark, os.path.join(path, "_live", f".{live['version']}"))
        stream = fs.create(target, True)
        stream.write(bytearray(json.dumps(live).encode()))
        stream.close()
        fs.rename(target, _fs(spark, os.path.join(path, "_live", str(live["version"])))[1])
        level += 1


def read_keyed(spark: SparkSession, path: str, key: list[str], order: list[str],
               keep: str = "max", schema=None) -> DataFrame:
    """One row per ``key`` from all batches: the row with the max (or min) ``order``.

    ``schema`` names every stored column, partition columns (``batch``,
    ``attempt`` and any others) included, as text where written from text.

    The reduction is a partial aggregate on the key, so a hot key costs one
    row per map task before the shuffle.
    """
    if schema is not None and not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return first_per_key(read_rows(spark, path, schema), key, order, keep)


def compact(spark: SparkSession, path: str, out_path: str, key: list[str], order: list[str],
            keep: str = "max", partition_by: list[str] | None = None) -> None:
    """Write the merged state of a keyed table as batch 0 of ``out_path``."""
    merged = read_keyed(spark, path, key, order, keep)
    write_batch(merged, out_path, 0, partition_by)


def scan_day(spark: SparkSession, path: str, date_col: str, date: str, key: list[str],
             order: list[str], keep: str = "max", schema=None) -> DataFrame:
    """One day of a keyed serving table (the date is a partition column, so only
    that day's folders are read), one row per key."""
    if schema is not None and not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return first_per_key(read_rows(spark, path, schema).where(F.col(date_col) == date), key, order, keep)


def append_json(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Append JSON lines partitioned by ``partition_by`` (archives, offline topics)."""
    df.write.mode("append").partitionBy(*partition_by).json(path, compression=_JSON_CODEC)


def publish(df: DataFrame, target: str, fmt: str = "json", options: dict | None = None) -> None:
    """Publish ``topic, value`` rows.

    ``fmt="kafka"`` sends each row to the topic named in its ``topic`` column
    (``options`` carries ``kafka.bootstrap.servers``); the default writes JSON
    files partitioned by topic under ``target``.
    """
    if fmt == "kafka":
        (df.select("topic", F.col("value").cast("string"))
         .write.format("kafka").options(**(options or {})).save())
    else:
        append_json(df, target, ["topic"])
