"""Stream readers: the raw tables from landed Parquet files or from Kafka topics.

A source is a folder, where new files are the stream, or
``kafka://host:port[,host:port...]/topic``.  Reading Kafka needs Spark's Kafka
connector on the class path.  ``max_files`` bounds each micro-batch of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoppulse import schemas


def read_files(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def app_logs(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    if source.startswith(KAFKA):
        return logs_of_messages(_kafka(spark, source))
    return read_files(spark, source, schemas.APP_LOGS, max_files)


def change_entries(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    if source.startswith(KAFKA):
        return entries_of_messages(_kafka(spark, source))
    return read_files(spark, source, schemas.CHANGE_ENTRIES, max_files)


KAFKA = "kafka://"


def _kafka(spark: SparkSession, source: str) -> DataFrame:
    """Messages of a topic: a new query begins with the latest, a restarted one where its checkpoint stands."""
    servers, _, topic = source.removeprefix(KAFKA).rpartition("/")
    if not servers or not topic:
        raise ValueError(f"a Kafka source reads kafka://host:port/topic, got {source!r}")
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", "latest").load())


def logs_of_messages(messages: DataFrame) -> DataFrame:
    """App logs from messages that hold their bodies.

    The receive time is the broker's.  ``log_id`` is unique and grows with the
    offset; between partitions of a topic it tells only roughly which came first.
    """
    return messages.selectExpr("offset * 4096 + partition as log_id", "timestamp as received_at",
                               "cast(value as string) as body")


def entries_of_messages(messages: DataFrame) -> DataFrame:
    """Change entries from messages that hold them as JSON objects with the columns of the table."""
    entry = F.from_json(F.col("value").cast("string"), schemas.CHANGE_ENTRIES)
    return messages.select(entry.alias("entry")).where("entry.seq is not null").select("entry.*")
