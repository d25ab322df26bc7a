"""Batch and streaming readers with declared schemas (no inference).

The raw log may hold a record more than once: a consumer that restarts
re-reads a run of records and a sink that retries writes them again.  A log
position ``(topic_partition, log_offset)`` names one record, so every
reader of the log keeps one row per position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream import schema as S


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_raw_log(spark: SparkSession, path: str, distinct: bool = True) -> DataFrame:
    """The raw log as ``record_key, record_value, topic_partition, log_offset, arrival_ms``.

    With ``distinct`` (the default) repeated deliveries of one position are
    collapsed to one row.  Repeats of a position are identical copies, so
    any one of them stands for the record.
    """
    raw = _read(spark, path, S.RAW_LOG)
    if distinct:
        raw = raw.dropDuplicates(S.POSITION)
    return raw


def stream_raw_log(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                   file_glob: str | None = None) -> DataFrame:
    """The raw log in ``folder`` as a stream, starting from the earliest data.

    A Kafka topic would be read with ``format("kafka")`` and
    ``startingOffsets=earliest`` (see ``read_kafka_raw_log``); a folder of
    Parquet files with the same columns replays a topic, one file per
    trigger with ``max_files_per_trigger=1``.  ``file_glob`` limits the
    files read.  Repeated positions are kept here; the stream job drops
    them against its own state.
    """
    reader = spark.readStream.schema(S.RAW_LOG)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_kafka_raw_log(spark: SparkSession, bootstrap_servers: str, topic: str,
                       streaming: bool = True) -> DataFrame:
    """The raw log read from a Kafka topic from its earliest offset.

    Needs the Spark Kafka connector on the class path.  Broker append time
    becomes ``arrival_ms``.
    """
    reader = spark.readStream if streaming else spark.read
    df = (reader.format("kafka")
          .option("kafka.bootstrap.servers", bootstrap_servers)
          .option("subscribe", topic)
          .option("startingOffsets", "earliest")
          .load())
    return df.select(F.col("key").alias("record_key"), F.col("value").alias("record_value"),
                     F.col("partition").cast("int").alias("topic_partition"),
                     F.col("offset").alias("log_offset"),
                     F.unix_millis(F.col("timestamp")).alias("arrival_ms"))


def read_stored_events(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The keyed event store (six non-null columns, key ``event_id``)."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.schema(S.STORED).parquet(*paths)


def read_fault_log(spark: SparkSession, path: str) -> DataFrame:
    """The producer's fault log; identical repeated lines are collapsed."""
    return _read(spark, path, S.FAULT_LOG).dropDuplicates(S.POSITION)


def read_offset_commits(spark: SparkSession, path: str) -> DataFrame:
    """Committed checkpoint offsets; identical repeated rows are collapsed."""
    return _read(spark, path, S.OFFSET_COMMITS).dropDuplicates(["checkpoint_id", "topic_partition"])


def read_sink_writes(spark: SparkSession, path: str) -> DataFrame:
    """The sink write log; a line logged twice is collapsed by ``write_id``."""
    return _read(spark, path, S.SINK_WRITES).dropDuplicates(["write_id"])
