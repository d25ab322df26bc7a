"""Side outputs of the job: dead letters, audit lines, late events, encoded records.

Each writer commits one batch as a new attempt of its batch id (see
``batches``); readers see only the newest committed attempt per batch, so
a retried batch leaves no second copy and nothing is deleted.
The same DataFrames can go to a Kafka topic with ``format("kafka")`` where
the connector is installed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstream.functions.render import audit_line, event_json, standard_base64
from fleetstream.operators.decode import mark_malformed
from fleetstream.schema import DLQ, DUP, LATE, OK, POSITION
from fleetstream.sinks.batches import BatchFolders

DEAD_LETTER_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("arrival_ms", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("raw_value_base64", T.StringType()),
    T.StructField("value_json", T.StringType()),
])


def dead_letters(routed: DataFrame) -> DataFrame:
    """Every DLQ record with its reason, original bytes and a JSON envelope.

    Undecodable records carry the marker envelope (id ``POISON-<arrival>``,
    vehicle ``unknown``, type ``PARSE_ERROR``); the others their decoded
    fields.
    """
    dlq = mark_malformed(routed.filter(F.col("route") == F.lit(DLQ)))
    value = event_json(F.col("event_id"), F.col("vehicle_id"), F.col("event_time"),
                       F.col("ingest_time"), F.col("schema_version"), F.col("event_type"),
                       F.col("payload"))
    return dlq.select(*POSITION, "arrival_ms", "reason",
                      standard_base64(F.col("record_value")).alias("raw_value_base64"),
                      value.alias("value_json"))


def write_dead_letters(letters: DataFrame, target: str, batch_id: int) -> str:
    """Write dead letters as JSON lines into the batch's folder."""
    return BatchFolders(letters.sparkSession, target).write(letters, batch_id, fmt="json")


def dead_letter_records(letters: DataFrame) -> DataFrame:
    """Dead letters as topic records: no key, the JSON text (with reason and bytes) as value."""
    value = F.to_json(F.struct(*[F.col(c) for c in letters.columns]),
                      {"ignoreNullFields": "false"})
    return letters.select(F.lit(None).cast("binary").alias("key"),
                          F.encode(value, "UTF-8").alias("value"))


def read_dead_letters(spark: SparkSession, target: str) -> DataFrame:
    """Read every batch of a dead-letter folder back."""
    paths = BatchFolders(spark, target).paths()
    if not paths:
        return spark.createDataFrame([], DEAD_LETTER_SCHEMA)
    return spark.read.schema(DEAD_LETTER_SCHEMA).json(*paths)


def audit_lines(routed: DataFrame) -> DataFrame:
    """One line per OK, LATE or DUP record: ``[<route>] <id8> vehicle=<v> time=<ms>``."""
    rows = routed.filter(F.col("route").isin(OK, LATE, DUP))
    return rows.select(*POSITION, "route",
                       audit_line(F.col("route"), F.col("event_id"), F.col("vehicle_id"),
                                  F.col("event_time")).alias("line"))


def write_audit_lines(lines: DataFrame, target: str, batch_id: int) -> str:
    """Write audit lines as text, one folder per route inside the batch folder."""
    return BatchFolders(lines.sparkSession, target).write(
        lines.select("route", "line"), batch_id, fmt="text", partition_by=["route"])


def late_events(routed: DataFrame) -> DataFrame:
    """LATE records with the watermark they missed and by how much."""
    rows = routed.filter(F.col("route") == F.lit(LATE))
    return rows.select(*POSITION, "arrival_ms", "event_id", "vehicle_id", "event_type",
                       "event_time", "ingest_time", "payload_json", "watermark",
                       (F.col("watermark") - F.col("event_time")).alias("behind_ms"))


def write_late_events(late: DataFrame, target: str, batch_id: int) -> str:
    """Append late rows to the late-event table (one folder per batch)."""
    return BatchFolders(late.sparkSession, target).write(late, batch_id)


def encode_records(stored: DataFrame) -> DataFrame:
    """Stored events as keyed JSON records for a backfill into the topic."""
    # Stored payloads are JSON text; one that is not parses to a null payload.
    payload = F.try_parse_json(F.col("payload_json"))
    value = event_json(F.col("event_id"), F.col("vehicle_id"), F.col("event_time"),
                       F.col("ingest_time"), F.lit(None).cast("string"), F.col("event_type"),
                       payload)
    return stored.select("event_id", F.encode(F.col("vehicle_id"), "UTF-8").alias("record_key"),
                         F.encode(value, "UTF-8").alias("record_value"))


def write_records(records: DataFrame, target: str, batch_id: int, fmt: str = "parquet",
                  options: dict | None = None) -> str:
    """Write encoded records to a folder, or to a topic with ``fmt="kafka"``."""
    frame = records.select(F.col("record_key").alias("key"), F.col("record_value").alias("value"))
    if fmt == "kafka":
        frame.write.format("kafka").options(**(options or {})).save()
        return (options or {}).get("topic", "")
    return BatchFolders(frame.sparkSession, target).write(frame, batch_id, fmt=fmt)
