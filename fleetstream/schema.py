"""Declared schemas of the tables the job reads and writes."""

from pyspark.sql import types as T

RAW_LOG = T.StructType([
    T.StructField("record_key", T.BinaryType()),
    T.StructField("record_value", T.BinaryType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("arrival_ms", T.LongType()),
])

STORED = T.StructType([
    T.StructField("event_id", T.StringType(), False),
    T.StructField("vehicle_id", T.StringType(), False),
    T.StructField("event_time", T.LongType(), False),
    T.StructField("ingest_time", T.LongType(), False),
    T.StructField("event_type", T.StringType(), False),
    T.StructField("payload_json", T.StringType(), False),
])

STORED_COLUMNS = [f.name for f in STORED.fields]

FAULT_LOG = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("sent_ms", T.LongType()),
    T.StructField("fault", T.StringType()),
    T.StructField("injected_ms", T.LongType()),
])

OFFSET_COMMITS = T.StructType([
    T.StructField("checkpoint_id", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("next_offset", T.LongType()),
    T.StructField("committed_ms", T.LongType()),
])

SINK_WRITES = T.StructType([
    T.StructField("write_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("sink", T.StringType()),
    T.StructField("task", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("started_ms", T.LongType()),
    T.StructField("finished_ms", T.LongType()),
    T.StructField("rows_in", T.LongType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
])

# Envelope fields in the order the event record declares them.
ENVELOPE_FIELDS = ["event_id", "vehicle_id", "event_time", "ingest_time",
                   "schema_version", "event_type", "payload"]

POSITION = ["topic_partition", "log_offset"]
ARRIVAL_ORDER = ["arrival_ms", "topic_partition", "log_offset"]

# True in a routed log for records whose event id no other record has.
UNIQUE_ID = "unique_id"

# Routes, in the order the rules are tried.
DLQ, DUP, LATE, OK = "DLQ", "DUP", "LATE", "OK"
ROUTES = [DLQ, DUP, LATE, OK]
