"""Row-level views of decoded and routed records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.functions import variant as V
from fleetstream.functions.render import describe_head, event_json
from fleetstream.schema import OK, POSITION


def decoded_view(prepared: DataFrame) -> DataFrame:
    """One row per position: decode status and the envelope fields."""
    return prepared.select(*POSITION, "arrival_ms", "decoded", "event_id", "vehicle_id",
                           "event_time", "ingest_time", "schema_version", "event_type",
                           "payload_json")


def event_json_view(prepared: DataFrame) -> DataFrame:
    """Each decoded record as one JSON envelope, nulls written out."""
    rows = prepared.filter(F.col("decoded"))
    return rows.select(*POSITION, event_json(
        F.col("event_id"), F.col("vehicle_id"), F.col("event_time"), F.col("ingest_time"),
        F.col("schema_version"), F.col("event_type"), F.col("payload")).alias("event_json"))


def describe_events(prepared: DataFrame) -> DataFrame:
    """A one-line summary per decoded record, and its payload as JSON text."""
    rows = prepared.filter(F.col("decoded"))
    return rows.select(*POSITION,
                       describe_head(F.col("event_id"), F.col("vehicle_id"), F.col("event_type"),
                                     F.col("schema_version"), F.col("event_time")).alias("head"),
                       V.payload_json_text(F.col("payload")).alias("payload_json"))


def storage_rows(routed: DataFrame) -> DataFrame:
    """OK rows projected to the six stored columns, keeping the position."""
    return routed.filter(F.col("route") == F.lit(OK)).select(
        *POSITION, "event_id", "vehicle_id", "event_time", "ingest_time", "event_type",
        "payload_json")


def latest_state(routed: DataFrame) -> DataFrame:
    """Per (vehicle, event type): the accepted reading with the greatest event time.

    Ties go to the later arrival.  ``max_by`` combines map-side, so the
    upsert key's size does not matter.
    """
    ok = routed.filter(F.col("route") == F.lit(OK))
    order = F.struct("event_time", "arrival_ms", "topic_partition", "log_offset")
    picked = ok.groupBy("vehicle_id", "event_type").agg(
        F.max_by(F.struct("event_id", "event_time", "arrival_ms", "payload_json"), order)
        .alias("_r"))
    return picked.select("vehicle_id", "event_type", "_r.event_id", "_r.event_time",
                         "_r.arrival_ms", "_r.payload_json")
