"""Typed payload readings and schema-drift profiles.

Payloads stay VARIANT after decoding; typed views read fields by path and
check the JSON type first, so a string where a number belongs gives null
instead of a silent cast, and no row is dropped for a bad field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.functions import variant as V
from fleetstream.schema import OK, POSITION

_HEAD = [*POSITION, "event_id", "vehicle_id", "event_time", "schema_version"]

# Field names of each payload type, by JSON kind.
LOCATION_NUMBERS = ["latitude", "longitude", "altitude", "heading", "accuracy_m"]
LOCATION_INTEGERS = ["satellites"]
BATTERY_NUMBERS = ["soc_percent", "voltage", "temperature_c"]
SPEED_NUMBERS = ["speed_kmh", "acceleration"]
DIAGNOSTIC_STRINGS = ["code", "severity", "description"]


def _accepted(routed: DataFrame, event_type: str) -> DataFrame:
    return routed.filter((F.col("route") == F.lit(OK)) & (F.col("event_type") == F.lit(event_type)))


def _path(name: str) -> str:
    return f"$.{name}"


def typed_location(routed: DataFrame) -> DataFrame:
    """Accepted ``LOCATION`` readings (versions 1.0 and 2.0) as typed columns."""
    p = F.col("payload")
    return _accepted(routed, "LOCATION").select(
        *_HEAD, *[V.number_at(p, _path(n)).alias(n) for n in LOCATION_NUMBERS],
        *[V.integer_at(p, _path(n)).alias(n) for n in LOCATION_INTEGERS])


def typed_battery(routed: DataFrame) -> DataFrame:
    """Accepted ``BATTERY`` readings (versions 1.1 and 1.2) as typed columns."""
    p = F.col("payload")
    return _accepted(routed, "BATTERY").select(
        *_HEAD, *[V.number_at(p, _path(n)).alias(n) for n in BATTERY_NUMBERS],
        V.boolean_at(p, "$.charging").alias("charging"),
        V.number_array_at(p, "$.cell_temps_c").alias("cell_temps_c"))


def typed_speed(routed: DataFrame) -> DataFrame:
    """Accepted ``SPEED`` readings as typed columns."""
    p = F.col("payload")
    return _accepted(routed, "SPEED").select(
        *_HEAD, *[V.number_at(p, _path(n)).alias(n) for n in SPEED_NUMBERS])


def typed_diagnostic(routed: DataFrame) -> DataFrame:
    """Accepted ``DIAGNOSTIC`` codes with their text exactly as sent."""
    p = F.col("payload")
    return _accepted(routed, "DIAGNOSTIC").select(
        *_HEAD, *[V.string_at(p, _path(n)).alias(n) for n in DIAGNOSTIC_STRINGS])


def payload_keys(payload) -> F.Column:
    """Sorted distinct top-level names of an object payload; null for no payload."""
    names = F.map_keys(F.try_variant_get(payload, "$", "map<string,variant>"))
    return F.when(payload.isNotNull(), F.array_sort(F.array_distinct(names)))


def schema_version_profile(prepared: DataFrame) -> DataFrame:
    """Records per (event type, schema version, set of payload names)."""
    return (prepared.filter(F.col("decoded"))
            .select("event_type", "schema_version", payload_keys(F.col("payload")).alias("payload_keys"))
            .groupBy("event_type", "schema_version", "payload_keys")
            .agg(F.count(F.lit(1)).alias("records")))


def schema_version_timeline(prepared: DataFrame) -> DataFrame:
    """When each (event type, schema version) first and last arrived, from how many vehicles."""
    return (prepared.filter(F.col("decoded"))
            .groupBy("event_type", "schema_version")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.countDistinct("vehicle_id").alias("vehicles"),
                 F.min("arrival_ms").alias("first_arrival_ms"),
                 F.max("arrival_ms").alias("last_arrival_ms")))
