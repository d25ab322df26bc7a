"""Decode raw records into the event envelope and set bad ones aside.

A value decodes when it is UTF-8 JSON whose top level is an object with
double-quoted names (text after the closing brace is ignored).  Unknown
names are ignored and a repeated envelope name keeps its last value.  The
JSON is parsed once, each envelope field into a VARIANT, so the field
rules can look at the JSON type:

* string fields accept strings, and numbers or booleans as their text;
* ``event_time`` / ``ingest_time`` accept integers, fractions (truncated
  toward zero) and numeric strings; absent or null reads as 0;
* ``payload`` must be an object, absent or null; a name repeated inside
  it makes the whole record undecodable.

Any failure leaves ``decoded`` false and every envelope column null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstream.functions import variant as V

_TEXT_FIELDS = ["event_id", "vehicle_id", "schema_version", "event_type"]
_TIME_FIELDS = ["event_time", "ingest_time"]
_SCALAR_FIELDS = _TEXT_FIELDS + _TIME_FIELDS
_CORRUPT = "_corrupt_record"

ENVELOPE_SCHEMA = (
    "event_id variant, vehicle_id variant, event_time variant, ingest_time variant, "
    f"schema_version variant, event_type variant, payload variant, {_CORRUPT} string")

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowNonNumericNumbers": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

# Reasons a record is set aside, in the order they are tested.
MALFORMED = "malformed"
MISSING_EVENT_ID = "missing_event_id"
MISSING_VEHICLE_ID = "missing_vehicle_id"
MISSING_EVENT_TYPE = "missing_event_type"
PARSE_ERROR_TYPE = "parse_error_type"
PARSE_ERROR = "PARSE_ERROR"

ENVELOPE_COLUMNS = ["event_id", "vehicle_id", "event_time", "ingest_time",
                    "schema_version", "event_type", "payload"]


def _only_object_of_array(text: Column) -> Column:
    """The text of the object that a JSON array holds and nothing else; null for all other texts."""
    options = {name: value for name, value in JSON_OPTIONS.items() if name != "columnNameOfCorruptRecord"}
    # Elements other than objects (strings that look like one, too) can't be read as structs.
    objects = F.from_json(text, "array<struct<event_id:string>>", options)
    single = (F.size(objects) == 1) & F.get(objects, F.lit(0)).isNotNull()
    return F.when(single, F.get(F.from_json(text, "array<string>", options), F.lit(0)))


def _unwrap_payload(payload: Column) -> Column:
    """The object in an array payload that holds just one; any other payload as it is."""
    items = F.try_variant_get(payload, "$", "array<variant>")
    only = F.get(items, F.lit(0))
    return F.when((F.size(items) == 1) & F.to_json(only).startswith("{"), only).otherwise(payload)


def decode_events(raw: DataFrame, unwrap_arrays: bool = False) -> DataFrame:
    """Add the decoded envelope to each raw record.

    Keeps every input column and adds ``decoded``, the seven envelope
    fields (``payload`` as VARIANT) and ``payload_json``.  With
    ``unwrap_arrays``, an array with exactly one object counts as that
    object, both as the whole value and as the payload.
    """
    text = F.when(F.expr("is_valid_utf8(cast(record_value as string))"),
                  F.col("record_value").cast("string"))
    if unwrap_arrays:
        text = F.coalesce(_only_object_of_array(text), text)
    # One projection parses the JSON once; a second one derives every field
    # from it.  Building the columns in single selects keeps plan analysis
    # cheap (chained withColumn calls re-analyse the whole tree each time).
    parsed = raw.select("*", text.alias("_text")).select("*", F.from_json("_text", ENVELOPE_SCHEMA, JSON_OPTIONS).alias("_env"))
    env = F.col("_env")
    payload = _unwrap_payload(env["payload"]) if unwrap_arrays else env["payload"]
    # Each field's JSON type is computed once, in its own projection, and
    # shared by the checks and the value extraction below.
    typed = parsed.select("*", *[V.variant_type(env[n]).alias(f"_t_{n}") for n in _SCALAR_FIELDS],
                          payload.alias("_payload"), F.to_json(payload).alias("_payload_text"))

    def t(name: str) -> Column:
        return F.col(f"_t_{name}")

    fields: dict[str, tuple[Column, Column]] = {}
    for name in _TEXT_FIELDS:
        value, bad = V.text_field(env[name], t(name))
        fields[name] = V.as_spelled(value, t(name), F.col("_text"), name), bad
    for name in _TIME_FIELDS:
        fields[name] = V.epoch_field(env[name], t(name))
    fields["payload"] = V.object_field(F.col("_payload"), F.col("_payload_text"))

    any_bad = F.lit(False)
    for _, bad in fields.values():
        any_bad = any_bad | bad
    decoded = F.coalesce(env.isNotNull() & env[_CORRUPT].isNull() & ~any_bad, F.lit(False))

    checked = typed.select("*", decoded.alias("decoded"))
    ok = F.col("decoded")
    envelope = [F.when(ok, fields[name][0]).alias(name) for name in ENVELOPE_COLUMNS]
    payload_json = F.when(ok, F.coalesce(F.col("_payload_text"), F.lit("null"))).alias("payload_json")
    return checked.select(*raw.columns, "decoded", *envelope, payload_json)


def with_payload_text(decoded: DataFrame) -> DataFrame:
    """Decoded records with ``payload_json`` made from their payload."""
    text = F.coalesce(F.to_json("payload"), F.lit("null"))
    return decoded.withColumn("payload_json", F.when(F.col("decoded"), text))


def dead_letter_reason(decoded_col: str = "decoded") -> Column:
    """The first reason a decoded row is a dead letter, or null when it is not."""
    return (F.when(~F.col(decoded_col), F.lit(MALFORMED))
            .when(F.col("event_id").isNull(), F.lit(MISSING_EVENT_ID))
            .when(F.col("vehicle_id").isNull(), F.lit(MISSING_VEHICLE_ID))
            .when(F.col("event_type").isNull(), F.lit(MISSING_EVENT_TYPE))
            .when(F.col("event_type") == F.lit(PARSE_ERROR), F.lit(PARSE_ERROR_TYPE)))


def with_dead_letter_reason(decoded: DataFrame) -> DataFrame:
    """Add ``reason`` (null for records that may be routed further)."""
    return decoded.withColumn("reason", dead_letter_reason())


def check_required(decoded: DataFrame) -> DataFrame:
    """Decoded events that break the store's not-null rules, with the first reason.

    Empty or blank strings pass; an absent ``event_time`` reads as 0 and
    passes.  Records that did not decode are not listed.
    """
    reason = (F.when(F.col("event_id").isNull(), F.lit(MISSING_EVENT_ID))
              .when(F.col("vehicle_id").isNull(), F.lit(MISSING_VEHICLE_ID))
              .when(F.col("event_type").isNull(), F.lit(MISSING_EVENT_TYPE)))
    return (decoded.filter(F.col("decoded"))
            .withColumn("reason", reason)
            .filter(F.col("reason").isNotNull()))


def mark_malformed(routed: DataFrame) -> DataFrame:
    """Replace undecodable records by the dead-letter marker.

    The marker has id ``POISON-<arrival_ms>``, vehicle ``unknown``, type
    ``PARSE_ERROR``, version ``error``, both times equal to the arrival
    time and a null payload.  Decoded records keep their fields.
    """
    bad = ~F.col("decoded")
    marker = {
        "event_id": F.concat(F.lit("POISON-"), F.col("arrival_ms").cast("string")),
        "vehicle_id": F.lit("unknown"),
        "event_time": F.col("arrival_ms"),
        "ingest_time": F.col("arrival_ms"),
        "schema_version": F.lit("error"),
        "event_type": F.lit(PARSE_ERROR),
        "payload": F.lit(None),
    }
    cols = [F.when(bad, marker[c]).otherwise(F.col(c)).alias(c) if c in marker else F.col(c)
            for c in routed.columns]
    return routed.select(*cols)
