"""Column expressions that render events as JSON or log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 8-4-4-4-12 hexadecimal digits, upper or lower case, nothing around them, not even a final line break.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def text_or_null(c: Column) -> Column:
    """A value as printed in a log line: its text, or ``null``."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def short_id(event_id: Column) -> Column:
    """The first 8 characters of an id (all of it when shorter), ``null`` if null."""
    return F.coalesce(F.substring(event_id, 1, 8), F.lit("null"))


def event_json(event_id: Column, vehicle_id: Column, event_time: Column, ingest_time: Column,
               schema_version: Column, event_type: Column, payload: Column) -> Column:
    """The whole envelope as one JSON object, null fields written as ``null``.

    ``payload`` is a VARIANT (or null).  Spark's ``to_json`` drops null
    fields by default, so ``ignoreNullFields`` is switched off.
    """
    return F.to_json(F.struct(event_id.alias("event_id"), vehicle_id.alias("vehicle_id"),
                              event_time.alias("event_time"), ingest_time.alias("ingest_time"),
                              schema_version.alias("schema_version"),
                              event_type.alias("event_type"), payload.alias("payload")),
                     {"ignoreNullFields": "false"})


def audit_line(route: Column, event_id: Column, vehicle_id: Column, event_time: Column) -> Column:
    """``[<route>] <id8> vehicle=<vehicle_id> time=<event_time>``."""
    return F.concat(F.lit("["), route, F.lit("] "), short_id(event_id),
                    F.lit(" vehicle="), text_or_null(vehicle_id),
                    F.lit(" time="), text_or_null(event_time))


def describe_head(event_id: Column, vehicle_id: Column, event_type: Column,
                  schema_version: Column, event_time: Column) -> Column:
    """``[<id8>] vehicle=<v> type=<t> version=<s> time=<ms>`` with ``null`` for nulls."""
    return F.concat(F.lit("["), short_id(event_id), F.lit("] vehicle="), text_or_null(vehicle_id),
                    F.lit(" type="), text_or_null(event_type),
                    F.lit(" version="), text_or_null(schema_version),
                    F.lit(" time="), text_or_null(event_time))


def stats_line(vehicle_id: Column, processed: Column, duplicates: Column, late: Column) -> Column:
    """``[STATS] vehicle=<v> processed=<p> duplicates=<d> late=<l>``."""
    return F.concat(F.lit("[STATS] vehicle="), text_or_null(vehicle_id),
                    F.lit(" processed="), processed.cast("string"),
                    F.lit(" duplicates="), duplicates.cast("string"),
                    F.lit(" late="), late.cast("string"))


def is_uuid_text(c: Column) -> Column:
    """True when the text is exactly a UUID in 8-4-4-4-12 hexadecimal form."""
    return c.rlike(UUID_PATTERN)


def utf8_text(binary: Column) -> Column:
    """Bytes as UTF-8 text (null stays null); invalid sequences become U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))


def standard_base64(binary: Column) -> Column:
    """Bytes in standard base64 on one line (Spark's encoder may wrap at 76 characters)."""
    return F.translate(F.base64(binary), "\r\n", "")
