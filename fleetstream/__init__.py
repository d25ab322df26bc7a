"""fleetstream: vehicle-telemetry cleaning and auditing on Apache Spark.

The library decodes raw JSON telemetry records, sets undecodable or
incomplete ones aside as dead letters, suppresses repeats of an event id
within a time-to-live, flags records that trail the event-time watermark,
stores accepted events idempotently and reports quality metrics.  Every
operator takes and returns Spark DataFrames; batch and Structured Streaming
jobs share the same rules.
"""

from fleetstream.config import RouteConfig

__all__ = ["RouteConfig"]
