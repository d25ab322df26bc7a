"""Builders for small raw-log rows used by the tests.

All ids, vehicles and payloads built here are made up for the tests.
"""

from __future__ import annotations

import json

from fleetstream import schema as S

BASE_MS = 1_800_000_000_000


def envelope(event_id="e-1", vehicle_id="VIN-A", event_time=BASE_MS, ingest_time=None,
             schema_version="1.0", event_type="LOCATION", payload=None, **extra) -> dict:
    env = {"event_id": event_id, "vehicle_id": vehicle_id, "event_time": event_time,
           "ingest_time": event_time if ingest_time is None else ingest_time,
           "schema_version": schema_version, "event_type": event_type,
           "payload": {"latitude": 52.1, "longitude": 4.3} if payload is None else payload}
    env.update(extra)
    return env


def record(value, arrival_ms, offset, partition=0, key=b"VIN-A") -> dict:
    if isinstance(value, dict):
        value = json.dumps(value).encode()
    elif isinstance(value, str):
        value = value.encode()
    return {"record_key": key, "record_value": value, "topic_partition": partition,
            "log_offset": offset, "arrival_ms": arrival_ms}


def frame(spark, records: list[dict]):
    return spark.createDataFrame([tuple(r[f.name] for f in S.RAW_LOG.fields) for r in records],
                                 S.RAW_LOG)
