"""Reports that plain SQL can state, compared with DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from folders import data_dir, data_root
from fleetstream.plans import reports
from fleetstream.plans.oracle import ORACLE_SQL

TABLES = ["telemetry_log", "stored_events", "fault_log", "offset_commits", "sink_writes"]
REPORTS = {
    "read_raw_log": reports.read_raw_log,
    "redelivered_positions": reports.redelivered_positions,
    "offset_gap_audit": reports.offset_gap_audit,
    "idle_partitions": reports.idle_partitions,
    "top_vehicles": reports.top_vehicles,
    "resume_offsets": reports.resume_offsets,
    "sink_latency": reports.sink_latency,
    "sink_retry_audit": reports.sink_retry_audit,
    "store_profile": reports.store_profile,
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_sql(spark, folder, name):
    d = f"{data_root()}/odd" if folder == "odd" else data_dir(folder)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    expected = con.execute(ORACLE_SQL[name]).fetchall()
    df = REPORTS[name](spark, d)
    got = [tuple(r) for r in df.collect()]
    assert _rows(got) == _rows(expected)
