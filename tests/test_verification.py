"""Store checks and the recovery of late events, against plain versions over the model's routes."""

from __future__ import annotations

import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

import model
from folders import data_dir, data_root
from fleetstream import schema as S
from fleetstream.operators.routing import route_events
from fleetstream.plans import jobs, reports
from fleetstream.plans.routed import routed_log

HOUR = 3_600_000


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_late_event_recovery(spark, folder):
    d = f"{data_root()}/odd" if folder == "odd" else data_dir(folder)
    store = {r["event_id"]: r for r in pq.read_table(f"{d}/stored_events.parquet").to_pylist()}
    routed = model.route(pq.read_table(f"{d}/telemetry_log.parquet").to_pylist())
    for row in routed:
        if row["route"] == "OK":
            store.setdefault(row["event_id"], row)
    late = {}
    for row in routed:
        if row["route"] == "LATE" and row["event_id"] not in store:
            late.setdefault(row["event_id"], row)
    groups = defaultdict(lambda: ([], []))
    for number, rows in enumerate((store, late)):
        for row in rows.values():
            groups[row["event_time"] // HOUR * HOUR, row["event_type"]][number].append(row["vehicle_id"])
    expected = {(*key, len(a), len(b), len(a + b), len(set(a)), len(set(a + b))) for key, (a, b) in groups.items() if b}
    assert expected and {tuple(row) for row in reports.late_event_recovery(spark, d).collect()} == expected


def test_second_recovery_finds_nothing(spark):
    d = data_dir("sf0.001")
    routed = routed_log(spark, d)
    store = jobs.replay_backfill_job(spark, routed, f"{d}/stored_events.parquet").store
    assert jobs.recover_late_events(routed, store).count() > 0
    after = store.read().count()
    assert jobs.recover_late_events(routed, store).count() == 0 and store.read().count() == after


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_given_store(spark, folder):
    d = f"{data_root()}/odd" if folder == "odd" else data_dir(folder)
    first, known = {}, set()
    for row in model.route(pq.read_table(f"{d}/telemetry_log.parquet").to_pylist()):
        if row["route"] != "DLQ":
            known.add(row["event_id"])
        if row["route"] == "OK":
            first.setdefault(row["event_id"], row)
    found = {r.event_id: r for r in reports.store_verification(spark, d).collect()}
    stored = pq.read_table(f"{d}/stored_events.parquet").to_pylist()
    assert len(found) == len(stored)
    for row in stored:
        event_id, logged = row["event_id"], first.get(row["event_id"])
        if logged is None:
            assert tuple(found[event_id])[1:] == ("not_accepted" if event_id in known else "not_in_log", None)
            continue
        names = [n for n in ("vehicle_id", "event_time", "ingest_time", "event_type") if row[n] != logged[n]]
        if not model.payload_equal(row["payload_json"], json.dumps(logged["payload"])):
            names.append("payload_json")
        assert tuple(found[event_id])[1:] == ("changed" if names else "same", names)
