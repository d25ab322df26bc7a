"""The nearest vehicles at a fault against a search through all vehicles."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from folders import data_dir, data_root
from fleetstream.config import DEFAULT
from fleetstream.operators import breakdowns
from fleetstream.operators.breakdowns import breakdown_helpers
from fleetstream.operators.routing import route_events
from fleetstream.operators.scan import ordered_scan
from fleetstream.plans import reports
from rows import BASE_MS, envelope, frame, record
from test_history import accepted, distance, number


def helper_rows(records):
    vehicles = accepted(records)
    places = {vehicle: [(row["event_time"], at) for row in rows if row["event_type"] == "LOCATION"
                        and None not in (at := (number(row, "latitude"), number(row, "longitude"))) and abs(at[0]) <= 90 and abs(at[1]) <= 180]
              for vehicle, rows in vehicles.items()}

    def place(vehicle, time):
        last = next((row for row in reversed(places[vehicle]) if row[0] <= time), None)
        return last[1] if last and last[0] >= time - 600_000 else None

    for vehicle, rows in vehicles.items():
        for row in rows:
            severity = row["payload"].get("severity")
            if row["event_type"] != "DIAGNOSTIC" or not isinstance(severity, str) or severity.lower() not in ("high", "critical"):
                continue
            time, code = row["event_time"], row["payload"].get("code")
            here = place(vehicle, time)
            others = [(distance(here, at), other) for other in places if other != vehicle and here and (at := place(other, time))]
            head = vehicle, time, code if isinstance(code, str) else None
            for rank, (km, other) in enumerate(sorted((round(km, 7), other) for km, other in others)[:3], 1):
                yield row["event_id"], rank, *head, other, km
            if not others:
                yield row["event_id"], 0, *head, None, None


def check(found, records):
    found, expected = sorted(map(tuple, found.collect())), sorted(helper_rows(records))
    assert [row[:6] for row in found] == [row[:6] for row in expected] and expected
    assert [row[6] for row in found] == [km if km is None else pytest.approx(km, abs=1e-5) for *_, km in expected]
    return expected


def made_up_log():
    """A made-up fleet: a crowded depot with equal distances, vehicles near the date line and a pole, one that reports all the time."""
    rng, records = random.Random(5), []
    homes = {f"depot{i}": (52.0, 4.0) for i in range(6)} | {f"city{i}": (52 + i * i / 97, 4.1) for i in range(8)}
    homes |= {"east": (10.0, 179.999), "west": (10.0, -179.998), "north": (89.99, 20.0), "over": (89.99, -160.0), "busy": (52.01, 4.0)}
    for i in range(1600):
        vehicle = "busy" if i % 3 == 0 else rng.choice(list(homes))
        latitude, longitude = homes[vehicle]
        moved = 0 if vehicle.startswith("depot") else rng.random() / 200
        payload = {"latitude": rng.choice([latitude - moved] * 9 + [95.0]), "longitude": longitude}
        kind = rng.choice(["LOCATION", "LOCATION", "DIAGNOSTIC"])
        if kind == "DIAGNOSTIC":
            payload = {"code": rng.choice(["P0", None, 7]), "severity": rng.choice(["HIGH", "critical", "high ", "low", None])}
        at = BASE_MS + i * 900 + (700_000 if i > 800 else 0)
        records.append(record(envelope(event_id=f"e{i}", vehicle_id=vehicle, event_type=kind, event_time=at - rng.choice([0, 1, 900, 9000]),
                                       payload=payload), at, i))
    # A vehicle with a fault before its first position.
    records.append(record(envelope(event_id="lost", vehicle_id="lost", event_type="DIAGNOSTIC", event_time=at, payload={"severity": "High"}), at, 9000))
    return records


@pytest.mark.parametrize("ranges", [None, 7])
def test_made_up_fleet(spark, ranges):
    records = made_up_log()
    expected = check(breakdown_helpers(route_events(frame(spark, records)), config=DEFAULT.with_(scan_ranges=ranges)), records)
    assert {row[1] for row in expected} == {0, 1, 2, 3}


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_given_logs(spark, folder):
    d = f"{data_root()}/odd" if folder == "odd" else data_dir(folder)
    check(reports.breakdown_helpers(spark, d), pq.read_table(f"{d}/telemetry_log.parquet").to_pylist())


def test_positions_go_without_event_ids(spark, monkeypatch):
    """Made-up records; ids are long, and only those of faults are needed."""
    scanned = []
    monkeypatch.setattr(breakdowns, "ordered_scan", lambda rows, *a, **b: scanned.append(rows) or ordered_scan(rows, *a, **b))
    recs = [record(envelope(event_id="place"), BASE_MS, 0),
            record(envelope(event_id="fault", event_type="DIAGNOSTIC", payload={"severity": "high", "code": "P1"}), BASE_MS + 1, 1)]
    assert [(r.fault_event_id, r.rank) for r in breakdown_helpers(route_events(frame(spark, recs))).collect()] == [("fault", 0)]
    assert {(r.kind, r.event_id) for r in scanned[0].collect()} == {(0, None), (1, "fault")}
