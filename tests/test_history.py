"""Vehicle histories against a sequential pass over the model's routes."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

import model
from folders import data_dir, data_root
from fleetstream.config import DEFAULT
from fleetstream.operators import history
from fleetstream.operators.routing import route_events
from rows import BASE_MS, envelope, frame, record

NUMBERS = (int, float)


@pytest.fixture(scope="module")
def made_up(spark):
    """A made-up log: one vehicle sends most of it, readings arrive out of order, fields are missing or odd."""
    rng = random.Random(3)
    records = []
    for i in range(1500):
        kind = rng.choice(["LOCATION", "BATTERY", "BATTERY", "SPEED", "DIAGNOSTIC", "battery"])
        payload = {"latitude": rng.choice([52 + i / 1e4, 91, "52", None]), "longitude": 4 + i / 1e4,
                   "soc_percent": rng.choice([i % 100, 50.5, None, "7"]), "charging": rng.choice([True] * 6 + [False, None, "true"]),
                   "speed_kmh": rng.choice([i % 130, None])}
        payload = {name: value for name, value in payload.items() if rng.random() > 0.05}
        at = BASE_MS + i * 1000 + (400_000 if i > 700 else 0)
        records.append(record(envelope(event_id=f"e{i % 1480}", vehicle_id=rng.choice(["busy"] * 9 + ["rare"]), event_type=kind,
                                       event_time=at - rng.choice([0, 0, 5000, 20_000]) // 1000 * 1000, payload=payload), at, i))
    return records, frame(spark, records)


def accepted(records):
    seen, vehicles = set(), defaultdict(list)
    for row in model.route(records):
        if row["route"] == "OK" and row["event_id"] not in seen:
            seen.add(row["event_id"])
            vehicles[row["vehicle_id"]].append(row | {"payload": row["payload"] or {}})
    return {vehicle: sorted(rows, key=lambda r: r["event_time"]) for vehicle, rows in vehicles.items()}


def number(row, name):
    value = row["payload"].get(name)
    return float(value) if isinstance(value, NUMBERS) and not isinstance(value, bool) else None


def state_rows(records):
    for vehicle, rows in accepted(records).items():
        place, battery, speed = (None,) * 3, (None,) * 3, (None,) * 2
        for row in rows:
            if row["event_type"] == "LOCATION":
                place = number(row, "latitude"), number(row, "longitude"), row["event_time"]
            elif row["event_type"] == "BATTERY":
                charging = row["payload"].get("charging")
                battery = number(row, "soc_percent"), charging if isinstance(charging, bool) else None, row["event_time"]
            elif row["event_type"] == "SPEED":
                speed = number(row, "speed_kmh"), row["event_time"]
            yield (row["event_id"], vehicle, row["event_type"], row["event_time"], *place, *battery, *speed)


def session_rows(records):
    for vehicle, rows in accepted(records).items():
        run = []
        for row in [*rows, None]:
            charging = row and row["payload"].get("charging")
            if row and (row["event_type"] != "BATTERY" or not isinstance(charging, bool)):
                continue
            if charging:
                run.append(row)
            elif run:
                first, last = number(run[0], "soc_percent"), number(run[-1], "soc_percent")
                gained = None if None in (first, last) else last - first
                yield run[0]["event_id"], vehicle, run[0]["event_time"], run[-1]["event_time"], len(run), first, last, gained
                run = []


def distance(a, b):
    """The angle between two unit vectors, times the radius."""
    u, v = ((math.cos(p) * math.cos(q), math.cos(p) * math.sin(q), math.sin(p)) for p, q in (map(math.radians, x) for x in (a, b)))
    return 2 * 6371 * math.asin(min(1.0, math.dist(u, v) / 2))


def trip_rows(records):
    for vehicle, rows in accepted(records).items():
        trips = []
        for row in rows:
            at = number(row, "latitude"), number(row, "longitude")
            if row["event_type"] != "LOCATION" or None in at or abs(at[0]) > 90 or abs(at[1]) > 180:
                continue
            if not trips or row["event_time"] - trips[-1][-1][1] > 300_000:
                trips.append([])
            trips[-1].append((row["event_id"], row["event_time"], at))
        for trip in trips:
            start, end = trip[0][1], trip[-1][1]
            speeds = [number(r, "speed_kmh") for r in rows if r["event_type"] == "SPEED" and start <= r["event_time"] <= end]
            km = sum(distance(a[2], b[2]) for a, b in zip(trip, trip[1:]))
            yield trip[0][0], vehicle, start, end, len(trip), km, max((s for s in speeds if s is not None), default=None)


def close(found, expected):
    return all(a == b or isinstance(b, float) and a == pytest.approx(b, abs=1e-6) for a, b in zip(found, expected, strict=True))


def same(found, expected):
    found, expected = {row[0]: tuple(row) for row in found.collect()}, {row[0]: row for row in expected}
    assert found.keys() == expected.keys() and len(expected) > 0
    for key, row in expected.items():
        assert close(found[key], row), (found[key], row)


REPORTS = [(history.vehicle_state_history, state_rows), (history.charging_sessions, session_rows), (history.vehicle_trips, trip_rows)]


@pytest.mark.parametrize("report, expected", REPORTS)
@pytest.mark.parametrize("ranges", [None, 9])
def test_made_up_log(made_up, report, expected, ranges):
    """With nine ranges the busy vehicle's readings, and its longest sessions, span several tasks."""
    records, raw = made_up
    same(report(route_events(raw), config=DEFAULT.with_(scan_ranges=ranges)), expected(records))


@pytest.mark.parametrize("report, expected", REPORTS)
@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_given_logs(spark, report, expected, folder):
    from fleetstream.plans import reports
    d = f"{data_root()}/odd" if folder == "odd" else data_dir(folder)
    same(getattr(reports, report.__name__)(spark, d), expected(pq.read_table(f"{d}/telemetry_log.parquet").to_pylist()))
