"""Typed payload views: JSON types are checked, bad fields give null, no row is dropped."""

from __future__ import annotations

from fleetstream.operators import payloads
from fleetstream.operators.routing import route_events
from rows import BASE_MS, envelope, frame, record

# Payloads below are made up for the test.
LOCATIONS = [
    {"latitude": 52.5, "longitude": 4, "altitude": 10.25, "heading": 90},
    {"latitude": "52.5", "longitude": True, "altitude": None, "heading": [1],
     "accuracy_m": 3, "satellites": 9, "extra": {"x": 1}},
    {"latitude": 1.5, "satellites": 7.0},
    {},
]
BATTERIES = [
    {"soc_percent": 50, "voltage": 400.5, "temperature_c": -3, "charging": False},
    {"soc_percent": 50, "charging": "yes", "cell_temps_c": [20, 21.5, 22]},
    {"cell_temps_c": [20, "x"]},
]
DIAGNOSTICS = [
    {"code": "P0420", "severity": "HIGH", "description": "  Katü  ", "freeze_frame": {"a": 1}},
    {"code": 42, "severity": None},
]


def _routed(spark):
    recs, i = [], 0
    for kind, rows in (("LOCATION", LOCATIONS), ("BATTERY", BATTERIES),
                       ("DIAGNOSTIC", DIAGNOSTICS), ("location", [{"latitude": 1.0}]),
                       ("SPEED", [{"speed_kmh": 10, "acceleration": "fast"}])):
        for p in rows:
            recs.append(record(envelope(event_id=f"{kind}-{i}", event_type=kind, payload=p,
                                        event_time=BASE_MS + i), BASE_MS + i, i))
            i += 1
    return route_events(frame(spark, recs))


def test_typed_location(spark):
    rows = sorted(payloads.typed_location(_routed(spark)).collect(), key=lambda r: r.log_offset)
    assert len(rows) == 4
    assert (rows[0].latitude, rows[0].longitude, rows[0].altitude, rows[0].heading) == (
        52.5, 4.0, 10.25, 90.0)
    assert (rows[1].latitude, rows[1].longitude, rows[1].altitude, rows[1].heading,
            rows[1].accuracy_m, rows[1].satellites) == (None, None, None, None, 3.0, 9)
    assert rows[2].satellites is None and rows[3].latitude is None


def test_typed_battery_and_speed(spark):
    routed = _routed(spark)
    rows = sorted(payloads.typed_battery(routed).collect(), key=lambda r: r.log_offset)
    assert (rows[0].soc_percent, rows[0].voltage, rows[0].temperature_c, rows[0].charging,
            rows[0].cell_temps_c) == (50.0, 400.5, -3.0, False, None)
    assert rows[1].charging is None and rows[1].cell_temps_c == [20.0, 21.5, 22.0]
    assert rows[2].cell_temps_c is None
    speed = payloads.typed_speed(routed).collect()
    assert [(r.speed_kmh, r.acceleration) for r in speed] == [(10.0, None)]


def test_typed_diagnostic_keeps_text(spark):
    rows = sorted(payloads.typed_diagnostic(_routed(spark)).collect(), key=lambda r: r.log_offset)
    assert (rows[0].code, rows[0].severity, rows[0].description) == ("P0420", "HIGH", "  Katü  ")
    assert (rows[1].code, rows[1].severity, rows[1].description) == (None, None, None)


def test_integers_stay_integers_after_materialising(spark):
    from fleetstream.operators.routing import prepare
    # Made-up payloads: the first fraction must not turn the later integer into a decimal.
    recs = [record(envelope(event_id=f"m-{i}", event_type="LOCATION", payload=p), BASE_MS + i, i)
            for i, p in enumerate([{"satellites": 7.5}, {"satellites": 9}, {"satellites": 7.0}])]
    rows = sorted(payloads.typed_location(route_events(frame(spark, recs))).collect(),
                  key=lambda r: r.log_offset)
    assert [r.satellites for r in rows] == [None, 9, None]
    assert prepare(frame(spark, recs)).count() == 3
