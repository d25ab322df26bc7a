"""Dead letters decoded again after a fix, against routing the whole log with the fix from the start."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

import model
from folders import data_dir, data_root
from fleetstream.operators.routing import route_events
from fleetstream.plans import jobs, reports
from fleetstream.sinks.files import read_dead_letters
from rows import BASE_MS, envelope, frame, record


def fixed_decode(value, decode=model.decode):
    """The model's decoder with arrays of exactly one object unwrapped."""
    try:
        found, _ = json.JSONDecoder(object_pairs_hook=model._pairs).raw_decode(value.decode().lstrip())
    except (AttributeError, ValueError):
        return None
    if isinstance(found, list) and len(found) == 1 and isinstance(found[0], dict):
        found = found[0]
    if not isinstance(found, dict):
        return decode(value)
    payload = found.get("payload")
    if isinstance(payload, list) and len(payload) == 1 and isinstance(payload[0], dict):
        found["payload"] = payload[0]
    if model._has_repeats(found.get("payload")):
        return None
    return decode(json.dumps(found).encode())


def expected(records, monkeypatch):
    letters = {(r["topic_partition"], r["log_offset"]) for r in model.route(records) if r["route"] == "DLQ"}
    with monkeypatch.context() as patch:
        patch.setattr(model, "decode", fixed_decode)
        routed = model.route(records)
    names = ["arrival_ms", "event_id", "vehicle_id", "event_type", "event_time", "route"]
    return {at: tuple(r[name] for name in names) for r in routed if (at := (r["topic_partition"], r["log_offset"])) in letters}


def by_position(rows):
    return {tuple(row)[:2]: tuple(row)[2:] for row in rows.collect()}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_given_logs(spark, folder, monkeypatch):
    d = f"{data_root()}/odd" if folder == "odd" else data_dir(folder)
    found = by_position(reports.dead_letter_replay(spark, d))
    assert found == expected(pq.read_table(f"{d}/telemetry_log.parquet").to_pylist(), monkeypatch)
    assert {"DLQ", "OK"} <= {row[-1] for row in found.values()}


def test_repaired_letters_take_their_place_in_history(spark, scratch, monkeypatch):
    """A made-up log whose letters are copies of other records, have copies, are late or raise the watermark."""
    def text(event_id, at, array=True, payload=None):
        value = json.dumps(envelope(event_id=event_id, event_time=BASE_MS + 1000 * at, payload=payload))
        return f"[{value}] and more" if array else value

    values = [text("a", 0, array=False), text("a", 0), text("b", 1), text("b", 1, array=False), text("c", 200), text("d", 2),
              text("e", 3, array=False), text("f", 201, array=False, payload=[{"x": 1}]), text("g", 202, payload=[{"x": 1}, {}]), "[1]",
              f"[{text('h', 1, False)}, {text('i', 1, False)}]", json.dumps([text("j", 1, False)]), "[" + text("k", 300, False), '[{"payload": {"x": 1, "x": 2}}]']
    records = [record(value, BASE_MS + 1000 * i, i) for i, value in enumerate(values)]
    routed = route_events(frame(spark, records))
    base = spark.createDataFrame([], reports.S.STORED)
    base.write.parquet(f"{scratch}/stored")
    store = jobs.replay_backfill_job(spark, routed, f"{scratch}/stored", f"{scratch}/out").store
    before = store.read().count()
    found = by_position(jobs.replay_dead_letters(spark, routed, f"{scratch}/out/dead_letters", store, f"{scratch}/first").select(
        "topic_partition", "log_offset", "arrival_ms", "event_id", "vehicle_id", "event_type", "event_time", "route"))
    assert found == expected(records, monkeypatch)
    assert [found[0, i][-1] for i in (1, 2, 4, 5, 7)] == ["DUP", "OK", "OK", "LATE", "OK"]
    after = store.read().collect()
    assert len(after) == before + 2  # c and f; b is stored from its later copy
    assert read_dead_letters(spark, f"{scratch}/first/dead_letters").count() == sum(row[-1] == "DLQ" for row in found.values())
    jobs.replay_dead_letters(spark, routed, f"{scratch}/out/dead_letters", store, f"{scratch}/second")
    assert sorted(store.read().collect()) == sorted(after)
