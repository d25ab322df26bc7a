"""The keyed store, side outputs and batch jobs: idempotency and consistency."""

from __future__ import annotations

import json

import pyarrow.parquet as pq

import model
from folders import data_dir
from fleetstream.plans import jobs, reports
from fleetstream.plans.routed import routed_log
from fleetstream.sinks import files
from fleetstream.sinks.batches import BatchFolders
from fleetstream.sinks.store import EventStore
from fleetstream.sources.tables import read_stored_events
from rows import BASE_MS, envelope, frame, record


def _store_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_insert_if_absent_is_idempotent(spark, scratch):
    from fleetstream.operators.routing import route_events
    recs = [record(envelope(event_id=f"id-{i % 5}", vehicle_id=f"V{i % 2}"), BASE_MS + i, i)
            for i in range(10)]
    routed = route_events(frame(spark, recs))
    store = EventStore(spark, f"{scratch}/store")
    ok = jobs._ok_rows(routed)
    assert store.insert_if_absent(ok, batch_id=0) == 5
    snapshot = _store_rows(store.read())
    # A retried batch rewrites only its own folder; a repeated batch appends nothing.
    assert store.insert_if_absent(ok, batch_id=0) == 5
    assert _store_rows(store.read()) == snapshot
    assert store.insert_if_absent(ok, batch_id=1) == 0
    assert _store_rows(store.read()) == snapshot
    ids = [r.event_id for r in store.read().collect()]
    assert sorted(ids) == sorted(set(ids))
    # The first OK row in arrival order is the one kept.
    kept = {r.event_id: r.vehicle_id for r in store.read().collect()}
    assert kept == {f"id-{i}": f"V{i % 2}" for i in range(5)}


def test_replay_changes_only_what_it_must(spark):
    d = data_dir("sf0.001")
    diff = reports.replay_diff(spark, d).first()
    added = reports.insert_if_absent(spark, d).count()
    assert (diff.added, diff.removed, diff.changed) == (added, 0, 0)
    assert (diff.added_again, diff.removed_again, diff.changed_again) == (0, 0, 0)
    audit = reports.delivery_audit(spark, d).first()
    assert audit.missing_ids == 0 and audit.growth == added
    assert reports.duplicate_key_audit(spark, d).count() == 0
    assert reports.delivery_missing_ids(spark, d).count() == 0


def test_replay_result_is_store_plus_first_ok_rows(spark):
    d = data_dir("sf0.001")
    stored = {r["event_id"]: r for r in pq.read_table(f"{d}/stored_events.parquet").to_pylist()}
    routed = model.route(pq.read_table(f"{d}/telemetry_log.parquet").to_pylist())
    expected = dict(stored)
    for r in routed:
        if r["route"] == "OK" and r["event_id"] not in expected:
            expected[r["event_id"]] = r
    got = {r.event_id: r for r in reports.replay_backfill_job(spark, d).collect()}
    assert set(got) == set(expected)
    for e, r in expected.items():
        assert got[e].vehicle_id == r["vehicle_id"] and got[e].event_time == r["event_time"]
        if e in stored:
            assert got[e].payload_json == r["payload_json"]
        else:
            assert model.payload_equal(got[e].payload_json, json.dumps(r["payload"]))


def test_resume_ends_like_an_uninterrupted_run(spark):
    d = data_dir("sf0.001")
    resumed = _store_rows(reports.restart_resume_job(spark, d))
    replayed = _store_rows(reports.replay_backfill_job(spark, d))
    assert resumed == replayed
    offsets = {r.topic_partition: r for r in reports.resume_offsets(spark, d).collect()}
    assert all(o.pending + o.done > 0 for o in offsets.values())


def test_dead_letters_round_trip(spark, scratch):
    d = data_dir("sf0.001")
    routed = routed_log(spark, d)
    letters = files.dead_letters(routed)
    files.write_dead_letters(letters, f"{scratch}/dlq", 0)
    files.write_dead_letters(letters, f"{scratch}/dlq", 0)
    back = files.read_dead_letters(spark, f"{scratch}/dlq")
    assert back.count() == letters.count() == routed.filter("route = 'DLQ'").count()
    audit = reports.dead_letter_audit(spark, d).first()
    assert audit.dead_letters == audit.non_empty == audit.positions == back.count()
    markers = [json.loads(r.value_json) for r in back.filter("reason = 'malformed'").collect()]
    assert markers and all(m["event_id"].startswith("POISON-") and m["vehicle_id"] == "unknown"
                           and m["event_type"] == "PARSE_ERROR" and m["payload"] is None
                           and m["schema_version"] == "error" for m in markers)


def test_encoded_records_decode_back(spark):
    from fleetstream.operators.decode import decode_events
    d = data_dir("sf0.001")
    enc = reports.encode_records(spark, d)
    raw = enc.selectExpr("record_key", "record_value", "0 as topic_partition",
                         "monotonically_increasing_id() as log_offset", "0L as arrival_ms")
    back = decode_events(raw.selectExpr("record_key", "record_value",
                                        "cast(topic_partition as int) topic_partition",
                                        "log_offset", "arrival_ms"))
    stored = {r.event_id: r for r in read_stored_events(spark, f"{d}/stored_events.parquet")
              .collect()}
    rows = back.collect()
    assert len(rows) == len(stored) and all(r.decoded for r in rows)
    for r in rows:
        s = stored[r.event_id]
        assert (r.vehicle_id, r.event_time, r.ingest_time, r.event_type, r.schema_version) == (
            s.vehicle_id, s.event_time, s.ingest_time, s.event_type, None)
        assert r.record_key == s.vehicle_id.encode()
        assert model.payload_equal(r.payload_json, s.payload_json)


def test_dead_letter_bytes_are_standard_base64(spark):
    import base64
    d = data_dir("sf0.001")
    raw = {(r["topic_partition"], r["log_offset"]): r["record_value"]
           for r in pq.read_table(f"{d}/telemetry_log.parquet").to_pylist()}
    for r in reports.dead_letter_export(spark, d).collect():
        v = raw[(r.topic_partition, r.log_offset)]
        assert r.raw_value_base64 == (None if v is None else base64.b64encode(v).decode())


def test_topic_shaped_outputs(spark, scratch):
    d = data_dir("sf0.001")
    letters = files.dead_letters(routed_log(spark, d))
    records = files.dead_letter_records(letters).collect()
    assert len(records) == letters.count() and all(r.key is None for r in records)
    parsed = [json.loads(bytes(r.value)) for r in records]
    assert all({"reason", "raw_value_base64", "value_json"} <= set(p) for p in parsed)
    enc = reports.encode_records(spark, d)
    path = files.write_records(enc, f"{scratch}/backfill", 0)
    back = spark.read.parquet(path)
    assert back.columns == ["key", "value"] and back.count() == enc.count()


def test_batch_files_are_packed_with_zstd(spark, scratch):
    path = BatchFolders(spark, f"{scratch}/packed").write(spark.range(5), 0)
    assert all(name.endswith(".zstd.parquet") for name in spark.read.parquet(path).inputFiles())
