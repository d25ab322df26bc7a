"""Decoding rules: what decodes, how fields are coerced, what is set aside."""

from __future__ import annotations

import json

import pytest

from fleetstream.operators.decode import check_required, decode_events, with_dead_letter_reason
from rows import BASE_MS, envelope, frame, record

# Every value below is made up for the test, including the broken ones.
CASES = [
    ("plain", json.dumps(envelope()), True),
    ("trailing text", json.dumps(envelope()) + "\n#", True),
    ("broken", "{'no' json", False),
    ("json string", json.dumps(json.dumps(envelope())), False),
    ("top-level array", json.dumps([envelope()]), False),
    ("empty", "", False),
    ("null text", "null", False),
    ("single quotes", "{'event_id': 'x', 'vehicle_id': 'v', 'event_type': 'SPEED'}", False),
    ("time as text", json.dumps(envelope(event_time="1800000000123")), True),
    ("time as fraction", json.dumps(envelope(event_time=1800000000123.9)), True),
    ("time not numeric", json.dumps(envelope(event_time="t+5")), False),
    ("time boolean", json.dumps(envelope(event_time=True)), False),
    ("numeric id", json.dumps(envelope(event_id=7)), True),
    ("object id", json.dumps(envelope(event_id={"x": 1})), False),
    ("array payload", json.dumps(envelope(payload=[1])), False),
    ("string payload", json.dumps(envelope(payload="x")), False),
    ("repeated payload name",
     '{"event_id": "a", "vehicle_id": "v", "event_type": "SPEED", "payload": {"x": 1, "x": 2}}',
     False),
    ("repeated envelope name",
     '{"event_id": "a", "event_id": "b", "vehicle_id": "v", "event_type": "SPEED"}', True),
    ("unknown fields", json.dumps(envelope(firmware="1.2", trace={"k": [1, 2]})), True),
    ("escaped unicode", '{"event_id": "a\\u00fc", "vehicle_id": "v", "event_type": "SPEED"}', True),
]


@pytest.fixture(scope="module")
def decoded(spark):
    recs = [record(v, BASE_MS + i, i) for i, (_, v, _) in enumerate(CASES)]
    recs.append(record(None, BASE_MS + 100, 100))
    recs.append(record(b"\xff\xfe{\x00", BASE_MS + 101, 101))
    rows = decode_events(frame(spark, recs)).collect()
    return {r.log_offset: r for r in rows}


@pytest.mark.parametrize("i", range(len(CASES)), ids=[c[0] for c in CASES])
def test_decodable_or_not(decoded, i):
    assert decoded[i].decoded is CASES[i][2]
    if not CASES[i][2]:
        assert decoded[i].event_id is None and decoded[i].payload_json is None


def test_null_and_non_utf8_values_do_not_decode(decoded):
    assert decoded[100].decoded is False
    assert decoded[101].decoded is False


def test_field_coercion(decoded):
    by_name = {c[0]: decoded[i] for i, c in enumerate(CASES)}
    assert by_name["time as text"].event_time == 1800000000123
    assert by_name["time as fraction"].event_time == 1800000000123
    assert by_name["numeric id"].event_id == "7"
    assert by_name["repeated envelope name"].event_id == "b"
    assert by_name["escaped unicode"].event_id == "aü"
    # Absent times read as 0; the payload is kept as a JSON object.
    assert by_name["escaped unicode"].event_time == 0
    assert by_name["escaped unicode"].payload_json == "null"
    assert json.loads(by_name["plain"].payload_json) == {"latitude": 52.1, "longitude": 4.3}


def test_numeric_ids_keep_their_spelling(spark):
    """Two ids that are equal as numbers stay two; texts made up for the test."""
    spelled = ["7.10", "7.1", "1.0", "1e5", "-0.50", "12345678901234567890123", "42"]
    values = [f'{{"x": {{"event_id": 3.5}}, "event_id": 9, "event_id" :{number}, "vehicle_id": "7.1", "event_type": "SPEED"}} 8.1' for number in spelled]
    rows = decode_events(frame(spark, [record(value, BASE_MS + i, i) for i, value in enumerate(values)])).collect()
    assert {r.log_offset: r.event_id for r in rows} == dict(enumerate(spelled))


def test_required_fields_and_reasons(spark):
    recs = [record(envelope(event_id=None), BASE_MS, 0),
            record({"vehicle_id": "v", "event_type": "SPEED"}, BASE_MS + 1, 1),
            record(envelope(vehicle_id=None), BASE_MS + 2, 2),
            record(envelope(event_type=None), BASE_MS + 3, 3),
            record(envelope(event_type="PARSE_ERROR"), BASE_MS + 4, 4),
            record(envelope(event_type="parse_error"), BASE_MS + 5, 5),
            record(envelope(event_id="", vehicle_id=" "), BASE_MS + 6, 6),
            record("{oops", BASE_MS + 7, 7)]
    df = with_dead_letter_reason(decode_events(frame(spark, recs)))
    reasons = {r.log_offset: r.reason for r in df.collect()}
    assert reasons == {0: "missing_event_id", 1: "missing_event_id", 2: "missing_vehicle_id",
                       3: "missing_event_type", 4: "parse_error_type", 5: None, 6: None,
                       7: "malformed"}
    listed = {r.log_offset: r.reason for r in check_required(decode_events(frame(spark, recs)))
              .collect()}
    assert listed == {0: "missing_event_id", 1: "missing_event_id", 2: "missing_vehicle_id",
                      3: "missing_event_type"}


def test_decoding_matches_the_model_on_the_odd_tables(spark):
    import pyarrow.parquet as pq

    import model
    from folders import data_root
    path = f"{data_root()}/odd/telemetry_log.parquet"
    raw = pq.read_table(path).to_pylist()
    from fleetstream.sources import read_raw_log
    got = {(r.topic_partition, r.log_offset): r for r in
           decode_events(read_raw_log(spark, path)).collect()}
    bad = []
    for r in raw:
        env = model.decode(r["record_value"])
        g = got[(r["topic_partition"], r["log_offset"])]
        if (env is not None) != g.decoded:
            bad.append(r["record_value"][:80])
        elif env is not None:
            for f in ("event_id", "vehicle_id", "event_time", "ingest_time", "schema_version",
                      "event_type"):
                if env[f] != getattr(g, f):
                    bad.append((f, env[f], getattr(g, f)))
            if not model.payload_equal(json.dumps(env["payload"]), g.payload_json):
                bad.append(("payload", g.payload_json))
    assert not bad, bad[:5]
