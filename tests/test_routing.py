"""Routing rules on small scenarios and against the sequential model."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

import model
from folders import data_dir, data_root
from fleetstream.config import RouteConfig
from fleetstream.operators.routing import materialize_events, route_events
from fleetstream.sinks.store import first_per_key
from fleetstream.sources import read_raw_log
from rows import BASE_MS, envelope, frame, record

MIN = 60_000


def routes(spark, recs, config=RouteConfig()):
    rows = route_events(frame(spark, recs), config).collect()
    by_pos = {(r.topic_partition, r.log_offset): r for r in rows}
    return [by_pos[(r["topic_partition"], r["log_offset"])].route
            for r in sorted(recs, key=lambda r: (r["arrival_ms"], r["topic_partition"],
                                                 r["log_offset"]))
            if (r["topic_partition"], r["log_offset"]) in by_pos]


def test_normal_flow(spark):
    recs = [record(envelope(event_id=f"n-{i}", vehicle_id=f"V{i % 3}", event_time=BASE_MS + 50 * i),
                   BASE_MS + 50 * i + 5, i) for i in range(100)]
    assert routes(spark, recs) == ["OK"] * 100


def test_one_id_sent_twenty_times(spark):
    recs = [record(envelope(event_id="same", event_time=BASE_MS + 50 * i), BASE_MS + 50 * i, i)
            for i in range(20)]
    assert routes(spark, recs) == ["OK"] + ["DUP"] * 19


def test_broken_values(spark):
    recs = [record("{broken json!!}", BASE_MS + i, i, key=b"bad") for i in range(5)]
    assert routes(spark, recs) == ["DLQ"] * 5


def test_late_edge(spark):
    # The watermark is M - 30001; late means more than 45000 behind it.
    m = BASE_MS + 10 * MIN
    recs = [record(envelope(event_id="a", event_time=m), m, 0),
            record(envelope(event_id="b", event_time=m - 75_001), m + 1, 1),
            record(envelope(event_id="c", event_time=m - 75_002), m + 2, 2)]
    assert routes(spark, recs) == ["OK", "OK", "LATE"]


def test_first_row_is_never_late(spark):
    recs = [record(envelope(event_id="old", event_time=0), BASE_MS, 0),
            record(envelope(event_id="new", event_time=BASE_MS), BASE_MS + 1, 1)]
    assert routes(spark, recs) == ["OK", "OK"]


def test_late_retry_is_duplicate(spark):
    m = BASE_MS + 10 * MIN
    recs = [record(envelope(event_id="a", event_time=m), m, 0),
            record(envelope(event_id="late", event_time=m - 5 * MIN), m + 10, 1),
            record(envelope(event_id="late", event_time=m - 5 * MIN), m + 20, 2)]
    assert routes(spark, recs) == ["OK", "LATE", "DUP"]


def test_one_id_on_two_vehicles(spark):
    recs = [record(envelope(event_id="shared", vehicle_id="V1"), BASE_MS, 0),
            record(envelope(event_id="shared", vehicle_id="V2"), BASE_MS + 1, 1)]
    assert routes(spark, recs) == ["OK", "OK"]


@pytest.mark.parametrize("hot", [256, 0])
def test_ttl_does_not_refresh(spark, hot):
    secs = [0, 200, 300, 400, 600]
    recs = [record(envelope(event_id="chain", event_time=BASE_MS), BASE_MS + 1000 * s, i)
            for i, s in enumerate(secs)]
    assert routes(spark, recs, RouteConfig(hot_group_rows=hot)) == ["OK", "DUP", "OK", "DUP", "OK"]


def test_copy_exactly_at_ttl_is_admitted(spark):
    recs = [record(envelope(event_id="edge"), BASE_MS, 0),
            record(envelope(event_id="edge"), BASE_MS + 299_999, 1),
            record(envelope(event_id="edge"), BASE_MS + 300_000, 2)]
    assert routes(spark, recs) == ["OK", "DUP", "OK"]


def test_missing_fields(spark):
    m = BASE_MS + 10 * MIN
    no_time = envelope(event_id="t")
    del no_time["event_time"]
    recs = [record(envelope(event_id="a", event_time=m), m, 0),
            record(envelope(event_id=None), m + 1, 1),
            record(envelope(vehicle_id=None), m + 2, 2),
            record(envelope(event_type=None), m + 3, 3),
            record(no_time, m + 4, 4)]
    assert routes(spark, recs) == ["OK", "DLQ", "DLQ", "DLQ", "LATE"]


def test_dead_letters_do_not_raise_the_watermark(spark):
    m = BASE_MS + 10 * MIN
    recs = [record(envelope(event_id="a", event_time=m), m, 0),
            record(envelope(event_id="p", event_type="PARSE_ERROR", event_time=m + 60 * MIN),
                   m + 1, 1),
            record(envelope(event_id="b", event_time=m - 60_000), m + 2, 2)]
    assert routes(spark, recs) == ["OK", "DLQ", "OK"]
    assert routes(spark, recs, RouteConfig(dlq_advances_watermark=True)) == ["OK", "DLQ", "LATE"]


def test_repeated_positions_count_once(spark):
    one = record(envelope(event_id="x"), BASE_MS, 0)
    rows = route_events(frame(spark, [one, dict(one), dict(one)])).collect()
    assert len(rows) == 1 and rows[0].route == "OK"


def _compare_with_model(spark, path, config):
    expected = {(r["topic_partition"], r["log_offset"]): r
                for r in model.route(pq.read_table(path).to_pylist())}
    got = route_events(read_raw_log(spark, path, distinct=False), config).collect()
    assert len(got) == len(expected)
    bad = []
    for g in got:
        e = expected[(g.topic_partition, g.log_offset)]
        for f in ("route", "watermark", "event_time", "vehicle_id", "event_id", "admitted_ms"):
            if getattr(g, f) != e[f]:
                bad.append((f, getattr(g, f), e[f]))
    assert not bad, bad[:5]


@pytest.mark.parametrize("hot", [256, 0])
def test_matches_model_on_odd_tables(spark, hot):
    _compare_with_model(spark, f"{data_root()}/odd/telemetry_log.parquet",
                        RouteConfig(hot_group_rows=hot))


def test_matches_model_at_smallest_scale_with_other_partitioning(spark):
    _compare_with_model(spark, f"{data_dir('sf0.001')}/telemetry_log.parquet",
                        RouteConfig(scan_ranges=3))


def test_hot_group_of_copies_matches_the_model(spark):
    import random
    rng = random.Random(7)
    # One id sent 3,000 times over three hours, plus ordinary traffic; made up for the test.
    recs = []
    for i in range(3000):
        t = BASE_MS + rng.randrange(0, 3 * 3600 * 1000)
        recs.append(record(envelope(event_id="hot", vehicle_id="VH", event_time=t), t, i,
                           partition=i % 3))
    for i in range(500):
        t = BASE_MS + rng.randrange(0, 3 * 3600 * 1000)
        recs.append(record(envelope(event_id=f"n-{i % 200}", vehicle_id="VN", event_time=t), t,
                           10_000 + i, partition=i % 3))
    expected = {(r["topic_partition"], r["log_offset"]): r for r in model.route(recs)}
    for config in (RouteConfig(hot_group_rows=256),
                   RouteConfig(hot_group_rows=100_000)):
        got = route_events(frame(spark, recs), config).collect()
        bad = [(g.route, expected[(g.topic_partition, g.log_offset)]["route"]) for g in got
               if (g.route, g.admitted_ms) != (expected[(g.topic_partition, g.log_offset)]["route"],
                                                expected[(g.topic_partition, g.log_offset)]["admitted_ms"])]
        assert not bad, bad[:5]


def test_idle_partition_stops_holding_back_the_watermark(spark):
    from fleetstream.operators.routing import route_events_by_partition_watermark
    # Partition 1 runs 100 s behind partition 0, pauses 20 s, then resumes.
    recs, off = [], 0
    for k in range(600):
        t = BASE_MS + 100 * k
        recs.append(record(envelope(event_id=f"p0-{k}", event_time=t), t, off, partition=0))
        off += 1
        if k < 200 or k >= 400:
            recs.append(record(envelope(event_id=f"p1-{k}", vehicle_id="VIN-B", event_time=t - 100_000),
                               t + 1, off, partition=1))
            off += 1
    rows = route_events_by_partition_watermark(frame(spark, recs)).collect()
    by_id = {r.event_id: r.route for r in rows}
    assert all(by_id[f"p1-{k}"] == "OK" for k in range(200))
    assert all(by_id[f"p1-{k}"] == "LATE" for k in range(400, 600))
    assert all(by_id[f"p0-{k}"] == "OK" for k in range(600))
    # With one global watermark partition 1 would be late from the start.
    glob = {r.event_id: r.route for r in route_events(frame(spark, recs)).collect()}
    assert glob["p1-150"] == "LATE"


def test_stats_line_skipped_when_hundredth_record_is_not_ok(spark):
    from fleetstream.operators.metrics import vehicle_stats_lines
    recs = [record(envelope(event_id=f"s-{i}"), BASE_MS + i, i) for i in range(99)]
    recs.append(record(envelope(event_id="s-0"), BASE_MS + 99, 99))
    recs += [record(envelope(event_id=f"s-{i}"), BASE_MS + i, i) for i in range(100, 200)]
    lines = vehicle_stats_lines(route_events(frame(spark, recs))).collect()
    assert [(r.processed, r.duplicates, r.late) for r in lines] == [(199, 1, 0)]
    assert lines[0].line == "[STATS] vehicle=VIN-A processed=199 duplicates=1 late=0"


def test_routing_sorts_no_records_with_their_payloads(spark):
    recs = [record(envelope(event_id=f"s-{i % 5}", event_time=BASE_MS + i), BASE_MS + i, i) for i in range(10)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with a log too large to broadcast
    try:
        routed = route_events(frame(spark, recs))
        assert [r.route for r in routed.orderBy("log_offset").collect()] == ["OK"] * 5 + ["DUP"] * 5
        plan = routed._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "ShuffledHashJoin" in plan
    assert "SortMergeJoin" not in plan and "ObjectHashAggregate" not in plan


def test_records_that_share_no_id(spark):
    """Only copies are compared for the first record of an id, and payloads are stored once."""
    ids = ["alone", "twice", "twice", "other"]
    recs = [record(envelope(event_id=name, vehicle_id=f"V{i}"), BASE_MS + i, i) for i, name in enumerate(ids)]
    routed = materialize_events(route_events(frame(spark, recs + [record("{broken", BASE_MS + 9, 9)])), "routed")
    assert {r.log_offset: r.unique_id for r in routed.collect()} == {0: True, 1: None, 2: None, 3: True, 9: None}
    assert "payload_json" not in spark.read.parquet(*routed.inputFiles()).columns
    ok = routed.filter("route = 'OK'")
    first = {(r.event_id, r.vehicle_id, r.payload_json) for r in first_per_key(ok).collect()}
    assert first == {(r.event_id, r.vehicle_id, r.payload_json) for r in first_per_key(ok.drop("unique_id")).collect()}
    assert {(event, vehicle) for event, vehicle, _ in first} == {("alone", "V0"), ("twice", "V1"), ("other", "V3")}
