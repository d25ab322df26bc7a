"""The ordered feed against a sequential pass, whatever the micro-batches, retries and missing offsets."""

from __future__ import annotations

import json
import tempfile

import pyarrow.parquet as pq
import pytest

import model
from folders import data_dir, data_root
from fleetstream import schema as S
from fleetstream.operators.scan import ordered_scan
from fleetstream.streaming import feed, jobs
from fleetstream.streaming.feed import EventFeed
from fleetstream.streaming.jobs import StreamJob
from rows import BASE_MS, envelope, frame, record
from test_history import accepted


def feed_rows(records):
    marks = {}  # the first arrival of each watermark
    for row in model.route(records):
        marks.setdefault(row["watermark"], row["arrival_ms"])
    marks = [(mark, arrival) for mark, arrival in marks.items() if mark is not None and mark > 0]
    for vehicle, rows in accepted(records).items():
        for seq, row in enumerate(rows, 1):
            released = next((arrival for mark, arrival in marks if mark > row["event_time"] + 45_000), None)
            yield row["event_id"], (vehicle, seq, row["event_time"], row["event_type"], released, row["payload"])


def check(found, records):
    rows = found.collect()
    found, expected = {row["event_id"]: row for row in rows}, dict(feed_rows(records))
    assert len(rows) == len(found) and found.keys() == expected.keys() and expected
    for key, (*values, payload) in expected.items():
        row = found[key]
        assert [row[c] for c in ("vehicle_id", "seq", "event_time", "event_type", "released_ms")] == values, key
        assert model.payload_equal(row["payload_json"] or "{}", json.dumps(payload))
    assert {values[4] is None for values in expected.values()} == {True, False}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_given_logs(spark, folder):
    d = f"{data_root()}/odd" if folder == "odd" else data_dir(folder)
    check(jobs.ordered_event_feed(spark, d), pq.read_table(f"{d}/telemetry_log.parquet").to_pylist())


def _job(spark, out):
    source = spark.readStream.schema(S.RAW_LOG).parquet(tempfile.mkdtemp())  # the batches are passed in
    return StreamJob(spark, source, [], f"{out}/job", side_outputs=False, consumers=[EventFeed(spark, f"{out}/feed")])


def test_restarts_retries_and_missing_offsets(spark, scratch):
    """Made-up records of three partitions; one falls silent, and another lacks an offset."""
    records = [record(envelope(event_id=f"{p}-{i}", vehicle_id=f"V{i % 2}", event_time=BASE_MS + 1000 * i - 7000 * (i % 3)), BASE_MS + 1000 * i + p, i, p)
               for i in range(240) for p in range(3) if (p, i) != (0, 50) and (p < 2 or i < 60)]
    released = []
    for batch_id, part in [(0, 0), (1, 1), (1, 1), (2, 2)]:  # one batch runs twice, each in a new job
        job = _job(spark, scratch)
        job.process_batch(frame(spark, [r for r in records if r["log_offset"] // 80 == part]), batch_id)
        released.append({tuple(row) for row in job.consumers[0].released().collect()})
    assert released[0] <= released[1] == released[2] < released[3]
    # Without the end of the input, all but the last two minutes are out.
    assert max(row[3] for row in released[3]) > BASE_MS + 120_000
    job.finish()
    check(job.consumers[0].read(), records)
    assert released[3] <= {tuple(row) for row in job.consumers[0].released().collect()}


def test_record_that_was_missing_for_long(spark, scratch):
    """Made-up records; one comes minutes after its neighbours, and release times still don't go back."""
    rows = [record(envelope(event_id=f"e{i}", event_time=BASE_MS + 1000 * i), BASE_MS + 1000 * i, i) for i in range(300)]
    job = _job(spark, scratch)
    job.process_batch(frame(spark, rows[:5] + rows[6:200]), 0)
    job.process_batch(frame(spark, rows[5:6] + rows[200:]), 1)
    job.finish()
    feed = sorted(job.consumers[0].read().collect(), key=lambda row: row["seq"])
    assert [row["seq"] for row in feed] == list(range(1, len(feed) + 1)) and len(feed) == 299
    times = [row["released_ms"] for row in feed if row["released_ms"] is not None]
    assert times == sorted(times) and feed[len(times) - 1]["released_ms"] is not None


def test_order_is_found_without_ids_and_payloads(spark, scratch, monkeypatch):
    """Made-up records; what the scans sort and write has positions only."""
    scanned = []
    monkeypatch.setattr(feed, "ordered_scan", lambda rows, *a, **b: scanned.append(b["keep_cols"]) or ordered_scan(rows, *a, **b))
    job = _job(spark, scratch)
    job.process_batch(frame(spark, [record(envelope(event_id=f"e{i}", event_time=BASE_MS + 1000 * i), BASE_MS + 1000 * i, i) for i in range(200)]), 0)
    assert job.consumers[0].released().count() > 0
    assert scanned and not {"event_id", "payload_json"} & {name for names in scanned for name in names}
