"""Hourly tables of the stream job against a sequential pass, whatever the micro-batches, retries and restarts."""

from __future__ import annotations

import bisect
import math
import tempfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

import model
from folders import data_dir, data_root
from fleetstream import schema as S
from fleetstream.streaming import jobs
from fleetstream.streaming.hourly import DelayHours, VehicleHours
from fleetstream.streaming.jobs import StreamJob
from test_history import accepted, close, number

HOUR = 3_600_000


def hours(records):
    groups = defaultdict(list)
    for vehicle, rows in accepted(records).items():
        for row in rows:
            groups[vehicle, row["event_time"] // HOUR * HOUR].append(row)
    for key, rows in groups.items():
        speeds, charge, heat = ([v for r in rows if r["event_type"] == kind and (v := number(r, name)) is not None]
                                for kind, name in (("SPEED", "speed_kmh"), ("BATTERY", "soc_percent"), ("BATTERY", "temperature_c")))
        average = sum(speeds) / len(speeds) if speeds else None
        yield key, (len(rows), average, max(speeds, default=None), min(charge, default=None), max(heat, default=None))


def check_hours(found, records):
    found, expected = {tuple(row)[:2]: tuple(row)[2:] for row in found.collect()}, dict(hours(records))
    assert found.keys() == expected.keys()
    for key, row in expected.items():
        assert close(found[key], row), (found[key], row)


def check_delays(found, records):
    delays = defaultdict(list)
    rows = [row for row in model.route(records) if row["route"] != "DLQ"]
    ends = range(min(r["arrival_ms"] for r in rows) // HOUR * HOUR + HOUR, max(r["arrival_ms"] for r in rows) // HOUR * HOUR + HOUR + 1, HOUR)
    for row in rows:
        for end in ends:
            for span in (1, 6, 24):
                if end - span * HOUR <= row["arrival_ms"] < end:
                    delays[row["event_type"], end, span].append(row["arrival_ms"] - row["event_time"])
    found = {tuple(row)[:3]: tuple(row)[3:] for row in found.collect()}
    assert found.keys() == delays.keys()
    for key, values in delays.items():
        values.sort()
        records, *percentiles = found[key]
        assert records == len(values)
        for share, value in zip((0.5, 0.95, 0.99), percentiles, strict=True):
            rank = math.ceil(share * len(values))
            assert value in values
            lowest, highest = bisect.bisect_left(values, value) + 1, bisect.bisect_right(values, value)
            assert lowest - 0.01 * len(values) <= rank <= highest + 0.01 * len(values)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_hourly_reports(spark, folder):
    d = f"{data_root()}/odd" if folder == "odd" else data_dir(folder)
    records = pq.read_table(f"{d}/telemetry_log.parquet").to_pylist()
    check_hours(jobs.vehicle_hourly_rollup(spark, d), records)
    check_delays(jobs.latency_history(spark, d), records)


def test_batches_that_run_again_count_once(spark, scratch):
    table = pq.read_table(f"{data_dir('sf0.001')}/telemetry_log.parquet").sort_by("arrival_ms")
    parts = [table.slice(i * 500, 500) for i in range(3)]
    source = tempfile.mkdtemp()  # the batches are passed in

    def job():
        tables = [VehicleHours(spark, f"{scratch}/vehicles"), DelayHours(spark, f"{scratch}/delays")]
        return StreamJob(spark, spark.readStream.schema(S.RAW_LOG).parquet(source), [], f"{scratch}/out", side_outputs=False, consumers=tables)

    for batch_id, part in [(0, 0), (1, 1), (1, 1), (2, 2), (2, 2)]:  # two batches run twice, each in a new job
        current = job()
        current.process_batch(spark.createDataFrame(parts[part].to_pandas(), schema=S.RAW_LOG), batch_id)
    current.finish()
    current.finish()
    check_hours(current.consumers[0].read(), table.to_pylist())
    check_delays(current.consumers[1].percentiles(), table.to_pylist())
