"""The stream job equals the batch job, whatever the micro-batches and restarts."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq

from folders import data_dir, data_root
from fleetstream.plans import reports
from fleetstream.streaming import jobs
from fleetstream.streaming.jobs import StreamJob
from rows import BASE_MS, envelope, frame, record


def _split_log(src: str, dest: str, parts: int) -> list[str]:
    """Write the log as ``parts`` files cut at arrival-time boundaries."""
    table = pq.read_table(src).sort_by([("arrival_ms", "ascending"), ("topic_partition", "ascending"),
                                        ("log_offset", "ascending")])
    arrivals = table.column("arrival_ms").to_pylist()
    cuts = [0]
    for k in range(1, parts):
        i = k * len(arrivals) // parts
        while 0 < i < len(arrivals) and arrivals[i] == arrivals[i - 1]:
            i += 1
        cuts.append(i)
    cuts.append(len(arrivals))
    os.makedirs(dest, exist_ok=True)
    paths = []
    for k in range(parts):
        path = os.path.join(dest, f"part-{k:03d}.parquet")
        pq.write_table(table.slice(cuts[k], cuts[k + 1] - cuts[k]), path)
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))
        paths.append(path)
    return paths


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _job(spark, source, out, folder):
    return StreamJob(spark, source, [f"{folder}/stored_events.parquet"], out,
                     max_files_per_trigger=1)


def test_micro_batches_give_the_batch_result(spark, scratch):
    folder = f"{data_root()}/odd"
    _split_log(f"{folder}/telemetry_log.parquet", f"{scratch}/log", 4)
    job = _job(spark, f"{scratch}/log", f"{scratch}/out", folder).run_available()
    assert len(job.batches) == 4
    assert _rows(job.store.read()) == _rows(reports.replay_backfill_job(spark, folder))
    assert _rows(job.stats_lines()) == _rows(reports.vehicle_stats_lines(spark, folder))
    assert _rows(job.route_metrics()) == _rows(reports.route_metrics(spark, folder))
    assert _rows(job.vehicle_counters()) == _rows(reports.vehicle_counters(spark, folder))


def test_restart_from_checkpoint_and_retried_batch(spark, scratch):
    folder = data_dir("sf0.001")
    parts = _split_log(f"{folder}/telemetry_log.parquet", f"{scratch}/all", 3)
    live = f"{scratch}/live"
    os.makedirs(live)
    for p in parts[:2]:
        shutil.copy2(p, live)
    first = _job(spark, live, f"{scratch}/out", folder).run_available()
    assert len(first.batches) == 2
    # A batch that is run again with its id rewrites its own outputs only.
    again = pq.read_table(parts[1]).to_pandas()
    first.process_batch(spark.createDataFrame(again, schema=reports.S.RAW_LOG), 1)
    shutil.copy2(parts[2], live)
    second = _job(spark, live, f"{scratch}/out", folder).run_available()
    assert second.batches == [2]
    assert _rows(second.store.read()) == _rows(reports.replay_backfill_job(spark, folder))
    assert _rows(second.route_metrics()) == _rows(reports.route_metrics(spark, folder))
    assert _rows(second.vehicle_counters()) == _rows(reports.vehicle_counters(spark, folder))


def test_batch_of_only_redeliveries_keeps_the_state(spark, scratch):
    folder = data_dir("sf0.001")
    parts = _split_log(f"{folder}/telemetry_log.parquet", f"{scratch}/log", 2)
    job = _job(spark, f"{scratch}/log", f"{scratch}/out", folder).run_available()
    before = job._read_state(4)
    # Every record of this batch was processed already: a redelivery.
    again = pq.read_table(parts[1]).to_pandas()
    job.process_batch(spark.createDataFrame(again, schema=reports.S.RAW_LOG), 2)
    after = job._read_state(5)
    for name in ("admissions", "progress", "counters", "seen", "gaps"):
        assert _rows(after[name]) == _rows(before[name])
    assert before["waiting"].isEmpty() and after["waiting"].isEmpty()
    assert _rows(job.store.read()) == _rows(reports.replay_backfill_job(spark, folder))
    assert _rows(job.route_metrics()) == _rows(reports.route_metrics(spark, folder))


def _assert_equals_batch(spark, job, folder):
    assert _rows(job.route_metrics()) == _rows(reports.route_metrics(spark, folder))
    assert _rows(job.vehicle_counters()) == _rows(reports.vehicle_counters(spark, folder))
    assert _rows(job.store.read()) == _rows(reports.replay_backfill_job(spark, folder))


def _write_parts(table, keys: list[int], dest: str) -> None:
    """One file, and so one micro-batch, for each different key."""
    os.makedirs(dest)
    for number, key in enumerate(sorted(set(keys))):
        path = f"{dest}/part-{number:03d}.parquet"
        pq.write_table(table.filter([k == key for k in keys]), path)
        os.utime(path, (1_700_000_000 + number, 1_700_000_000 + number))


def test_partitions_read_one_after_the_other(spark, scratch):
    folder = data_dir("sf0.001")
    table = pq.read_table(f"{folder}/telemetry_log.parquet")
    _write_parts(table, table.column("topic_partition").to_pylist(), f"{scratch}/log")
    _assert_equals_batch(spark, _job(spark, f"{scratch}/log", f"{scratch}/out", folder).run_available(), folder)


def test_files_with_interleaved_offsets(spark, scratch):
    folder = data_dir("sf0.001")
    table = pq.read_table(f"{folder}/telemetry_log.parquet")
    _write_parts(table, [x % 3 for x in table.column("log_offset").to_pylist()], f"{scratch}/log")
    _assert_equals_batch(spark, _job(spark, f"{scratch}/log", f"{scratch}/out", folder).run_available(), folder)


def test_log_in_a_folder_of_files_and_a_source_passed_in(spark, scratch):
    folder = data_dir("sf0.001")
    for name in ("telemetry_log", "stored_events"):
        spark.read.parquet(f"{folder}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/data/{name}.parquet")
    assert _rows(jobs.telemetry_stream_job(spark, f"{scratch}/data")) == _rows(reports.replay_backfill_job(spark, folder))
    source = spark.readStream.schema(reports.S.RAW_LOG).parquet(f"{scratch}/data/telemetry_log.parquet")
    _assert_equals_batch(spark, StreamJob(spark, source, [f"{folder}/stored_events.parquet"], f"{scratch}/out").run_available(), folder)


def test_source_passed_in_with_interleaved_offsets(spark, scratch):
    folder = data_dir("sf0.001")
    table = pq.read_table(f"{folder}/telemetry_log.parquet")
    # The files with each partition's first offsets come last.
    _write_parts(table, [-(x % 3) for x in table.column("log_offset").to_pylist()], f"{scratch}/log")

    def run(name, starts, **options):
        source = spark.readStream.schema(reports.S.RAW_LOG).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/log")
        return StreamJob(spark, source, [f"{folder}/stored_events.parquet"], f"{scratch}/{name}", starts=starts, **options).run_available()

    job = run("unknown", None)
    assert len(job.batches) == 3
    received = job.route_metrics().first()["events_received"]
    assert received == reports.route_metrics(spark, folder).first()["events_received"]
    # Only what precedes the log's first offsets counts as missing.
    state = job._read_state(1000)
    assert state["waiting"].isEmpty()
    firsts = dict(zip(*(table.group_by("topic_partition").aggregate([("log_offset", "min")]).column(c).to_pylist()
                        for c in ("topic_partition", "log_offset_min"))))
    gaps = {(r["topic_partition"], r["from_offset"]): r["to_offset"] for r in state["gaps"].collect()}
    assert gaps == {(partition, 0): first - 1 for partition, first in firsts.items() if first}
    _assert_equals_batch(spark, run("known", firsts, idle_ms=None), folder)


def _live_rows(partitions, seconds, start=0, skip=()):
    """Made-up records, one per partition and second, without those of ``skip``."""
    return [record(envelope(event_id=f"{p}-{i}", vehicle_id=f"V{p}", event_time=BASE_MS + 1000 * i), BASE_MS + 1000 * i + p, i, partition=p)
            for i in range(start, start + seconds) for p in partitions if (p, i) not in skip]


def test_missing_offset_and_silent_partition_hold_up_nothing(spark, scratch):
    """A stream that never ends: partition 2 falls silent, and partition 0 lacks an offset."""
    job = StreamJob(spark, spark.readStream.schema(reports.S.RAW_LOG).parquet(scratch), [], f"{scratch}/out")
    waits = []
    for batch_id in range(4):
        partitions = [0, 1, 2] if batch_id == 0 else [0, 1]
        job.process_batch(frame(spark, _live_rows(partitions, 30, 30 * batch_id, skip={(0, 35)})), batch_id)
        waits.append(job._read_state(1000)["waiting"].count())
    routed = job.route_metrics().first()["events_received"]
    assert routed + waits[-1] == 3 * 30 + 2 * 90 - 1
    assert max(waits) <= 2 * 11  # never more than ten seconds of records
    # The missing record and the silent partition come back, and old records again.
    late = _live_rows([0], 1, 35) + _live_rows([2], 3, 120) + _live_rows([0, 1], 30, 20, skip={(0, 35)})
    job.process_batch(frame(spark, late), 4)
    job.finish()
    assert job.route_metrics().first()["events_received"] == 3 * 30 + 2 * 90 + 3
    assert job._read_state(1000)["gaps"].filter("before_ms IS NOT NULL").collect() == [(2, 30, 119, BASE_MS + 29_002)]


def test_folder_that_lacks_offsets(spark, scratch):
    """Offsets that no file has are known from the start and not waited for, however the files are cut."""
    rows = _live_rows([0, 1], 60, skip={(0, 1), (0, 20), (0, 21), (1, 40)})
    for number in range(3):
        os.makedirs(f"{scratch}/log", exist_ok=True)
        path = f"{scratch}/log/{number}.parquet"
        frame(spark, [r for r in rows if r["log_offset"] % 3 == number]).toPandas().to_parquet(path)
        os.utime(path, (1_700_000_000 + number, 1_700_000_000 + number))
    job = StreamJob(spark, f"{scratch}/log", [], f"{scratch}/out", max_files_per_trigger=1).run_available(finish=False)
    assert job._read_state(1000)["waiting"].count() <= 2
    assert job.finish() is None and job.store.read().count() == len(rows)
    assert job.route_metrics().first()["events_processed"] == len(rows)
