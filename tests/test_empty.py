"""Every report runs on a data folder whose tables are empty."""

from __future__ import annotations

import inspect

import pytest

from fleetstream import schema as S
from fleetstream.plans import reports
from fleetstream.streaming import jobs as stream_jobs

TABLES = {"telemetry_log": S.RAW_LOG, "stored_events": S.STORED, "fault_log": S.FAULT_LOG,
          "offset_commits": S.OFFSET_COMMITS, "sink_writes": S.SINK_WRITES}

REPORTS = sorted(name for name, fn in inspect.getmembers(reports, inspect.isfunction)
                 if fn.__module__ == reports.__name__ and not name.startswith("_"))


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("empty"))
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{d}/{name}.parquet")
    return d


@pytest.mark.parametrize("name", REPORTS)
def test_report_on_empty_tables(spark, empty_dir, name):
    rows = getattr(reports, name)(spark, empty_dir).collect()
    if name in ("route_metrics", "delivery_audit", "replay_diff", "dead_letter_audit"):
        assert len(rows) == 1 and all(v in (0, None) for v in rows[0])
    elif name != "lateness_threshold_sweep" and name != "dedup_ttl_sweep" and name != "fault_recall":
        assert rows == []


def test_stream_job_on_empty_log(spark, empty_dir):
    assert stream_jobs.telemetry_stream_job(spark, empty_dir).collect() == []


def test_event_feed_on_empty_log(spark, empty_dir):
    assert stream_jobs.ordered_event_feed(spark, empty_dir).collect() == []
