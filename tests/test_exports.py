"""Exports are written, can be read back, and don't double when a batch is retried."""

from __future__ import annotations

from folders import data_root
from pyspark.sql import functions as F
from rows import BASE_MS, envelope, frame, record

from fleetstream.functions.render import is_uuid_text
from fleetstream.operators import views
from fleetstream.operators.decode import decode_events
from fleetstream.operators.routing import route_events
from fleetstream.plans import reports
from fleetstream.sinks import files
from fleetstream.sinks.state import LatestState


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_latest_state_is_the_same_for_any_arrival_ordered_batches(spark, scratch):
    routed = reports.routed_log(spark, f"{data_root()}/odd")
    whole = LatestState(spark, f"{scratch}/whole").upsert(views.latest_state(routed), 0)
    middle = routed.selectExpr("percentile(arrival_ms, 0.5)").first()[0]
    parts = [views.latest_state(routed.where(f"arrival_ms {sign} {middle}")) for sign in ("<=", ">")]
    table = LatestState(spark, f"{scratch}/parts")
    table.upsert(parts[0], 0)
    table.upsert(parts[1], 1)
    table.upsert(parts[1], 1)  # a retry
    assert _rows(table.read()) == _rows(whole)


def test_retried_exports_leave_one_copy(spark, scratch):
    routed = reports.routed_log(spark, f"{data_root()}/odd")
    for _ in range(2):
        files.write_dead_letters(files.dead_letters(routed), f"{scratch}/letters", 0)
    assert _rows(files.read_dead_letters(spark, f"{scratch}/letters")) == _rows(files.dead_letters(routed))


def test_written_reports_equal_what_was_computed(spark):
    folder = f"{data_root()}/odd"
    routed = reports.routed_log(spark, folder)
    assert _rows(reports.late_event_export(spark, folder)) == _rows(files.late_events(routed))
    assert _rows(reports.dead_letter_export(spark, folder)) == _rows(files.dead_letters(routed))
    appended = {r.event_id for r in reports.insert_if_absent(spark, folder).collect()}
    stored = {r.event_id for r in reports.read_stored_events(spark, f"{folder}/stored_events.parquet").collect()}
    accepted = {r.event_id for r in routed.where("route = 'OK'").collect()}
    assert appended == accepted - stored


def test_time_text_is_cut_and_ids_with_a_line_break_are_no_uuids(spark):
    # Made-up records: a time with more digits than a decimal keeps, and an id that ends in a line break.
    uuid = "0f8fad5b-d9cb-469f-a165-70867728950e"
    log = frame(spark, [record(envelope(event_id=uuid + "\n", event_time=f"{BASE_MS}.9999999999"), BASE_MS, 0),
                        record(envelope(event_id=uuid, event_time=f"-{BASE_MS}.5"), BASE_MS, 1)])
    assert [r.event_time for r in decode_events(log).orderBy("log_offset").collect()] == [BASE_MS, -BASE_MS]
    assert [r[0] for r in route_events(log).orderBy("log_offset").select(is_uuid_text(F.col("event_id"))).collect()] == [False, True]
