"""Ready-made reports over a data folder holding the job's tables.

Each function takes a session and the folder with ``telemetry_log``,
``stored_events``, ``fault_log``, ``offset_commits`` and ``sink_writes``
(Parquet) and returns a DataFrame.  Reports that need routes share one
routed table per session (see ``routed``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream import schema as S
from fleetstream.config import DEFAULT
from fleetstream.operators import audits, breakdowns, history, metrics, payloads, verification, views
from fleetstream.operators.decode import check_required as _check_required
from fleetstream.operators.dedup import live_ids as _live_ids
from fleetstream.operators.dedup import peak_live_ids
from fleetstream.operators.routing import (ROUTE_COLUMNS, late_flag, reroute,
                                           with_epoch_watermark, with_partition_watermark)
from fleetstream.plans import jobs
from fleetstream.plans.routed import prepared_log, routed_log
from fleetstream.sinks import files
from fleetstream.sinks.state import LatestState
from fleetstream.sinks.store import EventStore
from fleetstream.session import scratch_path
from fleetstream.sources.tables import (read_fault_log, read_offset_commits,
                                        read_raw_log as _read_log, read_sink_writes,
                                        read_stored_events, table_path)


def _log(data_dir: str) -> str:
    return table_path(data_dir, "telemetry_log")


def _stored(data_dir: str) -> str:
    return table_path(data_dir, "stored_events")


# -- raw log ---------------------------------------------------------------

def read_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log, one row per position, bytes unchanged."""
    return _read_log(spark, _log(data_dir)).select(
        "topic_partition", "log_offset", "arrival_ms", "record_key", "record_value")


def redelivered_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """At-least-once redelivery per partition."""
    return audits.redelivered_positions(_read_log(spark, _log(data_dir), distinct=False))


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing offsets and backwards arrival steps per partition."""
    return audits.offset_gap_audit(_read_log(spark, _log(data_dir), distinct=False))


def idle_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of more than ten seconds without records, per partition."""
    return audits.idle_partitions(_read_log(spark, _log(data_dir)))


def top_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest message keys and their share of all records."""
    return audits.top_keys(_read_log(spark, _log(data_dir)))


def resume_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition, where a restart resumes and how much is re-read."""
    raw = _read_log(spark, _log(data_dir)).select("topic_partition", "log_offset")
    commits = read_offset_commits(spark, table_path(data_dir, "offset_commits"))
    return audits.resume_offsets(raw, commits).select(
        "topic_partition", "checkpoint_id", "start_offset", "pending", "done")


# -- decoding ----------------------------------------------------------------

def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every position with its decode status and envelope fields."""
    return views.decoded_view(prepared_log(spark, data_dir))


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded records that break the store's not-null rules."""
    return _check_required(prepared_log(spark, data_dir)).select(
        *S.POSITION, "event_id", "vehicle_id", "event_type", "reason")


def event_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decoded record as one JSON envelope with nulls written out."""
    return views.event_json_view(prepared_log(spark, data_dir))


def describe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-line summaries of decoded records."""
    return views.describe_events(prepared_log(spark, data_dir))


def key_vehicle_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded records whose message key does not name their vehicle."""
    return audits.key_vehicle_mismatch(prepared_log(spark, data_dir))


def non_uuid_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded records whose event id is not UUID text."""
    return audits.non_uuid_event_ids(prepared_log(spark, data_dir))


def schema_version_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per event type, schema version and set of payload names."""
    return payloads.schema_version_profile(prepared_log(spark, data_dir))


def schema_version_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last arrival of each schema version per event type."""
    return payloads.schema_version_timeline(prepared_log(spark, data_dir))


# -- routing -------------------------------------------------------------------

def route_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's route in arrival order."""
    return routed_log(spark, data_dir).select(*ROUTE_COLUMNS)


def global_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The watermark in force when each record arrives."""
    return routed_log(spark, data_dir).select(*S.POSITION, "arrival_ms", "event_time",
                                              "watermark")


def flag_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dedup flags of the records that are not dead letters."""
    return (routed_log(spark, data_dir).filter(F.col("reason").isNull())
            .select(*S.POSITION, "vehicle_id", "event_id", "arrival_ms", "is_duplicate",
                    "admitted_ms"))


def flag_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lateness flags of the records that are not dead letters."""
    rows = routed_log(spark, data_dir).filter(F.col("reason").isNull())
    return rows.select(*S.POSITION, "event_time", "watermark",
                       late_flag(F.col("watermark"), F.col("event_time"),
                                 DEFAULT.late_threshold_ms).alias("is_late"))


def route_events_marker_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes when dead letters raise the watermark too.

    A job that timestamps every record before routing stamps an
    undecodable record with its arrival time, so markers move the
    watermark as well; during a replay of old history one marker can then
    make later records late.  This report shows the routes under that
    behaviour.
    """
    config = DEFAULT.with_(dlq_advances_watermark=True)
    return routed_log(spark, data_dir, config).select(*ROUTE_COLUMNS)


def route_events_by_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes with the watermark held fixed within each three-second epoch."""
    marked = with_epoch_watermark(routed_log(spark, data_dir))
    return reroute(marked).select(*S.POSITION, "epoch", "watermark", "route")


def partition_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes with per-partition watermarks that ignore idle partitions."""
    marked = with_partition_watermark(routed_log(spark, data_dir))
    return reroute(marked).select(*S.POSITION, "arrival_ms", "watermark", "route")


def live_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids each vehicle remembers at the log's last arrival."""
    routed = routed_log(spark, data_dir)
    as_of = _read_log(spark, _log(data_dir), distinct=False).agg(F.max("arrival_ms")).first()[0]
    flags = routed.filter(F.col("reason").isNull())
    return _live_ids(flags, as_of, DEFAULT.ttl_ms).select(
        "vehicle_id", "event_id", "admitted_ms", "expires_ms")


def dedup_state_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most ids each vehicle remembers at once."""
    flags = routed_log(spark, data_dir).filter(F.col("reason").isNull())
    return peak_live_ids(flags, DEFAULT.ttl_ms)


def dedup_ttl_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicates caught for several remembered-id lifetimes."""
    return metrics.dedup_ttl_sweep(routed_log(spark, data_dir))


def copy_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay of copies after the admission they were compared with, in buckets."""
    return metrics.copy_delay_profile(routed_log(spark, data_dir))


def vehicle_silence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of over five minutes of event time without an accepted record, per vehicle."""
    return metrics.vehicle_silence_gaps(routed_log(spark, data_dir))


def late_share_by_partition_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late records and their share per topic partition and arrival hour."""
    return metrics.late_share_by_partition_hour(routed_log(spark, data_dir))


def lateness_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late records for several allowed-lateness values."""
    return metrics.lateness_threshold_sweep(routed_log(spark, data_dir))


def shared_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids accepted for more than one vehicle."""
    return audits.shared_event_ids(routed_log(spark, data_dir))


def future_dated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records dated after they arrived."""
    return audits.future_dated_events(routed_log(spark, data_dir))


def watermark_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival minute, how far the watermark trails arrival."""
    return metrics.watermark_lag(routed_log(spark, data_dir))


# -- counters and metrics -----------------------------------------------------

def route_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job-wide totals per route."""
    return metrics.route_metrics(routed_log(spark, data_dir))


def route_metrics_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route totals per topic partition."""
    return metrics.route_metrics(routed_log(spark, data_dir), by=["topic_partition"])


def metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative route counters every five seconds of arrival time."""
    return metrics.metric_series(routed_log(spark, data_dir))


def vehicle_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-vehicle OK, DUP and LATE counts."""
    return metrics.vehicle_counters(routed_log(spark, data_dir))


def vehicle_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per vehicle and route."""
    return metrics.vehicle_route_counts(routed_log(spark, data_dir))


def vehicle_stats_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stats lines at every hundredth counted record of a vehicle."""
    return metrics.vehicle_stats_lines(routed_log(spark, data_dir))


def vehicle_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-vehicle duplicate and late shares and median delivery delay."""
    return metrics.vehicle_quality_report(routed_log(spark, data_dir))


def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact delay percentiles per event type."""
    return metrics.latency_summary(routed_log(spark, data_dir)).select(
        "event_type", "records", "ingest_p50_ms", "ingest_p95_ms", "ingest_p99_ms",
        "arrival_p50_ms", "arrival_p95_ms", "arrival_p99_ms")


def latency_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate delay percentiles per event type."""
    return metrics.latency_summary_approx(routed_log(spark, data_dir))


def hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted events and vehicles per event-time hour and type."""
    return metrics.hourly_event_counts(routed_log(spark, data_dir))


def approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct events per arrival hour."""
    return metrics.approx_distinct_events(routed_log(spark, data_dir))


def dead_letter_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead letters per reason."""
    return (routed_log(spark, data_dir).filter(F.col("route") == F.lit(S.DLQ))
            .groupBy("reason").agg(F.count(F.lit(1)).alias("records")))


def dead_letters_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-letter share per message key."""
    return audits.dead_letters_by_key(routed_log(spark, data_dir))


# -- typed payloads ------------------------------------------------------------

def typed_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted LOCATION readings as typed columns (versions 1.0 and 2.0)."""
    return payloads.typed_location(routed_log(spark, data_dir))


def typed_battery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted BATTERY readings as typed columns (versions 1.1 and 1.2)."""
    return payloads.typed_battery(routed_log(spark, data_dir))


def typed_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted SPEED readings as typed columns."""
    return payloads.typed_speed(routed_log(spark, data_dir))


def typed_diagnostic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted DIAGNOSTIC codes with their text exactly as sent."""
    return payloads.typed_diagnostic(routed_log(spark, data_dir))


# -- vehicles over time ----------------------------------------------------------

def vehicle_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted event with its vehicle's last position, charge and speed at that moment."""
    return history.vehicle_state_history(routed_log(spark, data_dir))


def charging_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's charging sessions, with their duration and the charge gained."""
    return history.charging_sessions(routed_log(spark, data_dir))


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's trips, with times, distance and top speed."""
    return history.vehicle_trips(routed_log(spark, data_dir))


def breakdown_helpers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three vehicles nearest to each serious fault when it happened."""
    return breakdowns.breakdown_helpers(routed_log(spark, data_dir))


# -- store and side outputs ------------------------------------------------------

def storage_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """OK rows with the six stored columns."""
    return views.storage_rows(routed_log(spark, data_dir))


def vehicle_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest accepted reading per vehicle and event type, upserted into a state table."""
    table = LatestState(spark, scratch_path(spark, "latest-state"))
    return table.upsert(views.latest_state(routed_log(spark, data_dir)), 0)


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to the store the first OK row of each absent id; returns the appended rows."""
    root = scratch_path(spark, "insert")
    store = EventStore(spark, root, base_paths=[_stored(data_dir)])
    store.insert_if_absent(jobs._ok_rows(routed_log(spark, data_dir)), 0, count=False)
    return EventStore(spark, root).read().select(*S.STORED_COLUMNS)


def replay_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store after replaying the whole log into it."""
    out = jobs.replay_backfill_job(spark, routed_log(spark, data_dir), _stored(data_dir))
    return out.store.read()


def restart_resume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store after resuming the stopped run from its last complete checkpoint."""
    raw = _read_log(spark, _log(data_dir)).select("topic_partition", "log_offset")
    commits = read_offset_commits(spark, table_path(data_dir, "offset_commits"))
    out = jobs.restart_resume_job(spark, raw, routed_log(spark, data_dir), commits,
                                  _stored(data_dir))
    return out.store.read()


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted ids against the store after a replay, and the store's growth."""
    routed = routed_log(spark, data_dir)
    out = jobs.replay_backfill_job(spark, routed, _stored(data_dir))
    after = out.store.read()
    ok_ids = routed.filter(F.col("route") == F.lit(S.OK)).select("event_id").distinct()
    stored_ok = ok_ids.join(after.select("event_id"), on="event_id", how="left_semi")
    before = read_stored_events(spark, _stored(data_dir))
    counts = spark.range(1).select(
        ok_ids.select(F.count(F.lit(1))).scalar().alias("ok_ids"),
        stored_ok.select(F.count(F.lit(1))).scalar().alias("stored_ok_ids"),
        before.select(F.count(F.lit(1))).scalar().alias("rows_before"),
        after.select(F.count(F.lit(1))).scalar().alias("rows_after"))
    return counts.select("ok_ids", "stored_ok_ids",
                         (F.col("ok_ids") - F.col("stored_ok_ids")).alias("missing_ids"),
                         "rows_before", "rows_after",
                         (F.col("rows_after") - F.col("rows_before")).alias("growth"))


def delivery_missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """OK event ids that a replay did not leave in the store (none when it is right)."""
    routed = routed_log(spark, data_dir)
    out = jobs.replay_backfill_job(spark, routed, _stored(data_dir))
    ok_ids = routed.filter(F.col("route") == F.lit(S.OK)).select("event_id").distinct()
    return ok_ids.join(out.store.read().select("event_id"), on="event_id", how="left_anti")


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys stored more than once after a replay."""
    out = jobs.replay_backfill_job(spark, routed_log(spark, data_dir), _stored(data_dir))
    return audits.duplicate_key_audit(out.store.read())


def replay_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a replay changes in the store, and what a second replay changes."""
    routed = routed_log(spark, data_dir)
    s0 = read_stored_events(spark, _stored(data_dir))
    out = jobs.replay_backfill_job(spark, routed, _stored(data_dir))
    s1 = out.store.read()
    jobs.replay_into_store(spark, routed, out.store, scratch_path(spark, "replay-again"),
                           side_outputs=False)
    s2 = out.store.read()
    first, second = audits.store_diff(s0, s1), audits.store_diff(s1, s2)
    cols = ["added", "removed", "changed"]
    return spark.range(1).select(
        *[first.select(c).scalar().alias(c) for c in cols],
        *[second.select(c).scalar().alias(f"{c}_again") for c in cols])


def dead_letter_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write dead letters as JSON envelopes with reason and original bytes; returns what was written."""
    target = scratch_path(spark, "dead-letters")
    files.write_dead_letters(files.dead_letters(routed_log(spark, data_dir)), target, 0)
    return files.read_dead_letters(spark, target)


def dead_letter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead letters written out and read back, counted."""
    target = scratch_path(spark, "dead-letters")
    files.write_dead_letters(files.dead_letters(routed_log(spark, data_dir)), target, 0)
    back = files.read_dead_letters(spark, target)
    non_empty = F.coalesce(F.size(F.json_object_keys(F.col("value_json"))) > 0, F.lit(False))
    return back.agg(F.count(F.lit(1)).alias("dead_letters"),
                    F.count_if(non_empty).alias("non_empty"),
                    F.count_distinct("topic_partition", "log_offset").alias("positions"))


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published dead letters decoded again after a decoder fix, with the routes they now get."""
    routed = routed_log(spark, data_dir)
    root = scratch_path(spark, "replay")
    store = jobs.replay_backfill_job(spark, routed, _stored(data_dir), root).store
    replayed = jobs.replay_dead_letters(spark, routed, f"{root}/dead_letters", store, scratch_path(spark, "letters-again"))
    return replayed.select(*S.POSITION, "arrival_ms", "event_id", "vehicle_id", "event_type", "event_time", "route")


def audit_log_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write audit lines for OK, LATE and DUP records, one folder per route; returns them with their positions."""
    lines = files.audit_lines(routed_log(spark, data_dir))
    files.write_audit_lines(lines, scratch_path(spark, "audit"), 0)
    return lines


def late_event_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append late records to their table, with the watermark they missed; returns what was written."""
    late = files.late_events(routed_log(spark, data_dir))
    return spark.read.parquet(files.write_late_events(late, scratch_path(spark, "late"), 0))


def late_event_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly figures restated after late events that were never stored were brought into the store."""
    routed = routed_log(spark, data_dir)
    return jobs.recover_late_events(routed, jobs.replay_backfill_job(spark, routed, _stored(data_dir)).store)


def store_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored event checked against the log."""
    return verification.verify_store(read_stored_events(spark, _stored(data_dir)), routed_log(spark, data_dir))


def encode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write stored events as keyed JSON records for a backfill; returns them with their ids."""
    records = files.encode_records(read_stored_events(spark, _stored(data_dir)))
    files.write_records(records, scratch_path(spark, "records"), 0)
    return records


def store_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, vehicles and event-time range per event type of the store."""
    return audits.store_profile(read_stored_events(spark, _stored(data_dir)))


# -- faults and the job's own logs ------------------------------------------------

def reconcile_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Injected faults crossed with routes, per record position."""
    return audits.reconcile_faults(routed_log(spark, data_dir),
                                   read_fault_log(spark, table_path(data_dir, "fault_log")))


def fault_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detection rates of injected faults."""
    return audits.fault_recall(routed_log(spark, data_dir),
                               read_fault_log(spark, table_path(data_dir, "fault_log")))


def sink_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write attempts and durations per sink."""
    return audits.sink_latency(read_sink_writes(spark, table_path(data_dir, "sink_writes")))


def sink_retry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final status and retries per batch, sink and task."""
    return audits.sink_retry_audit(read_sink_writes(spark, table_path(data_dir, "sink_writes")))


def end_to_end_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time from event creation to visibility in the store, per event type."""
    writes = read_sink_writes(spark, table_path(data_dir, "sink_writes"))
    return metrics.end_to_end_latency(routed_log(spark, data_dir), writes)
