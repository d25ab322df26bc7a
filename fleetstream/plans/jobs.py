"""Batch jobs: replay the raw log into the store, resume a stopped run.

Both run the stream job's rules over the log in batch.  Routing is a pure
function of the log in arrival order, so routing the whole log at once
gives the routes any arrival-ordered split into batches would give; the
store's key rule keeps the first OK row per id, which lands in the
earliest batch either way.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.operators.audits import resume_offsets
from fleetstream.operators.decode import decode_events, with_dead_letter_reason
from fleetstream.operators.routing import reroute_dead_letters
from fleetstream.operators.verification import restated_hours
from fleetstream.schema import DLQ, LATE, OK, POSITION, UNIQUE_ID
from fleetstream.sinks import files
from fleetstream.sinks.store import EventStore
from fleetstream.session import materialize, scratch_path


@dataclass
class JobOutputs:
    """Where a job run wrote its outputs."""

    store: EventStore
    dead_letters: str
    audit: str
    late: str
    appended: int | None


def _ok_rows(routed: DataFrame, route: str = OK) -> DataFrame:
    return routed.filter(F.col("route") == F.lit(route)).select(
        "event_id", "vehicle_id", "event_time", "ingest_time", "event_type", "payload_json",
        "arrival_ms", *POSITION, *[c for c in routed.columns if c == UNIQUE_ID])


def run_concurrently(*tasks: Callable[[], object]) -> list:
    """Run independent Spark actions from a few driver threads at once.

    Each task is a separate Spark job; submitting them together lets the
    scheduler overlap small writes instead of running them one by one.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(len(tasks), 8))) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


def side_output_tasks(routed: DataFrame, root: str, batch_id: int) -> list[Callable[[], str]]:
    """Writers of the dead letters, audit lines and late events of one routed batch."""
    return [
        lambda: files.write_dead_letters(files.dead_letters(routed), f"{root}/dead_letters",
                                         batch_id),
        lambda: files.write_audit_lines(files.audit_lines(routed), f"{root}/audit", batch_id),
        lambda: files.write_late_events(files.late_events(routed), f"{root}/late_events", batch_id),
    ]


def write_side_outputs(routed: DataFrame, root: str, batch_id: int) -> tuple[str, str, str]:
    """Dead letters, audit lines and late events of one routed batch."""
    dlq, audit, late = run_concurrently(*side_output_tasks(routed, root, batch_id))
    return dlq, audit, late


def replay_into_store(spark: SparkSession, routed: DataFrame, store: EventStore,
                      out_root: str, batch_id: int | None = None,
                      side_outputs: bool = True) -> JobOutputs:
    """Insert the OK rows of a routed log into ``store`` and write side outputs."""
    batch_id = store.next_batch_id() if batch_id is None else batch_id
    tasks = [lambda: store.insert_if_absent(_ok_rows(routed), batch_id, count=False)]
    if side_outputs:
        tasks += side_output_tasks(routed, out_root, batch_id)
    results = run_concurrently(*tasks)
    dlq, audit, late = results[1:] if side_outputs else ("", "", "")
    return JobOutputs(store, dlq, audit, late, None)


def replay_backfill_job(spark: SparkSession, routed: DataFrame, stored_path: str,
                        out_root: str | None = None) -> JobOutputs:
    """Replay a routed log into a store whose base is the existing stored table."""
    out_root = out_root or scratch_path(spark, "replay")
    store = EventStore(spark, f"{out_root}/store", base_paths=[stored_path])
    return replay_into_store(spark, routed, store, out_root)


def restart_resume_job(spark: SparkSession, raw: DataFrame, routed: DataFrame, commits: DataFrame,
                       stored_path: str, out_root: str | None = None) -> JobOutputs:
    """Resume a stopped run from its latest complete checkpoint.

    Records from the committed offsets on (earliest offsets for partitions
    without a commit) are the resumed batch.  Dedup and watermark state
    are rebuilt by routing the log before those offsets; that history pass
    also repairs the store, inserting accepted rows the stopped run lost
    (for example writes it gave up on), so the store ends as if the run had
    never stopped.  Rows the stopped run stored after its last checkpoint
    are already in ``stored_path`` and are not written twice, because the
    store checks keys.
    """
    out_root = out_root or scratch_path(spark, "resume")
    # One row per topic partition (a setting of the topic), computed once
    # instead of in every job that reads the pending or the replayed part.
    starts = resume_offsets(raw, commits).select("topic_partition", "start_offset").collect()
    plan = spark.createDataFrame(starts, "topic_partition int, start_offset bigint")
    with_start = routed.join(F.broadcast(plan), on="topic_partition")
    pending = with_start.filter(F.col("log_offset") >= F.col("start_offset")).drop("start_offset")
    history = with_start.filter(F.col("log_offset") < F.col("start_offset")).drop("start_offset")
    store = EventStore(spark, f"{out_root}/store", base_paths=[stored_path])
    store.insert_if_absent(_ok_rows(history), batch_id=0, count=False)
    return replay_into_store(spark, pending, store, out_root, batch_id=1)


def replay_dead_letters(spark: SparkSession, routed: DataFrame, letters_path: str, store: EventStore,
                        out_root: str) -> DataFrame:
    """Decode published dead letters again with arrays unwrapped, and route and store those that now decode.

    Returns every letter with its new ``route``.  Accepted ones are inserted
    into ``store`` unless their key is there; those that still fail are
    published again below ``out_root``.
    """
    letters = files.read_dead_letters(spark, letters_path)
    raw = letters.select(*POSITION, "arrival_ms", F.unbase64("raw_value_base64").alias("record_value"))
    decoded = materialize(with_dead_letter_reason(decode_events(raw, unwrap_arrays=True)), "letters")
    replayed = materialize(reroute_dead_letters(decoded, routed), "replayed")
    store.insert_if_absent(_ok_rows(replayed), store.next_batch_id(), count=False)
    failed = letters.join(replayed.filter(F.col("route") == F.lit(DLQ)), on=POSITION, how="left_semi")
    files.write_dead_letters(failed, f"{out_root}/dead_letters", 0)
    return replayed


def recover_late_events(routed: DataFrame, store: EventStore) -> DataFrame:
    """Append late events that the store lacks, and publish the hours that this changes.

    The first late record of each absent id is stored.  A second run finds
    nothing to recover and returns no hours.
    """
    batch_id = store.next_batch_id()
    store.insert_if_absent(_ok_rows(routed, LATE), batch_id, count=False)
    return materialize(restated_hours(store.read(exclude_batch=batch_id), store.read_batch(batch_id)), "restated-hours")
