"""Audits of the raw log, the store, the fault log and the job's own logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetstream.config import DEFAULT, RouteConfig
from fleetstream.functions.render import is_uuid_text, utf8_text
from fleetstream.operators.scan import Scan, ordered_scan
from fleetstream.schema import DLQ, DUP, LATE, OK, POSITION


def redelivered_positions(raw_all: DataFrame) -> DataFrame:
    """Per partition: rows, distinct offsets, repeated and conflicting offsets.

    ``raw_all`` is the log as read, repeats included.  Rows of one offset
    conflict when any column differs (null equal to null): each distinct
    row content is one variant of its offset.  Contents are compared by
    null flags, lengths and a SHA-256 digest instead of the bytes, so the
    shuffle carries a few dozen bytes per row rather than every value.
    """
    key, value = F.col("record_key"), F.col("record_value")
    empty = F.lit(b"").cast("binary")
    digest = F.sha2(F.concat(F.coalesce(key, empty), F.coalesce(value, empty)), 256)
    variants = (raw_all.groupBy("topic_partition", "log_offset", "arrival_ms",
                                key.isNull().alias("_key_null"), value.isNull().alias("_value_null"),
                                F.length(key).alias("_key_len"), digest.alias("_digest"))
                .agg(F.count(F.lit(1)).alias("_copies")))
    per_offset = variants.groupBy("topic_partition", "log_offset").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_variants"))
    return (per_offset.groupBy("topic_partition")
            .agg(F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("positions"),
                 F.count_if(F.col("_rows") > 1).alias("repeated_positions"),
                 F.count_if(F.col("_variants") > 1).alias("conflicting_positions")))


def offset_gap_audit(raw_all: DataFrame, config: RouteConfig = DEFAULT) -> DataFrame:
    """Per partition: offset range, missing offsets and backwards arrival steps.

    An order break compares an offset with the immediately preceding one,
    not with the running maximum, so the previous offset is found with an
    ordered scan (split across tasks even for one huge partition) and its
    arrival joined on (partition, offset).
    """
    rows = raw_all.select("topic_partition", "log_offset", "arrival_ms").distinct()
    summary = rows.groupBy("topic_partition").agg(
        F.min("log_offset").alias("first_offset"), F.max("log_offset").alias("last_offset"),
        F.countDistinct("log_offset").alias("positions"))
    # Offsets normally name one arrival; keep the least arrival per offset
    # for the order test so a conflicting repeat cannot add a break.
    per_offset = rows.groupBy("topic_partition", "log_offset").agg(
        F.min("arrival_ms").alias("arrival_ms"))
    prev = ordered_scan(per_offset, ["log_offset"], [Scan("_prev_offset", "log_offset", "max_before")],
                        segment_cols=["topic_partition"], keep_cols=["arrival_ms"],
                        num_ranges=config.scan_ranges)
    with_prev = prev.join(per_offset.select("topic_partition",
                                            F.col("log_offset").alias("_prev_offset"),
                                            F.col("arrival_ms").alias("_prev_arrival")),
                          on=["topic_partition", "_prev_offset"], how="left")
    breaks = with_prev.groupBy("topic_partition").agg(
        F.count_if(F.col("arrival_ms") < F.col("_prev_arrival")).alias("order_breaks"))
    return (summary.join(breaks, on="topic_partition", how="left")
            .select("topic_partition", "first_offset", "last_offset", "positions",
                    (F.col("last_offset") - F.col("first_offset") + 1 - F.col("positions"))
                    .alias("missing_offsets"),
                    F.coalesce("order_breaks", F.lit(0)).cast("bigint").alias("order_breaks")))


def idle_partitions(raw: DataFrame, idle_ms: int = DEFAULT.idle_ms,
                    config: RouteConfig = DEFAULT) -> DataFrame:
    """Stretches over ``idle_ms`` in which a partition delivered nothing.

    Arrival times never decrease along a partition's offsets, so the
    previous position's arrival is the running maximum of the earlier
    ones, computed with an ordered scan that splits each partition.
    """
    rows = raw.select("topic_partition", "arrival_ms", "log_offset")
    prev = ordered_scan(rows, ["arrival_ms", "log_offset"],
                        [Scan("_prev", "arrival_ms", "max_before")],
                        segment_cols=["topic_partition"], num_ranges=config.scan_ranges)
    gaps = prev.filter(F.col("arrival_ms") - F.col("_prev") > F.lit(idle_ms))
    return gaps.select("topic_partition", F.col("_prev").alias("idle_from_ms"),
                       F.col("arrival_ms").alias("idle_to_ms"),
                       (F.col("arrival_ms") - F.col("_prev")).alias("idle_ms_total"))


def top_keys(raw: DataFrame, limit: int = 10) -> DataFrame:
    """The message keys sending the most records, with their share of all positions."""
    key_text = utf8_text(F.col("record_key"))
    total = raw.select(F.count(F.lit(1))).scalar()
    counts = (raw.select(key_text.alias("key_text"))
              .filter(F.col("key_text").isNotNull())
              .groupBy("key_text").agg(F.count(F.lit(1)).alias("records")))
    # Top-k is the point of this report: a global order by with a limit,
    # which Spark runs as a per-partition top-k and one merge of k rows.
    top = counts.orderBy(F.col("records").desc(), F.col("key_text").asc()).limit(limit)
    w = Window.orderBy(F.col("records").desc(), F.col("key_text").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "key_text", "records",
                      (F.col("records") / total).alias("share"))


def key_vehicle_mismatch(prepared: DataFrame) -> DataFrame:
    """Decoded records whose message key does not name the event's vehicle."""
    key_text = utf8_text(F.col("record_key"))
    vehicle_bytes = F.encode(F.col("vehicle_id"), "UTF-8")
    mismatch = (F.col("record_key").isNull() | F.col("vehicle_id").isNull()
                | (F.col("record_key") != vehicle_bytes))
    return (prepared.filter(F.col("decoded") & mismatch)
            .select(*POSITION, key_text.alias("key_text"), "vehicle_id"))


def dead_letters_by_key(routed: DataFrame) -> DataFrame:
    """Dead-letter share per message key (null keys form one group)."""
    key_text = utf8_text(F.col("record_key"))
    per_key = routed.groupBy(key_text.alias("key_text")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("route") == F.lit(DLQ)).alias("dlq"))
    return (per_key.filter(F.col("dlq") > 0)
            .withColumn("dlq_share", F.col("dlq") / F.col("records")))


def non_uuid_event_ids(prepared: DataFrame) -> DataFrame:
    """Decoded records whose event id is not UUID text."""
    return (prepared.filter(F.col("decoded") & F.col("event_id").isNotNull()
                            & ~is_uuid_text(F.col("event_id")))
            .select(*POSITION, "event_id", "vehicle_id"))


def future_dated_events(routed: DataFrame) -> DataFrame:
    """Non-DLQ records dated after they arrived."""
    return (routed.filter((F.col("route") != F.lit(DLQ))
                          & (F.col("event_time") > F.col("arrival_ms")))
            .select(*POSITION, "vehicle_id", "event_id", "event_time", "arrival_ms",
                    (F.col("event_time") - F.col("arrival_ms")).alias("ahead_ms"), "route"))


def shared_event_ids(routed: DataFrame) -> DataFrame:
    """Event ids accepted for two or more vehicles, and the vehicle the store keeps."""
    ok = routed.filter(F.col("route") == F.lit(OK))
    order = F.struct("arrival_ms", "topic_partition", "log_offset")
    return (ok.groupBy("event_id")
            .agg(F.countDistinct("vehicle_id").alias("vehicles"),
                 F.count(F.lit(1)).alias("ok_records"),
                 F.min_by("vehicle_id", order).alias("kept_vehicle_id"))
            .filter(F.col("vehicles") >= 2))


def reconcile_faults(routed: DataFrame, faults: DataFrame) -> DataFrame:
    """Records per (injected fault, route), keeping unmatched rows of both sides."""
    joined = (routed.select(*POSITION, "route")
              .join(faults.select(*POSITION, "fault"), on=POSITION, how="full"))
    return joined.groupBy("fault", "route").agg(F.count(F.lit(1)).alias("records"))


FAULT_ROUTE_PAIRS = [("MALFORMED", DLQ), ("DUP", DUP), ("LATE", LATE)]


def fault_recall(routed: DataFrame, faults: DataFrame) -> DataFrame:
    """Detection rate of each injected fault kind by its paired route."""
    labelled = (routed.select(*POSITION, "route")
                .join(faults.select(*POSITION, "fault"), on=POSITION, how="left"))
    aggs = []
    for fault, route in FAULT_ROUTE_PAIRS:
        is_fault = F.col("fault") == F.lit(fault)
        is_route = F.col("route") == F.lit(route)
        aggs += [F.count_if(is_fault).alias(f"{fault}_injected"),
                 F.count_if(is_fault & is_route).alias(f"{fault}_detected"),
                 F.count_if(is_route).alias(f"{fault}_routed"),
                 F.count_if(is_route & ~F.coalesce(is_fault, F.lit(False))).alias(f"{fault}_unl")]
    totals = labelled.agg(*aggs)
    stacked = ", ".join(f"'{f}', '{r}', {f}_injected, {f}_detected, {f}_routed, {f}_unl"
                        for f, r in FAULT_ROUTE_PAIRS)
    rows = totals.selectExpr(
        f"stack({len(FAULT_ROUTE_PAIRS)}, {stacked}) as (fault, route, injected, detected, "
        "routed, unlabeled)")
    recall = F.when(F.col("injected") > 0, F.col("detected") / F.col("injected"))
    return rows.select("fault", "route", "injected", "detected", recall.alias("recall"),
                       "routed", "unlabeled")


def sink_latency(writes: DataFrame) -> DataFrame:
    """Per sink: attempts, outcomes, and mean and worst duration of finished attempts."""
    duration = F.col("finished_ms") - F.col("started_ms")
    return writes.groupBy("sink").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == F.lit("ok")).alias("ok_attempts"),
        F.count_if(F.col("status").isin("retry", "failed")).alias("failed_attempts"),
        F.count_if(F.col("status").isNull()).alias("unfinished"),
        F.avg(F.when(F.col("finished_ms").isNotNull(), duration)).alias("avg_ms"),
        F.max(F.when(F.col("finished_ms").isNotNull(), duration)).alias("max_ms"))


def sink_retry_audit(writes: DataFrame) -> DataFrame:
    """Per (batch, sink, task): attempts, final status, double writes, give-ups."""
    ok = F.col("status") == F.lit("ok")
    agg = writes.groupBy("batch_id", "sink", "task").agg(
        F.countDistinct("attempt").alias("attempts"),
        F.max_by("status", "attempt").alias("last_status"),
        F.count_if(ok).alias("ok_attempts"),
        F.sum(F.when(ok, F.col("rows_written"))).alias("rows_written"))
    gave_up = (F.col("ok_attempts") == 0) & F.coalesce(F.col("last_status") == F.lit("failed"),
                                                       F.lit(False))
    return agg.withColumn("gave_up", gave_up)


def latest_complete_checkpoint(commits: DataFrame) -> DataFrame:
    """The greatest checkpoint id that has a row for every committed partition (0 or 1 row)."""
    partitions = commits.select(F.countDistinct("topic_partition")).scalar()
    per_ckpt = commits.groupBy("checkpoint_id").agg(
        F.countDistinct("topic_partition").alias("_have"))
    complete = per_ckpt.filter(F.col("_have") == partitions)
    return complete.agg(F.max("checkpoint_id").alias("checkpoint_id")).filter(
        F.col("checkpoint_id").isNotNull())


def resume_offsets(raw: DataFrame, commits: DataFrame) -> DataFrame:
    """Per partition of the log: where a restart resumes and how much is re-read."""
    ckpt = latest_complete_checkpoint(commits)
    starts = commits.join(F.broadcast(ckpt), on="checkpoint_id").select(
        "topic_partition", "checkpoint_id", F.col("next_offset").alias("_committed"))
    per_part = raw.groupBy("topic_partition").agg(F.min("log_offset").alias("_least"))
    plan = (per_part.join(starts, on="topic_partition", how="left")
            .select("topic_partition", "checkpoint_id",
                    F.coalesce("_committed", "_least").alias("start_offset")))
    counted = (raw.select("topic_partition", "log_offset")
               .join(F.broadcast(plan.select("topic_partition", "start_offset")),
                     on="topic_partition")
               .groupBy("topic_partition")
               .agg(F.count_if(F.col("log_offset") >= F.col("start_offset")).alias("pending"),
                    F.count_if(F.col("log_offset") < F.col("start_offset")).alias("done")))
    return plan.join(counted, on="topic_partition")


def duplicate_key_audit(store: DataFrame, key: str = "event_id") -> DataFrame:
    """Keys that occur more than once in a table."""
    return (store.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def store_profile(store: DataFrame) -> DataFrame:
    """Per event type: rows, vehicles and event-time range of the store."""
    return store.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("vehicle_id").alias("vehicles"),
        F.min("event_time").alias("min_event_time"), F.max("event_time").alias("max_event_time"))


def store_diff(before: DataFrame, after: DataFrame, key: str = "event_id") -> DataFrame:
    """Rows added, removed and changed from one store snapshot to the next.

    Rows are matched by key; a row is changed when another column differs,
    with ``payload_json`` compared as a JSON value (its canonical text).
    """
    def canonical(df: DataFrame, tag: str) -> DataFrame:
        cols = [c for c in df.columns if c != key]
        values = [F.coalesce(F.to_json(F.try_parse_json(F.col(c))), F.col(c))
                  if c == "payload_json" else F.col(c) for c in cols]
        return df.select(key, F.struct(*values).alias(tag))

    joined = canonical(before, "_b").join(canonical(after, "_a"), on=key, how="full")
    return joined.agg(
        F.count_if(F.col("_b").isNull()).alias("added"),
        F.count_if(F.col("_a").isNull()).alias("removed"),
        F.count_if(F.col("_a").isNotNull() & F.col("_b").isNotNull()
                   & ~F.col("_a").eqNullSafe(F.col("_b"))).alias("changed"))


# SQL statements of the expected results (DuckDB dialect) over tables registered under their names;
# the tests compare the operators above with these.

RAW_LOG_POSITIONS_SQL = """
SELECT DISTINCT topic_partition, log_offset, arrival_ms, record_key, record_value
FROM telemetry_log
"""

REDELIVERED_POSITIONS_SQL = """
WITH per_offset AS (
  SELECT topic_partition, log_offset, count(*) AS n,
         count(DISTINCT (record_key, record_value, arrival_ms)) AS variants
  FROM telemetry_log GROUP BY 1, 2)
SELECT topic_partition, sum(n)::BIGINT AS rows, count(*) AS positions,
       count(*) FILTER (WHERE n > 1) AS repeated_positions,
       count(*) FILTER (WHERE variants > 1) AS conflicting_positions
FROM per_offset GROUP BY 1
"""

OFFSET_GAP_AUDIT_SQL = """
WITH per_offset AS (
  SELECT topic_partition, log_offset, min(arrival_ms) AS arrival_ms
  FROM telemetry_log GROUP BY 1, 2),
ordered AS (
  SELECT *, lag(arrival_ms) OVER (PARTITION BY topic_partition ORDER BY log_offset) AS prev
  FROM per_offset)
SELECT topic_partition, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       count(*) AS positions,
       max(log_offset) - min(log_offset) + 1 - count(*) AS missing_offsets,
       count(*) FILTER (WHERE arrival_ms < prev) AS order_breaks
FROM ordered GROUP BY 1
"""

IDLE_PARTITIONS_SQL = """
WITH pos AS (SELECT DISTINCT topic_partition, log_offset, arrival_ms FROM telemetry_log),
ordered AS (
  SELECT *, lag(arrival_ms) OVER (PARTITION BY topic_partition
                                  ORDER BY arrival_ms, log_offset) AS prev
  FROM pos)
SELECT topic_partition, prev AS idle_from_ms, arrival_ms AS idle_to_ms,
       arrival_ms - prev AS idle_ms_total
FROM ordered WHERE arrival_ms - prev > 10000
"""

TOP_KEYS_SQL = """
WITH pos AS (SELECT DISTINCT topic_partition, log_offset, record_key FROM telemetry_log),
counted AS (
  SELECT decode(record_key) AS key_text, count(*) AS records
  FROM pos WHERE record_key IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY records DESC, key_text) AS INTEGER) AS rank,
       key_text, records, records / (SELECT count(*) FROM pos) AS share
FROM counted ORDER BY records DESC, key_text LIMIT 10
"""

RESUME_OFFSETS_SQL = """
WITH commits AS (SELECT DISTINCT * FROM offset_commits),
parts AS (SELECT count(DISTINCT topic_partition) AS n FROM commits),
complete AS (
  SELECT max(checkpoint_id) AS checkpoint_id FROM (
    SELECT checkpoint_id FROM commits GROUP BY 1
    HAVING count(DISTINCT topic_partition) = (SELECT n FROM parts))),
starts AS (
  SELECT c.topic_partition, c.checkpoint_id, c.next_offset
  FROM commits c JOIN complete k ON c.checkpoint_id = k.checkpoint_id),
pos AS (SELECT DISTINCT topic_partition, log_offset FROM telemetry_log),
plan AS (
  SELECT p.topic_partition, s.checkpoint_id,
         coalesce(s.next_offset, min(p.log_offset)) AS start_offset
  FROM pos p LEFT JOIN starts s USING (topic_partition)
  GROUP BY p.topic_partition, s.checkpoint_id, s.next_offset)
SELECT plan.topic_partition, plan.checkpoint_id, plan.start_offset,
       count(*) FILTER (WHERE pos.log_offset >= plan.start_offset) AS pending,
       count(*) FILTER (WHERE pos.log_offset < plan.start_offset) AS done
FROM plan JOIN pos USING (topic_partition)
GROUP BY 1, 2, 3
"""

SINK_LATENCY_SQL = """
WITH w AS (SELECT DISTINCT * FROM sink_writes)
SELECT sink, count(*) AS attempts,
       count(*) FILTER (WHERE status = 'ok') AS ok_attempts,
       count(*) FILTER (WHERE status IN ('retry', 'failed')) AS failed_attempts,
       count(*) FILTER (WHERE status IS NULL) AS unfinished,
       avg(finished_ms - started_ms) FILTER (WHERE finished_ms IS NOT NULL) AS avg_ms,
       max(finished_ms - started_ms) FILTER (WHERE finished_ms IS NOT NULL) AS max_ms
FROM w GROUP BY 1
"""

SINK_RETRY_AUDIT_SQL = """
WITH w AS (SELECT DISTINCT * FROM sink_writes),
g AS (
  SELECT batch_id, sink, task, count(DISTINCT attempt) AS attempts,
         arg_max(status, attempt) AS last_status,
         count(*) FILTER (WHERE status = 'ok') AS ok_attempts,
         sum(rows_written) FILTER (WHERE status = 'ok')::BIGINT AS rows_written
  FROM w GROUP BY 1, 2, 3)
SELECT *, ok_attempts = 0 AND coalesce(last_status = 'failed', false) AS gave_up FROM g
"""

STORE_PROFILE_SQL = """
SELECT event_type, count(*) AS rows, count(DISTINCT vehicle_id) AS vehicles,
       min(event_time) AS min_event_time, max(event_time) AS max_event_time
FROM stored_events GROUP BY 1
"""
