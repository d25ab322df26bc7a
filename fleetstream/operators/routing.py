"""Give every raw record exactly one route: DLQ, DUP, LATE or OK.

The first matching rule wins, in arrival order ``(arrival_ms,
topic_partition, log_offset)`` over distinct log positions:

1. ``DLQ``: the value did not decode, ``event_id``, ``vehicle_id`` or
   ``event_type`` is missing, or ``event_type`` is exactly ``PARSE_ERROR``;
2. ``DUP``: the same (vehicle, id) was admitted less than ``ttl_ms`` ago
   (OK and LATE rows are admissions, DUP rows never extend one);
3. ``LATE``: the watermark is positive and ``event_time`` is more than
   ``late_threshold_ms`` behind it;
4. ``OK`` otherwise.

The result does not depend on how the input is partitioned or batched:
each rule is a function of the log in arrival order, computed with
distributed scans and folds instead of a single sequential pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstream.config import DEFAULT, RouteConfig
from fleetstream.operators.decode import decode_events, with_dead_letter_reason, with_payload_text
from fleetstream.operators.dedup import GROUP, flag_duplicates
from fleetstream.operators.watermark import (epoch_watermark, global_watermark,
                                             partition_watermarks, time_step)
from fleetstream.schema import DLQ, DUP, LATE, OK, POSITION, UNIQUE_ID
from fleetstream.session import materialize as materialize_table

ROUTE_COLUMNS = ["topic_partition", "log_offset", "arrival_ms", "vehicle_id", "event_id",
                 "event_time", "watermark", "route"]


def materialize_events(events: DataFrame, name: str) -> DataFrame:
    """``materialize`` for decoded records: payloads are written once, and their JSON text is made by who reads it."""
    return with_payload_text(materialize_table(events.drop("payload_json"), name))


def prepare(raw: DataFrame, materialize: bool = True) -> DataFrame:
    """Decoded records, one per log position, with their dead-letter reason.

    ``raw`` may hold repeated deliveries of a position.  Repeats are
    dropped first: that shuffle on the position spreads the records over
    all tasks, so the JSON parse that follows runs in parallel even when
    the log arrives as a few large files.  The records are dealt out before
    they are compared, as comparing sorts them with their values, and the
    share of a task fits into memory where a large file doesn't.

    The watermark scan, the dedup fold and the final assembly all read
    this table, so by default it is written once to the reliable
    checkpoint folder instead of being decoded three times; that also
    cuts the lineage a lost executor would have to recompute, and stops
    later filters on decoded columns from being pushed back into the JSON
    parse and evaluated there again.  The raw value bytes are kept only
    for dead letters, the one place they are needed.
    """
    prepared = with_dead_letter_reason(decode_events(raw.repartition(*POSITION).dropDuplicates(POSITION)))
    prepared = prepared.withColumn(
        "record_value", F.when(F.col("reason").isNotNull(), F.col("record_value")))
    if materialize:
        prepared = materialize_events(prepared, "decoded")
    return prepared


def late_flag(watermark: Column, event_time: Column,
              threshold_ms: int = DEFAULT.late_threshold_ms) -> Column:
    """True when the watermark is positive and the event trails it by more than the threshold."""
    return F.coalesce((watermark > 0) & (event_time < watermark - F.lit(threshold_ms)),
                      F.lit(False))


def duplicate_flags(prepared: DataFrame, config: RouteConfig = DEFAULT,
                    prior_admissions: DataFrame | None = None) -> DataFrame:
    """Dedup flags for the records that are not dead letters.

    ``prior_admissions`` (``vehicle_id, event_id, admitted_ms``) are the
    still-remembered admissions from before these records, a stream's
    carried state; they take part in the fold as earlier admissions.
    """
    candidates = prepared.filter(F.col("reason").isNull()).select(*GROUP, "arrival_ms", *POSITION)
    if prior_admissions is not None:
        prior = prior_admissions.select(*GROUP, F.col("admitted_ms").alias("arrival_ms"),
                                        F.lit(-1).alias("topic_partition"),
                                        F.lit(-1).cast("bigint").alias("log_offset"))
        candidates = candidates.unionByName(prior)
    flags = flag_duplicates(candidates, ttl_ms=config.ttl_ms,
                            hot_group_rows=config.hot_group_rows)
    if prior_admissions is not None:
        flags = flags.filter(F.col("topic_partition") >= 0)
    return flags


def unique_ids(prepared: DataFrame) -> DataFrame:
    """Positions of the records whose event id no other record has, dead letters aside.

    Nearly all records are alone, and who looks for the first record of each
    id needn't compare those.  Ids are counted by their hash: different ids
    with equal hashes are left out, so what is returned is certain.
    """
    counted = prepared.filter(F.col("reason").isNull()).groupBy(F.xxhash64("event_id").alias("_id")).agg(
        F.count(F.lit(1)).alias("_records"), *[F.min(c).alias(c) for c in POSITION])
    return counted.filter(F.col("_records") == 1).select(*POSITION, F.lit(True).alias(UNIQUE_ID))


def _assign(prepared: DataFrame, watermarks: DataFrame, flags: DataFrame,
            config: RouteConfig) -> DataFrame:
    # The joins move every record, so the payload's text is made after them.
    marked = _with_marks(_with_marks(prepared.drop("payload_json"), watermarks), unique_ids(prepared))
    return with_payload_text(_assign_marked(marked, flags, config))


def _with_marks(records: DataFrame, marks: DataFrame) -> DataFrame:
    """The records with what ``marks`` has on their positions.

    Marks are a few numbers, so a task looks them up in memory; a merge join
    would sort the records with their payloads, which spills in large logs.
    """
    return records.join(marks.hint("shuffle_hash"), on=POSITION, how="left")


def _assign_marked(marked: DataFrame, flags: DataFrame, config: RouteConfig) -> DataFrame:
    # Only copies have an earlier admission; the other records need no flags to be joined.
    flags = flags.filter(F.col("admitted_ms").isNotNull()).select(*POSITION, "is_duplicate", "admitted_ms")
    flagged = F.when(F.col("reason").isNull(), F.coalesce("is_duplicate", F.lit(False)))
    return _with_marks(marked, flags).withColumn("is_duplicate", flagged).withColumn("route", _route(config))


def _route(config: RouteConfig) -> Column:
    return (F.when(F.col("reason").isNotNull(), F.lit(DLQ))
            .when(F.col("is_duplicate"), F.lit(DUP))
            .when(late_flag(F.col("watermark"), F.col("event_time"), config.late_threshold_ms),
                  F.lit(LATE))
            .otherwise(F.lit(OK)))


def reroute(routed: DataFrame, config: RouteConfig = DEFAULT) -> DataFrame:
    """Routes of an already routed table whose ``watermark`` was replaced.

    Dead-letter reasons and dedup flags do not depend on the watermark, so
    only ``route`` changes.
    """
    return routed.withColumn("route", _route(config))


def with_epoch_watermark(rows: DataFrame, config: RouteConfig = DEFAULT) -> DataFrame:
    """The rows with their ``epoch`` and the ``watermark`` held during it.

    The epoch follows from the arrival time, so the rows meet one small
    table with a row per epoch and are not joined with themselves.
    """
    numbered = rows.drop("watermark").withColumn("epoch", time_step(config.epoch_ms))
    return numbered.join(epoch_watermark(rows, config), on="epoch", how="left")


def with_partition_watermark(rows: DataFrame, config: RouteConfig = DEFAULT) -> DataFrame:
    """The rows with the ``watermark`` that per-partition marks give at their tick."""
    numbered = rows.drop("watermark").withColumn("tick", time_step(config.tick_ms))
    return numbered.join(partition_watermarks(rows, config), on="tick", how="left").drop("tick")


def route_events(raw: DataFrame, config: RouteConfig = DEFAULT, prepared: bool = False) -> DataFrame:
    """Route every distinct record of a raw log.

    ``raw`` is the log as read (repeated positions allowed), or with
    ``prepared`` the output of ``prepare``.  Returns the decoded record
    with ``reason``, ``watermark``, ``is_duplicate``, ``admitted_ms``,
    ``route`` and ``unique_id`` (see ``unique_ids``; else null).
    """
    rows = raw if prepared else prepare(raw)
    return _assign(rows, global_watermark(rows, config), duplicate_flags(rows, config), config)


def route_events_by_epoch(raw: DataFrame, config: RouteConfig = DEFAULT,
                          prepared: bool = False) -> DataFrame:
    """Route as a micro-batch stream would: watermark fixed within each trigger epoch."""
    rows = raw if prepared else prepare(raw)
    return _assign_marked(with_epoch_watermark(rows, config), duplicate_flags(rows, config), config)


def route_events_by_partition_watermark(raw: DataFrame, config: RouteConfig = DEFAULT,
                                        prepared: bool = False) -> DataFrame:
    """Route with per-partition watermarks where idle partitions are ignored."""
    rows = raw if prepared else prepare(raw)
    return _assign_marked(with_partition_watermark(rows, config), duplicate_flags(rows, config), config)


def reroute_dead_letters(letters: DataFrame, routed: DataFrame, config: RouteConfig = DEFAULT) -> DataFrame:
    """Routes of dead letters that were decoded again, each as if it had decoded when it arrived.

    ``letters`` are decoded records with their ``reason``, ``routed`` is the
    log that they come from.  Only what the repaired letters can depend on is
    computed anew: their own groups of copies, and a watermark raised by
    earlier repaired letters.
    """
    repaired = letters.filter(F.col("reason").isNull())
    copies = routed.filter(F.col("reason").isNull()).join(repaired.select(*GROUP).distinct(), on=GROUP, how="left_semi")
    columns = [*GROUP, "arrival_ms", *POSITION, "reason"]
    flags = duplicate_flags(repaired.select(*columns).unionByName(copies.select(*columns)), config)
    before = routed.filter(F.col("route") == F.lit(DLQ)).select(*POSITION, F.col("watermark").alias("_before"))
    raised = letters.join(global_watermark(letters, config), on=POSITION, how="left").join(before, on=POSITION, how="left")
    return _assign_marked(raised.withColumn("watermark", F.greatest("watermark", "_before")).drop("_before"), flags, config)
