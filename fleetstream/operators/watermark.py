"""Event-time watermarks in arrival order.

The stream job's watermark is the greatest event time seen so far minus a
bounded out-of-orderness delay (30 s) minus 1 ms.  Records are compared
with the watermark in force when they arrive, that is the one built from
strictly earlier records in arrival order ``(arrival_ms, topic_partition,
log_offset)``.  Dead letters get a watermark but never raise it (unless
``dlq_advances_watermark``); duplicates and late records do.

Three forms are provided:

* ``global_watermark``: per record, from all earlier records (a
  distributed ordered scan, no single-task window);
* ``epoch_watermark``: fixed within each micro-batch epoch, built from
  earlier epochs only, as a trigger-based stream sees it;
* ``partition_watermarks``: per 200 ms tick, the least mark among active
  topic partitions, ignoring partitions silent for over ``idle_ms``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstream.config import DEFAULT, RouteConfig
from fleetstream.operators.scan import Scan, ordered_scan
from fleetstream.schema import ARRIVAL_ORDER, POSITION

# Arrival time of the row that carries state from before a batch.
_EARLIEST = -(2 ** 62)


def with_event_time(events: DataFrame, millis_col: str = "event_time",
                    out_col: str = "event_ts") -> DataFrame:
    """Add the record's event time as a timestamp, for Spark's own event-time operators.

    The rules compare epoch milliseconds directly; the timestamp is for
    ``withWatermark`` and time windows on a stream.
    """
    return events.withColumn(out_col, F.timestamp_millis(F.col(millis_col)))


def watermark_source(config: RouteConfig = DEFAULT) -> Column:
    """Event time of a record as it feeds the watermark (null if it does not)."""
    if config.dlq_advances_watermark:
        marker_time = F.when(~F.col("decoded"), F.col("arrival_ms")).otherwise(F.col("event_time"))
        return marker_time
    return F.when(F.col("reason").isNull(), F.col("event_time"))


def global_watermark(routed_input: DataFrame, config: RouteConfig = DEFAULT,
                     initial_max: int | None = None) -> DataFrame:
    """``topic_partition, log_offset, watermark`` for every record.

    ``routed_input`` needs the arrival-order columns, ``event_time``,
    ``decoded`` and ``reason``.  ``initial_max`` is the greatest event time
    of records before these (a stream's carried state), if any.
    """
    src = routed_input.select(*ARRIVAL_ORDER, watermark_source(config).alias("_wm_src"))
    if initial_max is not None:
        spark = routed_input.sparkSession
        prior = spark.createDataFrame([(_EARLIEST, -1, -1, int(initial_max))],
                                      "arrival_ms bigint, topic_partition int, log_offset bigint, "
                                      "_wm_src bigint")
        src = src.unionByName(prior)
    scanned = ordered_scan(src, ARRIVAL_ORDER, [Scan("_seen_max", "_wm_src", "max_before")],
                           num_ranges=config.scan_ranges)
    if initial_max is not None:
        scanned = scanned.filter(F.col("arrival_ms") > F.lit(_EARLIEST))
    return scanned.select(*POSITION, (F.col("_seen_max") - F.lit(config.watermark_lag_ms))
                          .alias("watermark"))


def time_step(step_ms: int) -> Column:
    """The number of the stretch of ``step_ms`` that a record arrived in."""
    return F.floor(F.col("arrival_ms") / F.lit(step_ms)).cast("bigint")


def epoch_watermark(routed_input: DataFrame, config: RouteConfig = DEFAULT) -> DataFrame:
    """``epoch, watermark`` per trigger epoch of ``config.epoch_ms`` arrival time.

    The watermark of epoch ``e`` comes from records of epochs before ``e``.
    The table has one row per epoch that holds records, so it grows with
    the time span, not with the data volume.
    """
    per_epoch = (routed_input.select(time_step(config.epoch_ms).alias("epoch"), watermark_source(config).alias("_src"))
                 .groupBy("epoch").agg(F.max("_src").alias("_epoch_max")))
    scanned = ordered_scan(per_epoch, ["epoch"], [Scan("_seen_max", "_epoch_max", "max_before")],
                           num_ranges=config.scan_ranges)
    return scanned.select("epoch", (F.col("_seen_max") - F.lit(config.watermark_lag_ms))
                          .alias("watermark"))


def partition_watermarks(routed_input: DataFrame, config: RouteConfig = DEFAULT) -> DataFrame:
    """``tick, watermark`` with per-partition marks and idleness, for every tick that holds records.

    Tick ``t`` covers arrivals ``[t*tick, (t+1)*tick)``.  After tick ``t`` a
    partition's mark is the greatest event time of its watermark-raising
    records so far; it is active if its latest record arrived at or after
    ``(t+1)*tick - idle_ms``.  ``W(t) = max(W(t-1), least active mark -
    lag)`` and a record of tick ``t`` sees ``W(t-1)``.

    The least mark can only change at ticks where a partition receives
    records or falls idle, so only those ticks are evaluated.  The table is
    pivoted to one column pair per topic partition (a topic has a fixed,
    small number of partitions), each pair is carried forward along ticks
    with an ordered scan, and the least active mark is taken across the
    columns of a row.
    """
    tick_ms, idle_ms = config.tick_ms, config.idle_ms
    per_tick = (routed_input.select("topic_partition", "arrival_ms", time_step(tick_ms).alias("tick"),
                                    watermark_source(config).alias("_src"))
                .groupBy("topic_partition", "tick")
                .agg(F.max("_src").alias("_tick_max"), F.max("arrival_ms").alias("_last")))
    parts = sorted(r[0] for r in per_tick.select("topic_partition").distinct().collect())
    if not parts:
        return per_tick.select("tick", F.lit(None).cast("bigint").alias("watermark"))
    wide = (per_tick.groupBy("tick").pivot("topic_partition", parts)
            .agg(F.max("_tick_max").alias("mark"), F.max("_last").alias("last")))
    # A partition with no later record becomes idle at this tick.
    idle_tick = (F.floor((F.col("_last") + F.lit(idle_ms - tick_ms)) / F.lit(tick_ms))
                 .cast("bigint") + 1)
    idle = per_tick.select(idle_tick.alias("tick")).distinct()
    ticks = wide.join(idle, on="tick", how="full")
    scans = []
    for p in parts:
        scans.append(Scan(f"mark_{p}", f"{p}_mark", "max_upto"))
        scans.append(Scan(f"last_{p}", f"{p}_last", "max_upto"))
    filled = ordered_scan(ticks, ["tick"], scans, num_ranges=config.scan_ranges)
    window_start = (F.col("tick") + 1) * F.lit(tick_ms) - F.lit(idle_ms)
    active_marks = [F.when(F.col(f"last_{p}") >= window_start, F.col(f"mark_{p}")) for p in parts]
    least = F.least(*active_marks) if len(active_marks) > 1 else active_marks[0]
    candidate = filled.select("tick", (least - F.lit(config.watermark_lag_ms)).alias("_candidate"))
    return ordered_scan(candidate, ["tick"], [Scan("watermark", "_candidate", "max_before")],
                        num_ranges=config.scan_ranges).select("tick", "watermark")
