"""Counters and quality metrics over the routed log.

All inputs are the routed table of ``route_events`` (one row per log
position with ``route``).  Aggregations are plain ``groupBy`` with
map-side partial aggregation; running totals and exact ranks use the
distributed ordered scan, so a vehicle or event type that carries a large
share of the log is split across tasks instead of landing in one window
partition.
"""

from __future__ import annotations

from fractions import Fraction
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.config import DEFAULT, RouteConfig
from fleetstream.functions.render import stats_line
from fleetstream.operators.dedup import flag_duplicates
from fleetstream.operators.routing import late_flag
from fleetstream.operators.scan import Scan, ordered_scan
from fleetstream.schema import ARRIVAL_ORDER, DLQ, DUP, LATE, OK, POSITION
from fleetstream.session import materialize


def _count_route(route: str):
    return F.count_if(F.col("route") == F.lit(route))


def route_metrics(routed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Records received and per-route totals, job-wide or per ``by`` columns."""
    aggs = [F.count(F.lit(1)).alias("events_received"),
            _count_route(OK).alias("events_processed"),
            _count_route(DUP).alias("events_duplicate"),
            _count_route(LATE).alias("events_late"),
            _count_route(DLQ).alias("events_dlq")]
    if by:
        return routed.groupBy(*by).agg(*aggs)
    return routed.agg(*aggs)


def vehicle_counters(routed: DataFrame) -> DataFrame:
    """Per exact vehicle id: OK, DUP and LATE counts over all time (DLQ excluded)."""
    return (routed.filter(F.col("route") != F.lit(DLQ))
            .groupBy("vehicle_id")
            .agg(_count_route(OK).alias("processed"), _count_route(DUP).alias("duplicates"),
                 _count_route(LATE).alias("late")))


def vehicle_route_counts(routed: DataFrame) -> DataFrame:
    """Records per (vehicle, route); undecodable records count under ``unknown``."""
    vehicle = F.when(~F.col("decoded"), F.lit("unknown")).otherwise(F.col("vehicle_id"))
    return (routed.select(vehicle.alias("vehicle"), "route")
            .groupBy("vehicle", "route").agg(F.count(F.lit(1)).alias("records")))


def vehicle_stats_lines(routed: DataFrame, every: int = DEFAULT.stats_every,
                        config: RouteConfig = DEFAULT,
                        prior_counts: DataFrame | None = None) -> DataFrame:
    """A stats line each time an OK row brings a vehicle's total to a multiple of ``every``.

    Running counts per vehicle in arrival order come from a segmented
    ordered scan; a multiple reached on a DUP or LATE row gives no line.
    ``prior_counts`` (``vehicle_id, processed, duplicates, late``) are the
    counts from before these rows, a stream's carried state.
    """
    rows = (routed.filter(F.col("route") != F.lit(DLQ))
            .select("vehicle_id", *ARRIVAL_ORDER, "route",
                    (F.col("route") == F.lit(OK)).cast("bigint").alias("_ok"),
                    (F.col("route") == F.lit(DUP)).cast("bigint").alias("_dup"),
                    (F.col("route") == F.lit(LATE)).cast("bigint").alias("_late")))
    if prior_counts is not None:
        carried = prior_counts.select(
            "vehicle_id", F.lit(_EARLIEST).alias("arrival_ms"),
            F.lit(-1).alias("topic_partition"), F.lit(-1).cast("bigint").alias("log_offset"),
            F.lit(None).cast("string").alias("route"),
            F.col("processed").cast("bigint").alias("_ok"),
            F.col("duplicates").cast("bigint").alias("_dup"),
            F.col("late").cast("bigint").alias("_late"))
        rows = rows.unionByName(carried)
    counted = ordered_scan(rows, ARRIVAL_ORDER,
                           [Scan("processed", "_ok", "sum_upto"),
                            Scan("duplicates", "_dup", "sum_upto"),
                            Scan("late", "_late", "sum_upto")],
                           segment_cols=["vehicle_id"], keep_cols=["route"],
                           num_ranges=config.scan_ranges)
    total = F.col("processed") + F.col("duplicates") + F.col("late")
    hits = counted.filter((F.col("route") == F.lit(OK)) & (total % F.lit(every) == 0))
    return hits.select(*POSITION, "vehicle_id", "processed", "duplicates", "late",
                       stats_line(F.col("vehicle_id"), F.col("processed"), F.col("duplicates"),
                                  F.col("late")).alias("line"))


# Arrival time of rows that carry counts from before a batch.
_EARLIEST = -(2 ** 62)


def metric_series(routed: DataFrame, step_ms: int = 5_000,
                  config: RouteConfig = DEFAULT) -> DataFrame:
    """Cumulative route counters at the end of every ``step_ms`` window of arrival time.

    Windows run from the first that holds a record to the last, empty ones
    included; their number grows with the time span, not the data volume.
    """
    spark = routed.sparkSession
    window = F.floor(F.col("arrival_ms") / F.lit(step_ms)).cast("bigint")
    per_window = routed.groupBy(window.alias("k")).agg(
        _count_route(OK).alias("_ok"), _count_route(DUP).alias("_dup"),
        _count_route(LATE).alias("_late"), _count_route(DLQ).alias("_dlq"))
    bounds = per_window.agg(F.min("k"), F.max("k")).first()
    if bounds[0] is None:
        return spark.createDataFrame([], "window_end_ms bigint, events_processed bigint, "
                                         "events_duplicate bigint, events_late bigint, "
                                         "events_dlq bigint")
    dense = spark.range(bounds[0], bounds[1] + 1).withColumnRenamed("id", "k")
    filled = dense.join(per_window, on="k", how="left")
    running = ordered_scan(filled, ["k"], [Scan("events_processed", "_ok", "sum_upto"),
                                           Scan("events_duplicate", "_dup", "sum_upto"),
                                           Scan("events_late", "_late", "sum_upto"),
                                           Scan("events_dlq", "_dlq", "sum_upto")],
                           num_ranges=config.scan_ranges)
    return running.select(((F.col("k") + 1) * F.lit(step_ms)).alias("window_end_ms"),
                          "events_processed", "events_duplicate", "events_late", "events_dlq")


def watermark_lag(routed: DataFrame, window_ms: int = 60_000) -> DataFrame:
    """Per arrival minute: how far the watermark trails arrival time."""
    lag = F.col("arrival_ms") - F.col("watermark")
    order = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    start = (F.floor(F.col("arrival_ms") / F.lit(window_ms)) * F.lit(window_ms)).cast("bigint")
    return (routed.filter(F.col("watermark").isNotNull())
            .select(start.alias("window_start_ms"), lag.alias("lag"), order.alias("_order"))
            .groupBy("window_start_ms")
            .agg(F.count(F.lit(1)).alias("records"), F.min("lag").alias("min_lag_ms"),
                 F.max("lag").alias("max_lag_ms"),
                 F.max_by("lag", "_order").alias("last_lag_ms")))


def nearest_rank_values(df: DataFrame, group_cols: Sequence[str], value_col: str,
                        quantiles: dict[str, Fraction],
                        config: RouteConfig = DEFAULT) -> DataFrame:
    """Exact nearest-rank percentiles per group, without gathering a group.

    Rows are first counted per value, which combines map-side.  A running
    sum over a group's different values then gives the ranks that each
    value takes, and the value whose ranks include ``ceil(q * n)`` is kept.
    """
    group_cols = list(group_cols)
    counted = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_count"))
    counted = materialize(counted, "value-counts")
    totals = counted.groupBy(*group_cols).agg(F.sum("_count").alias("_n"))
    ranked = ordered_scan(counted, [value_col], [Scan("_rank", "_count", "sum_upto")],
                          segment_cols=group_cols, keep_cols=["_count"],
                          num_ranges=config.scan_ranges)
    joined = ranked.join(totals, on=group_cols)
    cols = []
    for name, q in quantiles.items():
        target = F.floor((F.col("_n") * F.lit(q.numerator) + F.lit(q.denominator - 1))
                         .cast("bigint") / F.lit(q.denominator)).cast("bigint")
        here = (F.col("_rank") >= target) & (F.col("_rank") - F.col("_count") < target)
        cols.append(F.max(F.when(here, F.col(value_col))).alias(name))
    return joined.groupBy(*group_cols).agg(*cols)


_PERCENTILES = {"p50": Fraction(1, 2), "p95": Fraction(95, 100), "p99": Fraction(99, 100)}


def _delays(routed: DataFrame) -> DataFrame:
    return (routed.filter(F.col("route") != F.lit(DLQ))
            .select("event_type", *POSITION,
                    (F.col("ingest_time") - F.col("event_time")).alias("ingest_delay"),
                    (F.col("arrival_ms") - F.col("event_time")).alias("arrival_delay")))


def latency_summary(routed: DataFrame, config: RouteConfig = DEFAULT) -> DataFrame:
    """Exact p50/p95/p99 of send and arrival delay per event type."""
    delays = _delays(routed)
    counts = delays.groupBy("event_type").agg(F.count(F.lit(1)).alias("records"))
    out = counts
    for kind in ("ingest", "arrival"):
        q = {f"{kind}_{k}_ms": v for k, v in _PERCENTILES.items()}
        out = out.join(nearest_rank_values(delays, ["event_type"], f"{kind}_delay", q,
                                           config), on="event_type", how="left")
    return out


def latency_summary_approx(routed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 of send and arrival delay per event type.

    ``percentile_approx`` keeps a mergeable sketch per group, so the cost is
    one pass with partial aggregation; with ``accuracy`` 10 000 the rank
    error stays within 0.0001 of the group size.
    """
    qs = [0.5, 0.95, 0.99]
    delays = _delays(routed)
    agg = delays.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx("ingest_delay", qs, accuracy).alias("_ing"),
        F.percentile_approx("arrival_delay", qs, accuracy).alias("_arr"))
    cols = ["event_type", "records"]
    for src, kind in (("_ing", "ingest"), ("_arr", "arrival")):
        for i, name in enumerate(("p50", "p95", "p99")):
            cols.append(F.col(src)[i].cast("bigint").alias(f"{kind}_{name}_ms"))
    return agg.select(*cols)


def vehicle_quality_report(routed: DataFrame, config: RouteConfig = DEFAULT) -> DataFrame:
    """Per vehicle: route counts and shares, and the lower median delivery delay of OK rows."""
    rows = routed.filter(F.col("route") != F.lit(DLQ))
    counts = rows.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("records"), _count_route(OK).alias("ok"),
        _count_route(DUP).alias("duplicates"), _count_route(LATE).alias("late"))
    ok = (rows.filter(F.col("route") == F.lit(OK))
          .select("vehicle_id", *POSITION, (F.col("arrival_ms") - F.col("event_time"))
                  .alias("delay")))
    median = nearest_rank_values(ok, ["vehicle_id"], "delay",
                                 {"median_delay_ms": Fraction(1, 2)}, config)
    return (counts.join(median, on="vehicle_id", how="left")
            .select("vehicle_id", "records", "ok", "duplicates", "late",
                    (F.col("duplicates") / F.col("records")).alias("duplicate_rate"),
                    (F.col("late") / F.col("records")).alias("late_rate"),
                    "median_delay_ms"))


def hourly_event_counts(routed: DataFrame) -> DataFrame:
    """Accepted events and distinct vehicles per event-time hour and event type."""
    hour = (F.floor(F.col("event_time") / F.lit(3_600_000)) * F.lit(3_600_000)).cast("bigint")
    return (routed.filter(F.col("route") == F.lit(OK))
            .groupBy(hour.alias("hour_start_ms"), "event_type")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.countDistinct("vehicle_id").alias("vehicles")))


def approx_distinct_events(routed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per arrival hour: exact records and a HyperLogLog++ estimate of distinct events."""
    hour = (F.floor(F.col("arrival_ms") / F.lit(3_600_000)) * F.lit(3_600_000)).cast("bigint")
    return (routed.filter(F.col("route") != F.lit(DLQ))
            .groupBy(hour.alias("hour_start_ms"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.approx_count_distinct(F.struct("vehicle_id", "event_id"), rsd)
                 .cast("double").alias("approx_events")))


def dedup_ttl_sweep(routed: DataFrame, ttls: Sequence[int] = (60_000, 120_000, 300_000,
                                                               600_000, 1_800_000),
                    config: RouteConfig = DEFAULT) -> DataFrame:
    """Duplicates and admissions for several remembered-id lifetimes.

    When no group of copies is hot, every lifetime is folded over the same
    sorted arrivals of each group, so the log is shuffled once for all of
    them; otherwise each lifetime runs the full dedup operator.
    """
    spark = routed.sparkSession
    candidates = routed.filter(F.col("route") != F.lit(DLQ)).select(
        "vehicle_id", "event_id", "arrival_ms", *POSITION)
    largest = candidates.groupBy("vehicle_id", "event_id").count().agg(F.max("count")).first()[0]
    if largest is None:
        return spark.createDataFrame([(t, 0, 0) for t in ttls],
                                     "ttl_ms bigint, duplicates bigint, admissions bigint")
    if largest <= config.hot_group_rows:
        arrivals = F.array_sort(F.collect_list(F.struct("arrival_ms", *POSITION)))
        grouped = candidates.groupBy("vehicle_id", "event_id").agg(arrivals.alias("_arr"))
        counts = grouped.select(*[_duplicates_in(F.col("_arr"), ttl).alias(f"_d{ttl}")
                                  for ttl in ttls], F.size("_arr").alias("_n"))
        totals = counts.agg(*[F.sum(f"_d{ttl}").alias(f"_d{ttl}") for ttl in ttls],
                            F.sum("_n").alias("_n"))
        stacked = ", ".join(f"{ttl}L, _d{ttl}" for ttl in ttls)
        return totals.selectExpr(f"stack({len(ttls)}, {stacked}) as (ttl_ms, duplicates)",
                                 "_n").select(
            "ttl_ms", F.col("duplicates").cast("bigint").alias("duplicates"),
            (F.col("_n") - F.col("duplicates")).cast("bigint").alias("admissions"))
    parts = []
    for ttl in ttls:
        flags = flag_duplicates(candidates, ttl_ms=ttl, hot_group_rows=config.hot_group_rows)
        parts.append(flags.agg(F.lit(ttl).cast("bigint").alias("ttl_ms"),
                               F.count_if(F.col("is_duplicate")).alias("duplicates"),
                               F.count_if(~F.col("is_duplicate")).alias("admissions")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _duplicates_in(arrivals, ttl_ms: int):
    """Number of duplicates in one group's sorted arrivals for a lifetime."""
    ttl = F.lit(ttl_ms).cast("bigint")

    def step(acc, x):
        dup = acc["a"].isNotNull() & (x["arrival_ms"] < acc["a"] + ttl)
        return F.struct(F.when(dup, acc["a"]).otherwise(x["arrival_ms"]).alias("a"),
                        (acc["n"] + dup.cast("bigint")).alias("n"))

    init = F.struct(F.lit(None).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("n"))
    return F.aggregate(arrivals, init, step)["n"]


def lateness_threshold_sweep(routed: DataFrame,
                             allowed: Sequence[int] = (0, 15_000, 30_000, 45_000, 60_000,
                                                       90_000, 120_000, 300_000)) -> DataFrame:
    """Late and on-time counts for several allowed-lateness values, in one pass."""
    rows = routed.filter(~F.col("route").isin(DLQ, DUP))
    aggs = [F.count(F.lit(1)).alias("_n")]
    for a in allowed:
        aggs.append(F.count_if(late_flag(F.col("watermark"), F.col("event_time"), a))
                    .alias(f"_late_{a}"))
    totals = rows.agg(*aggs)
    stacked = ", ".join(f"{a}L, _late_{a}" for a in allowed)
    return totals.selectExpr(f"stack({len(allowed)}, {stacked}) as (allowed_ms, late)",
                             "_n").select("allowed_ms", "late",
                                          (F.col("_n") - F.col("late")).alias("on_time"))


def end_to_end_latency(routed: DataFrame, writes: DataFrame,
                       config: RouteConfig = DEFAULT) -> DataFrame:
    """Delay from event creation to visibility in the store, per event type.

    An accepted record becomes visible when the first successful event-store
    write that started at or after its arrival finishes.  That as-of lookup
    is a running minimum over writes in descending start order, done as an
    ordered scan over (negated time) so neither side is gathered.  Percentiles
    are exact nearest-rank values over the records that became visible.
    """
    ok_writes = writes.filter((F.col("sink") == F.lit("event_store"))
                              & (F.col("status") == F.lit("ok"))
                              & F.col("finished_ms").isNotNull())
    w_rows = ok_writes.select((-F.col("started_ms")).alias("_k"), F.lit(0).alias("_kind"),
                              F.col("write_id").alias("_t1"), F.lit(0).cast("bigint").alias("_t2"),
                              (-F.col("finished_ms")).alias("_neg_done"),
                              F.lit(None).cast("string").alias("event_type"),
                              F.lit(None).cast("bigint").alias("event_time"))
    ok = routed.filter(F.col("route") == F.lit(OK))
    r_rows = ok.select((-F.col("arrival_ms")).alias("_k"), F.lit(1).alias("_kind"),
                       F.col("topic_partition").cast("bigint").alias("_t1"),
                       F.col("log_offset").alias("_t2"),
                       F.lit(None).cast("bigint").alias("_neg_done"), "event_type", "event_time")
    scanned = ordered_scan(w_rows.unionByName(r_rows), ["_k", "_kind", "_t1", "_t2"],
                           [Scan("_visible_neg", "_neg_done", "max_upto")],
                           keep_cols=["event_type", "event_time"], num_ranges=config.scan_ranges)
    records = scanned.filter(F.col("_kind") == 1).select(
        "event_type", F.col("_t1").alias("topic_partition"), F.col("_t2").alias("log_offset"),
        (-F.col("_visible_neg") - F.col("event_time")).alias("latency_ms"))
    visible = records.filter(F.col("latency_ms").isNotNull())
    counts = records.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.col("latency_ms")).alias("visible_records"),
        F.max("latency_ms").alias("max_ms"))
    ranks = nearest_rank_values(visible, ["event_type"], "latency_ms",
                                {f"{k}_ms": v for k, v in _PERCENTILES.items()}, config)
    return counts.join(ranks, on="event_type", how="left").select(
        "event_type", "records", "visible_records", "p50_ms", "p95_ms", "p99_ms", "max_ms")


# Lower bounds (ms) of the delay buckets used to profile copies.
COPY_DELAY_BUCKETS = [0, 1_000, 10_000, 60_000, 120_000, 300_000, 600_000, 1_800_000, 3_600_000]


def copy_delay_profile(routed: DataFrame, buckets=COPY_DELAY_BUCKETS) -> DataFrame:
    """How long after its admission each copy of an event arrived.

    Every non-DLQ record that was compared with an earlier admission of the
    same (vehicle, id) is a copy; its delay is ``arrival_ms - admitted_ms``.
    Per delay bucket: copies, those flagged duplicate and those admitted
    again because the remembered id had expired.  Shows how much a longer
    or shorter time-to-live would catch.
    """
    copies = routed.filter((F.col("route") != F.lit(DLQ)) & F.col("admitted_ms").isNotNull())
    delay = F.col("arrival_ms") - F.col("admitted_ms")
    bucket = F.lit(buckets[0])
    for b in buckets[1:]:
        bucket = F.when(delay >= F.lit(b), F.lit(b)).otherwise(bucket)
    return (copies.select(bucket.cast("bigint").alias("delay_from_ms"), "is_duplicate")
            .groupBy("delay_from_ms")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_if(F.col("is_duplicate")).alias("duplicates"),
                 F.count_if(~F.col("is_duplicate")).alias("readmitted")))


def vehicle_silence_gaps(routed: DataFrame, gap_ms: int = 300_000,
                         config: RouteConfig = DEFAULT) -> DataFrame:
    """Stretches of event time longer than ``gap_ms`` without an accepted record of a vehicle.

    Accepted (OK) records of each vehicle are ordered by event time; the
    previous one's event time is the running maximum of the earlier ones,
    taken with a segmented ordered scan so a vehicle sending a large share
    of the log is split across tasks.
    """
    ok = routed.filter(F.col("route") == F.lit(OK)).select("vehicle_id", "event_time", *POSITION)
    prev = ordered_scan(ok, ["event_time", *POSITION], [Scan("_prev", "event_time", "max_before")],
                        segment_cols=["vehicle_id"], num_ranges=config.scan_ranges)
    gaps = prev.filter(F.col("event_time") - F.col("_prev") > F.lit(gap_ms))
    return gaps.select("vehicle_id", F.col("_prev").alias("silent_from_ms"),
                       F.col("event_time").alias("silent_to_ms"),
                       (F.col("event_time") - F.col("_prev")).alias("silent_ms"))


def late_share_by_partition_hour(routed: DataFrame) -> DataFrame:
    """Per topic partition and arrival hour: records, late records and their share."""
    hour = (F.floor(F.col("arrival_ms") / F.lit(3_600_000)) * F.lit(3_600_000)).cast("bigint")
    per = routed.groupBy("topic_partition", hour.alias("hour_start_ms")).agg(
        F.count(F.lit(1)).alias("records"), _count_route(LATE).alias("late"))
    return per.withColumn("late_share", F.col("late") / F.col("records"))
