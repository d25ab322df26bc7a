"""Suppress repeats of an event id within a time-to-live (no refresh).

Within a group of copies (same ``vehicle_id`` and ``event_id``), in arrival
order, a record is a duplicate when the group's last admission arrived at
``a`` and ``arrival_ms < a + ttl_ms``; otherwise it is an admission and
sets ``a``.  A duplicate never extends the window, so copies at 0, 200 and
400 s give admission, duplicate, admission.

Each admission depends on the one before it, so this is a fold, not a
window expression.  Two exact paths share the work:

* ordinary groups (a handful of copies) are folded inside one task with
  Spark's higher-order ``aggregate`` over the arrivals before each record;
* groups with more than ``hot_group_rows`` records are
  solved without gathering them: every arrival time ``x`` gets its
  successor ``N(x)``, the first arrival at or after ``x + ttl``, from
  windows over (group, ttl-sized bucket); the admissions are the chain
  ``first, N(first), N(N(first)), ...`` and are found by pointer doubling
  in ``log2(span / ttl)`` join rounds.  No step holds more than a bucket
  of one group, or one group's bucket minima, in one place.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstream.config import DEFAULT, RouteConfig
from fleetstream.operators.scan import Scan, ordered_scan

GROUP = ["vehicle_id", "event_id"]
_ROW = ["arrival_ms", "topic_partition", "log_offset"]
#: A large group's records are joined in this many shares.
_SHARES = 32


def flag_duplicates(events: DataFrame, ttl_ms: int = DEFAULT.ttl_ms,
                    group_cols: Sequence[str] = GROUP,
                    hot_group_rows: int = DEFAULT.hot_group_rows) -> DataFrame:
    """Flag repeats of an id per group within ``ttl_ms`` of its last admission.

    ``events`` holds the records that take part (not dead letters), with
    ``group_cols``, ``arrival_ms``, ``topic_partition`` and ``log_offset``.
    Returns those columns plus ``is_duplicate`` and ``admitted_ms`` (the
    admission a record was compared with; null for a group's first record).
    """
    group_cols = list(group_cols)
    rows = events.select(*group_cols, *_ROW)
    # Row counts are combined map-side, so even a group holding a third of
    # all rows costs one partial count per task here.  Groups with equal
    # hashes count as one, which can only make the largest look larger.
    largest = (rows.groupBy(F.xxhash64(*group_cols).alias("_group")).count()
               .agg(F.max("count")).first()[0])
    if largest is None or largest <= hot_group_rows:
        return _fold_small(rows, ttl_ms, group_cols)
    sizes = rows.groupBy(*group_cols).count()
    hot_keys = (sizes.filter(F.col("count") > hot_group_rows).select(*group_cols)
                .checkpoint(eager=True))
    dealt, keys = rows.withColumn("_share", _share()), [*group_cols, "_share"]
    small = dealt.join(_for_every_share(hot_keys), on=keys, how="left_anti").drop("_share")
    hot = dealt.join(_for_every_share(hot_keys), on=keys, how="left_semi").drop("_share")
    return _fold_small(small, ttl_ms, group_cols).unionByName(
        _hot_groups(hot, ttl_ms, group_cols))


def _share() -> Column:
    """Which share of its group a record belongs to, so that joins split large groups."""
    return F.pmod(F.xxhash64("topic_partition", "log_offset"), F.lit(_SHARES)).cast("int")


def _for_every_share(few: DataFrame) -> DataFrame:
    """Rows about a group, of which there are few, repeated for each share of it."""
    return few.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(_SHARES - 1))))


def _fold_small(rows: DataFrame, ttl_ms: int, group_cols: list[str]) -> DataFrame:
    """In-task fold, for each record, over the arrivals of its group before it.

    Nearly all groups have one record, so the records are sorted as they are;
    a list per group would take several times the memory.
    """
    before = Window.partitionBy(*group_cols).orderBy(*_ROW).rowsBetween(Window.unboundedPreceding, -1)
    ttl = F.lit(ttl_ms).cast("bigint")
    admitted = F.aggregate("_before", F.lit(None).cast("bigint"),
                           lambda a, x: F.when(x < a + ttl, a).otherwise(x))
    folded = (rows.withColumn("_before", F.collect_list("arrival_ms").over(before))
              .select(*group_cols, *_ROW, admitted.alias("admitted_ms")))
    duplicate = F.coalesce(F.col("arrival_ms") < F.col("admitted_ms") + ttl, F.lit(False))
    return folded.select(*group_cols, *_ROW, duplicate.alias("is_duplicate"), "admitted_ms")


def _successors(nodes: DataFrame, ttl_ms: int, group_cols: list[str]) -> DataFrame:
    """``N(x)``: the group's first arrival time at or after ``x + ttl_ms``.

    ``x + ttl`` always falls in the bucket after ``x``'s, so the answer is
    the first arrival there at or after it, else the least arrival of any
    bucket at least two past ``x``'s.
    """
    ttl = F.lit(ttl_ms).cast("bigint")
    bucket = F.floor(F.col("x") / ttl).cast("bigint")
    data = nodes.select(*group_cols, "x", bucket.alias("b"), F.col("x").alias("v"),
                        F.lit(1).alias("kind"))
    query = nodes.select(*group_cols, "x", (bucket + 1).alias("b"), (F.col("x") + ttl).alias("v"),
                         F.lit(0).alias("kind"))
    w = (Window.partitionBy(*group_cols, "b").orderBy("v", "kind")
         .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    in_bucket = (data.unionByName(query)
                 .withColumn("succ", F.min(F.when(F.col("kind") == 1, F.col("v"))).over(w))
                 .filter(F.col("kind") == 0)
                 .select(*group_cols, "x", (F.col("b") - 1).alias("b"), "succ"))
    mins = nodes.groupBy(*group_cols, bucket.alias("b")).agg(F.min("x").alias("m"))
    wb = Window.partitionBy(*group_cols).orderBy("b").rangeBetween(2, Window.unboundedFollowing)
    later = mins.select(*group_cols, "b", F.min("m").over(wb).alias("later"))
    return (in_bucket.join(later, on=[*group_cols, "b"], how="left")
            .select(*group_cols, "x", F.coalesce("succ", "later").alias("j")))


def _hot_groups(rows: DataFrame, ttl_ms: int, group_cols: list[str]) -> DataFrame:
    """Exact flags for large groups, by pointer doubling over successors."""
    nodes = (rows.groupBy(*group_cols, F.col("arrival_ms").alias("x"))
             .agg(F.min(F.struct("topic_partition", "log_offset")).alias("_first")))
    span = nodes.groupBy(*group_cols).agg((F.max("x") - F.min("x")).alias("span"))
    longest = span.agg(F.max("span")).first()[0]
    if longest is None:
        return rows.select(*group_cols, *_ROW, F.lit(None).cast("boolean").alias("is_duplicate"),
                           F.lit(None).cast("bigint").alias("admitted_ms")).limit(0)
    chain_bound = longest // ttl_ms + 1
    rounds = max(0, math.ceil(math.log2(chain_bound))) if chain_bound > 1 else 0

    jump = _successors(nodes.select(*group_cols, "x"), ttl_ms, group_cols).checkpoint()
    chain = nodes.groupBy(*group_cols).agg(F.min("x").alias("x")).checkpoint()
    for r in range(rounds):
        reached = (chain.join(jump, on=[*group_cols, "x"])
                   .filter(F.col("j").isNotNull())
                   .select(*group_cols, F.col("j").alias("x")))
        chain = chain.unionByName(reached).checkpoint()
        if r + 1 < rounds:
            nxt = jump.select(*group_cols, F.col("x").alias("j"), F.col("j").alias("jj"))
            jump = (jump.join(nxt, on=[*group_cols, "j"], how="left")
                    .select(*group_cols, "x", F.col("jj").alias("j"))
                    .checkpoint())
    admissions = chain.select(*group_cols, F.col("x").alias("a"))

    ttl = F.lit(ttl_ms).cast("bigint")
    prev = Window.partitionBy(*group_cols).orderBy("a")
    adm = (admissions.join(nodes.select(*group_cols, F.col("x").alias("a"), "_first"),
                           on=[*group_cols, "a"])
           .select(*group_cols, "a", F.col("_first.topic_partition").alias("topic_partition"),
                   F.col("_first.log_offset").alias("log_offset"),
                   F.lag("a").over(prev).alias("prev_a")))
    # Admissions are at least ttl apart, so a duplicate's admission lies in
    # its own ttl bucket or the one before.
    own_bucket = F.floor(F.col("a") / ttl).cast("bigint")
    adm_by_bucket = adm.select(*group_cols, "a",
                               F.explode(F.array(own_bucket, own_bucket + 1)).alias("b"))
    with_b = (rows.withColumn("b", F.floor(F.col("arrival_ms") / ttl).cast("bigint"))
              .withColumn("_share", _share()))
    latest = (with_b.join(_for_every_share(adm_by_bucket), on=[*group_cols, "b", "_share"], how="left")
              .groupBy(*group_cols, *_ROW)
              .agg(F.max(F.when(F.col("a") <= F.col("arrival_ms"), F.col("a"))).alias("latest")))
    flagged = latest.join(adm.select(*group_cols, "topic_partition", "log_offset",
                                     F.lit(True).alias("_admitted"), "prev_a"),
                          on=[*group_cols, "topic_partition", "log_offset"], how="left")
    admitted = F.coalesce(F.col("_admitted"), F.lit(False))
    return flagged.select(*group_cols, *_ROW, (~admitted).alias("is_duplicate"),
                          F.when(admitted, F.col("prev_a")).otherwise(F.col("latest"))
                          .alias("admitted_ms"))


def admissions_of(flags: DataFrame) -> DataFrame:
    """The admissions (non-duplicates) among flagged records."""
    return flags.filter(~F.col("is_duplicate"))


def live_ids(flags: DataFrame, as_of_ms: int, ttl_ms: int = DEFAULT.ttl_ms,
             group_cols: Sequence[str] = GROUP) -> DataFrame:
    """Ids a group still remembers at ``as_of_ms``.

    The fold is causal, so admissions among records up to ``as_of_ms`` are
    those of the full run.  An id is live when its last admission ``a``
    satisfies ``a + ttl_ms > as_of_ms``.
    """
    group_cols = list(group_cols)
    adm = admissions_of(flags).filter(F.col("arrival_ms") <= F.lit(as_of_ms))
    last = adm.groupBy(*group_cols).agg(F.max("arrival_ms").alias("admitted_ms"))
    return (last.withColumn("expires_ms", F.col("admitted_ms") + F.lit(ttl_ms))
            .filter(F.col("expires_ms") > F.lit(as_of_ms)))


def peak_live_ids(flags: DataFrame, ttl_ms: int = DEFAULT.ttl_ms,
                  vehicle_col: str = "vehicle_id", config: RouteConfig = DEFAULT) -> DataFrame:
    """Per vehicle, the most ids remembered at once and when first reached.

    At an admission time ``t`` the vehicle remembers the admissions with
    ``t - ttl < a <= t`` (two admissions of one id are at least ttl apart).
    The count is a difference of running admission counts, taken with a
    distributed ordered scan so a vehicle with very many ids is split.
    """
    adm = admissions_of(flags).select(vehicle_col, F.col("arrival_ms").alias("t"),
                                      "topic_partition", "log_offset")
    pos = [F.col("topic_partition"), F.col("log_offset")]
    data = adm.select(vehicle_col, F.col("t").alias("at"), F.lit(0).alias("kind"), *pos,
                      F.lit(0).alias("probe"), "t", F.lit(1).alias("one"))
    hi = adm.select(vehicle_col, F.col("t").alias("at"), F.lit(1).alias("kind"), *pos,
                    F.lit(1).alias("probe"), "t", F.lit(0).alias("one"))
    lo = adm.select(vehicle_col, (F.col("t") - F.lit(ttl_ms)).alias("at"), F.lit(1).alias("kind"),
                    *pos, F.lit(2).alias("probe"), "t", F.lit(0).alias("one"))
    counted = ordered_scan(data.unionByName(hi).unionByName(lo),
                           order_cols=["at", "kind", "topic_partition", "log_offset", "probe"],
                           scans=[Scan("upto", "one", "sum_upto")],
                           segment_cols=[vehicle_col], keep_cols=["t"],
                           num_ranges=config.scan_ranges)
    probes = counted.filter(F.col("kind") == 1)
    live = (probes.groupBy(vehicle_col, "topic_partition", "log_offset", "t")
            .agg((F.max(F.when(F.col("probe") == 1, F.col("upto")))
                  - F.max(F.when(F.col("probe") == 2, F.col("upto")))).alias("live")))
    best = live.groupBy(vehicle_col).agg(
        F.max(F.struct(F.col("live"), (-F.col("t")).alias("neg_t"))).alias("_best"))
    return best.select(vehicle_col, F.col("_best.live").alias("peak_live_ids"),
                       (-F.col("_best.neg_t")).alias("peak_at_ms"))
