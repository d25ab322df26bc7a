"""Ordered running aggregates that stay distributed under skew.

Spark's window functions need a partition key; a running maximum over the
whole log, or a running count over one vehicle that sends a tenth of all
records, would put everything into one task.  ``ordered_scan`` computes
such running aggregates as a parallel prefix scan instead:

1. range-partition the rows on ``segment + order`` keys (Spark samples the
   keys, so one hot segment is split across many ranges) and sort inside
   each range;
2. freeze the ranges by writing them, with their range id, as Parquet to
   the checkpoint folder, so both following passes see exactly the same
   rows per range, also after an executor is lost;
3. aggregate each (range, segment) and carry the totals of earlier ranges
   into the first segment of every range (at most one row per range, so
   the carry table is bounded by the number of ranges and is broadcast);
4. run an ordinary window inside each (range, segment) piece and combine
   it with the carried value.

Supported aggregates, all ignoring nulls: ``max_before`` (greatest value of
strictly earlier rows of the segment), ``max_upto`` (including the row) and
``sum_upto`` (running sum including the row, nulls counting 0) over values
that fit in a bigint; ``last_before`` and ``last_upto`` carry the latest
value of any type forward, such as a struct with a whole reading.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetstream.session import ensure_checkpoint_dir, materialize

_RANGE = "_scan_range"
_OPS = ("max_before", "max_upto", "sum_upto", "last_before", "last_upto")


@dataclass(frozen=True)
class Scan:
    """One running aggregate: ``out`` is ``op`` over column ``src``."""

    out: str
    src: str
    op: str

    def __post_init__(self):
        if self.op not in _OPS:
            raise ValueError(f"unknown scan op {self.op!r}; expected one of {_OPS}")


def _carry_name(scan: Scan) -> str:
    return f"_carry_{scan.out}"


def _partial_agg(scan: Scan, order_cols: Sequence[str]):
    if scan.op.startswith("last"):
        order = F.when(F.col(scan.src).isNotNull(), F.struct(*order_cols))
        return F.max_by(F.col(scan.src), order).alias(f"_part_{scan.out}")
    if scan.op == "sum_upto":
        return F.sum(F.col(scan.src)).alias(f"_part_{scan.out}")
    return F.max(F.col(scan.src)).alias(f"_part_{scan.out}")


def _running_agg(scan: Scan, w):
    part = F.col(f"_part_{scan.out}")
    if scan.op == "sum_upto":
        return F.sum(part).over(w)
    if scan.op.startswith("last"):
        return F.last(part, ignorenulls=True).over(w)
    return F.max(part).over(w)


def _value(sc: Scan, frame, carried_in):
    src = F.col(sc.src)
    if sc.op.startswith("last"):
        end = -1 if sc.op == "last_before" else 0
        local = F.last(src, ignorenulls=True).over(frame.rowsBetween(Window.unboundedPreceding, end))
        return F.coalesce(local, carried_in).alias(sc.out)
    if sc.op == "max_before":
        local = F.max(src).over(frame.rowsBetween(Window.unboundedPreceding, -1))
    elif sc.op == "max_upto":
        local = F.max(src).over(frame.rowsBetween(Window.unboundedPreceding, 0))
    else:
        local = F.coalesce(F.sum(src).over(frame.rowsBetween(Window.unboundedPreceding, 0)),
                           F.lit(0))
    if sc.op == "sum_upto":
        return (local + F.coalesce(carried_in, F.lit(0))).cast("bigint").alias(sc.out)
    return F.greatest(local, carried_in).cast("bigint").alias(sc.out)


def ordered_scan(df: DataFrame, order_cols: Sequence[str], scans: Sequence[Scan],
                 segment_cols: Sequence[str] = (), keep_cols: Sequence[str] = (),
                 num_ranges: int | None = None) -> DataFrame:
    """Running aggregates over ``order_cols`` within each segment.

    ``order_cols`` must order the rows of a segment without ties.  The
    result has ``segment_cols``, ``order_cols``, ``keep_cols`` and one
    column per scan; it holds one row per input row.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    segment_cols, order_cols = list(segment_cols), list(order_cols)
    keys = segment_cols + order_cols
    srcs = list(dict.fromkeys(s.src for s in scans))
    keep = [c for c in dict.fromkeys(keep_cols) if c not in keys]
    carried = [c for c in srcs if c not in keys and c not in keep]
    narrow = df.select(*keys, *keep, *carried)
    order = [F.col(k).asc_nulls_first() for k in keys]
    # Without a fixed count the range shuffle uses spark.sql.shuffle.partitions
    # and AQE merges neighbouring small ranges, which keeps every range
    # contiguous in key order while sizing ranges to the data.
    by_range = (narrow.repartitionByRange(num_ranges, *order) if num_ranges
                else narrow.repartitionByRange(*order))
    ranged = (by_range
              .sortWithinPartitions(*keys)
              .withColumn(_RANGE, F.spark_partition_id()))
    ranged = materialize(ranged, "ranges")

    partial = ranged.groupBy(_RANGE, *segment_cols).agg(*[_partial_agg(s, order_cols) for s in scans])
    if segment_cols:
        w = Window.partitionBy(*segment_cols).orderBy(_RANGE).rowsBetween(
            Window.unboundedPreceding, -1)
        has_earlier = F.count(F.lit(1)).over(w) > 0
    else:
        w = Window.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
        has_earlier = F.col(_RANGE) > 0
    carry = (partial.select(_RANGE, *segment_cols,
                            *[_running_agg(s, w).alias(_carry_name(s)) for s in scans],
                            has_earlier.alias("_has_earlier"))
             .filter("_has_earlier").drop("_has_earlier"))
    # At most one row per range: only a range's first segment can have
    # started in an earlier range, so the carry table is bounded by the
    # number of ranges and safe to broadcast.
    joined = ranged.join(F.broadcast(carry), on=[_RANGE, *segment_cols], how="left")
    # Inside a range the running aggregate is an ordinary window; its
    # partitions are (range, segment) pieces, never larger than a range.
    inside = Window.partitionBy(_RANGE, *segment_cols).orderBy(*order_cols)
    cols = [F.col(c) for c in keys + keep]
    for sc in scans:
        cols.append(_value(sc, inside, F.col(_carry_name(sc))))
    return joined.select(*cols)
