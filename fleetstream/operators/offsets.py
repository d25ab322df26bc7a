"""Which offsets of a log's partitions are missing, as ranges.

Ranges are rows ``topic_partition, from_offset, to_offset, before_ms``; the
last is the arrival time of the record before the range, null without one.
Positions meet the ranges in an ordered scan, so neither a large partition
nor many gaps end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.operators.scan import Scan, ordered_scan
from fleetstream.schema import POSITION

RANGES = "topic_partition int, from_offset bigint, to_offset bigint, before_ms bigint"
_RANGE = ["from_offset", "to_offset", "before_ms"]


def inside_ranges(positions: DataFrame, ranges: DataFrame) -> DataFrame:
    """The positions that lie in some range, with that ``range`` and the ``previous`` position inside it.

    ``positions`` has the log position and ``arrival_ms``; ranges don't overlap.
    """
    begins = ranges.select("topic_partition", F.col("from_offset").alias("log_offset"), F.lit(0).alias("kind"),
                           F.struct(*_RANGE).alias("range"))
    rows = positions.select(*POSITION, F.lit(1).alias("kind"), F.struct("log_offset", "arrival_ms").alias("row"))
    both = begins.unionByName(rows, allowMissingColumns=True)
    placed = ordered_scan(both, ["log_offset", "kind"], [Scan("in_range", "range", "last_upto"), Scan("previous", "row", "last_before")],
                          segment_cols=["topic_partition"], keep_cols=["row"])
    held = placed.filter((F.col("kind") == 1) & (F.col("log_offset") <= F.col("in_range.to_offset")))
    previous = F.when(F.col("previous.log_offset") >= F.col("in_range.from_offset"), F.col("previous"))
    return held.select(*POSITION, "row.arrival_ms", F.col("in_range").alias("range"), previous.alias("previous"))


def without_positions(ranges: DataFrame, positions: DataFrame) -> DataFrame:
    """What is left of the ranges when the positions are taken out."""
    held = inside_ranges(positions, ranges)
    between = held.select(
        "topic_partition", F.coalesce(F.col("previous.log_offset") + 1, F.col("range.from_offset")).alias("from_offset"),
        (F.col("log_offset") - 1).alias("to_offset"),
        F.coalesce("previous.arrival_ms", "range.before_ms").alias("before_ms"))
    last = held.groupBy("topic_partition", F.col("range.from_offset").alias("from_offset")).agg(
        F.max("log_offset").alias("last_offset"), F.max("arrival_ms").alias("last_ms"))
    after = ranges.join(last, on=["topic_partition", "from_offset"], how="left").select(
        "topic_partition", F.coalesce(F.col("last_offset") + 1, F.col("from_offset")).alias("from_offset"), "to_offset",
        F.coalesce("last_ms", "before_ms").alias("before_ms"))
    return between.unionByName(after).filter("from_offset <= to_offset")
