"""Each vehicle's accepted events in the order of their event time, kept by the stream job.

An event is released once nothing dated at or before it can be accepted any
more, which is when the watermark has passed it by the allowed lateness.
Until then it is held.  What was released never changes, so each micro-batch
appends to the feed.  It commits its part of the feed together with the held
events and each vehicle's count, so a batch that runs again, or a job that
starts again, neither skips nor repeats an event.

Times and numbers are worked out on log positions, which are much shorter
than event ids and payloads; those are joined once, at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.config import DEFAULT, RouteConfig
from fleetstream.operators.history import ARRIVAL
from fleetstream.operators.scan import Scan, ordered_scan
from fleetstream.plans.jobs import run_concurrently
from fleetstream.schema import POSITION
from fleetstream.session import materialize, write_parquet
from fleetstream.sinks.batches import BatchFolders

_ANY_BATCH = (1 << 63) - 1
_EVENT = "event_id string, vehicle_id string, event_time bigint, event_type string, payload_json string"
TABLES = {
    "feed": f"{_EVENT}, seq bigint, released_ms bigint",
    "held": f"{_EVENT}, arrival_ms bigint, topic_partition int, log_offset bigint",
    "counts": "vehicle_id string, released bigint, last_ms bigint",
}
_COLUMNS = ["event_id", "vehicle_id", "seq", "event_time", "event_type", "payload_json", "released_ms"]


class EventFeed:
    """The stored feed below ``root``; the stream job passes it every routed batch."""

    def __init__(self, spark: SparkSession, root: str, config: RouteConfig = DEFAULT):
        self.spark, self.config = spark, config
        self.folders = BatchFolders(spark, root)

    def _read(self, name: str, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], TABLES[name])
        return self.spark.read.schema(TABLES[name]).parquet(*[f"{path}/{name}" for path in paths])

    def _state(self, before: int) -> tuple[DataFrame, DataFrame]:
        """The events held, and each vehicle's count, after the latest batch before this one."""
        latest = self.folders.latest(before)
        paths = [latest[1]] if latest else []
        return self._read("held", paths), self._read("counts", paths)

    def _release_times(self, events: DataFrame, routed: DataFrame) -> DataFrame:
        """``released_ms`` of the events that a record of the batch releases, else null.

        Watermarks and events go through one scan, from the latest to the
        earliest time, so the last watermark before an event is the first
        one to have passed it.
        """
        lateness = self.config.late_threshold_ms
        marks = routed.filter("watermark > 0").groupBy("watermark").agg(F.min("arrival_ms").alias("mark_ms")).select(
            (F.lit(lateness) - F.col("watermark")).alias("back"), F.lit(1).alias("kind"), "mark_ms")
        # A watermark that isn't positive makes nothing late, so it releases nothing.
        waiting = events.select((-F.greatest("event_time", F.lit(-lateness))).alias("back"), F.lit(0).alias("kind"),
                                "vehicle_id", "event_time", *ARRIVAL)
        rows = ordered_scan(waiting.unionByName(marks, allowMissingColumns=True), ["back", "kind", *ARRIVAL],
                            [Scan("released_ms", "mark_ms", "last_before")], keep_cols=["vehicle_id", "event_time"],
                            num_ranges=self.config.scan_ranges)
        return rows.filter("kind = 0").drop("back", "kind")

    def _numbered(self, rows: DataFrame, counts: DataFrame) -> DataFrame:
        """The next numbers of each vehicle for ``rows``, in order of event time."""
        numbers = ordered_scan(rows.withColumn("one", F.lit(1)), ["event_time", *ARRIVAL], [Scan("number", "one", "sum_upto")],
                               segment_cols=["vehicle_id"], keep_cols=["released_ms"], num_ranges=self.config.scan_ranges)
        # A record that was missing for long may arrive after newer ones have released events.
        later = F.when(F.col("released_ms").isNotNull(), F.greatest("released_ms", "last_ms"))
        return numbers.join(counts, on="vehicle_id", how="left").select(
            *POSITION, "vehicle_id", (F.col("number") + F.coalesce("released", F.lit(0))).alias("seq"), later.alias("released_ms"))

    def __call__(self, routed: DataFrame, added: DataFrame, batch_id: int) -> None:
        """Release what the batch's watermarks allow, and hold the other events that it added to the store."""
        held, counts = self._state(batch_id)
        events = held.unionByName(added.select(*held.columns))
        times = materialize(self._release_times(events, routed), "release-times")
        released = materialize(self._numbered(times.filter("released_ms IS NOT NULL"), counts), "released")
        new = released.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("released"), F.max("released_ms").alias("last_ms"))
        # Few events are held, so that their payloads are found without moving all others.
        waiting = materialize(times.filter("released_ms IS NULL").select(*POSITION), "waiting")
        tables = {
            "feed": events.join(released.drop("vehicle_id").hint("shuffle_hash"), on=POSITION),
            "held": events.join(waiting, on=POSITION, how="left_semi"),
            "counts": counts.unionByName(new).groupBy("vehicle_id").agg(F.sum("released").alias("released"), F.max("last_ms").alias("last_ms")),
        }
        attempt = self.folders.new_attempt(batch_id)
        run_concurrently(*[lambda n=name: write_parquet(tables[n].select(*self._read(n, []).columns), f"{attempt}/{n}") for name in TABLES])
        self.folders.commit(attempt)

    def released(self) -> DataFrame:
        """The feed so far."""
        return self._read("feed", self.folders.paths()).select(*_COLUMNS)

    def read(self) -> DataFrame:
        """The feed, followed by the events still held, whose numbers may change."""
        held, counts = self._state(_ANY_BATCH)
        numbers = self._numbered(held.withColumn("released_ms", F.lit(None).cast("bigint")), counts)
        return self.released().unionByName(held.join(numbers.drop("vehicle_id"), on=POSITION).select(*_COLUMNS))
