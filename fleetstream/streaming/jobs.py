"""The telemetry job as a Structured Streaming query.

The raw log is read as a stream from its earliest data and every
micro-batch is handled by one ``foreachBatch`` function that routes the
batch with the batch operators and writes all outputs from that one
routed table: the event store (insert-if-absent), dead letters, audit
lines, late events, route-metric increments, per-vehicle counters and
stats lines.

Routes must not depend on where micro-batches start, so the routing state
is carried from batch to batch in small tables kept next to the outputs:

* the greatest event time seen so far (the watermark source);
* the admissions still remembered (``a + ttl`` after the latest arrival);
* the cumulative per-vehicle counters;
* per partition, how far it was received, and the offsets missing so far;
* the records that wait.

Partitions are read at different speeds, and files may hold offsets in any
order.  A record is therefore routed only once every partition has reached
a later arrival time; until then it waits.  What will never come doesn't
hold up the others: offsets that the source doesn't have are no gaps, a
partition that is silent while others get ``idle_ms`` further is ignored,
and so is a missing offset once its own partition is that much further.  If
such a record comes after all, it is routed then.  ``finish`` routes what
still waits when the input has ended.

Batch ``n`` reads the state committed by the latest finished batch before
it and commits its own state and outputs as attempts of batch id ``n``
(see ``sinks.batches``).  A batch that is retried after a failure (Spark
re-runs an uncommitted batch with the same id) commits new attempts that
replace its earlier ones, so nothing is counted or stored twice and
nothing is deleted; Spark's checkpoint keeps the source offsets.
Micro-batch ``n`` writes under the number ``2 n``, and what ``finish`` routes
after it under ``2 n + 1``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetstream import schema as S
from fleetstream.config import DEFAULT, RouteConfig
from fleetstream.operators.metrics import vehicle_stats_lines
from fleetstream.operators.offsets import RANGES, inside_ranges, without_positions
from fleetstream.operators.routing import _assign, duplicate_flags, materialize_events, prepare
from fleetstream.operators.watermark import global_watermark, watermark_source
from fleetstream.plans.jobs import _ok_rows, run_concurrently, side_output_tasks
from fleetstream.plans.routed import is_folder, signature
from fleetstream.session import ensure_checkpoint_dir, materialize, scratch_path, write_parquet
from fleetstream.sinks.batches import BatchFolders
from fleetstream.sinks.store import EventStore
from fleetstream.sources.tables import stream_raw_log, table_path
from fleetstream.streaming.feed import EventFeed
from fleetstream.streaming.hourly import DelayHours, VehicleHours

_RAW_COLUMNS = [f.name for f in S.RAW_LOG.fields]
_NO_END = (1 << 63) - 1
#: Tables carried from one micro-batch to the next.
STATE = {
    "seen": "seen_max bigint",
    "admissions": "vehicle_id string, event_id string, admitted_ms bigint",
    "counters": "vehicle_id string, processed bigint, duplicates bigint, late bigint",
    "progress": "topic_partition int, next_offset bigint, newest_ms bigint",
    "gaps": RANGES,
    "waiting": None,  # decoded records, with the columns of ``prepare``
}


@dataclass
class Progress:
    """How far a partition was received: its next offset is one after the greatest received."""

    next_offset: int
    newest_ms: int | None = None
    #: Its last offset in the source when the job started, if that is known.
    last_known: int | None = None


@dataclass
class StreamJob:
    """One stream job instance: its source, store and output folders.

    The source is a folder with files of the raw log, or any streaming
    DataFrame with its columns, such as ``read_kafka_raw_log`` gives.  A
    folder is looked through at the start, so the job knows which offsets
    there are to wait for.  For a DataFrame, ``starts`` may have the first
    offset of each partition.  Without, a partition is taken to begin at the
    first offset received, and earlier ones are routed when they come.

    ``idle_ms`` is in arrival time; ``None`` waits for silent partitions and
    missing offsets for ever, as a source without any order needs.
    ``consumers`` get each routed batch, the rows that it added to the store
    and its number; they must replace what an earlier run of the number left.
    """

    spark: SparkSession
    source: str | DataFrame
    stored_paths: list[str]
    out_root: str
    config: RouteConfig = DEFAULT
    source_glob: str | None = None
    max_files_per_trigger: int | None = None
    starts: dict[int, int] | None = None
    idle_ms: int | None = DEFAULT.idle_ms
    side_outputs: bool = True
    consumers: Sequence[Callable[[DataFrame, DataFrame, int], object]] = ()
    batches: list[int] = field(default_factory=list)
    #: Whether the input ends with what the source folder has now.
    _ending: bool = False

    # -- folders ------------------------------------------------------------
    @property
    def store(self) -> EventStore:
        return EventStore(self.spark, f"{self.out_root}/store", base_paths=self.stored_paths)

    def _folders(self, name: str) -> BatchFolders:
        return BatchFolders(self.spark, f"{self.out_root}/{name}")

    def _read_state(self, batch_id: int) -> dict[str, DataFrame] | None:
        """The state committed by the latest finished batch before ``batch_id``."""
        latest = self._folders("state").latest(batch_id)
        if latest is None:
            return None
        readers = {name: self.spark.read.schema(schema) if schema else self.spark.read for name, schema in STATE.items()}
        return {name: reader.parquet(f"{latest[1]}/{name}") for name, reader in readers.items()}

    # -- which records are due --------------------------------------------------
    @cached_property
    def _in_source(self) -> dict[int, tuple[int, int | None, int]]:
        """Per partition of the source: its first and last offset, and how many are missing between."""
        if not isinstance(self.source, str):
            return {partition: (first, None, 0) for partition, first in (self.starts or {}).items()}
        rows = self._source_positions().groupBy("topic_partition").agg(
            F.min("log_offset"), F.max("log_offset"), F.count_distinct("log_offset")).collect()
        return {partition: (first, last, last - first + 1 - n) for partition, first, last, n in rows}

    def _source_positions(self) -> DataFrame:
        reader = self.spark.read.schema(S.RAW_LOG)
        if self.source_glob:
            reader = reader.option("pathGlobFilter", self.source_glob)
        return reader.parquet(self.source).select(*S.POSITION, "arrival_ms")

    @cached_property
    def _never_written(self) -> DataFrame | None:
        """Ranges of offsets that the source lacks between others."""
        whole = [(partition, first, last, None) for partition, (first, last, missing) in self._in_source.items() if missing]
        if not whole:
            return None
        ranges = self.spark.createDataFrame(whole, RANGES)
        return materialize(without_positions(ranges, self._source_positions().dropDuplicates(S.POSITION)), "never-written")

    def _receive(self, raw: DataFrame, state: dict[str, DataFrame] | None) -> tuple[DataFrame, dict[int, Progress], DataFrame | None]:
        """New records, decoded and with those that waited; each partition's progress; the missing offsets, if any."""
        progress = {partition: Progress(first, None, last) for partition, (first, last, _) in self._in_source.items()}
        for r in state["progress"].collect() if state else []:
            at = progress.setdefault(r["topic_partition"], Progress(0))
            at.next_offset, at.newest_ms = r["next_offset"], r["newest_ms"]
        gaps = state["gaps"] if state and not state["gaps"].isEmpty() else None
        ranges = self.spark.createDataFrame([(p, at.next_offset, _NO_END, at.newest_ms) for p, at in progress.items()], RANGES)
        starts = F.broadcast(ranges.select("topic_partition", F.col("from_offset").alias("next_offset")))
        raw = raw.join(starts, on="topic_partition", how="left").withColumn("next_offset", F.coalesce("next_offset", F.lit(0)))
        new = raw.filter("log_offset >= next_offset").select(*_RAW_COLUMNS)
        if gaps is not None:
            older = raw.filter("log_offset < next_offset").select(*_RAW_COLUMNS).dropDuplicates(S.POSITION)
            if not older.isEmpty():
                new = new.unionByName(older.join(inside_ranges(older, gaps).select(*S.POSITION), on=S.POSITION, how="left_semi"))
        received = prepare(new)

        dense, oldest = True, None
        for r in received.groupBy("topic_partition").agg(
                F.count(F.lit(1)).alias("n"), F.min("log_offset").alias("first"), F.max("log_offset").alias("last"),
                F.min("arrival_ms").alias("oldest_ms"), F.max("arrival_ms").alias("newest_ms")).collect():
            if r["topic_partition"] not in progress:
                progress[r["topic_partition"]] = Progress(0)
                ranges = ranges.union(self.spark.createDataFrame([(r["topic_partition"], 0, _NO_END, None)], RANGES))
            at = progress[r["topic_partition"]]
            dense &= r["first"] == at.next_offset and r["last"] - r["first"] + 1 == r["n"]
            at.next_offset = max(at.next_offset, r["last"] + 1)
            at.newest_ms = max(r["newest_ms"], at.newest_ms or r["newest_ms"])
            oldest = min(r["oldest_ms"], oldest or r["oldest_ms"])
        for at in progress.values():  # a partition without records so far is where the first of the others began
            at.newest_ms = oldest if at.newest_ms is None else at.newest_ms
        if not dense:
            open_ranges = ranges if gaps is None else ranges.unionByName(gaps)
            gaps = materialize(without_positions(open_ranges, received).filter(F.col("to_offset") < _NO_END), "gaps")
        waiting = [state["waiting"]] if state else []
        return reduce(DataFrame.unionByName, waiting, received), progress, gaps

    def _held_up(self, progress: dict[int, Progress], gaps: DataFrame) -> dict[int, Row]:
        """Per partition with missing offsets that may still come: the time before them, and whether the source has them."""
        if self._never_written is not None:
            gaps = gaps.join(self._never_written, on=["topic_partition", "from_offset", "to_offset"], how="left_anti")
        known = [(p, at.last_known, at.newest_ms) for p, at in progress.items()]
        marks = F.broadcast(self.spark.createDataFrame(known, "topic_partition int, last_known bigint, newest_ms bigint"))
        unread = F.coalesce(F.col("to_offset") <= F.col("last_known"), F.lit(False))
        # Without a known start, what precedes the first record received is not waited for.
        recent = F.lit(self.idle_ms is None) | (F.col("newest_ms") - F.col("before_ms") <= F.lit(self.idle_ms or 0))
        begun = F.col("before_ms").isNotNull() | F.col("topic_partition").isin(list(self._in_source))
        return {r["topic_partition"]: r for r in gaps.join(marks, on="topic_partition").filter(begun & (unread | recent))
                .groupBy("topic_partition").agg(F.min(F.coalesce("before_ms", F.lit(0))).alias("ms"), F.max(unread).alias("unread")).collect()}

    def _due_before(self, progress: dict[int, Progress], gaps: DataFrame | None) -> int | None:
        """All records that arrived before this time have been received, or won't come."""
        newest = max((at.newest_ms for at in progress.values() if at.newest_ms is not None), default=None)
        if newest is None:
            return None
        held, reached = self._held_up(progress, gaps) if gaps is not None else {}, []
        for partition, at in progress.items():
            gap = held.get(partition)
            more = (gap and gap["unread"]) or (at.last_known is not None and at.next_offset <= at.last_known)
            ms = gap["ms"] if gap else at.newest_ms
            if more or self.idle_ms is None or at.newest_ms >= newest - self.idle_ms:
                reached.append(ms)
        return min(reached)

    def _all_read(self, progress: dict[int, Progress], gaps: DataFrame | None) -> bool:
        """Whether everything that the source folder had at the start was received."""
        if not isinstance(self.source, str) or any(at.next_offset <= (at.last_known or -1) for at in progress.values()):
            return False
        return gaps is None or not any(r["unread"] for r in self._held_up(progress, gaps).values())

    # -- the micro-batch ------------------------------------------------------
    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Route what is due after this micro-batch and write all outputs."""
        self._process(batch.select(*_RAW_COLUMNS), 2 * batch_id)
        self.batches.append(batch_id)

    def finish(self) -> None:
        """Route the records that still wait, once the input has ended."""
        latest = self._folders("state").latest(_NO_END)
        if latest is None or self._read_state(_NO_END)["waiting"].isEmpty():
            return
        self._process(self.spark.createDataFrame([], S.RAW_LOG), latest[0] | 1, everything=True)

    def _process(self, raw: DataFrame, batch_id: int, everything: bool = False) -> None:
        spark, cfg = self.spark, self.config
        state = self._read_state(batch_id)
        received, progress, gaps = self._receive(raw, state)
        # With the end of the input, nothing is left to wait for.
        everything = everything or (self._ending and self._all_read(progress, gaps))
        due_before = None if everything else self._due_before(progress, gaps)
        due = F.lit(everything) | F.coalesce(F.col("arrival_ms") < F.lit(due_before).cast("bigint"), F.lit(False))
        prepared = received.filter(due)
        seen_max = state["seen"].first()["seen_max"] if state is not None else None
        prior = state["admissions"] if state is not None else None
        watermarks, flags = run_concurrently(lambda: global_watermark(prepared, cfg, initial_max=seen_max),
                                             lambda: duplicate_flags(prepared, cfg, prior_admissions=prior))
        routed = _assign(prepared, watermarks, flags, cfg)
        routed = materialize_events(routed, f"stream-batch-{batch_id}")

        increments = routed.agg(
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            F.count(F.lit(1)).alias("events_received"),
            F.count_if(F.col("route") == S.OK).alias("events_processed"),
            F.count_if(F.col("route") == S.DUP).alias("events_duplicate"),
            F.count_if(F.col("route") == S.LATE).alias("events_late"),
            F.count_if(F.col("route") == S.DLQ).alias("events_dlq"))
        batch_counts = (routed.filter(F.col("route") != S.DLQ).groupBy("vehicle_id")
                        .agg(F.count_if(F.col("route") == S.OK).alias("processed"),
                             F.count_if(F.col("route") == S.DUP).alias("duplicates"),
                             F.count_if(F.col("route") == S.LATE).alias("late")))
        counters = batch_counts
        if state is not None:
            counters = (state["counters"].unionByName(batch_counts).groupBy("vehicle_id")
                        .agg(F.sum("processed").alias("processed"),
                             F.sum("duplicates").alias("duplicates"),
                             F.sum("late").alias("late")))
        changed = (counters.join(batch_counts.select("vehicle_id"), on="vehicle_id",
                                 how="left_semi")
                   .withColumn("batch_id", F.lit(batch_id).cast("bigint")))

        # The batch's latest arrival and greatest watermark source stay lazy
        # (scalar subqueries), so no job blocks the writes below.
        now = routed.select(F.max("arrival_ms")).scalar()
        batch_max = routed.select(F.max(watermark_source(cfg))).scalar()
        seen = spark.range(1).select(
            F.greatest(batch_max, F.lit(seen_max).cast("bigint")).alias("seen_max"))
        admitted = routed.filter(F.col("route").isin(S.OK, S.LATE)).select(
            "vehicle_id", "event_id", F.col("arrival_ms").alias("admitted_ms"))
        if prior is not None:
            admitted = admitted.unionByName(prior)
        # Ids whose time-to-live ended by the latest arrival are forgotten,
        # before the others are grouped; a batch with no new records (only
        # redeliveries) keeps them all.
        live = (admitted.filter(now.isNull() | (F.col("admitted_ms") + F.lit(cfg.ttl_ms) > now))
                .groupBy("vehicle_id", "event_id").agg(F.max("admitted_ms").alias("admitted_ms")))
        reached = [(p, at.next_offset, at.newest_ms) for p, at in progress.items()]
        new_state = {"seen": seen, "admissions": live, "counters": counters, "waiting": received.filter(~due),
                     "gaps": spark.createDataFrame([], RANGES) if gaps is None else gaps,
                     "progress": spark.createDataFrame(reached, "topic_partition int, next_offset bigint, newest_ms bigint")}

        def write_stats():
            stats = vehicle_stats_lines(
                routed, cfg.stats_every, cfg,
                prior_counts=state["counters"] if state is not None else None)
            return self._folders("stats_lines").write(stats, batch_id)

        def store():
            self.store.insert_if_absent(_ok_rows(routed), batch_id, count=False, arrival=bool(self.consumers))
            if self.consumers:
                added = EventStore(spark, self.store.root).read_batch(batch_id, arrival=True)
                run_concurrently(*[lambda c=consumer: c(routed, added, batch_id) for consumer in self.consumers])

        # The state is committed last: a batch whose state is committed has
        # committed every output, so a restart never skips a half-written one.
        outputs = [*side_output_tasks(routed, self.out_root, batch_id),
                   lambda: self._folders("route_metrics").write(increments, batch_id),
                   lambda: self._folders("vehicle_counters").write(changed, batch_id), write_stats]
        folders = self._folders("state")
        attempt = folders.new_attempt(batch_id)
        tables = [lambda n=name: write_parquet(new_state[n], f"{attempt}/{n}") for name in STATE]
        run_concurrently(store, *(outputs if self.side_outputs else []), *tables)
        folders.commit(attempt)

    # -- running --------------------------------------------------------------
    def stream(self) -> DataFrame:
        if not isinstance(self.source, str):
            return self.source
        return stream_raw_log(self.spark, self.source, self.max_files_per_trigger,
                              self.source_glob)

    def start(self, available_now: bool = True, processing_time: str = "3 seconds") -> StreamingQuery:
        """Start the query; ``available_now`` processes what is there and stops."""
        ensure_checkpoint_dir(self.spark)
        writer = (self.stream().writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", f"{self.out_root}/checkpoint"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime=processing_time)
        return writer.start()

    def run_available(self, finish: bool = True) -> "StreamJob":
        """Process every record available now, then stop.

        With ``finish`` the input is taken as ended; without, records that
        other partitions may still precede wait for the next run.
        """
        self._ending = finish
        query = self.start(available_now=True)
        query.awaitTermination()
        self._ending = False
        if finish:
            self.finish()
        return self

    # -- results --------------------------------------------------------------
    def route_metrics(self) -> DataFrame:
        """Totals over all finished batches (each batch counted once)."""
        inc = self.spark.read.parquet(*self._folders("route_metrics").paths())
        return inc.agg(*[F.sum(c).cast("bigint").alias(c) for c in
                         ("events_received", "events_processed", "events_duplicate",
                          "events_late", "events_dlq")])

    def stats_lines(self) -> DataFrame:
        """Every stats line the stream has emitted."""
        return self.spark.read.parquet(*self._folders("stats_lines").paths())

    def vehicle_counters(self) -> DataFrame:
        """Each vehicle's counters as of the last batch that changed them."""
        rows = self.spark.read.parquet(*self._folders("vehicle_counters").paths())
        latest = rows.groupBy("vehicle_id").agg(
            F.max_by(F.struct("processed", "duplicates", "late"), "batch_id").alias("_c"))
        return latest.select("vehicle_id", F.col("_c.processed").cast("bigint").alias("processed"),
                             F.col("_c.duplicates").cast("bigint").alias("duplicates"),
                             F.col("_c.late").cast("bigint").alias("late"))


_RUNS: dict[tuple, StreamJob] = {}


def _run(spark: SparkSession, data_dir: str, kind: str = "store") -> StreamJob:
    """One stream run of each kind over each state of a data folder's log per session.

    ``store`` runs the whole job on top of the stored events.  The others
    start from an empty store, so that they see every accepted event:
    ``hours`` keeps the hourly tables, and ``feed`` the ordered feed.
    """
    path = table_path(data_dir, "telemetry_log")
    key = (spark.sparkContext.applicationId, path, signature(spark, path), kind)
    job = _RUNS.get(key)
    if job is None:
        # A stream reads folders, so a log in one file is picked out of its folder.
        source, glob = (path, None) if is_folder(spark, path) else (data_dir, path.rsplit("/", 1)[1])
        root = scratch_path(spark, f"stream-{kind}")
        if kind == "store":
            job = StreamJob(spark, source, [table_path(data_dir, "stored_events")], root, source_glob=glob)
        else:
            tables = [EventFeed(spark, f"{root}/feed")] if kind == "feed" else [
                VehicleHours(spark, f"{root}/vehicle_hours"), DelayHours(spark, f"{root}/delay_hours")]
            job = StreamJob(spark, source, [], root, source_glob=glob, side_outputs=False, consumers=tables)
        job.run_available()
        _RUNS[key] = job
    return job


def telemetry_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event store after the stream job has read the whole log."""
    return _run(spark, data_dir).store.read()


def stream_route_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route totals kept by the stream job."""
    return _run(spark, data_dir).route_metrics()


def stream_vehicle_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-vehicle counters kept by the stream job."""
    return _run(spark, data_dir).vehicle_counters()


def stream_vehicle_stats_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stats lines emitted by the stream job."""
    return _run(spark, data_dir).stats_lines()


def vehicle_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's driving and battery readings per hour, kept by the stream job."""
    return _run(spark, data_dir, "hours").consumers[0].read()


def latency_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay percentiles of the last hour, six hours and day at every full hour, kept by the stream job."""
    return _run(spark, data_dir, "hours").consumers[1].percentiles()


def ordered_event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's accepted events in order of event time, and when the stream job released them."""
    return _run(spark, data_dir, "feed").consumers[0].read()
