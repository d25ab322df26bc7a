"""An idempotent, append-only event store keyed by ``event_id``.

Parquet has no primary key, so the key rule is enforced by the writer:
a batch first keeps one row per id (its first in arrival order), then
drops ids the store already holds, then commits what is left as a new
attempt of its batch id (see ``batches``).  A retried batch ignores its
own earlier attempt in the key check, so it commits the same rows again,
which replace the earlier attempt; a repeated batch under a new id finds
all its keys present and appends nothing.  The store reads as the union of
its base snapshot and each batch's committed attempt.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetstream import schema as S
from fleetstream.sinks.batches import BatchFolders

_ORDER = ["arrival_ms", "topic_partition", "log_offset"]


def first_per_key(rows: DataFrame, key: str = "event_id",
                  columns: Sequence[str] = S.STORED_COLUMNS,
                  order_cols: Sequence[str] = _ORDER) -> DataFrame:
    """One row per key: the first in ``order_cols`` order.

    Rows of a routed log say whether their event id is unique; those are taken
    as they are, so only copies are sorted and shuffled.  ``min_by`` combines
    map-side, so a key repeated very many times is reduced in each task before
    the shuffle.
    """
    others = [c for c in columns if c not in (key, S.UNIQUE_ID)]
    if key == "event_id" and S.UNIQUE_ID in rows.columns:
        unique = F.coalesce(F.col(S.UNIQUE_ID), F.lit(False))
        copies = rows.filter(~unique).drop(S.UNIQUE_ID)
        return rows.filter(unique).select(key, *others).unionByName(first_per_key(copies, key, columns, order_cols))
    order = F.struct(*[F.col(c) for c in order_cols])
    picked = rows.groupBy(key).agg(F.min_by(F.struct(*[F.col(c) for c in others]), order)
                                   .alias("_row"))
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in others])


class EventStore:
    """A keyed event store: a read-only base snapshot plus appended batch folders."""

    def __init__(self, spark: SparkSession, root: str, base_paths: Sequence[str] = (),
                 key: str = "event_id"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_paths = list(base_paths)
        self.key = key

    @property
    def batches(self) -> BatchFolders:
        return BatchFolders(self.spark, self.root)

    def batch_ids(self) -> list[int]:
        return self.batches.batch_ids()

    def read(self, exclude_batch: int | None = None) -> DataFrame:
        """The store's content (optionally without one batch's rows)."""
        paths = self.base_paths + self.batches.paths(exclude=exclude_batch)
        if not paths:
            return self.spark.createDataFrame([], S.STORED)
        return self.spark.read.schema(S.STORED).parquet(*paths)

    def read_batch(self, batch_id: int, arrival: bool = False) -> DataFrame:
        """The rows that one batch appended; with ``arrival`` also when and where each arrived, if that was kept."""
        more = [field for field in S.RAW_LOG.fields if arrival and field.name in _ORDER]
        return self.spark.read.schema(StructType([*S.STORED.fields, *more])).parquet(self.batches.latest(batch_id + 1)[1])

    def new_rows(self, rows: DataFrame, exclude_batch: int | None = None, arrival: bool = False) -> DataFrame:
        """The rows a batch would append: first row per absent key."""
        first = first_per_key(rows, self.key, [*S.STORED_COLUMNS, *(_ORDER if arrival else [])])
        if not self.base_paths and not self.batches.paths(exclude=exclude_batch):
            return first
        existing = self.read(exclude_batch).select(self.key)
        # The keys are looked up in memory; a merge join would sort the rows with their payloads.
        return first.join(existing.hint("shuffle_hash"), on=self.key, how="left_anti")

    def insert_if_absent(self, rows: DataFrame, batch_id: int, count: bool = True, arrival: bool = False) -> int | None:
        """Append the batch's rows whose key is absent; returns the rows written.

        ``rows`` carries the six stored columns plus the arrival-order
        columns used to pick the first row per key.  With ``count`` false
        the written rows are not counted (one job less).  With ``arrival``
        the arrival-order columns are kept for ``read_batch``.
        """
        out = self.new_rows(rows, exclude_batch=batch_id, arrival=arrival)
        path = self.batches.write(out, batch_id)
        return self.spark.read.schema(S.STORED).parquet(path).count() if count else None

    def next_batch_id(self) -> int:
        ids = self.batch_ids()
        return (ids[-1] + 1) if ids else 0
