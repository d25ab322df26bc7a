"""A stored table of totals per key that micro-batches add to.

Keys are dealt to a fixed number of buckets by their hour, so a batch reads
and rewrites only the buckets of the hours that it touches.  Every batch
commits an index that names each bucket's newest files.  A batch that runs
again starts from the index before it, so it counts once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.session import materialize
from fleetstream.sinks.batches import BatchFolders

HOUR_MS = 3_600_000
_ANY_BATCH = (1 << 63) - 1
#: The hours of thirty days.
_BUCKETS = 720


def hour_start(time_ms: str) -> Column:
    return (F.floor(F.col(time_ms) / HOUR_MS) * HOUR_MS).cast("bigint")


class HourlyTotals:
    """Rows of ``schema``; ``keys`` include ``hour_start_ms``, and ``merge`` says how each other column is combined."""

    def __init__(self, spark: SparkSession, root: str, schema: str, merge: dict[str, Callable[[str], Column]]):
        self.spark, self.schema, self.merge = spark, schema, merge
        self.folders = BatchFolders(spark, root)

    def _index(self, before: int) -> dict[int, str]:
        """Each bucket's folder; at most one row per bucket."""
        latest = self.folders.latest(before)
        if latest is None:
            return {}
        return dict(self.spark.read.schema("bucket int, path string").parquet(f"{latest[1]}/index").collect())

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self) -> DataFrame:
        return self._read(list(self._index(_ANY_BATCH).values()))

    def add(self, totals: DataFrame, batch_id: int) -> None:
        """Merge a batch's totals, one row per key, into the hours that they belong to."""
        bucket = F.pmod(F.col("hour_start_ms") / HOUR_MS, F.lit(_BUCKETS)).cast("int")
        totals = materialize(totals, "totals")
        changed = [row[0] for row in totals.select(bucket).distinct().collect()]
        if not changed:
            return
        index = self._index(batch_id)
        earlier = self._read([index[number] for number in changed if number in index])
        keys = [name for name in earlier.columns if name not in self.merge]
        merged = earlier.unionByName(totals).groupBy(*keys).agg(*[how(name).alias(name) for name, how in self.merge.items()])
        attempt = self.folders.new_attempt(batch_id)
        merged.withColumn("bucket", bucket).write.partitionBy("bucket").parquet(f"{attempt}/rows")
        index |= {number: f"{attempt}/rows/bucket={number}" for number in changed}
        self.spark.createDataFrame(list(index.items()), "bucket int, path string").coalesce(1).write.parquet(f"{attempt}/index")
        self.folders.commit(attempt)
