"""The upserted table of each vehicle's latest reading per event type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.sinks.batches import BatchFolders

_KEY = ["vehicle_id", "event_type"]
_ROW = ["event_time", "arrival_ms", "event_id", "payload_json"]


class LatestState:
    """One row per (vehicle, event type); each batch commits the whole table anew.

    A retried batch starts from the table before it, so it changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folders = BatchFolders(spark, root)

    def upsert(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Merge the latest readings of a later batch; returns the new table.

        The greater event time wins, and of equal ones the later batch's row.
        """
        earlier = [path for batch, path in sorted(self.folders.committed().items()) if batch < batch_id]
        merged = rows
        if earlier:
            turned = rows.withColumn("_turn", F.lit(1)).unionByName(
                self.spark.read.parquet(earlier[-1]).withColumn("_turn", F.lit(0)))
            best = F.max_by(F.struct(*_ROW), F.struct("event_time", "_turn")).alias("_r")
            merged = turned.groupBy(*_KEY).agg(best).select(*_KEY, "_r.*").select(*rows.columns)
        return self.spark.read.parquet(self.folders.write(merged, batch_id))

    def read(self) -> DataFrame:
        """The table after the last committed batch."""
        return self.spark.read.parquet(self.folders.paths()[-1])
