"""Per-batch output folders with atomic commits and no deletes.

Every write of a batch goes to a fresh attempt folder
``<root>/batch=<id>/attempt=<stamp>`` and is committed by creating an empty
marker file ``<root>/batch=<id>/_commit=<stamp>`` once the write has
finished.  Readers take, per batch id, the newest committed attempt.  A
retried batch therefore replaces its earlier output atomically when its
own commit lands; a retry that fails half-way leaves the earlier commit in
force; and nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_BATCH = "batch="
_ATTEMPT = "attempt="
_COMMIT = "_commit="


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


class BatchFolders:
    """The committed per-batch outputs below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def batch_dir(self, batch_id: int) -> str:
        return f"{self.root}/{_BATCH}{batch_id}"

    def new_attempt(self, batch_id: int) -> str:
        # Stamps sort by time first, so the newest commit is the greatest name.
        stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        return f"{self.batch_dir(batch_id)}/{_ATTEMPT}{stamp}"

    def commit(self, attempt_path: str) -> None:
        parent, name = attempt_path.rsplit("/", 1)
        fs, marker, _ = _jvm_fs(self.spark, f"{parent}/{_COMMIT}{name[len(_ATTEMPT):]}")
        fs.create(marker, False).close()

    def write(self, df: DataFrame, batch_id: int, fmt: str = "parquet",
              partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new attempt of ``batch_id`` and commit it."""
        path = self.new_attempt(batch_id)
        writer = df.write.mode("errorifexists").format(fmt)
        if fmt == "parquet":
            writer = writer.option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        self.commit(path)
        return path

    def latest(self, before: int) -> tuple[int, str] | None:
        """The newest committed batch below ``before`` and its folder.

        The root is listed once and then only the newest batches are looked
        into, so the cost hardly grows with the number of batches.
        """
        fs, root, _ = _jvm_fs(self.spark, self.root)
        if not fs.exists(root):
            return None
        names = [status.getPath().getName() for status in fs.listStatus(root)]
        for batch_id in sorted((int(n[len(_BATCH):]) for n in names if n.startswith(_BATCH)), reverse=True):
            path = self._newest_attempt(fs, batch_id) if batch_id < before else None
            if path:
                return batch_id, path
        return None

    def _newest_attempt(self, fs, batch_id: int) -> str | None:
        folder = self.batch_dir(batch_id)
        names = [s.getPath().getName() for s in fs.listStatus(_jvm_fs(self.spark, folder)[1])]
        stamps = [name[len(_COMMIT):] for name in names if name.startswith(_COMMIT)]
        return f"{folder}/{_ATTEMPT}{max(stamps)}" if stamps else None

    def committed(self) -> dict[int, str]:
        """Per batch id, the folder of its newest committed attempt."""
        fs, root, _ = _jvm_fs(self.spark, self.root)
        if not fs.exists(root):
            return {}
        names = [status.getPath().getName() for status in fs.listStatus(root)]
        found = {int(name[len(_BATCH):]): None for name in names if name.startswith(_BATCH)}
        found = {batch_id: self._newest_attempt(fs, batch_id) for batch_id in found}
        return {batch_id: path for batch_id, path in found.items() if path}

    def paths(self, exclude: int | None = None) -> list[str]:
        return [p for b, p in sorted(self.committed().items()) if b != exclude]

    def batch_ids(self) -> list[int]:
        return sorted(self.committed())
