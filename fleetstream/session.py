"""Session helpers: sensible defaults and a reliable checkpoint folder."""

from __future__ import annotations

import tempfile
import threading
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "fleetstream", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or fetch a session with the settings the operators assume.

    Times are epoch milliseconds, so the session time zone is pinned to
    UTC; AQE stays on so joins can switch to broadcast at run time when a
    side turns out small, and skewed shuffle partitions are split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, setting one if unset.

    On a cluster the folder comes from ``spark.checkpoint.dir`` and must be
    shared storage.  Only when nothing is configured (a local session) is a
    fresh local folder created.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        configured = tempfile.mkdtemp(prefix="fleetstream-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint folder for job outputs."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/fleetstream-{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


_SHREDDING = "spark.sql.variant.writeShredding.enabled"
_write_lock = threading.Lock()


@contextmanager
def _variant_unshredded(spark: SparkSession):
    """Write VARIANT columns whole rather than shredded into typed columns.

    Shredding infers one type per payload field from a sample of rows, and
    a JSON integer stored in a field inferred as decimal reads back as a
    decimal; the typed views tell integers from fractions, so the exact
    encoding is kept.
    """
    with _write_lock:
        before = spark.conf.get(_SHREDDING, None)
        spark.conf.set(_SHREDDING, "false")
        try:
            yield
        finally:
            if before is None:
                spark.conf.unset(_SHREDDING)
            else:
                spark.conf.set(_SHREDDING, before)


def write_parquet(df, path: str) -> None:
    """Write a new Parquet folder; VARIANT columns come back exactly as they were.

    Event ids are random hexadecimal text, which takes half the room with zstd.
    """
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if any(field.dataType.typeName() == "variant" for field in df.schema):
        with _variant_unshredded(df.sparkSession):
            writer.parquet(path)
    else:
        writer.parquet(path)


def materialize(df, name: str):
    """Write ``df`` as Parquet into a new folder below the checkpoint folder and read it back.

    This cuts the lineage like a reliable checkpoint, survives lost
    executors, and, unlike an RDD checkpoint, stores columns: later readers
    load only the columns they use.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    write_parquet(df, path)
    return spark.read.parquet(path)
