"""The routed log of a data folder, materialised once per session.

Many reports read the same routed table.  Routing a log snapshot is a
pure function of its files and the thresholds, so the routed table is
written once to the checkpoint folder and shared by every report that
asks for the same snapshot and thresholds in this session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetstream.config import DEFAULT, RouteConfig
from fleetstream.operators.routing import materialize_events, prepare, route_events
from fleetstream.sources.tables import read_raw_log, table_path

_CACHE: dict[tuple, DataFrame] = {}


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is a folder of files rather than one file."""
    fs, p = _file_system(spark, path)
    return fs.getFileStatus(p).isDirectory()


def signature(spark: SparkSession, path: str) -> tuple:
    """Changes whenever the table's files do."""
    fs, p = _file_system(spark, path)
    summary = fs.getContentSummary(p)
    status = fs.getFileStatus(p)
    return (summary.getLength(), summary.getFileCount(), status.getModificationTime())


def _memo(spark: SparkSession, kind: str, path: str, config: RouteConfig, build) -> DataFrame:
    key = (spark.sparkContext.applicationId, kind, path, signature(spark, path), config)
    hit = _CACHE.get(key)
    if hit is None:
        hit = build()
        _CACHE[key] = hit
    return hit


def prepared_log(spark: SparkSession, data_dir: str, config: RouteConfig = DEFAULT) -> DataFrame:
    """Decoded records of ``telemetry_log``, one per position, with dead-letter reasons."""
    path = table_path(data_dir, "telemetry_log")
    return _memo(spark, "prepared", path, config,
                 lambda: prepare(read_raw_log(spark, path, distinct=False)))


def routed_log(spark: SparkSession, data_dir: str, config: RouteConfig = DEFAULT) -> DataFrame:
    """``route_events`` over ``telemetry_log``, materialised in the checkpoint folder."""
    path = table_path(data_dir, "telemetry_log")

    def build():
        prepared = prepared_log(spark, data_dir, config)
        return materialize_events(route_events(prepared, config, prepared=True), "routed")

    return _memo(spark, "routed", path, config, build)
