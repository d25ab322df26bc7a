"""Hourly tables that the stream job keeps current: vehicle readings and delivery delays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream import schema as S
from fleetstream.functions import variant as V
from fleetstream.sinks.totals import HOUR_MS, HourlyTotals, hour_start

#: Items that a quantile sketch keeps; ranks are then within one percent.
SKETCH_SIZE = 800
QUANTILES = {"p50_ms": 0.50, "p95_ms": 0.95, "p99_ms": 0.99}


class VehicleHours:
    """Events, speeds, charge and battery temperature per vehicle and hour of event time."""

    SCHEMA = ("vehicle_id string, hour_start_ms bigint, events bigint, speeds bigint, speed_sum double, "
              "max_speed_kmh double, min_soc_percent double, max_temperature_c double")

    def __init__(self, spark: SparkSession, root: str):
        merge = dict.fromkeys(["events", "speeds", "speed_sum"], F.sum)
        self.table = HourlyTotals(spark, root, self.SCHEMA, merge | {
            "max_speed_kmh": F.max, "min_soc_percent": F.min, "max_temperature_c": F.max})

    def __call__(self, routed: DataFrame, added: DataFrame, batch_id: int) -> None:
        """Count the events that a batch added to the store."""
        payload = F.try_parse_json("payload_json")

        def field(event_type: str, name: str) -> Column:
            return F.when(F.col("event_type") == event_type, V.number_at(payload, f"$.{name}")).alias(name)

        readings = added.select("vehicle_id", hour_start("event_time").alias("hour_start_ms"), field("SPEED", "speed_kmh"),
                                field("BATTERY", "soc_percent"), field("BATTERY", "temperature_c"))
        self.table.add(readings.groupBy("vehicle_id", "hour_start_ms").agg(
            F.count(F.lit(1)).alias("events"), F.count("speed_kmh").alias("speeds"), F.sum("speed_kmh").alias("speed_sum"),
            F.max("speed_kmh").alias("max_speed_kmh"), F.min("soc_percent").alias("min_soc_percent"),
            F.max("temperature_c").alias("max_temperature_c")), batch_id)

    def read(self) -> DataFrame:
        average = F.when(F.col("speeds") > 0, F.col("speed_sum") / F.col("speeds"))
        return self.table.read().select("vehicle_id", "hour_start_ms", "events", average.alias("avg_speed_kmh"),
                                        "max_speed_kmh", "min_soc_percent", "max_temperature_c")


class DelayHours:
    """Delays from event time to arrival per event type and hour of arrival, as mergeable quantile sketches."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = HourlyTotals(spark, root, "event_type string, hour_start_ms bigint, records bigint, delays binary",
                                  {"records": F.sum, "delays": F.kll_merge_agg_bigint})

    def __call__(self, routed: DataFrame, added: DataFrame, batch_id: int) -> None:
        """Summarise the delays of a batch's records that are no dead letters."""
        delay = F.col("arrival_ms") - F.col("event_time")
        rows = routed.filter(F.col("route") != S.DLQ).select("event_type", hour_start("arrival_ms").alias("hour_start_ms"), delay.alias("delay"))
        self.table.add(rows.groupBy("event_type", "hour_start_ms").agg(
            F.count(F.lit(1)).alias("records"), F.kll_sketch_agg_bigint("delay", F.lit(SKETCH_SIZE)).alias("delays")), batch_id)

    def percentiles(self, spans: tuple[int, ...] = (1, 6, 24)) -> DataFrame:
        """Percentiles of the last hours before every full hour, from the stored sketches."""
        hours = self.table.read()
        last = hours.agg(F.max("hour_start_ms")).scalar() + HOUR_MS
        spanned = hours.withColumn("hours", F.explode(F.array(*map(F.lit, spans))))
        ends = F.sequence(F.col("hour_start_ms") + HOUR_MS, F.least(last, F.col("hour_start_ms") + HOUR_MS * F.col("hours")), F.lit(HOUR_MS))
        merged = spanned.withColumn("hour_end_ms", F.explode(ends)).groupBy("event_type", "hour_end_ms", "hours").agg(
            F.sum("records").alias("records"), F.kll_merge_agg_bigint("delays").alias("delays"))
        return merged.select("event_type", "hour_end_ms", "hours", "records", *[
            F.kll_sketch_get_quantile_bigint("delays", F.lit(rank)).alias(name) for name, rank in QUANTILES.items()])
