"""What vehicles did over time, from their accepted readings in event-time order.

Every accepted event counts once (its first OK record), and the events of a
vehicle are ordered by event time, ties by arrival.  The reports are ordered
scans, so a vehicle that sends a large share of the log is split across
tasks, and a reading that arrives late still lands in its place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstream.config import DEFAULT, RouteConfig
from fleetstream.functions import variant as V
from fleetstream.operators.scan import Scan, ordered_scan
from fleetstream.schema import OK, UNIQUE_ID
from fleetstream.sinks.store import first_per_key

ARRIVAL = ["arrival_ms", "topic_partition", "log_offset"]
#: Order of one vehicle's events.
_ORDER = ["event_time", *ARRIVAL]
EARTH_RADIUS_KM = 6371.0


def _number(name: str) -> Column:
    return V.number_at(F.col("payload"), f"$.{name}").alias(name)


def _reading(event_type: str, *fields: Column) -> Column:
    """The fields as one struct for events of exactly this type, else null.

    The struct is there even if all of its fields are null, so a reading
    without a field hides earlier ones that had it.
    """
    return F.when(F.col("event_type") == F.lit(event_type), F.struct(*fields))


def accepted_readings(routed: DataFrame, *more: Column) -> DataFrame:
    """Each accepted event once, with its ``location``, ``battery`` or ``speed`` reading and ``more`` columns.

    The readings are taken before the first record of each id is picked, so
    whole payloads are not shuffled.
    """
    time = F.col("event_time")
    rows = routed.filter(F.col("route") == F.lit(OK)).select(
        "event_id", "vehicle_id", "event_type", *_ORDER,
        _reading("LOCATION", _number("latitude"), _number("longitude"), time).alias("location"),
        _reading("BATTERY", _number("soc_percent"), V.boolean_at(F.col("payload"), "$.charging").alias("charging"),
                 _number("temperature_c"), time).alias("battery"),
        _reading("SPEED", _number("speed_kmh"), time).alias("speed"), *more, UNIQUE_ID)
    return first_per_key(rows, columns=rows.columns)


def vehicle_state_history(routed: DataFrame, config: RouteConfig = DEFAULT) -> DataFrame:
    """Per accepted event, its vehicle's last position, charge and speed up to that moment."""
    kinds = ["location", "battery", "speed"]
    rows = ordered_scan(accepted_readings(routed), _ORDER, [Scan(f"last_{kind}", kind, "last_upto") for kind in kinds],
                        segment_cols=["vehicle_id"], keep_cols=["event_id", "event_type"], num_ranges=config.scan_ranges)
    return rows.select(
        "event_id", "vehicle_id", "event_type", "event_time",
        "last_location.latitude", "last_location.longitude", F.col("last_location.event_time").alias("location_time"),
        "last_battery.soc_percent", "last_battery.charging", F.col("last_battery.event_time").alias("battery_time"),
        "last_speed.speed_kmh", F.col("last_speed.event_time").alias("speed_time"))


def charging_sessions(routed: DataFrame, config: RouteConfig = DEFAULT) -> DataFrame:
    """Unbroken runs of charging per vehicle, with their duration and the charge gained.

    A run is named by the number of readings without charging before it.
    Tasks find the parts of a run that they hold, and the parts are merged.
    """
    readings = accepted_readings(routed).select("event_id", "vehicle_id", *_ORDER, "battery.soc_percent", "battery.charging")
    readings = readings.filter(F.col("charging").isNotNull()).withColumn("pause", F.when(F.col("charging"), 0).otherwise(1))
    runs = ordered_scan(readings, _ORDER, [Scan("run", "pause", "sum_upto")], segment_cols=["vehicle_id"],
                        keep_cols=["event_id", "soc_percent", "charging"], num_ranges=config.scan_ranges)
    ends, order = F.struct("event_id", "event_time", "soc_percent"), F.struct(*_ORDER)
    sessions = runs.filter("charging").groupBy("vehicle_id", "run").agg(
        F.min_by(ends, order).alias("start"), F.max_by(ends, order).alias("end"), F.count(F.lit(1)).alias("readings"))
    return sessions.select(
        F.col("start.event_id").alias("start_event_id"), "vehicle_id", F.col("start.event_time").alias("start_ms"),
        F.col("end.event_time").alias("end_ms"), "readings", F.col("start.soc_percent").alias("start_soc_percent"),
        F.col("end.soc_percent").alias("end_soc_percent"),
        (F.col("end.soc_percent") - F.col("start.soc_percent")).alias("gained_percent"))


def great_circle_km(latitude_a: Column, longitude_a: Column, latitude_b: Column, longitude_b: Column) -> Column:
    """Distance between two places in degrees, on a sphere (haversine formula)."""
    a, b = F.radians(latitude_a), F.radians(latitude_b)
    half_chord = F.sin((b - a) / 2) ** 2 + F.cos(a) * F.cos(b) * F.sin(F.radians(longitude_b - longitude_a) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half_chord, F.lit(1.0))))


def place_on_globe() -> Column:
    """The ``location`` reading, or null where its coordinates are missing or impossible."""
    on_globe = F.col("location.latitude").between(-90, 90) & F.col("location.longitude").between(-180, 180)
    return F.when(on_globe, F.col("location"))


def vehicle_trips(routed: DataFrame, pause_ms: int = 300_000, config: RouteConfig = DEFAULT) -> DataFrame:
    """Runs of positions at most ``pause_ms`` apart, with their distance and top speed.

    Positions off the globe are skipped.  Speed readings go through the same
    scans: each gets the number of the trip that began last, at its own time
    at the latest, and counts if that trip lasted until then.
    """
    rows = accepted_readings(routed).select("event_id", "vehicle_id", *_ORDER, place_on_globe().alias("place"), "speed.speed_kmh")
    rows = rows.filter("place IS NOT NULL OR speed_kmh IS NOT NULL").withColumn("kind", F.when(F.col("place").isNull(), 1).otherwise(0))
    order = ["event_time", "kind", *ARRIVAL]  # speeds follow the positions of the same time
    kept = ["event_id", "place", "speed_kmh"]
    rows = ordered_scan(rows, order, [Scan("before", "place", "last_before")], segment_cols=["vehicle_id"],
                        keep_cols=kept, num_ranges=config.scan_ranges)
    goes_on = F.coalesce(F.col("event_time") - F.col("before.event_time") <= pause_ms, F.lit(False))
    step = great_circle_km(F.col("before.latitude"), F.col("before.longitude"), F.col("place.latitude"), F.col("place.longitude"))
    rows = rows.withColumn("begins", F.when((F.col("kind") == 0) & ~goes_on, 1)).withColumn("km", F.when(goes_on, step))
    rows = ordered_scan(rows, order, [Scan("trip", "begins", "sum_upto")], segment_cols=["vehicle_id"],
                        keep_cols=["event_id", "speed_kmh", "km"], num_ranges=config.scan_ranges)
    trips = rows.filter("kind = 0").groupBy("vehicle_id", "trip").agg(
        F.min_by("event_id", F.struct(*order)).alias("start_event_id"), F.min("event_time").alias("start_ms"),
        F.max("event_time").alias("end_ms"), F.count(F.lit(1)).alias("positions"),
        F.coalesce(F.sum("km"), F.lit(0.0)).alias("distance_km"))
    speeds = rows.filter("kind = 1").select("vehicle_id", "trip", "event_time", "speed_kmh")
    fastest = (speeds.join(trips.select("vehicle_id", "trip", "end_ms"), on=["vehicle_id", "trip"])
               .filter("event_time <= end_ms").groupBy("vehicle_id", "trip").agg(F.max("speed_kmh").alias("max_speed_kmh")))
    return trips.join(fastest, on=["vehicle_id", "trip"], how="left").select(
        "start_event_id", "vehicle_id", "start_ms", "end_ms", "positions", "distance_km", "max_speed_kmh")
