"""Which vehicles were nearest to a serious fault when it happened.

A position holds from its own time until the vehicle's next one, for ten
minutes at most.  So each vehicle has one place at any moment, and a fault
asks for the nearest places that hold at its time.

Faults and places meet in a join on time and space.  Time is cut into blocks
of one tick, two ticks, four and so on: the span of a place is made up of a
few blocks, and a fault looks up the one block of each size around its time.
Space is cut into cubes, which have no poles and no date line.  The search
starts close by, and only faults with too few vehicles in reach go on to
larger cubes.  Few places are compared that way, even if one vehicle reports
many times a second or most vehicles are in one city.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstream.config import DEFAULT, RouteConfig
from fleetstream.functions import variant as V
from fleetstream.operators.history import ARRIVAL, EARTH_RADIUS_KM, accepted_readings, great_circle_km, place_on_globe
from fleetstream.operators.scan import Scan, ordered_scan
from fleetstream.session import materialize

#: A position older than this says nothing about where a vehicle is.
MAX_AGE_MS = 600_000
#: How far each step of the search reaches; the last one has no bound.
REACH_KM = (0.5, 4.0, 32.0, 256.0, None)
#: A tick has 2 ** 10 milliseconds.
_TICK_BITS = 10


def _block(tick: Column, level: int) -> Column:
    """The name of the block of ``2 ** level`` ticks that a tick number at that level stands for."""
    return tick * 64 + level


def _levels(max_age_ms: int) -> range:
    return range(((max_age_ms >> _TICK_BITS) + 2).bit_length())


def blocks_of_span(start_ms: Column, end_ms: Column, max_age_ms: int) -> Column:
    """The fewest blocks that make up the ticks from ``start_ms`` until before ``end_ms``."""
    first, after, blocks = F.shiftright(start_ms, _TICK_BITS), F.shiftright(end_ms - 1, _TICK_BITS) + 1, []
    for level in _levels(max_age_ms):
        low, high = F.shiftright(first + ((1 << level) - 1), level), F.shiftright(after, level)
        # Blocks of the next size start at even numbers, so an odd one at either end stays.
        blocks.append(F.when((low < high) & (low.bitwiseAND(1) == 1), _block(low, level)))
        blocks.append(F.when((low < high) & (high.bitwiseAND(1) == 1), _block(high - 1, level)))
    return F.array_compact(F.array(*blocks))


def blocks_around(time_ms: Column, max_age_ms: int) -> Column:
    """The block of each size that a moment lies in."""
    return F.array(*[_block(F.shiftright(time_ms, _TICK_BITS + level), level) for level in _levels(max_age_ms)])


def _with_coordinates(rows: DataFrame) -> DataFrame:
    """The place as ``x, y, z`` in km from the centre of the earth."""
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    return rows.withColumns({"x": EARTH_RADIUS_KM * F.cos(latitude) * F.cos(longitude),
                             "y": EARTH_RADIUS_KM * F.cos(latitude) * F.sin(longitude), "z": EARTH_RADIUS_KM * F.sin(latitude)})


def _cubes(reach_km: float | None, around: bool) -> Column:
    """The cube of a place, or with ``around`` the eight that hold all within reach of it."""
    if reach_km is None:
        return F.array(F.array(*[F.lit(0).cast("bigint")] * 3))
    edge = 2.001 * reach_km
    lowest = [F.floor((F.col(axis) - (reach_km if around else 0)) / edge) for axis in "xyz"]
    corners = range(8 if around else 1)
    return F.array(*[F.array(*[low + (corner >> axis & 1) for axis, low in enumerate(lowest)]) for corner in corners])


def nearest_places(wanted: DataFrame, places: DataFrame, count: int, max_age_ms: int = MAX_AGE_MS) -> DataFrame:
    """The ``count`` other vehicles nearest to each wanted place at its time, or all if there are fewer.

    ``wanted`` has ``event_id, vehicle_id, event_time, latitude, longitude``,
    and ``places`` has ``vehicle_id, latitude, longitude, from_ms, to_ms``
    with spans that don't overlap within a vehicle.  Gives ``event_id, rank,
    helper_vehicle_id, distance_km``; equal distances are ranked by vehicle.
    """
    wanted = _with_coordinates(wanted).withColumn("blocks", blocks_around(F.col("event_time"), max_age_ms))
    places = _with_coordinates(places).select(
        F.col("vehicle_id").alias("helper_vehicle_id"), F.col("latitude").alias("_latitude"), F.col("longitude").alias("_longitude"),
        "from_ms", "to_ms", "x", "y", "z", F.explode(blocks_of_span(F.col("from_ms"), F.col("to_ms"), max_age_ms)).alias("block"))
    nearest_first = Window.partitionBy("event_id").orderBy("distance_km", "helper_vehicle_id")
    found = []
    for reach_km in REACH_KM:
        asked = wanted.withColumn("block", F.explode("blocks")).withColumn("cube", F.explode(_cubes(reach_km, around=True))).drop("x", "y", "z")
        pairs = asked.join(places.withColumn("cube", _cubes(reach_km, around=False)[0]), on=["block", "cube"]).filter(
            "helper_vehicle_id <> vehicle_id AND from_ms <= event_time AND event_time < to_ms")
        pairs = pairs.select("event_id", "helper_vehicle_id", great_circle_km(
            F.col("latitude"), F.col("longitude"), F.col("_latitude"), F.col("_longitude")).alias("distance_km"))
        if reach_km is not None:  # farther ones may have others before them in cubes that were not looked up
            pairs = pairs.filter(F.col("distance_km") <= reach_km)
        ranked = materialize(pairs.withColumn("rank", F.row_number().over(nearest_first)).filter(F.col("rank") <= count), "nearest")
        if reach_km is None:
            found.append(ranked)
            break
        complete = ranked.filter(F.col("rank") == count).select("event_id")
        found.append(ranked.join(complete, on="event_id", how="left_semi"))
        wanted = materialize(wanted.join(complete, on="event_id", how="left_anti"), "wanted")
        if wanted.isEmpty():
            break
    return reduce(DataFrame.unionByName, found).select("event_id", "rank", "helper_vehicle_id", "distance_km")


def breakdown_helpers(routed: DataFrame, count: int = 3, max_age_ms: int = MAX_AGE_MS, config: RouteConfig = DEFAULT) -> DataFrame:
    """The nearest other vehicles for each accepted fault of high or critical severity.

    A fault without a known place or without helpers has one row of rank 0.
    """
    code, severity = (V.string_at(F.col("payload"), f"$.{name}") for name in ("code", "severity"))
    serious = (F.col("event_type") == "DIAGNOSTIC") & severity.rlike(r"(?i)\A(high|critical)\z")
    rows = accepted_readings(routed, F.when(serious, F.struct(code.alias("code"))).alias("fault")).select(
        # Only faults are looked up by their id, and most rows are positions.
        F.when(F.col("fault").isNotNull(), F.col("event_id")).alias("event_id"),
        "vehicle_id", "event_time", *ARRIVAL, place_on_globe().alias("place"), "fault")
    rows = rows.filter("place IS NOT NULL OR fault IS NOT NULL").withColumn("kind", F.when(F.col("place").isNull(), 1).otherwise(0))
    order = ["event_time", "kind", *ARRIVAL]  # faults follow the positions of the same time
    rows = materialize(ordered_scan(rows, order, [Scan("before", "place", "last_before")], segment_cols=["vehicle_id"],
                                    keep_cols=["event_id", "place", "fault"], num_ranges=config.scan_ranges), "places")

    followed = rows.filter("kind = 0 AND before IS NOT NULL").select("vehicle_id", "before", F.col("event_time").alias("next_ms"))
    newest = rows.filter("kind = 0").groupBy("vehicle_id").agg(F.max_by("place", F.struct(*order)).alias("before"))
    outdated = F.try_add(F.col("before.event_time"), F.lit(max_age_ms + 1))
    places = followed.unionByName(newest, allowMissingColumns=True).select(
        "vehicle_id", "before.latitude", "before.longitude", F.col("before.event_time").alias("from_ms"),
        F.least("next_ms", outdated).alias("to_ms")).filter("from_ms < to_ms")

    faults = rows.filter("kind = 1").select("event_id", "vehicle_id", "event_time", "fault.code", "before")
    recent = F.try_subtract(F.col("event_time"), F.col("before.event_time")) <= max_age_ms
    placed = faults.filter(recent).select("event_id", "vehicle_id", "event_time", "before.latitude", "before.longitude")
    return faults.join(nearest_places(placed, places, count, max_age_ms), on="event_id", how="left").select(
        F.col("event_id").alias("fault_event_id"), F.coalesce("rank", F.lit(0)).alias("rank"), "vehicle_id", "event_time", "code",
        "helper_vehicle_id", "distance_km")
