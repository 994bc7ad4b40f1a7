"""Which ships of the fleet are close to each other."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.merge import BROADCAST_MAX_KEYS
from tidewater.plans.health import great_circle_nm
from tidewater.session import work_dir
from tidewater.sources.tables import materialize

# Level n divides each side of the cube around the earth by 4**n; the finest cells are 200 m wide.
FINEST = 8


def _cell(level: Column, steps: list[Column]) -> Column:
    """One number for a cell, from its level and its place along the three axes."""
    return reduce(lambda key, step: key * (1 << 16) + step, steps, level.cast("long"))


def _step(place: Column, level: Column) -> Column:
    """The cell of a level that holds a place on an axis, which runs from 0 to 1."""
    cells = F.pow(F.lit(4), level)
    return F.least(F.greatest(F.floor(place * cells), F.lit(0)), cells.cast("long") - 1)


def hourly_places(m: DataFrame) -> DataFrame:
    """``hour, ship, latitude, longitude``: the latest position of each ship in each hour.

    Positions out of range and at exactly 0, 0 (a GPS fault) don't count. Names that differ only
    in case or outer spaces are one ship. Places on the 180th meridian and at the poles, which
    have several longitudes, get one.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    valid = F.col("event_ts").isNotNull() & lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0))
    read = m.filter(valid).select(
        F.date_trunc("hour", "event_ts").alias("hour"), F.lower(F.trim("source_id")).alias("ship"),
        "event_ts", "recorded_at", "latitude", "longitude",
    )
    # the greatest of several columns is found by sorting, so only readings of each hour's last time get there
    spark = m.sparkSession
    last = materialize(spark, read.groupBy("hour", "ship").agg(F.max("event_ts").alias("last")), work_dir(spark, "last-times"))
    times = last.select(F.col("ship").alias("_ship"), "last")
    times = F.broadcast(times) if last.count() <= BROADCAST_MAX_KEYS else times.hint("shuffle_hash")
    at_last = read.join(times, (F.col("event_ts") == F.col("last")) & F.col("ship").eqNullSafe(F.col("_ship")), "left_semi")
    latest = at_last.groupBy("hour", "ship").agg(F.max(F.struct("event_ts", "recorded_at", "latitude", "longitude")).alias("p"))
    lat, lon = F.col("p.latitude"), F.col("p.longitude")
    one_longitude = F.when(F.abs(lat) == 90, 0.0).when(lon == -180, 180.0).otherwise(lon)
    return latest.select("hour", "ship", lat.alias("latitude"), one_longitude.alias("longitude"))


def nearest_ships(m: DataFrame) -> DataFrame:
    """Per hour and ship, the nearest other ship and its great-circle distance; NULL if there is none.

    Of ships at the same distance, the first by name counts. Ships are never compared all with
    all. Ships at one spot are settled first. For others, the smallest cell that a ship shares
    with another bounds the distance to its nearest; only cells within that bound are searched,
    so a crowded harbour costs ships far away from it nothing.
    """
    spark = m.sparkSession
    places = materialize(spark, hourly_places(m), work_dir(spark, "nearest-ships"))
    spot = Window.partitionBy("hour", "latitude", "longitude").orderBy("ship")
    whole_spot = spot.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = F.first("ship").over(whole_spot)
    placed = places.withColumns({"leads": first == F.col("ship"), "beside": F.when(first != F.col("ship"), first).otherwise(F.lead("ship").over(spot))})

    phi, theta = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(phi) * F.cos(theta), "y": F.cos(phi) * F.sin(theta), "z": F.sin(phi)}
    level = F.col("level")
    spots = placed.filter("leads").withColumns({k: (v + 1) / 2 for k, v in axes.items()})
    in_cells = spots.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(FINEST)))).withColumn(
        "cell", _cell(level, [_step(F.col(k), level) for k in axes])
    )
    shared = in_cells.groupBy("hour", "cell").agg(F.count(F.lit(1)).alias("spots")).filter("spots > 1").select("hour", "cell")
    bounds = (
        in_cells.filter("beside is null").join(shared, ["hour", "cell"])
        .groupBy("hour", "ship", "latitude", "longitude", *axes).agg(F.max("level").alias("shared"))
        # no farther than the diagonal of the shared cell
        .withColumns({"reach": math.sqrt(3) * 1.000001 * F.pow(F.lit(4), -F.col("shared")), "level": F.greatest(F.col("shared") - 1, F.lit(0))})
    )
    searched = bounds
    for k in axes:
        around = F.sequence(_step(F.col(k) - F.col("reach"), level), _step(F.col(k) + F.col("reach"), level))
        searched = searched.withColumn(f"{k}_step", F.explode(around))
    searched = searched.withColumn("cell", _cell(level, [F.col(f"{k}_step") for k in axes]))
    others = in_cells.select("hour", "cell", F.col("ship").alias("other"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    distance = great_circle_nm(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
    found = (
        searched.join(others, ["hour", "cell"]).filter("ship != other")
        .groupBy("hour", "ship").agg(F.min(F.struct(distance.alias("nm"), "other")).alias("nearest"))
    )
    return placed.join(found, ["hour", "ship"], "left").select(
        "hour", "ship", F.coalesce("beside", "nearest.other").alias("nearest_ship"),
        F.when(F.col("beside").isNotNull(), 0.0).otherwise(F.col("nearest.nm")).alias("distance_nm"),
    )


NEAREST_SHIPS_SQL = """
WITH l AS (SELECT date_trunc('hour', event_ts) AS hour, lower(trim(source_id)) AS ship, latitude AS lat, longitude AS lon
           FROM measurements
           WHERE event_ts IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
             AND NOT (latitude = 0 AND longitude = 0)
           QUALIFY row_number() OVER (PARTITION BY date_trunc('hour', event_ts), lower(trim(source_id)) ORDER BY event_ts DESC, recorded_at DESC, latitude DESC, longitude DESC) = 1),
p AS (SELECT hour, ship, radians(lat) AS phi,
             radians(CASE WHEN abs(lat) = 90 THEN 0 WHEN lon = -180 THEN 180 ELSE lon END) AS theta FROM l),
d AS (SELECT a.hour, a.ship, b.ship AS other,
             CASE WHEN b.ship IS NOT NULL THEN 2 * 3440.065 * asin(sqrt(least(1.0, pow(sin((b.phi - a.phi) / 2), 2)
               + cos(a.phi) * cos(b.phi) * pow(sin((b.theta - a.theta) / 2), 2)))) END AS nm
      FROM p a LEFT JOIN p b ON a.hour = b.hour AND a.ship <> b.ship)
SELECT hour, ship, other AS nearest_ship, nm AS distance_nm FROM d
QUALIFY row_number() OVER (PARTITION BY hour, ship ORDER BY nm, other) = 1
"""
