"""The nearest other store of every store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.geo import parse_coordinates
from tillwright.plans.stores import type_store_snapshot
from tillwright.plans.tables import read_table
from tillwright.session import materialize

EARTH_KM = 6371.0
#: Stores nearer than this are one site, and distances that differ by less are equal.
SITE_KM = 0.001
#: How far the first search looks, and how much farther each next one.
FIRST_KM, GROWTH = 1.0, 4


def own_positions(stores: DataFrame) -> DataFrame:
    """``(store_id, latitude, longitude)`` of typed stores whose position is a place on Earth."""
    placed = stores.select("store_id", parse_coordinates("demographics").alias("p")).select("store_id", "p.*")
    return placed.where("latitude between -90 and 90 and longitude between -180 and 180")


def distance_km(a: str, b: str) -> Column:
    """The great circle between two positions, exact for near ones too."""
    lat_a, lat_b = F.radians(f"{a}.latitude"), F.radians(f"{b}.latitude")
    across = F.radians(F.col(f"{a}.longitude") - F.col(f"{b}.longitude"))
    half = F.pow(F.sin((lat_a - lat_b) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(across / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _cells(positions: DataFrame, edge: float, around: bool) -> DataFrame:
    """The cubes of a grid through the Earth that hold each position, or all that touch these."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    places = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    cells = positions.withColumns({axis: F.floor(place * EARTH_KM / edge) for axis, place in places.items()})
    for axis in places if around else ():
        cells = cells.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    return cells


def nearest(positions: DataFrame) -> DataFrame:
    """``(store_id, nearest_store_id, distance_km)`` of every position; null where there is no other
    site. Of stores about equally near, the least id is taken.

    Each search looks at the cubes round a store; whatever lies within a cube's edge is in them, so a
    nearest store found within that distance is the true one (a straight line is no longer than the
    way on the surface). Stores that found none look again
    in larger cubes, until these hold the whole Earth.
    """
    places = materialize(positions.groupBy("latitude", "longitude").agg(F.min("store_id").alias("least_id")), "places")
    waiting, found, reach = places, [], FIRST_KM
    while True:
        last = reach >= 2 * EARTH_KM
        near = _cells(waiting, reach, True).alias("a").join(_cells(places, reach, False).alias("b"), ["x", "y", "z"]).select(
            F.col("a.latitude").alias("latitude"), F.col("a.longitude").alias("longitude"), F.col("b.least_id").alias("other"), distance_km("a", "b").alias("km")
        ).where((F.col("km") >= SITE_KM) & (F.lit(last) | (F.col("km") <= reach)))
        closest = near.groupBy("latitude", "longitude").agg(F.min("km").alias("least_km"))
        chosen = near.join(closest, ["latitude", "longitude"]).where(F.col("km") <= F.col("least_km") + SITE_KM)
        picked = chosen.groupBy("latitude", "longitude").agg(F.min(F.struct("other", "km")).alias("pick"), F.min("least_km").alias("least_km"))
        # Equally near stores just beyond the reach may have a smaller id.
        sure = picked.where(F.lit(last) | (F.col("least_km") + SITE_KM <= reach))
        found.append(materialize(sure.select("latitude", "longitude", "pick"), "nearest"))
        waiting = materialize(waiting.join(found[-1], ["latitude", "longitude"], "left_anti"), "waiting")
        if last or waiting.isEmpty():
            break
        reach *= GROWTH
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return positions.join(every, ["latitude", "longitude"], "left").select(
        "store_id", F.col("pick.other").alias("nearest_store_id"), F.col("pick.km").alias("distance_km")
    )


def nearest_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nearest(materialize(own_positions(type_store_snapshot(read_table(spark, tables_dir, "store_rows"))), "positions"))

