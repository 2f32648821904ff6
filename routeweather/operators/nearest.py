"""Nearest stations on the globe, found through a grid of cells that widens.

A point is first compared with the stations in its own cell and the eight around
it.  If the nearest of them is closer than anything outside can be, it is the
answer; only the other points go on to cells of twice the width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeweather.workspace import ensure_checkpoint_dir

EARTH_RADIUS_KM = 6371.0
# Cells around the globe in the first round, about 156 km wide at the equator.
FIRST_CELLS = 256


def distance_km(lat_a: Column, long_a: Column, lat_b: Column, long_b: Column) -> Column:
    """Great-circle distance of two places in degrees."""
    lat_a, long_a, lat_b, long_b = (F.radians(c) for c in (lat_a, long_a, lat_b, long_b))
    half = F.pow(F.sin((lat_a - lat_b) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((long_a - long_b) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _place(cells: int) -> tuple[Column, Column]:
    """Column and row of a place in a grid of `cells` columns; columns go on beyond 180 degrees."""
    width = 360 / cells
    column = F.pmod(F.floor((F.col("long") + 180) / width), F.lit(cells))
    return column, F.floor((F.col("lat") + 90) / width)


def _certain_km(cells: int) -> Column:
    """How far from a place the nearest point outside its nine cells is at least."""
    if cells <= 2:
        return F.lit(float("inf"))
    width = F.radians(F.lit(360.0 / cells))
    sideways = F.asin(F.cos(F.radians("lat")) * F.sin(width))
    return EARTH_RADIUS_KM * F.least(width, sideways) * (1 - 1e-9)


def nearest_of_day(points: DataFrame, stations: DataFrame) -> DataFrame:
    """uid, date, donor, distance_km: the nearest other station of the same date for every point.

    Both have the columns uid, date, long and lat.  Of stations at the same distance
    the one with the smaller uid is taken; points of a date without another station,
    and those without coordinates, have no row.
    """
    ensure_checkpoint_dir(points.sparkSession)
    located = F.col("long").isNotNull() & F.col("lat").isNotNull()
    given = stations.where(located)
    days = given.groupBy("date").agg(F.count_distinct("uid").alias("_n"), F.min("uid").alias("_first"))
    left = points.where(located).join(days, "date").where((F.col("_n") > 1) | (F.col("_first") != F.col("uid")))
    left = left.select("uid", "date", "long", "lat").checkpoint()
    found = []
    cells = FIRST_CELLS
    while not left.isEmpty():
        column, row = _place(cells)
        around = [F.struct(F.pmod(column + i, F.lit(cells)).alias("x"), (row + j).alias("y")) for i in (-1, 0, 1) for j in (-1, 0, 1)]
        asked = left.withColumn("cell", F.explode(F.array_distinct(F.array(*around))))
        donors = given.select(
            "date", F.struct(column.alias("x"), row.alias("y")).alias("cell"),
            F.col("uid").alias("donor"), F.col("long").alias("_long"), F.col("lat").alias("_lat"),
        )
        hit = F.struct(distance_km(F.col("lat"), F.col("long"), F.col("_lat"), F.col("_long")).alias("km"), "donor")
        near = asked.join(donors, ["date", "cell"]).where(F.col("uid") != F.col("donor")).groupBy("uid", "date").agg(F.min(hit).alias("hit"))
        compared = left.join(near, ["uid", "date"], "left").withColumn(
            "certain", F.coalesce(F.col("hit.km") < _certain_km(cells), F.lit(False))
        ).checkpoint()
        found.append(compared.where("certain").select("uid", "date", F.col("hit.donor").alias("donor"), F.col("hit.km").alias("distance_km")))
        left = compared.where(~F.col("certain")).select("uid", "date", "long", "lat")
        cells //= 2
    none = left.select("uid", "date", F.lit(None).cast("long").alias("donor"), F.lit(None).cast("double").alias("distance_km"))
    for part in found:
        none = none.unionByName(part)
    return none
