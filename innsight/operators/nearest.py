"""The nearest station of each hotel, exact on the sphere.

Points are placed on the unit sphere in space, where the nearest by straight line
is also the nearest by great circle, and where neither the poles nor the 180th
meridian is a border.  Space is cut into cubes of several sizes, each four times
as wide as the next, and every cube with stations names one of them.  The search goes
from large cubes to small ones.  At each size a hotel keeps only the cubes that begin no
farther away than the nearest station named so far.  So it looks at a few cubes of each
size, and at the stations in the last few, however far away or crowded they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.session import stored

EARTH_RADIUS_KM = 6371.0
#: Cubes of size k are 4 / 4**k wide: an eighth of the sphere at 0, about 400 m at the last.
SIZES = 9
AXES = ("__x", "__y", "__z")
POINT = ("id", "latitude", "longitude")


def usable_points(df: DataFrame, lat: str, lng: str) -> DataFrame:
    """Rows whose coordinates are numbers in range."""
    ok = lambda column, bound: ~F.isnan(column) & F.col(column).between(-bound, bound)
    return df.where(ok(lat, 90) & ok(lng, 180))


def _in_space(df: DataFrame, lat: str, lng: str) -> DataFrame:
    """``df`` with ``__x``, ``__y`` and ``__z``: its points on the unit sphere."""
    la, lo = F.radians(lat), F.radians(lng)
    return df.select("*", (F.cos(la) * F.cos(lo)).alias("__x"), (F.cos(la) * F.sin(lo)).alias("__y"), F.sin(la).alias("__z"))


def _cube(axes: list[Column], size: int) -> Column:
    """The name of the cube of a size that a point lies in."""
    return F.concat_ws(":", *[F.floor(axis * F.lit(4.0 ** (size - 1))) for axis in axes])


def _total(terms: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, terms)


def _cube_tree(stations: DataFrame) -> DataFrame:
    """(size, cube, parent, station) for every cube from size 1 on that has stations; one of them stands for it."""
    axes = [F.col(axis) for axis in AXES]
    levels = F.array(*[F.struct(F.lit(k).alias("size"), _cube(axes, k).alias("cube"), _cube(axes, k - 1).alias("parent")) for k in range(1, SIZES)])
    return (stations.select(F.struct("lat", "lng", *AXES).alias("station"), F.explode(levels).alias("at"))
            .groupBy("at.size", "at.cube", "at.parent").agg(F.min("station").alias("station")))


def nearest_stations(hotels: DataFrame, stations: DataFrame) -> DataFrame:
    """Each distinct (id, latitude, longitude) of ``hotels`` with the nearest (lat,
    lng) of ``stations`` and the distance in kilometres, to the millimetre; ties to the smallest lat,
    then lng.

    Points without usable coordinates are left out on both sides.  Without any
    station there are no rows."""
    h = _in_space(usable_points(hotels.select(*POINT), "latitude", "longitude").distinct(), "latitude", "longitude")
    s = stored(_in_space(usable_points(stations.select("lat", "lng"), "lat", "lng").distinct(), "lat", "lng"), "stations")
    tree = stored(_cube_tree(s), "station-cubes")

    squared = lambda station: _total([(F.col(axis) - F.col(f"{station}.{axis}")) ** 2 for axis in AXES])
    octants = [f"{x}:{y}:{z}" for x in (-1, 0) for y in (-1, 0) for z in (-1, 0)]
    search = h.withColumns({"__cube": F.explode(F.array(*map(F.lit, octants))), "__bound": F.lit(16.0)})
    for size in range(1, SIZES):
        cubes = tree.where(F.col("size") == size).select("cube", "parent", "station")
        width = 4.0 ** (1 - size)
        corner = [F.split("cube", ":")[i].cast("double") * width for i in range(3)]
        outside = [F.greatest(low - F.col(axis), F.col(axis) - low - width, F.lit(0.0)) for low, axis in zip(corner, AXES)]
        named = F.min(squared("station")).over(Window.partitionBy(*POINT))
        search = (search.join(cubes, F.col("__cube") == F.col("parent")).withColumn("__bound", F.least("__bound", named))
                  .where(_total([d ** 2 for d in outside]) <= F.col("__bound") + 1e-15)
                  .select(*POINT, *AXES, F.col("cube").alias("__cube"), "__bound"))
    held = s.select(_cube([F.col(axis) for axis in AXES], SIZES - 1).alias("cube"), F.struct("lat", "lng", *AXES).alias("station"))
    best = F.min(F.struct(F.sqrt(squared("station")).alias("chord"), "station.lat", "station.lng")).alias("__best")
    km = 2 * EARTH_RADIUS_KM * F.asin(F.least(F.col("__best.chord") / 2, F.lit(1.0)))
    return (search.join(held, F.col("__cube") == F.col("cube")).groupBy(*POINT).agg(best)
            .select(*POINT, F.col("__best.lat").alias("station_lat"), F.col("__best.lng").alias("station_lng"),
                    F.round(km, 6).alias("distance_km")))
