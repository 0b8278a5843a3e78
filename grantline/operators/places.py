"""Where invention gathers: grants and inventors around every place."""

from __future__ import annotations

from math import sin

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Radius of the earth in km, taken as a sphere.
EARTH = 6371.0


def near_pairs(positions: DataFrame, km: float) -> DataFrame:
    """Distinct ``(location_id, near_id)`` of places at most ``km`` apart, each place with itself included.

    ``positions`` has ``location_id, latitude, longitude`` in degrees. Points
    are put in space, where the straight distance tells the one along the
    surface, at poles and date line as well. Cubes as wide as the limit then
    hold all that can be near in themselves and the cubes around them.
    """
    limit = 2 * EARTH * sin(km / (2 * EARTH))
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = positions.select(
        "location_id", (EARTH * F.cos(lat) * F.cos(lon)).alias("x"), (EARTH * F.cos(lat) * F.sin(lon)).alias("y"), (EARTH * F.sin(lat)).alias("z")
    )
    cube = [F.floor(F.col(axis) / limit).alias(f"c{axis}") for axis in "xyz"]
    homes = point.select("location_id", "x", "y", "z", *cube)
    others = homes.select(F.col("location_id").alias("near_id"), *[F.col(axis).alias(f"n{axis}") for axis in "xyz"], "cx", "cy", "cz")
    for axis in "xyz":  # a point is looked for in 27 cubes
        homes = homes.withColumn(f"c{axis}", F.explode(F.sequence(F.col(f"c{axis}") - 1, F.col(f"c{axis}") + 1)))
    away = sum((F.col(axis) - F.col(f"n{axis}")) * (F.col(axis) - F.col(f"n{axis}")) for axis in "xyz")
    return homes.join(others, ["cx", "cy", "cz"]).where(away <= limit * limit).select("location_id", "near_id").distinct()


def innovation_hotspots(inventors: DataFrame, locations: DataFrame, km: float = 50.0) -> DataFrame:
    """``(location_id, near_places, own_patent_count, patent_count, inventor_count)`` for every place where inventors live.

    ``locations`` are raw place rows with coordinates; those without a position
    on earth are left out, and a place with several lies at each. The last two
    columns count distinct grants and inventors of the place and all places
    within ``km``. A place's rows are reduced to distinct ids before they are
    sent to the places around it.
    """
    lived = inventors.where("location_id IS NOT NULL")
    on_earth = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    positions = locations.where(on_earth).select("location_id", "latitude", "longitude").distinct()
    pairs = near_pairs(positions.join(lived.select("location_id").distinct(), "location_id", "left_semi"), km)

    def around(column: str) -> DataFrame:
        """Distinct values of ``column`` around each place, and whether the place has them itself."""
        own = lived.where(F.col(column).isNotNull()).select(F.col("location_id").alias("near_id"), column).distinct()
        found = pairs.join(own, "near_id").groupBy("location_id", column)
        return found.agg(F.max(F.col("near_id") == F.col("location_id")).alias("own")).groupBy("location_id")

    counts = pairs.groupBy("location_id").agg((F.count("*") - 1).alias("near_places"))
    patents = around("patent_id").agg(F.count_if("own").alias("own_patent_count"), F.count("*").alias("patent_count"))
    people = around("inventor_id").agg(F.count("*").alias("inventor_count"))
    return counts.join(patents, "location_id", "left").join(people, "location_id", "left").fillna(0)
