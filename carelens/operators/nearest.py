"""Distances on Earth: the nearest care, care within reach, and facilities far from their neighbours.

Places are points on the unit sphere, cut into cubes whose edge halves from level to level.
If the cube around a region's centre holds a candidate at some level, the nearest one is at
most a cube's diagonal away, hence in the cubes around the centre one level up.  This search runs
on one candidate per finest cube, of which the Earth has a limited number.  It bounds the distance
to the nearest candidate of all, so that each region meets only the candidates of the few cubes
that can hold it, and the result is still exact at any distance.
"""

from __future__ import annotations

from math import asin, floor, log2, pi, sin, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.lexicon import CRITICAL_CAPABILITIES
from ..sources.tables import materialize
from .coverage import district_centroids

EARTH_RADIUS_KM = 6371.0
# The edge is 2 at level 0, whose neighbouring cubes hold the whole sphere, and about 12 km at level 10.
LEVELS = 11
# No two places in a finest cube are farther apart; the last factor covers rounding.
CUBE_KM = 2 * EARTH_RADIUS_KM * asin(sqrt(3) * 2.0 ** (2 - LEVELS) / 2) * 1.001


def _on_earth() -> Column:
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def _cube(level: Column, steps: tuple[Column, ...] = ()) -> Column:
    """The cube of the row's coordinates at a level, moved by ``steps`` cubes along x, y and z."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    steps = steps or (F.lit(0),) * 3
    return F.struct(*[(F.floor(axis * F.pow(F.lit(2.0), level - 1)) + step).alias(name)
                      for name, axis, step in zip("xyz", axes, steps)])


def _distance_km() -> Column:
    """Great-circle distance between (latitude, longitude) and (to_latitude, to_longitude)."""
    lat, to_lat = F.radians("latitude"), F.radians("to_latitude")
    half = (F.pow(F.sin((to_lat - lat) / 2), 2) + F.cos(lat) * F.cos(to_lat)
            * F.pow(F.sin(F.radians(F.col("to_longitude") - F.col("longitude")) / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _around(level: Column) -> Column:
    """The cube of the row's coordinates and all that touch it, one per row."""
    steps = (-1, 0, 1)
    return F.explode(F.array(*[_cube(level, (F.lit(x), F.lit(y), F.lit(z))) for x in steps for y in steps for z in steps]))


def _nearest(places: DataFrame, candidates: DataFrame, key: list[str], match: str) -> DataFrame:
    """For every place the nearest candidate that is equal in ``match``, as ``key`` and ``found`` (``km``, ``best``).

    Both tables have ``match``, ``latitude`` and ``longitude``; of candidates at one distance the
    least ``best`` is taken.  Places without any candidate are left out.
    """
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level")
    points = candidates.select(match, "best", _cube(F.lit(LEVELS - 1)).alias("home"), F.col("latitude").alias("to_latitude"),
                               F.col("longitude").alias("to_longitude"))
    # One candidate stands for all of its finest cube.
    homes = candidates.groupBy(match, _cube(F.lit(LEVELS - 1)).alias("home")).agg(
        F.min("latitude").alias("south"), F.min_by("longitude", F.struct("latitude", "longitude")).alias("longitude"))
    homes = homes.withColumnRenamed("south", "latitude")
    cubes = materialize(homes.select("*", levels).withColumn("cube", _cube(F.col("level"))))
    held = cubes.select(match, "level", "cube").distinct()
    finest = (places.select("*", levels).withColumn("cube", _cube(F.col("level")))
              .join(held, [match, "level", "cube"]).groupBy(*key).agg(F.max("level").alias("finest")))
    there = cubes.select(match, "level", "cube", "home", F.col("latitude").alias("to_latitude"),
                         F.col("longitude").alias("to_longitude"))

    def around(searched):
        return searched.withColumn("cube", _around(F.col("level"))).join(there, [match, "level", "cube"])

    first = around(places.join(finest, key, "left").withColumn("level", F.greatest(F.coalesce("finest", F.lit(0)) - 1, F.lit(0))))
    within = first.groupBy(*key).agg((F.min(_distance_km()) + CUBE_KM).alias("within"))
    chord = 2 * F.sin(F.least(F.col("within") / EARTH_RADIUS_KM, F.lit(pi)) / 2)
    reach = F.least(F.greatest(F.floor(1 - F.log2(chord)), F.lit(0)), F.lit(LEVELS - 1)).cast("int")
    near = (around(places.join(within, key).withColumn("level", reach)).where(_distance_km() <= F.col("within"))
            .select(*{*key, match, "latitude", "longitude"}, "home"))
    return near.join(points, [match, "home"]).groupBy(*key).agg(F.min(F.struct(_distance_km().alias("km"), "best")).alias("found"))


def nearest_care(deserts: DataFrame, trust: DataFrame) -> DataFrame:
    """Every desert row with a known centre, and the nearest record that has the capability.

    Ties go to the higher trust score, then the smaller id.  Without any such record the last
    three columns are null.  Centres and records with coordinates that are not on Earth are left out.
    """
    claims = F.array_intersect("matched_capabilities", F.array(*map(F.lit, CRITICAL_CAPABILITIES)))
    best = F.min(F.struct((-F.col("trust_score")).alias("below"), "unique_id")).alias("best")
    candidates = materialize(
        trust.where(_on_earth()).select("unique_id", "trust_score", "latitude", "longitude", F.explode(claims).alias("capability"))
        .groupBy("capability", "latitude", "longitude").agg(best))
    centres = district_centroids(trust).where(_on_earth()).select("state", "district", "latitude", "longitude")
    regions = materialize(deserts.where("status <> 'covered'").select("state", "district", "capability", "status")
                          .join(centres, ["state", "district"]))

    key = ["state", "district", "capability"]
    found = _nearest(regions, candidates, key, "capability")
    return regions.join(found, key, "left").select(
        *key, "status", F.col("found.best.unique_id").alias("unique_id"),
        (-F.col("found.best.below")).alias("trust_score"), F.col("found.km").alias("distance_km"))


def _reach_level(radius_km: float) -> int:
    """The finest level at which all places within ``radius_km`` lie in the cubes around a place."""
    chord = 2 * sin(min(radius_km / EARTH_RADIUS_KM, pi) / 2)
    return max(0, floor(1 - log2(chord)))


def care_access(trust: DataFrame, radius_km: float = 50.0) -> DataFrame:
    """How well every district reaches each critical capability, across district borders.

    Each record that has the capability is shared among all districts whose centre lies within
    ``radius_km``, in proportion to their located records; ``access`` is the sum of a district's
    shares, so districts that compete for the same facilities score lower.  ``n_suppliers`` counts
    the records within reach.  Records and centres that are not on Earth are left out.
    """
    critical = F.array(*map(F.lit, CRITICAL_CAPABILITIES))
    centres = materialize(district_centroids(trust).where(_on_earth()).select(
        "state", "district", "latitude", "longitude", F.col("n_geolocated_facilities").alias("weight")))
    # Records at one place reach the same districts, so places are matched, not records.
    numbers = [f"n{i}" for i in range(len(CRITICAL_CAPABILITIES))]
    claimed = [F.count_if(F.array_contains("matched_capabilities", c)).alias(n) for c, n in zip(CRITICAL_CAPABILITIES, numbers)]
    level = F.lit(_reach_level(radius_km))
    place = ["cube", "to_latitude", "to_longitude"]
    places = (trust.where(_on_earth() & F.arrays_overlap("matched_capabilities", critical))
              .groupBy("latitude", "longitude").agg(*claimed)
              .select(_cube(level).alias("cube"), F.col("latitude").alias("to_latitude"), F.col("longitude").alias("to_longitude"), *numbers))
    around = centres.withColumn("cube", _around(level))

    def reached(places):
        return around.join(places, "cube").where(_distance_km() <= radius_km)

    # A place meets all its districts in one task, so both sums are taken there and no pair is moved.
    shared = materialize(reached(places).groupBy(*place, *numbers).agg(F.sum("weight").alias("demand")))
    sums = reached(shared).groupBy("state", "district").agg(*[
        F.struct(F.sum(n).alias("n_suppliers"), F.sum(F.col(n) / F.col("demand")).alias("access")).alias(n) for n in numbers])
    scores = sums.select("state", "district", F.inline(F.array(*[
        F.struct(F.lit(c).alias("capability"), F.col(n)["n_suppliers"].alias("n_suppliers"), F.col(n)["access"].alias("access"))
        for c, n in zip(CRITICAL_CAPABILITIES, numbers)])))
    return (centres.select("state", "district", F.explode(critical).alias("capability"))
            .join(scores, ["state", "district", "capability"], "left")
            .select("state", "district", "capability", F.coalesce("n_suppliers", F.lit(0)).alias("n_suppliers"),
                    F.coalesce("access", F.lit(0.0)).alias("access")))


def misplaced_facilities(located: DataFrame, radius_km: float = 50.0, min_neighbours: int = 3) -> DataFrame:
    """Places of facilities that lie far from where the others of their postcode are.

    ``located`` has ``unique_id``, ``pincode``, ``latitude`` and ``longitude``.  A place is central if
    at least ``min_neighbours`` other facilities of its postcode have a place within ``radius_km``.
    Returns every place farther than that from all central ones of its postcode, with the distance to
    the nearest.  Postcodes without a central place give no rows, and repeated rows change nothing.

    Where a small cube holds enough facilities of one postcode, all of them are central without
    measuring; only places in thinly filled cubes are compared with those around them.
    """
    point = ["unique_id", "pincode", "latitude", "longitude"]
    level = _reach_level(radius_km)
    # Two levels finer, a cube's edge is less than half the radius, and its diagonal less than all of it.
    points = materialize(located.where(_on_earth() & F.col("pincode").isNotNull()).select(*point).distinct()
                         .withColumn("home", _cube(F.lit(level + 2))))
    crowds = points.groupBy("pincode", "home").agg(F.count_distinct("unique_id").alias("n_ids"))
    points = materialize(points.join(crowds, ["pincode", "home"]))
    full = F.col("n_ids") > min_neighbours
    others = points.select(F.col("unique_id").alias("other"), "pincode", _cube(F.lit(level)).alias("cube"),
                           F.col("latitude").alias("to_latitude"), F.col("longitude").alias("to_longitude"))
    near = (points.where(~full).select(*point, _around(F.lit(level)).alias("cube")).join(others, ["pincode", "cube"])
            .where((F.col("other") != F.col("unique_id")) & (_distance_km() <= radius_km))
            .groupBy(*point).agg(F.count_distinct("other").alias("n_near")).where(F.col("n_near") >= min_neighbours))
    thin = points.where(~full).select(*point)
    central = materialize(points.where(full).select(*point).unionByName(near.select(*point)))
    lone = materialize(thin.join(near.select(*point), point, "left_anti"))
    centres = central.groupBy("pincode", "latitude", "longitude").agg(F.min("unique_id").alias("best"))
    return (_nearest(lone, centres, point, "pincode").select(*point, F.col("found.km").alias("distance_km"))
            .where(F.col("distance_km") > radius_km))
