"""Groups of links whose days have the same shape.

A link's profile is its mean speed in each of the 24 local hours, divided by the mean
of the 24, so fast and slow roads compare. Groups come from k-means: the centres are
``k`` short lists in the plan, and each round is one aggregate over all profiles.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.operators.analytics import local_hour
from roadflow.sources.workspace import StagedTable

#: First centres are chosen among so many profiles; all profiles decide where they end up.
START_PROFILES = 2000
#: Rounds end once no more than one link in so many would still change its group.
SETTLED = 200


def hourly_profiles(readings: DataFrame, offset_hours: int = 9) -> DataFrame:
    """``link_id, profile`` for every link with a finite speed above 0 in all 24 local hours."""
    speed, at = F.col("avg_speed"), F.col("timestamp")
    finite = (speed > 0) & (speed < float("inf")) & (F.abs(at) < float("inf"))
    hours = readings.where(finite).groupBy("link_id", local_hour(offset_hours).alias("hour")).agg(F.avg("avg_speed").alias("speed"))
    days = hours.groupBy("link_id").agg(F.sort_array(F.collect_list(F.struct("hour", "speed"))).alias("hours")).where(
        F.size("hours") == 24)
    mean = F.aggregate("hours.speed", F.lit(0.0), lambda total, x: total + x) / 24
    return days.withColumn("mean", mean).select(
        "link_id", F.transform("hours.speed", lambda x: x / F.col("mean")).alias("profile"))


def _distances(centres: np.ndarray) -> Column:
    """Distance and number of every centre, for each profile."""
    def distance(centre: np.ndarray) -> Column:
        squares = F.zip_with("profile", F.array(*map(F.lit, centre.tolist())), lambda a, b: (a - b) * (a - b))
        return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))

    return F.array(*[F.struct(distance(c).alias("distance"), F.lit(i).alias("group_id")) for i, c in enumerate(centres)])


def _first_centres(profiles: np.ndarray, k: int) -> np.ndarray:
    """Profiles far from each other: each next one with a chance that grows with its squared distance."""
    rng = np.random.default_rng(0)
    chosen = profiles[[rng.integers(len(profiles))]]
    while len(chosen) < k:
        far = ((profiles[:, None] - chosen) ** 2).sum(2).min(1)
        if not far.any():
            return np.concatenate([chosen, np.repeat(chosen[:1], k - len(chosen), 0)])
        chosen = np.concatenate([chosen, profiles[[rng.choice(len(profiles), p=far / far.sum())]]])
    return chosen


def link_pattern_groups(readings: DataFrame, k: int = 4, offset_hours: int = 9) -> DataFrame:
    """``link_id, group_id, distance``: links grouped by the shape of their day.

    ``distance`` is the Euclidean one to the mean profile of the link's group. A group whose
    last link leaves starts anew at the profile farthest from its centre, so that none
    stays empty while there are ``k`` different profiles.
    """
    if k < 1:
        raise ValueError(f"k must be >= 1, got {k}")
    spark = readings.sparkSession
    with StagedTable(spark, "profiles", hourly_profiles(readings, offset_hours)) as profiles:
        start = profiles.orderBy(F.xxhash64("link_id"), "link_id").limit(START_PROFILES).select("profile").collect()
        if not start:
            return spark.createDataFrame([], "link_id string, group_id int, distance double")
        old = centres = _first_centres(np.array([r.profile for r in start]), k)
        while True:
            was, now = F.array_min(_distances(old))["group_id"], _distances(centres)
            placed = profiles.select("profile", was.alias("was"), now.alias("now")).select(
                "profile", "was", F.array_min("now").alias("to"), F.get("now", F.col("was"))["distance"].alias("stay"))
            found = placed.groupBy(F.col("to.group_id").alias("group_id")).agg(
                F.array(*[F.avg(F.get("profile", F.lit(h))) for h in range(24)]).alias("centre"), F.count("*").alias("n"),
                F.count_if(F.col("stay") > F.col("to.distance") + 1e-6).alias("moved"),
                F.max_by(F.struct("to.distance", "profile"), "to.distance").alias("far")).collect()
            held = {r.group_id for r in found}
            far = max((r.far for r in found), key=lambda f: f.distance)
            whole = len(held) == k or not far.distance
            if old is not centres and whole and sum(r.moved for r in found) <= sum(r.n for r in found) // SETTLED:
                break
            old, centres = centres, centres.copy()
            for r in found:
                centres[r.group_id] = r.centre
            for empty in sorted(set(range(k)) - held)[:1]:
                centres[empty] = far.profile
        group = F.array_min(_distances(old))["group_id"]
        placed = profiles.select("link_id", group.alias("group_id"), _distances(centres).alias("all"))
        rows = placed.select("link_id", "group_id", F.get("all", F.col("group_id"))["distance"].alias("distance"))
        return rows.checkpoint()
