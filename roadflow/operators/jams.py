"""Traffic jams: from the first clearly slow reading of a link until it flows again.

A jam opens with a reading below one speed and ends before the first one that is at or
above a higher speed, or that comes too long after the reading before it. So a link's
readings fall into stretches, each begun by such a reading, and a stretch holds at most one
jam: from its first slow reading to its end.

Stretches can be put together from shorter ones. ``_joined`` does so three times with the
same rules: readings to the stretches of an hour, those to the stretches of a day, and those
to jams. No task sorts more than an hour of a link's readings, and a reading that comes
late changes the stretches of its own day only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.operators.analytics import finite_speed
from roadflow.operators.joins import join_per_key

#: A stretch; ``flows`` tells if its first reading ends any jam before it, the ``jam_`` columns are null without
#: a jam, and no reading of the link lies between a ``first`` or ``last`` stretch and that end of its hour or day.
STRETCH = [
    T.StructField("link_id", T.StringType()), T.StructField("start", T.DoubleType()), T.StructField("end", T.DoubleType()),
    T.StructField("flows", T.BooleanType()), T.StructField("readings", T.LongType()), T.StructField("slowest", T.DoubleType()),
    T.StructField("jam_start", T.DoubleType()), T.StructField("jam_readings", T.LongType()),
    T.StructField("jam_slowest", T.DoubleType()), T.StructField("first", T.BooleanType()), T.StructField("last", T.BooleanType())]


def usual_speeds(history: DataFrame) -> DataFrame:
    """Mean speed of every link over its readings with a finite time and a finite speed above 0."""
    return _usable(history).groupBy("link_id").agg(F.avg("avg_speed").alias("usual_speed"))


def _usable(readings: DataFrame) -> DataFrame:
    return readings.where((finite_speed() > 0) & (F.abs("timestamp") < float("inf")))


def _joined(stretches: DataFrame, keys: list[str], max_gap: float) -> DataFrame:
    """Join the stretches that follow each other within ``keys``; keep those with a jam and the first ones."""
    by_time = Window.partitionBy(*keys).orderBy("start")
    before = F.lag(F.struct("end", "last")).over(by_time)
    continues = F.col("first") & ~F.col("flows") & before["last"] & (F.col("start") - before["end"] <= max_gap)
    parts = stretches.select(
        "*", F.when(continues, 0).otherwise(1).alias("begins"), (before.isNull() & F.col("first")).alias("is_first"),
        (F.lead("start").over(by_time).isNull() & F.col("last")).alias("is_last")).withColumn(
        "number", F.sum("begins").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    earlier = Window.partitionBy(*keys, "number").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    # A jam that is open already takes in the whole of the next part.
    parts = parts.withColumn("open", F.min("jam_start").over(earlier).isNotNull())
    return parts.groupBy(*keys, "number").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("flows", "start").alias("flows"),
        F.sum("readings").alias("readings"), F.min("slowest").alias("slowest"), F.min("jam_start").alias("jam_start"),
        F.sum(F.when(F.col("open"), F.col("readings")).otherwise(F.col("jam_readings"))).alias("jam_readings"),
        F.min(F.when(F.col("open"), F.col("slowest")).otherwise(F.col("jam_slowest"))).alias("jam_slowest"),
        F.bool_or("is_first").alias("first"), F.bool_or("is_last").alias("last")).where(
        F.col("jam_start").isNotNull() | F.col("first")).drop("number")


def day_stretches(readings: DataFrame, usual: DataFrame, start_share: float, end_share: float, max_gap: float) -> DataFrame:
    """The stretches of each link and UTC day that matter for jams; few rows beside the readings.

    ``readings`` has one row per link and time. Links without a usual speed are left out.
    """
    at, speed = F.col("timestamp"), F.col("avg_speed")
    slow = speed < start_share * F.col("usual_speed")
    single = join_per_key(_usable(readings), usual, "link_id").select(
        "link_id", F.floor(at / 86400).alias("day"), F.floor(at / 3600).alias("hour"), at.alias("start"), at.alias("end"),
        (speed >= end_share * F.col("usual_speed")).alias("flows"), F.lit(1).cast("long").alias("readings"),
        speed.alias("slowest"), F.when(slow, at).alias("jam_start"), F.when(slow, 1).cast("long").alias("jam_readings"),
        F.when(slow, speed).alias("jam_slowest"), F.lit(True).alias("first"), F.lit(True).alias("last"))
    hours = _joined(single, ["link_id", "day", "hour"], max_gap)
    return _joined(hours, ["link_id", "day"], max_gap).select(*[f.name for f in STRETCH])


def jams(stretches: DataFrame, max_gap: float) -> DataFrame:
    """One row per jam, from the stretches of all days."""
    return _joined(stretches, ["link_id"], max_gap).where(F.col("jam_start").isNotNull()).select(
        "link_id", "jam_start", F.col("end").alias("jam_end"), F.col("jam_readings").alias("readings"),
        F.col("jam_slowest").alias("min_speed"))
