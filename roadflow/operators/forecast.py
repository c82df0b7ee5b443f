"""Short-term speed forecasts per link from the stored history.

The forecast for an hour is the link's typical speed at that local hour of
day (its hour-of-day profile) plus the link's current deviation from that
profile, measured over its most recent hours and fading with each step ahead.
Everything is computed from aggregates: hourly means per link, a 24-slot
profile per link, and one level per link.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.operators.analytics import finite_speed, timed
from roadflow.sources.workspace import StagedTable


def _local_hour(hour_start, offset_hours: int):
    return F.pmod(F.floor((hour_start + 3600 * offset_hours) / 3600), F.lit(24)).cast("int")


def hourly_speeds(readings: DataFrame) -> DataFrame:
    """``link_id, hour_start, hour_mean`` of the finite speeds of every clock hour."""
    return (timed(readings).withColumn("s", finite_speed()).filter(F.col("s").isNotNull())
            .groupBy("link_id", (F.floor(F.col("timestamp") / 3600) * 3600).cast("bigint").alias("hour_start"))
            .agg(F.avg("s").alias("hour_mean")))


def speed_forecast(readings: DataFrame, now: float, horizon: int = 4, level_hours: int = 24,
                   damping: float = 0.5, offset_hours: int = 9) -> DataFrame:
    """Forecast speed of every link for the ``horizon`` clock hours from ``now`` on.

    Learns from readings before ``now`` only. A link that was silent for the last
    ``level_hours`` hours gets its typical speeds.
    """
    past = readings.where(F.col("timestamp") < F.lit(float(now)))
    return forecast_from(hourly_speeds(past), now, horizon, level_hours, damping, offset_hours)


def forecast_from(hourly: DataFrame, now: float, horizon: int = 4, level_hours: int = 24,
                  damping: float = 0.5, offset_hours: int = 9) -> DataFrame:
    """``speed_forecast`` from a table of ``hourly_speeds`` that holds none from ``now`` on."""
    start = int(now // 3600) * 3600
    hourly = hourly.withColumn("hod", _local_hour(F.col("hour_start"), offset_hours))
    profile = hourly.groupBy("link_id", "hod").agg(F.avg("hour_mean").alias("profile_speed"))
    overall = hourly.groupBy("link_id").agg(
        F.avg("hour_mean").alias("overall_speed"),
        F.count(F.lit(1)).alias("basis_hours"))
    recent = (hourly.filter(F.col("hour_start") >= start - 3600 * level_hours)
              .join(profile, ["link_id", "hod"])
              .groupBy("link_id")
              .agg(F.avg(F.col("hour_mean") - F.col("profile_speed")).alias("level")))
    steps = (overall.join(recent, "link_id", "left")
             .select("link_id", "overall_speed", "basis_hours",
                     F.coalesce(F.col("level"), F.lit(0.0)).alias("level"),
                     F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
             .withColumn("hour_start", (F.lit(start) + (F.col("step") - 1) * 3600).cast("bigint"))
             .withColumn("hod", _local_hour(F.col("hour_start"), offset_hours)))
    out = steps.join(profile, ["link_id", "hod"], "left")
    base = F.coalesce(F.col("profile_speed"), F.col("overall_speed"))
    return out.select(
        "link_id", "step", "hour_start",
        (base + F.col("level") * F.pow(F.lit(damping), F.col("step"))).alias("forecast_speed"),
        base.alias("profile_speed"), "level", "basis_hours")


def forecast_backtest(readings: DataFrame, first_day: datetime.date, last_day: datetime.date,
                      offset_hours: int = 9) -> DataFrame:
    """Past days forecast at their start (UTC), beside the speeds then measured.

    One row per link and clock hour with a speed above 0, if the link has any from before
    that day. ``baseline`` is the link's mean speed until then. Readings are added up by
    hour once; every day then learns from the hours before it.
    """
    fine = readings.where((F.abs("timestamp") < float("inf")) & (F.col("avg_speed") > 0) & (F.col("avg_speed") < float("inf")))
    hours = fine.groupBy("link_id", (F.floor(F.col("timestamp") / 3600) * 3600).cast("bigint").alias("hour_start")).agg(
        F.avg("avg_speed").alias("hour_mean"), F.sum("avg_speed").alias("total"), F.count("*").alias("n"))
    with StagedTable(readings.sparkSession, "backtest", hours) as hourly:
        found = None
        for day in range((last_day - first_day).days + 1):
            start = (first_day - datetime.date(1970, 1, 1)).days * 86400 + day * 86400
            past = hourly.where(F.col("hour_start") < start)
            mean = past.groupBy("link_id").agg((F.sum("total") / F.sum("n")).alias("baseline"))
            speeds = forecast_from(past, start, 24, offset_hours=offset_hours).select(
                "link_id", "hour_start", F.greatest("forecast_speed", F.col("profile_speed") / 10).alias("forecast"))
            measured = hourly.where(F.col("hour_start").between(start, start + 86399)).select(
                "link_id", "hour_start", F.col("hour_mean").alias("actual"))
            rows = measured.join(mean, "link_id").join(speeds, ["link_id", "hour_start"]).select(
                "link_id", "hour_start", "actual", "baseline", "forecast")
            found = rows if found is None else found.union(rows)
        if found is None:
            raise ValueError(f"no day from {first_day} to {last_day}")
        return found.checkpoint()
