"""Forecasts judged on held-out hours against a per-link mean baseline."""

import math

from pyspark.sql import functions as F

from roadflow.operators import analytics, forecast
from roadflow.sources import tables


def test_forecast_beats_link_mean_on_held_out_hours(spark, sf001):
    readings = tables.readings(spark, sf001)
    cutoff = 1773532800 - 2 * 86400
    history = readings.filter(F.col("timestamp") < cutoff)
    held = (readings.filter(F.col("timestamp") >= cutoff)
            .withColumn("s", analytics.finite_speed()).filter(F.col("s").isNotNull())
            .groupBy("link_id", (F.floor(F.col("timestamp") / 3600) * 3600).cast("bigint")
                     .alias("hour_start"))
            .agg(F.avg("s").alias("actual")))
    predicted = forecast.speed_forecast(readings, cutoff, horizon=6)
    baseline = (history.withColumn("s", analytics.finite_speed()).groupBy("link_id")
                .agg(F.avg("s").alias("link_mean")))
    scored = (predicted.join(held, ["link_id", "hour_start"]).join(baseline, "link_id")
              .agg(F.avg(F.abs(F.col("forecast_speed") - F.col("actual"))).alias("model"),
                   F.avg(F.abs(F.col("link_mean") - F.col("actual"))).alias("mean"),
                   F.count(F.lit(1)).alias("n"))
              .first())
    assert scored.n >= 20
    assert math.isfinite(scored.model)
    assert scored.model <= scored.mean * 0.95, scored


def test_forecast_hours_follow_the_clock_and_ignore_later_readings(spark):
    rows = [("a", 50.0, 1, 3600.0 * h) for h in range(60)] + [("silent", 20.0, 1, 7200.0)]
    later = [("a", 1.0, 1, 3600.0 * h) for h in range(48, 60)] + [("new", 5.0, 1, 3600.0 * 50)]
    schema = "link_id string, avg_speed double, travel_time int, timestamp double"
    now = 48 * 3600 - 10.0
    found = forecast.speed_forecast(spark.createDataFrame(rows + later, schema), now, horizon=3).collect()
    assert sorted((r.link_id, r.hour_start, round(r.forecast_speed, 6)) for r in found) == [
        (link, 3600 * h, speed) for link, speed in (("a", 50.0), ("silent", 20.0)) for h in (47, 48, 49)]
