"""Reporting jobs over the stored readings and the link list."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import analytics as ops
from roadflow.operators import forecast, links, patterns
from roadflow.plans import defaults
from roadflow.sources import tables, workspace


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.readings(spark, tables_dir)


def link_hour_of_day_profile(spark: SparkSession, tables_dir: str,
                             offset_hours: int = defaults.LOCAL_OFFSET_HOURS) -> DataFrame:
    return ops.link_hour_of_day_profile(_readings(spark, tables_dir), offset_hours)


def link_speed_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.link_speed_hourly(_readings(spark, tables_dir))


def link_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.link_daily_stats(_readings(spark, tables_dir))


def link_gaps(spark: SparkSession, tables_dir: str, gap_limit: float = 300) -> DataFrame:
    return ops.link_gaps(_readings(spark, tables_dir), gap_limit)


def link_outage_summary(spark: SparkSession, tables_dir: str, gap_limit: float = 300) -> DataFrame:
    return ops.link_outage_summary(_readings(spark, tables_dir), gap_limit)


def stuck_readings(spark: SparkSession, tables_dir: str, min_run: int = 5) -> DataFrame:
    return ops.stuck_readings(_readings(spark, tables_dir), min_run)


def speed_drop_events(spark: SparkSession, tables_dir: str, drop_share: float = 0.5,
                      within_seconds: float = 300) -> DataFrame:
    return ops.speed_drop_events(_readings(spark, tables_dir), drop_share, within_seconds)


def congestion_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.congestion_anomalies(_readings(spark, tables_dir))


def approx_distinct_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_distinct_links(_readings(spark, tables_dir))


def approx_speed_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_speed_quantiles(_readings(spark, tables_dir))


def approx_heavy_links(spark: SparkSession, tables_dir: str, support: float = 0.05) -> DataFrame:
    return ops.approx_heavy_links(_readings(spark, tables_dir), support)


def sample_readings(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                    seed: int = defaults.SAMPLE_SEED) -> DataFrame:
    return ops.sample_readings(_readings(spark, tables_dir), fraction, seed)


def speed_forecast(spark: SparkSession, tables_dir: str, now: float = defaults.AS_OF, horizon: int = 4) -> DataFrame:
    return forecast.speed_forecast(_readings(spark, tables_dir), now, horizon,
                                   offset_hours=defaults.LOCAL_OFFSET_HOURS)


def forecast_backtest(spark: SparkSession, tables_dir: str, first_day: dt.date = defaults.BACKTEST_DAYS[0],
                      last_day: dt.date = defaults.BACKTEST_DAYS[1]) -> DataFrame:
    workspace.ensure_checkpoint_dir(spark)
    return forecast.forecast_backtest(_readings(spark, tables_dir), first_day, last_day, defaults.LOCAL_OFFSET_HOURS)


def regular_speed_series(spark: SparkSession, tables_dir: str, start: int = defaults.COLLECTED[0],
                         end: int = defaults.COLLECTED[1], max_gap: int = 6 * 3600) -> DataFrame:
    return ops.regular_speed_series(_readings(spark, tables_dir), start, end, max_gap)


def link_pattern_groups(spark: SparkSession, tables_dir: str, k: int = 4,
                        offset_hours: int = defaults.LOCAL_OFFSET_HOURS) -> DataFrame:
    workspace.ensure_checkpoint_dir(spark)
    return patterns.link_pattern_groups(_readings(spark, tables_dir), k, offset_hours)


def network_congestion(spark: SparkSession, tables_dir: str,
                       offset_hours: int = defaults.LOCAL_OFFSET_HOURS) -> DataFrame:
    return ops.network_congestion(_readings(spark, tables_dir), offset_hours)


def link_speed_percentile_hourly(spark: SparkSession, tables_dir: str,
                                 offset_hours: int = defaults.LOCAL_OFFSET_HOURS) -> DataFrame:
    return ops.link_speed_percentile_hourly(_readings(spark, tables_dir), offset_hours)


def link_list_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link ids of the list; a missing list is an error."""
    return links.link_list_scan(tables.link_lines(spark, tables_dir))


def unpolled_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return links.unpolled_links(links.link_list_scan(tables.link_lines(spark, tables_dir)),
                                _readings(spark, tables_dir))
