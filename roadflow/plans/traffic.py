"""Serving and reporting jobs over the stored readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import cameras, links
from roadflow.operators import traffic as ops
from roadflow.plans import defaults
from roadflow.sources import tables


def _recent(spark: SparkSession, tables_dir: str, now: float, minutes: int) -> DataFrame:
    """The stored readings without days that end before the last ``minutes`` minutes."""
    return tables.readings(spark, tables_dir, since=now - 60 * minutes)


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored reading with the declared schema; a mismatch is an error."""
    return tables.readings(spark, tables_dir)


def recent_filter(spark: SparkSession, tables_dir: str, now: float = defaults.AS_OF,
                  minutes: int = 10) -> DataFrame:
    return ops.recent_filter(_recent(spark, tables_dir, now, minutes), now, minutes)


def link_filter(spark: SparkSession, tables_dir: str,
                link_id: str = defaults.HISTORY_LINK_ID) -> DataFrame:
    return ops.link_filter(tables.readings(spark, tables_dir), link_id)


def recent_page(spark: SparkSession, tables_dir: str, now: float = defaults.AS_OF,
                minutes: int = 10, skip: int = 0, limit: int = 100) -> DataFrame:
    return ops.recent_page(_recent(spark, tables_dir, now, minutes), now, minutes, skip, limit)


def recent_latest_per_link(spark: SparkSession, tables_dir: str,
                           now: float = defaults.AS_OF, minutes: int = 10,
                           skip: int = 0, limit: int = 100) -> DataFrame:
    return ops.recent_latest_per_link(_recent(spark, tables_dir, now, minutes), now, minutes, skip, limit)


def link_history(spark: SparkSession, tables_dir: str,
                 link_id: str = defaults.HISTORY_LINK_ID, limit: int = 50,
                 require_rows: bool = False) -> DataFrame:
    """The newest readings of a link; ``require_rows`` raises ``LookupError`` if it has none."""
    page = ops.link_history(tables.readings(spark, tables_dir), link_id, limit)
    return ops.found(page, require_rows, f"no readings of link {link_id!r}")


def link_history_shipped(spark: SparkSession, tables_dir: str,
                         link_id: str = defaults.HISTORY_LINK_ID,
                         limit: int = 50) -> DataFrame:
    return ops.link_history_shipped(tables.readings(spark, tables_dir), link_id, limit)


def link_history_all(spark: SparkSession, tables_dir: str, limit: int = 50) -> DataFrame:
    return ops.link_history_all(tables.readings(spark, tables_dir), limit)


def latest_per_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.latest_per_link(tables.readings(spark, tables_dir))


def link_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.link_stats(tables.readings(spark, tables_dir))


def recent_link_stats(spark: SparkSession, tables_dir: str,
                      now: float = defaults.AS_OF, minutes: int = 10) -> DataFrame:
    return ops.recent_link_stats(_recent(spark, tables_dir, now, minutes), now, minutes)


def speed_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.speed_report(tables.readings(spark, tables_dir))


def link_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.link_dashboard(tables.readings(spark, tables_dir))


def valid_travel_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.valid_travel_time(tables.readings(spark, tables_dir))


def preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return ops.preview(tables.readings(spark, tables_dir), n)


def future_readings(spark: SparkSession, tables_dir: str, now: float = defaults.AS_OF,
                    skew: float = 60) -> DataFrame:
    return ops.future_readings(tables.readings(spark, tables_dir, since=now), now, skew)


def result_counts(spark: SparkSession, tables_dir: str, now: float = defaults.AS_OF,
                  link_id: str = defaults.HISTORY_LINK_ID) -> DataFrame:
    return ops.result_counts(tables.readings(spark, tables_dir), now, link_id)


def endpoint_check(spark: SparkSession, tables_dir: str, now: float = defaults.AS_OF, minutes: int = 10) -> DataFrame:
    """What the service would answer for every listed link and each list endpoint."""
    ids = links.link_list_scan(tables.link_lines(spark, tables_dir))
    return ops.endpoint_check(tables.readings(spark, tables_dir), ids, cameras.camera_list(tables.cameras(spark, tables_dir)),
                              now, minutes)
