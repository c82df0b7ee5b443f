"""Tables that follow the readings table while it grows.

A summary by day notes which files of each day it was made from. Refreshing it
reads the days whose files have changed since, and no others: new readings,
late ones and replaced ones all count right, and a refresh that was missed or
comes twice does no harm. Results over all days then combine one row per link and
day, not readings.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow import schemas
from roadflow.operators import traffic
from roadflow.sources import store, tables
from roadflow.sources.store import EVENT_DATE
from roadflow.sources.versions import VersionedTable

LATEST = [T.StructField("latest_timestamp", T.DoubleType()), T.StructField("latest_avg_speed", T.DoubleType()),
          T.StructField("latest_travel_time", T.IntegerType())]
LINK_DAYS = T.StructType([
    T.StructField("link_id", T.StringType()), *LATEST, T.StructField("speed_sum", T.DoubleType()),
    T.StructField("speeds", T.LongType()), T.StructField("count", T.LongType()), T.StructField(EVENT_DATE, T.DateType())])
LINK_WINDOWS = T.StructType([
    T.StructField("link_id", T.StringType()), T.StructField("window_start", T.LongType()),
    T.StructField("readings", T.LongType()), T.StructField("mean_speed", T.DoubleType()),
    T.StructField(EVENT_DATE, T.DateType())])
DASHBOARD = T.StructType([
    T.StructField("link_id", T.StringType()), *LATEST, T.StructField("avg_speed_mean", T.DoubleType()),
    T.StructField("count", T.LongType()), T.StructField("recent_count", T.LongType())])
BUCKET = "bucket"
#: Links are dealt over this many parts of the latest-reading table; a batch rewrites those of its links.
BUCKETS = 32
WINDOW_SECONDS = 300


def follow(table: VersionedTable, summary: VersionedTable, summarise: Callable[[DataFrame], DataFrame]) -> None:
    """Summarise anew the days of ``table`` whose files have changed since the last refresh."""
    _, parts, _ = table.state()
    before, kept, seen = summary.state()
    changed = {day: folders for day, folders in parts.items() if seen.get(day) != folders}
    if before and not changed and seen.keys() == parts.keys():
        return
    new = summary.write(summarise(table.rows(changed)), "link_id")
    summary.commit(before, {day: f for day, f in kept.items() if day in parts and day not in changed} | new, parts)


def _latest(timestamp: str, speed: str, travel_time: str) -> F.Column:
    return F.max_by(F.struct(F.col(timestamp).alias("latest_timestamp"), F.col(speed).alias("latest_avg_speed"),
                             F.col(travel_time).alias("latest_travel_time")), timestamp).alias("latest")


def link_days(spark: SparkSession, out_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{out_dir}/link_days", LINK_DAYS, EVENT_DATE)


def refresh_link_days(table: VersionedTable, days: VersionedTable) -> None:
    follow(table, days, lambda readings: readings.groupBy("link_id", EVENT_DATE).agg(
        _latest("timestamp", "avg_speed", "travel_time"), F.sum("avg_speed").alias("speed_sum"),
        F.count("avg_speed").alias("speeds"), F.count("*").alias("count")).select(
        "link_id", "latest.*", "speed_sum", "speeds", "count", EVENT_DATE))


def link_totals(days: DataFrame) -> DataFrame:
    """One row per link over all days: latest reading, mean speed and number of readings."""
    return days.groupBy("link_id").agg(
        _latest("latest_timestamp", "latest_avg_speed", "latest_travel_time"),
        F.try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("avg_speed_mean"), F.sum("count").alias("count")).select(
        "link_id", "latest.*", "avg_speed_mean", "count")


def link_windows(spark: SparkSession, out_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{out_dir}/link_windows", LINK_WINDOWS, EVENT_DATE)


def refresh_link_windows(table: VersionedTable, windows: VersionedTable) -> None:
    """Windows of five minutes; each lies within one day."""
    speed = F.col("avg_speed")
    finite = F.when(~F.isnan(speed) & (F.abs(speed) != float("inf")), speed)
    start = (F.floor(F.col("timestamp") / WINDOW_SECONDS) * WINDOW_SECONDS).cast("long")
    follow(table, windows, lambda readings: readings.groupBy("link_id", start.alias("window_start"), EVENT_DATE).agg(
        F.count("*").alias("readings"), F.avg(finite).alias("mean_speed")))


def dashboard(spark: SparkSession, out_dir: str) -> VersionedTable:
    """The dashboard table, replaced whole at each refresh; it has one row per link."""
    return VersionedTable(spark, f"{out_dir}/dashboard", T.StructType([*DASHBOARD, T.StructField("made", T.LongType())]),
                          "made")


def refresh_dashboard(spark: SparkSession, out_dir: str, days: VersionedTable, board: VersionedTable,
                      now: float | None, minutes: int) -> None:
    now = time.time() if now is None else now
    recent = traffic.recent_filter(tables.readings(spark, out_dir, now - 60 * minutes), now, minutes)
    counts = recent.groupBy("link_id").agg(F.count("*").alias("recent_count"))
    rows = link_totals(days.read()).join(counts, "link_id", "left").fillna(0, ["recent_count"])
    board.replace(rows.withColumn("made", F.lit(int(now))), "link_id")


def latest_readings(spark: SparkSession, out_dir: str) -> VersionedTable:
    schema = T.StructType([*store.READINGS_STORED.fields[:-1], T.StructField(BUCKET, T.IntegerType())])
    return VersionedTable(spark, f"{out_dir}/latest", schema, BUCKET)


def merge_latest(table: VersionedTable, accepted: DataFrame) -> None:
    """Merge accepted records into the table of each link's latest reading.

    The greatest timestamp wins, then the earliest record, whatever order they come in.
    Only buckets that hold a link of the batch are read and written again.
    """
    before, parts, notes = table.state()
    place = F.struct("timestamp", -F.unix_micros("record_time"), -F.col("partition"), -F.col("offset"))
    columns = [c for c in table.schema.names if c not in ("link_id", BUCKET)]

    def newest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("link_id", BUCKET).agg(F.max_by(F.struct(*columns), place).alias("r")).select(
            "link_id", "r.*", BUCKET)

    new = newest(accepted.withColumn(BUCKET, F.pmod(F.xxhash64("link_id"), F.lit(BUCKETS)).cast("int")))
    added = table.write(new, "link_id")
    touched = {part: parts[part] for part in added if part in parts}
    if touched:
        merged = newest(table.rows(touched).unionByName(table.rows({part: added[part] for part in touched})))
        added |= table.write(merged, "link_id")
    table.commit(before, parts | added, notes)
