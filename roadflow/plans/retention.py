"""Moving old readings into an hourly archive that keeps every link's statistics.

The archive's change is the one that counts: with it, the archive notes which files of
the readings table it has taken rows from, and which files hold what is left of them.
Readers look at the table first and then at the archive, and go by these notes where
the table still lists the files taken. So each reading is in one of the two places at
any moment, also if a run stops before it could bring the table up to date; the next
run does that first.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow import schemas
from roadflow.plans import defaults
from roadflow.sources import store, tables, workspace
from roadflow.sources.store import EVENT_DATE
from roadflow.sources.versions import Parts, VersionedTable

ARCHIVE = T.StructType([
    T.StructField("link_id", T.StringType()), T.StructField("hour_start", T.LongType()),
    T.StructField("readings", T.LongType()), T.StructField("speeds", T.LongType()),
    T.StructField("speed_sum", T.DoubleType()), T.StructField(EVENT_DATE, T.DateType())])

_EPOCH = datetime.date(1970, 1, 1)


def _tables(spark: SparkSession, out_dir: str) -> tuple[VersionedTable, VersionedTable]:
    return (store.readings_table(spark, tables.table_path(out_dir, "traffic_data")),
            VersionedTable(spark, f"{out_dir}/readings_archive", ARCHIVE, EVENT_DATE))


def _left(parts: Parts, moved: dict[str, dict[str, list[str]]]) -> Parts:
    """The readings table's parts without what the archive has taken."""
    parts = dict(parts)
    for day, files in moved.items():
        if set(files["taken"]) & set(parts.get(day, [])):
            rest = [f for f in parts.pop(day) if f not in files["taken"]] + files["left"]
            parts |= {day: rest} if rest else {}
    return parts


def _added_up(hours: DataFrame) -> DataFrame:
    sums = [F.sum(c).alias(c) for c in ("readings", "speeds", "speed_sum")]
    return hours.groupBy("link_id", "hour_start", EVENT_DATE).agg(*sums).select(*ARCHIVE.names)


def archive_readings(spark: SparkSession, out_dir: str, now: float, keep_days: int = 7) -> None:
    """Move readings from before the last ``keep_days`` days to the archive.

    Readings without a time, or from before 1970, stay. Late ones join the row of their
    hour at the next run; a second run with the same clock changes nothing.
    """
    table, archive = _tables(spark, out_dir)
    _finish(table, archive)
    _, parts, _ = table.state()
    limit = float(now) - 86400 * keep_days
    first, last = (store.day_part(_EPOCH + datetime.timedelta(days=day)) for day in (0, limit // 86400))
    days = {day: folders for day, folders in parts.items() if first <= day <= last}
    at = F.col("timestamp")
    old = table.rows(days).where((at >= 0) & (at < limit)).withColumn("hour_start", (F.floor(at / 3600) * 3600).cast("long"))
    hours = old.groupBy("link_id", "hour_start", EVENT_DATE).agg(
        F.count("*").alias("readings"), F.count("avg_speed").alias("speeds"), F.sum("avg_speed").alias("speed_sum"))
    new = archive.write(hours.select(*ARCHIVE.names), "link_id", "hour_start")
    if not new:
        return
    before, archived, _ = archive.state()
    again = {day: archived[day] for day in new if day in archived}
    if again:
        both = archive.rows(again).union(archive.rows({day: new[day] for day in again}))
        new |= archive.write(_added_up(both), "link_id", "hour_start")
    # Only the day that the limit falls on keeps some of its rows.
    left = table.write(table.rows({day: days[day] for day in new if day == last}).where(at >= limit), *schemas.READINGS_KEY)
    moved = {day: {"taken": days[day], "left": left.get(day, [])} for day in new}
    archive.commit(before, archived | new, {"moved": moved})
    _finish(table, archive)


def _finish(table: VersionedTable, archive: VersionedTable) -> None:
    """Take what the archive holds out of the readings table, if that is still to do."""
    before, parts, notes = table.state()
    left = _left(parts, archive.state()[2].get("moved", {}))
    if left != parts:
        table.commit(before, left, notes)


def archived_link_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    """Mean speed and number of readings of every link, over table and archive together."""
    table, archive = _tables(spark, out_dir)
    parts = table.state()[1]  # before the archive's
    _, archived, notes = archive.state()
    recent = table.rows(_left(parts, notes.get("moved", {}))).groupBy("link_id").agg(
        F.count("*").alias("readings"), F.count("avg_speed").alias("speeds"), F.sum("avg_speed").alias("speed_sum"))
    both = recent.union(archive.rows(archived).select(*recent.columns))
    return both.groupBy("link_id").agg(F.try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("avg_speed_mean"),
                                       F.sum("readings").alias("count"))


def readings_retention(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       now: float = defaults.AS_OF, keep_days: int = 7) -> DataFrame:
    """Keep the readings table small; return the hourly archive.

    The table lies in ``out_dir``; the first run takes the readings of ``tables_dir`` over.
    """
    out_dir = out_dir or workspace.new_run_dir(spark, "retention")
    table, archive = _tables(spark, out_dir)
    if not table.exists():
        table.replace(tables.stored_readings(spark, tables_dir), *schemas.READINGS_KEY)
    archive_readings(spark, out_dir, now, keep_days)
    mean = F.try_divide("speed_sum", "speeds").alias("mean_speed")
    return archive.read().select("link_id", "hour_start", "readings", "speeds", mean)
