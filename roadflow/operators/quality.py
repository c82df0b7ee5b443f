"""Constraint checks on the stored readings.

The readings table declares link_id and timestamp not null, link_id of at most
50 characters, and (link_id, timestamp) as its key. Parquet enforces none of
these, so the checks find the rows that break them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.operators.sizes import tasks_for
from roadflow.operators.traffic import link_stats
from roadflow.schemas import MAX_ID_CHARS, READING_COLUMNS


class ConstraintViolation(ValueError):
    """Rows break the table's column constraints."""


def column_violations() -> Column:
    return F.array_compact(F.array(
        F.when(F.col("link_id").isNull(), F.lit("null_link_id")),
        F.when(F.col("timestamp").isNull(), F.lit("null_timestamp")),
        F.when(F.length("link_id") > MAX_ID_CHARS, F.lit("long_link_id"))))


def check_columns(readings: DataFrame) -> DataFrame:
    """Every stored row with at least one violated column constraint."""
    return (readings.withColumn("violations", column_violations())
            .filter(F.size("violations") > 0))


def enforce_columns(readings: DataFrame, mode: str = "quarantine") -> DataFrame:
    """Rows that satisfy the column constraints.

    ``mode="quarantine"`` drops violating rows (``check_columns`` lists them);
    ``mode="fail"`` makes the job fail on the first violating row.
    """
    v = column_violations()
    if mode == "quarantine":
        return readings.filter(F.size(v) == 0)
    if mode == "fail":
        guard = F.when(F.size(v) > 0, F.raise_error(
            F.concat(F.lit("constraint violated: "), F.array_join(v, ","))))
        return readings.withColumn("_guard", guard).filter(F.col("_guard").isNull()).drop("_guard")
    raise ValueError(f"mode must be 'quarantine' or 'fail', got {mode!r}")


def _measures() -> Column:
    """Orders the rows of a key: smallest speed, then travel time; NaN above numbers, null last."""
    return F.struct(F.col("avg_speed").isNull().alias("no_speed"), "avg_speed",
                    F.col("travel_time").isNull().alias("no_time"), "travel_time")


def one_per_key(readings: DataFrame) -> DataFrame:
    """The first row by measures of every valid key, with how many ``copies`` it had.

    ``conflict`` tells whether any of them differed in a measure. Both come from one
    aggregate that combines map-side, also for a key that very many rows share.
    """
    others = [c for c in readings.columns if c not in READING_COLUMNS]
    row = F.struct(_measures().alias("measures"), *others)
    return enforce_columns(readings).groupBy("link_id", "timestamp").agg(
        F.min(row).alias("kept"), F.max(_measures()).alias("last"), F.count("*").alias("copies")).select(
        "link_id", "kept.measures.avg_speed", "kept.measures.travel_time", "timestamp",
        *[f"kept.{c}" for c in others], "copies", (F.col("kept.measures") != F.col("last")).alias("conflict"))


def refused(readings: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows that can't stay in a table with constraints, with the ``reason``.

    These are all rows that break a column constraint, and of each key the distinct
    rows that differ from the one in ``kept``, a result of ``one_per_key``.
    """
    broken = check_columns(readings).select(*READING_COLUMNS, F.get("violations", F.lit(0)).alias("reason"))
    winners = kept.where("conflict").select("link_id", "timestamp", _measures().alias("winner"))
    losers = readings.join(winners, ["link_id", "timestamp"]).where(_measures() != F.col("winner")).select(
        *READING_COLUMNS).distinct()
    return broken.union(losers.withColumn("reason", F.lit("key_conflict")))


def check_primary_key(readings: DataFrame) -> DataFrame:
    """Keys stored more than once; distinct_rows 1 means pure repeats.

    Nearly all keys occur once, so a task that groups rows holds nearly all it gets: rows
    are dealt out before they are grouped, to a number of tasks that follows theirs. The
    first round also deals by where a row was read, so that no task gets all rows of a key
    that very many share.
    """
    keys, tasks = ["link_id", "timestamp"], tasks_for(readings)
    rows = readings.filter(F.col("link_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        *READING_COLUMNS, F.spark_partition_id().alias("source"))
    repeats = rows.repartition(tasks, *keys, "source").groupBy(*READING_COLUMNS, "source").agg(
        F.count(F.lit(1)).alias("copies"))
    return (repeats.repartition(tasks, *keys)
            .groupBy(*READING_COLUMNS).agg(F.sum("copies").alias("copies"))
            .groupBy(*keys).agg(F.sum("copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
            .filter(F.col("row_count") >= 2))


def check_servable(readings: DataFrame) -> DataFrame:
    """Readings and statistics rows the service cannot return (null fields)."""
    missing = F.array_compact(F.array(*[
        F.when(F.col(c).isNull(), F.lit(c)) for c in READING_COLUMNS]))
    rows = (readings.withColumn("missing", missing).filter(F.size("missing") > 0)
            .select(F.lit("reading").alias("source"), "link_id", "timestamp", "missing"))
    stats = (link_stats(readings).filter(F.col("avg_speed_mean").isNull())
             .select(F.lit("stats").alias("source"), "link_id",
                     F.lit(None).cast("double").alias("timestamp"),
                     F.array(F.lit("avg_speed_mean")).alias("missing")))
    return rows.unionByName(stats)
