"""Tables the jobs own: creation, keyed appends and atomic replacement.

Tables are Parquet folders on the shared file system. The readings table is
partitioned by ``event_date`` (the UTC day of the reading), so a keyed append
only scans the days its batch touches when it looks for stored keys.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow import schemas
from roadflow.sources.versions import VersionedTable, joined

EVENT_DATE = "event_date"
_REPLACES = "replaces_stored"
#: Where a reading comes from: of the copies of a reading, the earliest record's stays.
RECORD_ORDER = ["record_time", "partition", "offset"]
READINGS_STORED = T.StructType(schemas.READINGS.fields + [
    T.StructField("record_time", T.TimestampType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField(EVENT_DATE, T.DateType())])


def event_date(ts: F.Column) -> F.Column:
    """UTC calendar day of an epoch-seconds double; null for null and outside years 1 to 9999."""
    day = ts / 86400
    return F.when(day.between(-719162, 2932896), F.date_from_unix_date(F.floor(day).cast("int")))


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Create an empty table with ``schema`` at ``path`` unless one exists.

    Returns True when the table was created. An existing table is never
    touched, whatever it holds.
    """
    if exists(spark, path):
        return False
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return True


def readings_table(spark: SparkSession, path: str) -> VersionedTable:
    """The keyed readings table at ``path``, in parts by day."""
    return VersionedTable(spark, path, READINGS_STORED, EVENT_DATE)


def with_event_date(readings: DataFrame) -> DataFrame:
    return readings.withColumn(EVENT_DATE, event_date(F.col("timestamp")))


def write_by_date(rows: DataFrame, path: str, date_col: str, keys: list[str]) -> None:
    """Append ``rows`` partitioned by ``date_col``, a few files per date.

    Rows are range-partitioned on (date, keys) first, so each task writes one
    or two dates instead of every task writing a file for every date; the
    keys in the range spread a busy date over several tasks, and adaptive
    execution merges the ranges of a small batch into one task.
    """
    (rows.repartitionByRange(date_col, *keys)
     .write.mode("append").partitionBy(date_col).parquet(path))


def date_span(batch: DataFrame, date_col: str) -> tuple:
    """(first date, last date, rows) of a batch; one small aggregate."""
    row = batch.agg(F.min(date_col), F.max(date_col), F.count(F.lit(1))).first()
    return row[0], row[1], row[2]


def append_absent(spark: SparkSession, path: str, batch: DataFrame, keys: list[str],
                  date_col: str, schema: T.StructType, span: tuple | None = None) -> None:
    """Append the rows of ``batch`` whose ``keys`` are not stored yet.

    The table at ``path`` (created with ``schema`` when absent) is partitioned
    by the date column ``date_col``, which must be a function of the keys.
    ``batch`` holds one row per key. ``span`` is the batch's (first date, last
    date, row count) when the caller already knows it (``date_span``). Stored
    keys are read only from the dates the batch covers (partition pruning).
    The anti join drops keys already present, so a replayed batch appends
    nothing. Rows without a date are kept under a null one. Keys compare
    null-safely.
    """
    lo, hi, n = span if span is not None else date_span(batch, date_col)
    if not exists(spark, path):
        if n:
            # Nothing is stored yet: the first batch creates the table.
            write_by_date(batch.select(*schema.fieldNames()), path, date_col, keys)
        else:
            ensure_table(spark, path, schema)
        return
    if not n:
        return
    both = keys + [date_col]
    stored = (spark.read.schema(schema).parquet(path)
              .filter(F.col(date_col).isNull() | F.col(date_col).between(F.lit(lo), F.lit(hi)))
              .select(*[F.col(k).alias(f"_stored_{k}") for k in both]))

    def same(left: str, right: str) -> F.Column:
        cond = None
        for k in both:
            c = F.col(f"{left}{k}").eqNullSafe(F.col(f"{right}{k}"))
            cond = c if cond is None else cond & c
        return cond

    fresh = batch.join(stored, same("", "_stored_"), "left_anti")
    write_by_date(fresh.select(*schema.fieldNames()), path, date_col, keys)


def merge_readings(table: VersionedTable, batch: DataFrame) -> None:
    """Add the readings of ``batch`` to the table, one per key (link_id, timestamp).

    ``batch`` has the columns of ``READINGS_STORED``, one row per key. A reading whose
    key is new is appended; one from an earlier record than the stored copy replaces
    it. So the table doesn't depend on how records were split into batches, and a batch
    that comes again changes nothing. Only days with a replaced reading are rewritten,
    and only keys of the batch's own days are read.
    """
    keys = list(schemas.READINGS_KEY)
    before, parts, notes = table.state()
    days = {day_part(r[0]) for r in batch.select(EVENT_DATE).distinct().collect()}
    touched = {day: folders for day, folders in parts.items() if day in days}
    order = F.struct(*RECORD_ORDER)
    stored = table.rows(touched).select(*keys, F.struct(order.alias("order")).alias("stored"))
    changes = batch.join(stored, keys, "left").where(
        F.col("stored").isNull() | (order < F.col("stored.order"))).withColumn(
        _REPLACES, F.col("stored").isNotNull()).drop("stored") if touched else batch.withColumn(_REPLACES, F.lit(False))
    added = table.write(changes, *keys)
    replacing = table.rows({day: folders for day, folders in added.items() if day in touched},
                           T.StructField(_REPLACES, T.BooleanType())).where(_REPLACES)
    rewritten = {day_part(r[0]) for r in replacing.select(EVENT_DATE).distinct().collect()} if touched else set()
    if rewritten:
        left = table.rows({day: touched[day] for day in rewritten}).join(replacing, keys, "left_anti")
        parts = {day: folders for day, folders in parts.items() if day not in rewritten}
        parts = joined(parts, table.write(left, *keys))
    if added or not before:
        table.commit(before, joined(parts, added), notes)


def day_part(day: datetime.date | None) -> str:
    """The name of a day's folder in a table with parts by ``event_date``."""
    return f"{EVENT_DATE}={day or '__HIVE_DEFAULT_PARTITION__'}"
