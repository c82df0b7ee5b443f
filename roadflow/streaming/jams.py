"""A log of traffic jams, kept up to date while readings stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.operators import jams
from roadflow.sources import store, tables, workspace
from roadflow.sources.store import EVENT_DATE
from roadflow.sources.versions import VersionedTable
from roadflow.streaming import ingest, sinks, summaries

STRETCHES = T.StructType([*jams.STRETCH, T.StructField(EVENT_DATE, T.DateType())])
JAMS = T.StructType([
    T.StructField("link_id", T.StringType()), T.StructField("jam_start", T.DoubleType()),
    T.StructField("jam_end", T.DoubleType()), T.StructField("readings", T.LongType()),
    T.StructField("min_speed", T.DoubleType())])
USUAL = T.StructType([T.StructField("link_id", T.StringType()), T.StructField("usual_speed", T.DoubleType()),
                      T.StructField("made", T.IntegerType())])


def jam_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    """The jam log in ``out_dir``, in parts by the day a jam began."""
    return VersionedTable(spark, f"{out_dir}/jams", T.StructType([*JAMS, T.StructField(EVENT_DATE, T.DateType())]), EVENT_DATE)


def start_jam_log(spark: SparkSession, records: DataFrame, history: DataFrame, out_dir: str, start_share: float = 0.5,
                  end_share: float = 0.7, max_gap: float = 3600, available_now: bool = True,
                  processing_time: str | None = None):
    """Ingest a stream of topic records and bring the jam log up to date after each batch.

    A jam opens below ``start_share`` of the link's usual speed, its mean over ``history``,
    and ends before a reading at or above ``end_share`` of it or over ``max_gap`` seconds
    after the one before. Late readings extend, split, join or remove logged jams. The usual
    speeds are taken once, when the log is created, so that all its jams go by the same ones;
    a restart must ask for the same shares and gap. Runs until stopped with
    ``available_now=False``.
    """
    if not 0 < start_share <= end_share:
        raise ValueError(f"need 0 < start_share <= end_share, got {start_share} and {end_share}")
    rules = {"start_share": start_share, "end_share": end_share, "max_gap": max_gap}
    usual = VersionedTable(spark, f"{out_dir}/usual_speeds", USUAL, "made")
    if not usual.exists():
        usual.replace(jams.usual_speeds(history).withColumn("made", F.lit(0)), "link_id", notes=rules)
    elif usual.state()[2] != rules:
        raise ValueError(f"the jam log in {out_dir} goes by {usual.state()[2]}, not {rules}")
    stretches = VersionedTable(spark, f"{out_dir}/jam_stretches", STRETCHES, EVENT_DATE)
    log = jam_table(spark, out_dir)

    def refresh() -> None:
        summaries.follow(ingest.readings_table(spark, out_dir), stretches, lambda readings: jams.day_stretches(
            readings, usual.read().drop("made"), start_share, end_share, max_gap).withColumn(
            EVENT_DATE, store.event_date(F.col("start"))))
        made_from = {"stretches": stretches.version()}
        if log.state()[2] != made_from:
            found = jams.jams(stretches.read().drop(EVENT_DATE), max_gap)
            log.replace(found.withColumn(EVENT_DATE, store.event_date(F.col("jam_start"))), "link_id", "jam_start",
                        notes=made_from)
    return ingest.start_ingest(spark, records, out_dir, available_now, processing_time, after_batch=refresh)


def live_jam_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                 files_per_trigger: int | None = None, **rules: float) -> DataFrame:
    """Ingest the topic as a stream; return the log of jams, open ones included."""
    out_dir = out_dir or workspace.new_run_dir(spark, "jams")
    records = tables.stream_table(spark, tables_dir, "reading_messages", files_per_trigger)
    sinks.run_available(start_jam_log(spark, records, tables.readings(spark, tables_dir), out_dir, **rules))
    return jam_table(spark, out_dir).read().select(*JAMS.names)
