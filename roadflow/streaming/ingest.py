"""Streaming ingest of the readings topic, and reports maintained from it.

``start_ingest`` runs the batch ingest of ``roadflow.plans.ingest`` on every
micro-batch of the topic: rejected records to the quarantine, accepted
records to the accepted-record log, one reading per key into the readings
table. Reports about readings follow that table day by day, see
``roadflow.streaming.summaries``, so a reading that is replaced later counts
once, by its present values.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from roadflow import schemas
from roadflow.operators import messages
from roadflow.plans import ingest as batch_ingest
from roadflow.plans.defaults import AS_OF
from roadflow.sources import store, tables, workspace
from roadflow.sources.versions import VersionedTable, joined
from roadflow.streaming import sinks, summaries

QUARANTINE = "quarantine"
ACCEPTED = "accepted_records"


def readings_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    """The readings table that a stream keeps in ``out_dir``; serving jobs read it from there."""
    return store.readings_table(spark, tables.table_path(out_dir, "traffic_data"))


def start_ingest(spark: SparkSession, records: DataFrame, out_dir: str,
                 available_now: bool = True, processing_time: str | None = None,
                 on_violation: str = "quarantine", after_batch: Callable[[], None] | None = None):
    """Start the ingest of a stream of topic records into ``out_dir``.

    ``on_violation="fail"`` takes each micro-batch all or nothing: a rejected record or a
    repeated key stops the stream before anything of its batch is stored. ``after_batch``
    runs when a batch is stored, and again if the batch is replayed.
    """
    if on_violation not in ("quarantine", "fail"):
        raise ValueError(f"on_violation must be 'quarantine' or 'fail', got {on_violation!r}")
    table = readings_table(spark, out_dir)

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        if on_violation == "fail":
            store_strictly(spark, batch, table, epoch_id)
        else:
            batch_ingest.ingest_records(spark, batch, table, f"{out_dir}/{QUARANTINE}", f"{out_dir}/{ACCEPTED}")
        if after_batch:
            after_batch()
    return _started(records.writeStream.foreachBatch(each_batch), f"{out_dir}/_checkpoints/ingest",
                    available_now, processing_time)


def _started(writer, checkpoint: str, available_now: bool, processing_time: str | None):
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now
            else writer.trigger(processingTime=processing_time or "10 seconds")).start()


def store_strictly(spark: SparkSession, batch: DataFrame, table: VersionedTable, epoch_id: int) -> None:
    """Store a micro-batch whole, or raise ``ConstraintViolation`` and store nothing of it.

    The table notes the last batch that it took, so that a replay isn't taken for repeated keys.
    """
    before, parts, notes = table.state()
    if notes.get("batch", -1) >= epoch_id:
        return
    decoded = messages.decoded(messages.distinct_records(batch)).drop("value")
    with workspace.StagedTable(spark, "strict", decoded) as staged:
        good = store.with_event_date(messages.accepted(staged))
        days = {store.day_part(r[0]) for r in good.select(store.EVENT_DATE).distinct().collect()}
        stored = table.rows({day: folders for day, folders in parts.items() if day in days})
        batch_ingest.refuse(messages.load_violations(staged, stored))
        added = table.write(good.select(*table.schema.names), *schemas.READINGS_KEY)
        table.commit(before, joined(parts, added), notes | {"batch": epoch_id})


def ingest_available(spark: SparkSession, tables_dir: str, out_dir: str,
                     files_per_trigger: int | None = None, **options) -> None:
    """Ingest every topic record available now, in as many batches as needed."""
    records = tables.stream_table(spark, tables_dir, "reading_messages", files_per_trigger)
    sinks.run_available(start_ingest(spark, records, out_dir, **options))


def stream_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  files_per_trigger: int | None = None) -> DataFrame:
    """Run the streaming ingest over the topic; return the readings table."""
    out_dir = out_dir or workspace.new_run_dir(spark, "stream-ingest")
    ingest_available(spark, tables_dir, out_dir, files_per_trigger)
    return tables.readings(spark, out_dir)


def stream_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Run the streaming ingest; return its quarantine of rejected records."""
    out_dir = out_dir or workspace.new_run_dir(spark, "stream-quarantine")
    ingest_available(spark, tables_dir, out_dir, files_per_trigger)
    return (batch_ingest.quarantined(spark, f"{out_dir}/{QUARANTINE}")
            .select("partition", "offset", "reason", "value"))


def _report(spark: SparkSession, out_dir: str, source: str, schema: T.StructType,
            name: str, aggregate, keys: list[str], out_schema: T.StructType) -> DataFrame:
    """Maintain ``aggregate`` over a table the ingest appends to; return it."""
    stream = spark.readStream.schema(schema).parquet(f"{out_dir}/{source}")
    log = f"{out_dir}/{name}"
    query = (aggregate(stream).writeStream.outputMode("update")
             .foreachBatch(sinks.changelog(log))
             .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
             .trigger(availableNow=True).start())
    sinks.run_available(query)
    return sinks.latest(spark, log, keys, out_schema)


LAG_BY_HOUR = T.StructType([
    T.StructField("hour_start", T.LongType()), T.StructField("records", T.LongType()),
    T.StructField("late", T.LongType()), T.StructField("max_lag_seconds", T.DoubleType())])


def stream_link_stats(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Per-link mean speed and count, kept up to date as the topic streams in."""
    out_dir = out_dir or workspace.new_run_dir(spark, "stream-stats")
    days = summaries.link_days(spark, out_dir)
    ingest_available(spark, tables_dir, out_dir, files_per_trigger,
                     after_batch=lambda: summaries.refresh_link_days(readings_table(spark, out_dir), days))
    summaries.refresh_link_days(readings_table(spark, out_dir), days)
    return summaries.link_totals(days.read()).select("link_id", "avg_speed_mean", "count")


def stream_link_windows(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Five-minute windows per link on reading time, late readings included."""
    out_dir = out_dir or workspace.new_run_dir(spark, "stream-windows")
    windows = summaries.link_windows(spark, out_dir)
    ingest_available(spark, tables_dir, out_dir, files_per_trigger,
                     after_batch=lambda: summaries.refresh_link_windows(readings_table(spark, out_dir), windows))
    summaries.refresh_link_windows(readings_table(spark, out_dir), windows)
    return windows.read().select("link_id", "window_start", "readings", "mean_speed")


def start_dashboard(spark: SparkSession, records: DataFrame, out_dir: str, now: float | None = None,
                    minutes: int = 10, available_now: bool = True, processing_time: str | None = None):
    """Ingest a stream of topic records and refresh the dashboard table after each batch.

    Runs until stopped with ``available_now=False``. ``now`` is the clock that recent
    readings are counted by, the time of each refresh if None.
    """
    days, board = summaries.link_days(spark, out_dir), summaries.dashboard(spark, out_dir)

    def refresh() -> None:
        summaries.refresh_link_days(readings_table(spark, out_dir), days)
        summaries.refresh_dashboard(spark, out_dir, days, board, now, minutes)
    return start_ingest(spark, records, out_dir, available_now, processing_time, after_batch=refresh)


def live_dashboard(spark: SparkSession, tables_dir: str, out_dir: str | None = None, now: float = AS_OF,
                   minutes: int = 10, files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the topic as a stream; return each link's latest reading, statistics and recent activity."""
    out_dir = out_dir or workspace.new_run_dir(spark, "dashboard")
    records = tables.stream_table(spark, tables_dir, "reading_messages", files_per_trigger)
    sinks.run_available(start_dashboard(spark, records, out_dir, now, minutes))
    days, board = summaries.link_days(spark, out_dir), summaries.dashboard(spark, out_dir)
    # The clock may have moved without any new record.
    summaries.refresh_dashboard(spark, out_dir, days, board, now, minutes)
    return board.read().select(*summaries.DASHBOARD.names)


def stream_latest_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Latest reading of every link, merged from the topic micro-batch by micro-batch."""
    out_dir = out_dir or workspace.new_run_dir(spark, "stream-latest")
    latest = summaries.latest_readings(spark, out_dir)
    records = tables.stream_table(spark, tables_dir, "reading_messages", files_per_trigger)
    sinks.run_available(_started(
        records.writeStream.foreachBatch(lambda batch, _: summaries.merge_latest(
            latest, messages.accepted(messages.decoded(messages.distinct_records(batch))))), f"{out_dir}/_checkpoints/latest", True, None))
    return latest.read().select(*schemas.READING_COLUMNS)


def stream_lag_monitor(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       files_per_trigger: int | None = None, lag_limit: float = 600) -> DataFrame:
    """Per broker hour: accepted records, late ones and the worst lag."""
    out_dir = out_dir or workspace.new_run_dir(spark, "stream-lag")
    ingest_available(spark, tables_dir, out_dir, files_per_trigger)
    return _report(spark, out_dir, ACCEPTED, batch_ingest.ACCEPTED_LOG, "lag_by_hour",
                   lambda accepted: messages.lag_by_hour(accepted, lag_limit),
                   ["hour_start"], LAG_BY_HOUR)
