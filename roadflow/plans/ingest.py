"""Jobs that move readings through the topic into the keyed readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow import schemas
from roadflow.operators import messages as ops
from roadflow.operators.quality import ConstraintViolation
from roadflow.plans import collect
from roadflow.sources import store, tables, topic, workspace
from roadflow.sources.versions import VersionedTable


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.topic_records(spark, tables_dir)


def json_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.json_decode(_records(spark, tables_dir))


def message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.message_quarantine(_records(spark, tables_dir))


def message_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.message_duplicates(_records(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str, lag_limit: float = 600) -> DataFrame:
    return ops.late_arrivals(_records(spark, tables_dir), lag_limit)


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.offset_gaps(_records(spark, tables_dir))


def lag_monitor(spark: SparkSession, tables_dir: str, lag_limit: float = 600) -> DataFrame:
    """Per broker hour: accepted records, late ones and the worst lag."""
    decoded = ops.decoded(ops.distinct_records(_records(spark, tables_dir)))
    return ops.lag_by_hour(ops.accepted(decoded), lag_limit)


def live_coverage_hourly(spark: SparkSession, tables_dir: str, minutes: int = 10) -> DataFrame:
    """Per broker hour: links known and live at its end, and the median age of their newest readings."""
    # Written once, since the records would be decoded anew for each of its uses.
    path = f"{workspace.new_run_dir(spark, 'coverage')}/newest"
    newest = ops.newest_by_hour(ops.accepted(ops.decoded(ops.distinct_records(_records(spark, tables_dir)))))
    newest.write.parquet(path)
    return ops.live_coverage(spark.read.schema(newest.schema).parquet(path), minutes)


RECORD_DATE = "record_date"
QUARANTINE = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("reason", T.StringType()),
    T.StructField("value", T.BinaryType()), T.StructField("record_time", T.TimestampType()),
    T.StructField(RECORD_DATE, T.DateType())])
ACCEPTED_LOG = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("record_time", T.TimestampType()),
    T.StructField("link_id", T.StringType()), T.StructField("timestamp", T.DoubleType()),
    T.StructField(RECORD_DATE, T.DateType())])


def _record_date() -> F.Column:
    return F.date_from_unix_date(F.floor(F.unix_micros("record_time") / 86_400_000_000).cast("int"))


def ingest_records(spark: SparkSession, records: DataFrame, table: VersionedTable,
                   quarantine_path: str, accepted_path: str | None = None) -> None:
    """Ingest one batch of topic records into the keyed readings table.

    Rejected records go to the quarantine with their reason, position and raw
    value; accepted ones are reduced to one reading per key, the earliest record's,
    and merged into the table. With ``accepted_path`` the position and reading
    key of every accepted record is logged too. Every output is keyed, so running
    it again over the same records, or replaying a micro-batch, changes nothing.
    Records are decoded once, into files on shared storage, so that lost executors
    cost no more than their own tasks.
    """
    bad = F.col("reason").isNotNull()
    staged = workspace.StagedTable(spark, "ingest", ops.decoded(ops.distinct_records(records)).select(
        *ops.RECORD_ID, F.when(bad, F.col("value")).alias("value"), "record_time", "link_id", "avg_speed",
        "travel_time", "timestamp", "reason", _record_date().alias(RECORD_DATE)))
    with staged as decoded:
        # One pass sizes the two logs: date spans and row counts.
        date = F.col(RECORD_DATE)
        s = decoded.agg(*[f(F.when(c, date)) for c in (bad, ~bad) for f in (F.min, F.max, F.count)]).first()
        store.append_absent(spark, quarantine_path, decoded.filter(bad),
                            ops.RECORD_ID, RECORD_DATE, QUARANTINE, s[:3])
        good = ops.accepted(decoded)
        if accepted_path:
            store.append_absent(spark, accepted_path, good, ops.RECORD_ID, RECORD_DATE, ACCEPTED_LOG, s[3:])
        store.merge_readings(table, store.with_event_date(ops.earliest_per_key(good)))


def load_strictly(spark: SparkSession, records: DataFrame, tables_dir: str, table: VersionedTable) -> DataFrame:
    """Load all records into the readings table, or none if any breaks a constraint.

    Returns the records that do (``partition, offset, reason, link_id, timestamp``); no rows
    mean that every reading was stored. A repeated key is a violation even if all values
    agree, so loading the same records again reports each of them. If ``table`` doesn't exist,
    the readings in ``tables_dir`` count as stored, and the first load that succeeds takes
    them over. Readers see the table before the load or after it.
    """
    with workspace.StagedTable(spark, "strict", ops.decoded(ops.distinct_records(records)).drop("value")) as decoded:
        stored = table.read() if table.exists() else tables.stored_readings(spark, tables_dir)
        good = store.with_event_date(ops.accepted(decoded))
        days = [r[0] for r in good.select(store.EVENT_DATE).distinct().collect()]
        near = stored.where(F.col(store.EVENT_DATE).isNull() | F.col(store.EVENT_DATE).isin([d for d in days if d]))
        path = f"{workspace.new_run_dir(spark, 'violations')}/violations"
        ops.load_violations(decoded, near).write.parquet(path)
        violations = spark.read.parquet(path)
        if violations.isEmpty():
            new = good.select(*table.schema.names)
            if not table.exists():
                new = new.unionByName(stored)
            table.append(new, *schemas.READINGS_KEY)
        return violations


def strict_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  on_violation: str = "report") -> DataFrame:
    """Load the whole topic into the readings table, all or nothing; return the violations.

    ``on_violation="fail"`` raises ``ConstraintViolation`` if there are any.
    """
    if on_violation not in ("report", "fail"):
        raise ValueError(f"on_violation must be 'report' or 'fail', got {on_violation!r}")
    out_dir = out_dir or workspace.new_run_dir(spark, "strict")
    table = store.readings_table(spark, tables.table_path(out_dir, "traffic_data"))
    violations = load_strictly(spark, _records(spark, tables_dir), tables_dir, table)
    if on_violation == "fail":
        refuse(violations)
    return violations


def refuse(violations: DataFrame) -> None:
    """Raise ``ConstraintViolation`` if there is any violation."""
    first = violations.first()
    if first is not None:
        raise ConstraintViolation(f"nothing stored: {first.reason} at partition {first.partition}, offset {first.offset}")


def quarantined(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return spark.read.schema(QUARANTINE).parquet(quarantine_path)


def backfill_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the whole topic, read as a batch, into a readings table; return it."""
    out_dir = out_dir or workspace.new_run_dir(spark, "backfill")
    table = store.readings_table(spark, tables.table_path(out_dir, "traffic_data"))
    ingest_records(spark, _records(spark, tables_dir), table, f"{out_dir}/quarantine")
    return tables.readings(spark, out_dir)


def responses_to_table(spark: SparkSession, tables_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Responses -> readings -> JSON messages -> keyed readings table."""
    out_dir = out_dir or workspace.new_run_dir(spark, "chain")
    topic_dir = f"{out_dir}/topic"
    collect.publish(spark, collect.collect_readings(spark, tables_dir, out_dir), topic_dir)
    table = store.readings_table(spark, tables.table_path(out_dir, "traffic_data"))
    ingest_records(spark, topic.read_folder(spark, topic_dir), table, f"{out_dir}/quarantine")
    return tables.readings(spark, out_dir)
