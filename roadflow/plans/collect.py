"""Jobs over the landed API responses: classification, readings, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions.json import decode_reading, encode_reading
from roadflow.operators import responses as ops
from roadflow.sources import tables, topic, workspace

LANDING_COLUMNS = ["cycle_id", "link_id", "fetched_at", "http_status",
                   "avg_speed", "travel_time", "message", "outcome"]


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.poll_responses(spark, tables_dir)


def classify_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.classify_responses(_responses(spark, tables_dir))


def xml_first_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.xml_first_row(_responses(spark, tables_dir))


def xml_error_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.xml_error_message(_responses(spark, tables_dir))


def coerce_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.coerce_measures(_responses(spark, tables_dir))


def cycle_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.cycle_summary(_responses(spark, tables_dir))


def outcome_counts_by_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.outcome_counts_by_link(_responses(spark, tables_dir))


def link_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.link_availability(_responses(spark, tables_dir))


def api_error_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.api_error_messages(_responses(spark, tables_dir))


def land_classified(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Classify every response once and land the result split by outcome.

    One pass writes ``<out_dir>/responses`` partitioned by ``outcome``: the
    ``outcome=ok`` partition is the readings landing, the others are the
    quarantine (outcome, link, fetch time, status, error message).
    """
    landing = f"{out_dir}/responses"
    (ops.classify(_responses(spark, tables_dir)).select(*LANDING_COLUMNS)
     .repartitionByRange("outcome", "link_id", "fetched_at")
     .write.mode("overwrite").partitionBy("outcome").parquet(landing))
    return landing


def landed_readings(spark: SparkSession, landing: str) -> DataFrame:
    return ops.to_readings(spark.read.parquet(landing).filter(F.col("outcome") == ops.OK))


def landed_quarantine(spark: SparkSession, landing: str) -> DataFrame:
    return (spark.read.parquet(landing).filter(F.col("outcome") != ops.OK)
            .select("outcome", "cycle_id", "link_id", "fetched_at", "http_status", "message"))


def collect_readings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Readings of every good response, read back from the readings landing."""
    out_dir = out_dir or workspace.new_run_dir(spark, "collect")
    return landed_readings(spark, land_classified(spark, tables_dir, out_dir))


def publish(spark: SparkSession, readings: DataFrame, topic_dir: str,
            partitions: int | None = None) -> None:
    """Write readings as UTF-8 JSON messages without a key to a topic folder.

    Messages are spread over topic partitions by the reading key, and within
    a partition ordered by key and values, so copies of a key sit together
    with the smallest values first.
    """
    partitions = partitions or spark.sparkContext.defaultParallelism
    values = readings.select(
        "link_id", "timestamp", "avg_speed", "travel_time",
        encode_reading(F.col("link_id"), F.col("avg_speed"), F.col("travel_time"),
                       F.col("timestamp")).alias("value"))
    records = topic.publish(values, topic.READINGS_TOPIC, partitions,
                            ["link_id", "timestamp"],
                            ["link_id", "timestamp", "avg_speed", "travel_time"])
    topic.write_folder(records, topic_dir)


def decoded_messages(spark: SparkSession, topic_dir: str) -> DataFrame:
    d = topic.read_folder(spark, topic_dir).select(decode_reading(F.col("value")).alias("d"))
    return d.select("d.link_id", "d.avg_speed", "d.travel_time", "d.timestamp")


def publish_readings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish each good reading as a JSON message; return them decoded back."""
    out_dir = out_dir or workspace.new_run_dir(spark, "publish")
    topic_dir = f"{out_dir}/topic"
    publish(spark, collect_readings(spark, tables_dir, out_dir), topic_dir)
    return decoded_messages(spark, topic_dir)
