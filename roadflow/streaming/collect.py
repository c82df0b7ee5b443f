"""Streaming collection: classify landed responses as they arrive.

Each micro-batch of responses is classified and appended to the classified
landing, keyed by the response's identity (sweep, link, fetch time, status and
body digest) so that a response landed twice, or a replayed batch, is stored
once. Readings are the landing's ok rows; the quarantine is the rest. Running
outcome and sweep totals stream from the landing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.operators import responses as ops
from roadflow.sources import store, tables, workspace
from roadflow.streaming import sinks

LANDING = "responses"
FETCH_DATE = "fetch_date"
RESPONSE_KEY = ["cycle_id", "link_id", "fetched_at", "http_status", "body_sha"]
CLASSIFIED = T.StructType([
    T.StructField("cycle_id", T.LongType()), T.StructField("link_id", T.StringType()),
    T.StructField("fetched_at", T.DoubleType()), T.StructField("http_status", T.IntegerType()),
    T.StructField("body_sha", T.StringType()), T.StructField("outcome", T.StringType()),
    T.StructField("avg_speed", T.DoubleType()), T.StructField("travel_time", T.IntegerType()),
    T.StructField("message", T.StringType()), T.StructField(FETCH_DATE, T.DateType())])
OUTCOME_COUNTS = T.StructType([T.StructField("outcome", T.StringType()),
                               T.StructField("responses", T.LongType())])
CYCLE_SUMMARY = T.StructType([T.StructField("cycle_id", T.LongType()),
                              T.StructField("total_links", T.LongType()),
                              T.StructField("success_count", T.LongType())])


def land_batch(spark: SparkSession, responses: DataFrame, landing: str) -> None:
    """Classify one batch of responses and append those not landed yet."""
    classified = (ops.classify(responses, keep_digest=True)
                  .withColumn(FETCH_DATE, store.event_date(F.col("fetched_at")))
                  .persist())
    try:
        store.append_absent(spark, landing, classified, RESPONSE_KEY, FETCH_DATE, CLASSIFIED)
    finally:
        classified.unpersist()


def collect_available(spark: SparkSession, tables_dir: str, out_dir: str,
                      files_per_trigger: int | None = None) -> None:
    responses = tables.stream_table(spark, tables_dir, "poll_responses", files_per_trigger)
    landing = f"{out_dir}/{LANDING}"
    query = (responses.writeStream
             .foreachBatch(lambda batch, epoch_id: land_batch(spark, batch, landing))
             .option("checkpointLocation", f"{out_dir}/_checkpoints/collect")
             .trigger(availableNow=True).start())
    sinks.run_available(query)


def landed(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(CLASSIFIED).parquet(f"{out_dir}/{LANDING}")


def poll_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                files_per_trigger: int | None = None) -> DataFrame:
    """Collect readings from the responses stream; return the readings landed."""
    out_dir = out_dir or workspace.new_run_dir(spark, "poll-stream")
    collect_available(spark, tables_dir, out_dir, files_per_trigger)
    return ops.to_readings(landed(spark, out_dir))


def _running(spark: SparkSession, out_dir: str, name: str, aggregate, keys, schema) -> DataFrame:
    stream = spark.readStream.schema(CLASSIFIED).parquet(f"{out_dir}/{LANDING}")
    log = f"{out_dir}/{name}"
    query = (aggregate(stream).writeStream.outputMode("update")
             .foreachBatch(sinks.changelog(log))
             .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
             .trigger(availableNow=True).start())
    sinks.run_available(query)
    return sinks.latest(spark, log, keys, schema)


def stream_outcome_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Running totals of response outcomes."""
    out_dir = out_dir or workspace.new_run_dir(spark, "stream-outcomes")
    collect_available(spark, tables_dir, out_dir, files_per_trigger)
    return _running(spark, out_dir, "outcome_counts",
                    lambda s: s.groupBy("outcome").agg(F.count(F.lit(1)).alias("responses")),
                    ["outcome"], OUTCOME_COUNTS)


def stream_cycle_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Per sweep: responses and readings, maintained as responses stream in."""
    out_dir = out_dir or workspace.new_run_dir(spark, "stream-cycles")
    collect_available(spark, tables_dir, out_dir, files_per_trigger)
    return _running(spark, out_dir, "cycle_summary",
                    lambda s: s.groupBy("cycle_id").agg(
                        F.count(F.lit(1)).alias("total_links"),
                        F.count_if(F.col("outcome") == ops.OK).alias("success_count")),
                    ["cycle_id"], CYCLE_SUMMARY)
