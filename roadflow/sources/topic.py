"""The readings topic: Kafka, or a folder of Parquet files with the same columns.

Offline, a topic is a folder of Parquet files carrying the columns of Spark's
Kafka source (key, value, topic, partition, offset, timestamp,
timestampType); batch and streaming readers are interchangeable with the
Kafka ones. The Kafka connector is used only when its package is on the
classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.schemas import TOPIC_RECORDS
from roadflow.sources import store

READINGS_TOPIC = "link-speed-live"


def publish(values: DataFrame, topic: str, partitions: int,
            partition_by: list[str], order_by: list) -> DataFrame:
    """Topic records for a frame with a binary ``value`` column, no key.

    Records are spread over ``partitions`` topic partitions by hashing
    ``partition_by``; within a partition offsets follow ``order_by``. Every
    record of one write carries the same broker time.
    """
    spread = (values.repartition(partitions, *partition_by)
              .sortWithinPartitions(*order_by))
    return spread.select(
        F.lit(None).cast("binary").alias("key"),
        "value",
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
        .alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"))


def write_folder(records: DataFrame, path: str) -> None:
    """Append records to a topic folder; offsets go on from those already there."""
    spark = records.sparkSession
    if store.exists(spark, path):
        # One row per topic partition, so small enough to send to every task.
        ends = read_folder(spark, path).groupBy("topic", "partition").agg((F.max("offset") + 1).alias("_end"))
        records = records.join(F.broadcast(ends), ["topic", "partition"], "left").withColumn(
            "offset", F.col("offset") + F.coalesce("_end", F.lit(0)))
    records.select(*TOPIC_RECORDS.fieldNames()).write.mode("append").parquet(path)


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TOPIC_RECORDS).parquet(path)


def stream_folder(spark: SparkSession, path: str, files_per_trigger: int | None = None,
                  glob: str | None = None) -> DataFrame:
    """A streaming frame over the Parquet files of a topic folder."""
    reader = spark.readStream.schema(TOPIC_RECORDS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def stream_kafka(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """A streaming frame over a Kafka topic, from the earliest offset."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .load())


def write_kafka(records: DataFrame, servers: str, topic: str) -> None:
    """Publish the ``value`` column to a Kafka topic without a key."""
    (records.select("value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers)
     .option("topic", topic)
     .save())
