"""Replay-safe sinks for running aggregates.

A running aggregate in update mode emits, per micro-batch, the rows whose
value changed. ``changelog`` writes them under ``epoch=<batch id>`` with
dynamic partition overwrite, so a replayed batch replaces its own rows.
``latest`` reads the current value of every key: its row from the greatest
epoch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.sources import store

EPOCH = "epoch"


def changelog(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, epoch_id: int) -> None:
        (batch.withColumn(EPOCH, F.lit(epoch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(EPOCH).parquet(path))
    return write


def latest(spark: SparkSession, path: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """Current row of every key of a changelog (empty when nothing was written)."""
    full = T.StructType(schema.fields + [T.StructField(EPOCH, T.LongType())])
    if not store.exists(spark, path):
        return spark.createDataFrame([], schema)
    log = spark.read.schema(full).parquet(path)
    newest = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col(EPOCH).desc()))
    return (log.withColumn("_n", newest).filter(F.col("_n") == 1)
            .select(*schema.fieldNames()))


def run_available(query) -> None:
    """Wait for a query started with ``trigger(availableNow=True)`` to finish."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
