"""Reading and appending the stored tables over JDBC.

For deployments that keep readings in a relational database. Reads are split
into ``partitions`` range queries on a numeric column so executors fetch in
parallel; filters and column pruning are pushed into the SQL. Connection
settings are arguments, never constants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow import schemas
from roadflow.sources.tables import check_schema


def read_readings(spark: SparkSession, url: str, properties: dict[str, str],
                  table: str = "traffic_data", lower: float | None = None,
                  upper: float | None = None, partitions: int = 1) -> DataFrame:
    """The readings table, split on ``timestamp`` between ``lower`` and ``upper``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partitions > 1 and lower is not None and upper is not None:
        reader = (reader.option("partitionColumn", "timestamp")
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(partitions)))
    df = reader.load()
    check_schema(df.schema, schemas.READINGS)
    return df.select(*schemas.READING_COLUMNS)


def append_readings(readings: DataFrame, url: str, properties: dict[str, str],
                    table: str = "traffic_data", batch_size: int = 1000) -> None:
    """Append readings; the database's own key rejects repeats."""
    writer = (readings.select(*[F.col(f.name).cast(f.dataType) for f in schemas.READINGS.fields])
              .write.format("jdbc").mode("append")
              .option("url", url).option("dbtable", table).option("batchsize", str(batch_size)))
    for k, v in properties.items():
        writer = writer.option(k, v)
    writer.save()
