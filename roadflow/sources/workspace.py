"""Where jobs write their own tables, landings and checkpoints.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``; it must be visible to every executor. Without that
setting the session's warehouse folder is used. Each run takes a fresh,
uniquely named folder, so concurrent or repeated runs never share files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = root.get() if root.isDefined() else None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job: ``<root>/roadflow/<label>-<id>``."""
    return f"{work_root(spark)}/roadflow/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the work root when it is unset."""
    sc = spark.sparkContext
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(f"{work_root(spark)}/roadflow/checkpoints")


class StagedTable:
    """A result that several steps read, written once to shared storage and deleted after them.

    Unlike a persisted frame it outlives the executors that computed it.
    """

    def __init__(self, spark: SparkSession, label: str, df: DataFrame):
        self.spark, self.df, self.path = spark, df, new_run_dir(spark, f"staged-{label}")

    def __enter__(self) -> DataFrame:
        self.df.write.parquet(self.path)
        return self.spark.read.schema(self.df.schema).parquet(self.path)

    def __exit__(self, *error: object) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
