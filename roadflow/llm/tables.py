"""Reading corpus tables and storing intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.llm.files import Folder
from roadflow.session import ensure_importable
from roadflow.sources.workspace import new_run_dir


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``<tables_dir>/<name>.parquet``, every row and column."""
    ensure_importable(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class Workspace:
    """One run's folder of intermediate tables on shared storage.

    A stored table cuts the lineage before it: a lost executor costs the
    tasks it ran, never the steps whose tables are already written.
    """

    def __init__(self, spark: SparkSession, label: str):
        ensure_importable(spark)
        self.spark = spark
        self.path = new_run_dir(spark, label)
        self._count = 0
        self._paths: dict[str, list[str]] = {}

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as a table of this run and return the table read back."""
        self._count += 1
        path = f"{self.path}/{self._count:03d}-{name}"
        df.write.parquet(path)
        self._paths.setdefault(name, []).append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self, *names: str) -> None:
        """Delete tables that this run stored under ``names`` and that nothing reads any more."""
        for name in names:
            for path in self._paths.pop(name, []):
                Folder(path).delete()
