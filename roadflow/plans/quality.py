"""Constraint checks over the stored readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import quality as ops
from roadflow.sources import tables, workspace


def check_columns(spark: SparkSession, tables_dir: str, mode: str = "quarantine",
                  out_dir: str | None = None) -> DataFrame:
    """The stored readings that break a column constraint, with their violations.

    ``mode="quarantine"`` writes them to the new table ``reading_quarantine`` under
    ``out_dir``; ``mode="fail"`` raises ``ConstraintViolation`` if there are any.
    """
    found = ops.check_columns(tables.readings(spark, tables_dir))
    if mode == "quarantine":
        path = f"{out_dir or workspace.new_run_dir(spark, 'columns')}/reading_quarantine"
        found.write.parquet(path)
        return spark.read.schema(found.schema).parquet(path)
    if mode == "fail":
        first = found.first()
        if first is not None:
            raise ops.ConstraintViolation(f"constraint violated: {','.join(first.violations)} by {first}")
        return found
    raise ValueError(f"mode must be 'quarantine' or 'fail', got {mode!r}")


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.check_primary_key(tables.readings(spark, tables_dir))


def check_servable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.check_servable(tables.readings(spark, tables_dir))
