"""Camera catalog jobs: list, lookup, offer checks and seeding runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from roadflow import schemas
from roadflow.operators import cameras as ops
from roadflow.operators.traffic import found
from roadflow.plans import defaults
from roadflow.sources import store, tables, workspace


def camera_list(spark: SparkSession, tables_dir: str, require_rows: bool = False) -> DataFrame:
    """The whole catalog; ``require_rows`` raises ``LookupError`` if it is empty."""
    return found(ops.camera_list(tables.cameras(spark, tables_dir)), require_rows, "no cameras")


def camera_lookup(spark: SparkSession, tables_dir: str, cctv_id: str = defaults.CAMERA_ID,
                  require_rows: bool = False) -> DataFrame:
    """One camera; ``require_rows`` raises ``LookupError`` if there is none of that id."""
    return found(ops.camera_lookup(tables.cameras(spark, tables_dir), cctv_id), require_rows, f"no camera {cctv_id!r}")


def camera_catalog_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """What every seeding run did to the catalog, per run and offered id.

    The invalid offers of every run go to the new table ``offer_quarantine`` under ``out_dir``.
    """
    offers = tables.camera_offers(spark, tables_dir)
    out_dir = out_dir or workspace.new_run_dir(spark, "catalog-history")
    ops.quarantined_offers(offers).write.parquet(f"{out_dir}/offer_quarantine")
    return ops.catalog_history(tables.cameras(spark, tables_dir), offers)


def check_camera_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.check_camera_columns(tables.camera_offers(spark, tables_dir))


def camera_offer_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.camera_offer_dedupe(tables.camera_offers(spark, tables_dir))


def insert_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.insert_if_absent(tables.cameras(spark, tables_dir),
                                tables.camera_offers(spark, tables_dir))


def check_camera_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.check_camera_key(tables.cameras(spark, tables_dir),
                                tables.camera_offers(spark, tables_dir))


def apply_offers(spark: SparkSession, catalog_path: str, offers: DataFrame,
                 quarantine_path: str, run_at: dt.datetime = defaults.SEED_RUN_AT) -> None:
    """One seeding run against the catalog table at ``catalog_path``.

    Creates the catalog when absent, adds invalid offers with their codes to
    the quarantine, and appends the first valid offer of every id not yet stored.
    A rerun finds every id and every invalid offer stored and appends nothing.
    """
    store.ensure_table(spark, catalog_path, schemas.CAMERAS)
    catalog = spark.read.schema(schemas.CAMERAS).parquet(catalog_path)
    bad = ops.quarantined_offers(offers)
    if store.exists(spark, quarantine_path):
        bad = bad.join(spark.read.schema(bad.schema).parquet(quarantine_path), ["batch_id", "seq"], "left_anti")
    bad.write.mode("append").parquet(quarantine_path)
    # The catalog's files are listed when the plan is made, so appending to the
    # folder being read is safe.
    ops.seeded_rows(catalog, offers, run_at).write.mode("append").parquet(catalog_path)


def seed_cameras(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                 run_at: dt.datetime = defaults.SEED_RUN_AT) -> DataFrame:
    """Apply the offers to a copy of the stored catalog; return the catalog."""
    out_dir = out_dir or workspace.new_run_dir(spark, "seed")
    catalog_path = f"{out_dir}/cctv_streams"
    if not store.exists(spark, catalog_path):
        tables.cameras(spark, tables_dir).write.parquet(catalog_path)
    apply_offers(spark, catalog_path, tables.camera_offers(spark, tables_dir),
                 f"{out_dir}/offer_quarantine", run_at)
    return spark.read.schema(schemas.CAMERAS).parquet(catalog_path)
