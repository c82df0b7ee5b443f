"""Jobs that create, count and rewrite the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow import schemas
from roadflow.operators import quality, sizes
from roadflow.sources import store, tables, workspace
from roadflow.sources.versions import VersionedTable, joined

MANAGED_TABLES = {"traffic_data": schemas.READINGS, "cctv_streams": schemas.CAMERAS}


def ensure_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the readings table and camera catalog when absent; count their rows.

    Existing tables are left exactly as they are. Returns one row per table
    with its row count after the run.
    """
    counts = []
    for name, schema in MANAGED_TABLES.items():
        path = tables.table_path(tables_dir, name)
        store.ensure_table(spark, path, schema)
        counts.append(tables.read_declared(spark, path, schema)
                      .agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out


def table_compaction(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the readings without exact repeats, in parts by day, and return them.

    The table in ``out_dir`` is replaced whole: its readers see the rows of one run or of
    the next. Range partitioning on (day, link, time) spreads a busy link over several
    tasks and brings equal rows together, so neither de-duplication nor the write needs a
    shuffle of its own. The number of ranges follows that of the rows.
    """
    table = store.readings_table(spark, tables.table_path(out_dir or workspace.new_run_dir(spark, "compaction"),
                                                          "traffic_data"))
    stored = tables.stored_readings(spark, tables_dir)
    row = [*schemas.READING_COLUMNS, store.EVENT_DATE]
    ranges = stored.repartitionByRange(sizes.tasks_for(stored), store.EVENT_DATE, *schemas.READINGS_KEY)
    distinct = ranges.groupBy(*row).agg(F.min(F.struct(*store.RECORD_ORDER)).alias("place"))
    table.replace(distinct.select(*row, "place.*"), *schemas.READINGS_KEY, dealt=True)
    return table.read().select(*row)


def reading_quarantine(spark: SparkSession, out_dir: str) -> VersionedTable:
    """Readings that repairs took out of the table, in parts by reason."""
    schema = T.StructType([*schemas.READINGS, T.StructField("reason", T.StringType())])
    return VersionedTable(spark, f"{out_dir}/reading_quarantine", schema, "reason")


def repair_readings_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring the readings table under its constraints; return it with one row per key.

    Rows that break a constraint and rows that lose a key conflict go to the table
    ``reading_quarantine`` in ``out_dir``, with the reason. The repaired table lies there
    too; if it exists already, it is the one that is repaired, and a run that finds
    nothing to mend changes neither table.
    """
    out_dir = out_dir or workspace.new_run_dir(spark, "repair")
    table = store.readings_table(spark, tables.table_path(out_dir, "traffic_data"))
    source = tables.stored_readings(spark, out_dir if table.exists() else tables_dir)
    with workspace.StagedTable(spark, "repair", quality.one_per_key(source)) as keyed:
        refused = quality.refused(source, keyed)
        if not table.exists() or not refused.isEmpty() or not keyed.where("copies > 1").isEmpty():
            _quarantine(reading_quarantine(spark, out_dir), refused, table.version())
            table.replace(keyed.select(*table.schema.names), *schemas.READINGS_KEY)
    return table.read().select(*schemas.READING_COLUMNS)


def _quarantine(quarantine: VersionedTable, refused: DataFrame, version: int) -> None:
    """Add rows taken out of the readings table at ``version``.

    A repair that failed before it replaced the table left that version in place; the rows
    that it had added are replaced by those of this attempt.
    """
    before, parts, notes = quarantine.state()
    if notes.get("version") == version:
        parts = notes["parts"]
    quarantine.commit(before, joined(parts, quarantine.write(refused, *schemas.READINGS_KEY)),
                      {"version": version, "parts": parts})
