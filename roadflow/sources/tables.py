"""Reading stored tables with their declared schemas.

A table lives at ``<tables_dir>/<name>.parquet`` (a file or a folder of part
files). Readers never infer: the stored schema is checked against the declared
one and a missing column or a type mismatch is an error, never a silent cast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow import schemas
from roadflow.sources import store


class SchemaMismatch(ValueError):
    """The stored table does not carry the declared columns and types."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _same_type(stored: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.StructType):
        if not isinstance(stored, T.StructType):
            return False
        return check_schema(stored, declared, raise_on_error=False)
    return stored == declared


def check_schema(stored: T.StructType, declared: T.StructType,
                 raise_on_error: bool = True) -> bool:
    """True when every declared column is stored with the declared type."""
    found = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif not _same_type(found[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems and raise_on_error:
        raise SchemaMismatch("; ".join(problems))
    return not problems


def read_declared(spark: SparkSession, path: str,
                  schema: T.StructType) -> DataFrame:
    """Read a Parquet table and project it to the declared schema.

    Only the footer schema is inspected on the driver; the data is read by
    the executors, with filters and column pruning pushed into the scan.
    """
    df = spark.read.parquet(path)
    check_schema(df.schema, schema)
    return df.select(*[f.name for f in schema.fields])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from a table folder."""
    return read_declared(spark, table_path(tables_dir, name), schemas.TABLE_SCHEMAS[name])


def readings(spark: SparkSession, tables_dir: str, since: float | None = None) -> DataFrame:
    """The stored readings: plain Parquet files or the keyed table that ingest fills.

    With ``since`` a table kept in parts by day leaves out days that end before that
    time; readings without a day stay. The caller still filters by time.
    """
    found = stored_readings(spark, tables_dir)
    day = F.col(store.EVENT_DATE)
    if since is not None and store.readings_table(spark, table_path(tables_dir, "traffic_data")).exists():
        found = found.where(day.isNull() | (day >= store.event_date(F.lit(float(since)))))
    return found.select(*schemas.READING_COLUMNS)


def stored_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored readings with their UTC day and the record each came from, null if unknown."""
    keyed = store.readings_table(spark, table_path(tables_dir, "traffic_data"))
    if keyed.exists():
        return keyed.read()
    plain = store.with_event_date(read_table(spark, tables_dir, "traffic_data"))
    return plain.select(*[F.col(f.name) if f.name in plain.columns else F.lit(None).cast(f.dataType).alias(f.name)
                          for f in store.READINGS_STORED])


def cameras(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cctv_streams")


def camera_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "camera_offers")


def link_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "link_lines")


def poll_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "poll_responses")


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reading_messages")


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 files_per_trigger: int | None = None) -> DataFrame:
    """A streaming frame over one of the known tables, by its declared schema.

    A table stored as a folder streams every file added to it; a table
    stored as a single file streams that file from its parent folder.
    """
    schema = schemas.TABLE_SCHEMAS[name]
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if store.is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir.rstrip("/"))
