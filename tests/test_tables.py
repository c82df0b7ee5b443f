"""Declared schemas, constraint modes, table creation and compaction."""

import datetime
import math

import pytest
from pyspark.errors import PySparkException

from roadflow.operators import quality, sizes
from roadflow.plans import quality as quality_jobs
from roadflow.plans import tables as table_jobs
from roadflow.plans import traffic
from roadflow.schemas import READINGS
from roadflow.sources import store, tables, versions
from roadflow.sources.versions import VersionedTable
from tests.compare import rows_of


def test_table_scan_refuses_a_mismatched_store(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([("a", 1.0, 2, 3.0)],
                          "link_id string, avg_speed double, travel_time bigint, timestamp double"
                          ).write.parquet(f"{folder}/traffic_data.parquet")
    with pytest.raises(tables.SchemaMismatch, match="travel_time"):
        traffic.table_scan(spark, folder)
    spark.createDataFrame([("a", 1.0)], "link_id string, avg_speed double").write.parquet(
        f"{folder}/cctv_streams.parquet")
    with pytest.raises(tables.SchemaMismatch, match="missing column"):
        tables.cameras(spark, folder)


def test_link_list_must_exist(spark, tmp_path):
    from roadflow.plans import reports
    with pytest.raises(PySparkException):
        reports.link_list_scan(spark, str(tmp_path)).collect()


def test_enforce_columns_modes(spark):
    rows = [("ok", 1.0, 1, 1.0), (None, 1.0, 1, 2.0), ("x" * 51, None, None, None)]
    df = spark.createDataFrame(rows, READINGS)
    assert quality.enforce_columns(df, "quarantine").count() == 1
    with pytest.raises(Exception, match="constraint violated"):
        quality.enforce_columns(df, "fail").collect()
    got = {tuple(r.violations) for r in quality.check_columns(df).collect()}
    assert got == {("null_link_id",), ("null_timestamp", "long_link_id")}


def test_column_check_writes_a_quarantine_or_fails(spark, tmp_path):
    rows = [("ok", 1.0, 1, 1.0), (None, 1.0, 1, 2.0), (None, 1.0, 1, 2.0)]
    spark.createDataFrame(rows, READINGS).write.parquet(f"{tmp_path}/bad/traffic_data.parquet")
    spark.createDataFrame(rows[:1], READINGS).write.parquet(f"{tmp_path}/good/traffic_data.parquet")
    found = quality_jobs.check_columns(spark, f"{tmp_path}/bad", out_dir=f"{tmp_path}/out").collect()
    assert [tuple(r) for r in found] == [(*rows[1], ["null_link_id"])] * 2
    assert spark.read.parquet(f"{tmp_path}/out/reading_quarantine").collect() == found
    with pytest.raises(quality.ConstraintViolation, match="null_link_id"):
        quality_jobs.check_columns(spark, f"{tmp_path}/bad", mode="fail")
    assert quality_jobs.check_columns(spark, f"{tmp_path}/good", mode="fail").count() == 0


def test_ensure_tables_creates_only_what_is_missing(spark, tmp_path, sf001):
    folder = str(tmp_path)
    first = {r.table_name: r.row_count for r in table_jobs.ensure_tables(spark, folder).collect()}
    assert first == {"traffic_data": 0, "cctv_streams": 0}
    again = {r.table_name: r.row_count for r in table_jobs.ensure_tables(spark, folder).collect()}
    assert again == first
    kept = {r.table_name: r.row_count for r in table_jobs.ensure_tables(spark, sf001).collect()}
    assert kept["traffic_data"] == spark.read.parquet(f"{sf001}/traffic_data.parquet").count()


def test_compaction_replaces_the_whole_table(spark, tmp_path):
    """A day that the newer content lacks is gone, and a reader of the older one keeps it."""
    old = [("a", 1.0, 1, 5.0), ("a", 1.0, 1, 5.0), ("a", 1.0, 1, 90000.0), ("b", math.nan, None, None)]
    new = [("a", 2.0, 1, 90000.0), ("a", 3.0, 1, 90000.0)]
    for name, rows in (("old", old), ("new", new)):
        spark.createDataFrame(rows, READINGS).write.parquet(f"{tmp_path}/{name}/traffic_data.parquet")
    out = str(tmp_path / "out")
    first = table_jobs.table_compaction(spark, f"{tmp_path}/old", out)
    assert sorted(r.event_date.isoformat() if r.event_date else "" for r in first.collect()) == ["", "1970-01-01", "1970-01-02"]
    second = table_jobs.table_compaction(spark, f"{tmp_path}/new", out)
    assert sorted(r.avg_speed for r in second.collect()) == [2.0, 3.0]
    assert first.count() == 3 and tables.readings(spark, out).count() == 2
    assert tables.readings(spark, out, since=2 * 86400).count() == 0


def test_compaction_writes_a_busy_day_in_many_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sizes, "ROWS_PER_TASK", 100)
    rows = [(f"link{i % 7}", float(i % 3), None, float(i // 2)) for i in range(1000)] * 2
    spark.createDataFrame(rows, READINGS).write.parquet(f"{tmp_path}/in/traffic_data.parquet")
    found = table_jobs.table_compaction(spark, f"{tmp_path}/in", str(tmp_path / "out"))
    assert sorted(tuple(r)[:4] for r in found.drop("travel_time").collect()) == sorted(
        (r[0], r[1], r[3], datetime.date(1970, 1, 1)) for r in set(rows))
    assert len(found.inputFiles()) >= 15


def test_key_check_deals_rows_to_many_tasks(spark, monkeypatch):
    """Also with a key that most rows share, and with values that differ in their bits only."""
    monkeypatch.setattr(sizes, "ROWS_PER_TASK", 100)
    rows = [(f"link{i}", 1.0, 1, 5.0) for i in range(500)] + [("busy", float(i % 3), None, 5.0) for i in range(1500)]
    rows += [("odd", math.nan, None, 0.0), ("odd", math.nan, None, -0.0), ("odd", None, None, 0.0), (None, 1.0, 1, 5.0)]
    found = quality.check_primary_key(spark.createDataFrame(rows, READINGS))
    assert found.rdd.getNumPartitions() >= 20
    assert sorted(tuple(r) for r in found.collect()) == [("busy", 5.0, 1500, 3), ("odd", 0.0, 3, 2)]


def repaired(rows):
    """Rows that stay and rows that go, by a plain loop over keys."""
    def place(r):
        return [(v is None, isinstance(v, float) and math.isnan(v), v or 0) for v in (r[1], r[2])]
    bad = [(r, "null_timestamp" if r[3] is None else "long_link_id") for r in rows if r[3] is None or len(r[0]) > 50]
    keys = {}
    for r in rows:
        if r[3] is not None and len(r[0]) <= 50:
            keys.setdefault((r[0], r[3]), {})[str(r)] = r
    ranked = [sorted(found.values(), key=place) for found in keys.values()]
    return [r[0] for r in ranked], bad + [(r, "key_conflict") for found in ranked for r in found[1:]]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repair_keeps_one_row_per_key(spark, data_root, tmp_path, folder):
    out = str(tmp_path)
    rows = [tuple(r) for r in tables.readings(spark, f"{data_root}/{folder}").collect()]
    kept, gone = repaired(rows)
    found = table_jobs.repair_readings_table(spark, f"{data_root}/{folder}", out)
    assert rows_of(found.collect()) == rows_of(kept)
    quarantine = table_jobs.reading_quarantine(spark, out)
    assert rows_of(quarantine.read().collect()) == rows_of([(*r, reason) for r, reason in gone])
    before = quarantine.version(), store.readings_table(spark, f"{out}/traffic_data.parquet").version()
    assert table_jobs.repair_readings_table(spark, f"{data_root}/{folder}", out).count() == len(kept)
    assert before == (quarantine.version(), store.readings_table(spark, f"{out}/traffic_data.parquet").version())


def test_repair_after_a_failed_one_quarantines_once(spark, tmp_path, monkeypatch):
    rows = [("a", 2.0, 1, 5.0), ("a", 1.0, 1, 5.0), ("b", 1.0, 1, None)]
    spark.createDataFrame(rows, READINGS).write.parquet(f"{tmp_path}/in/traffic_data.parquet")
    out = str(tmp_path / "out")
    with monkeypatch.context() as broken:
        broken.setattr(VersionedTable, "replace", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table_jobs.repair_readings_table(spark, f"{tmp_path}/in", out)
    assert not store.readings_table(spark, f"{out}/traffic_data.parquet").exists()
    assert [tuple(r) for r in table_jobs.repair_readings_table(spark, f"{tmp_path}/in", out).collect()] == [rows[1]]
    assert table_jobs.reading_quarantine(spark, out).read().count() == 2


def test_a_table_refuses_a_second_writer_and_tidies_up(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "KEPT_VERSIONS", 2)
    table = VersionedTable(spark, str(tmp_path / "t"), READINGS, "link_id")
    assert table.read().count() == 0 and not table.exists()
    batch = spark.createDataFrame([("a b/=", 1.0, 1, 5.0), ("c", 1.0, 1, 5.0)], READINGS)
    before = table.version()
    parts = table.write(batch)
    assert not table.exists()
    for _ in range(6):
        table.replace(batch)
    with pytest.raises(versions.ConcurrentChange):
        table.commit(before, parts)
    table.append(batch)
    assert table.version() == 7 and table.read().count() == 4
    assert sorted(r.link_id for r in table.read().distinct().collect()) == ["a b/=", "c"]
    assert len([f for f in (tmp_path / "t").glob("version=*/link_id=*/*.parquet")]) <= 2 * 5
