"""Old readings move to the archive and every link's statistics stay."""

import collections

import pytest

from roadflow.plans import retention, traffic
from roadflow.schemas import READINGS
from roadflow.sources import store, tables
from roadflow.sources.versions import VersionedTable
from tests.compare import rows_of

NOW = 1773532800


def archived(rows, limit):
    hours = collections.defaultdict(list)
    for link, speed, _, at in rows:
        if at is not None and 0 <= at < limit:
            hours[link, int(at // 3600 * 3600)].append(speed)
    out = []
    for key, speeds in hours.items():
        real = [s for s in speeds if s is not None]
        out.append((*key, len(speeds), len(real), sum(real) / len(real) if real else None))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_several_runs_equal_one(spark, data_root, tmp_path, folder):
    where = f"{data_root}/{folder}"
    rows = [tuple(r) for r in tables.readings(spark, where).collect()]
    stats = rows_of(traffic.link_stats(spark, where).collect())
    one = retention.readings_retention(spark, where, f"{tmp_path}/one", NOW).collect()
    assert rows_of(one) == rows_of(archived(rows, NOW - 7 * 86400))
    for now in (NOW - 3 * 86400 - 5000, NOW - 80000, NOW - 80000, NOW):
        several = retention.readings_retention(spark, where, f"{tmp_path}/more", now)
        assert rows_of(retention.archived_link_stats(spark, f"{tmp_path}/more").collect()) == stats
    assert rows_of(several.collect()) == rows_of(one)
    assert tables.readings(spark, f"{tmp_path}/more").count() == len(rows) - sum(r.readings for r in one)


def test_late_readings_and_a_failed_run(spark, tmp_path, monkeypatch):
    rows = [("a", 10.0, 1, 100.0), ("a", 20.0, 1, 90000.0), ("a", None, 1, None), ("a", 40.0, 1, 172799.0)]
    spark.createDataFrame(rows, READINGS).write.parquet(f"{tmp_path}/in/traffic_data.parquet")
    out = str(tmp_path / "out")
    with monkeypatch.context() as broken:
        broken.setattr(retention, "_finish", lambda *a: None)  # as if the run had stopped there
        retention.readings_retention(spark, f"{tmp_path}/in", out, now=100000, keep_days=0)
    assert tables.readings(spark, out).count() == 4
    assert [tuple(r) for r in retention.archived_link_stats(spark, out).collect()] == [("a", 70 / 3, 4)]
    table = store.readings_table(spark, f"{out}/traffic_data.parquet")
    late = spark.createDataFrame([("a", 30.0, 1, 200.0)], READINGS).selectExpr(
        "*", "timestamp'2026-03-01' record_time", "0 partition", "1L offset")
    store.merge_readings(table, store.with_event_date(late))
    found = retention.readings_retention(spark, f"{tmp_path}/in", out, now=100000, keep_days=0)
    assert rows_of(found.collect()) == rows_of([("a", 0, 2, 2, 20.0), ("a", 90000, 1, 1, 20.0)])
    assert sorted(r.timestamp or 0 for r in tables.readings(spark, out).collect()) == [0, 172799.0]
    versions = table.version(), VersionedTable(spark, f"{out}/readings_archive", retention.ARCHIVE, "event_date").version()
    retention.readings_retention(spark, f"{tmp_path}/in", out, now=100000, keep_days=0)
    assert versions == (table.version(), VersionedTable(
        spark, f"{out}/readings_archive", retention.ARCHIVE, "event_date").version())
