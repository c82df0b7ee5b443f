"""Physical plans: filters reach the scan and leave out days and row groups, limits
apply before the shuffle, and only the XML reader runs Python."""

import pytest

from roadflow.operators import responses, traffic
from roadflow.plans import defaults
from roadflow.plans import tables as table_jobs
from roadflow.plans import traffic as jobs
from roadflow.sources import tables


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def readings(spark, sf001):
    return tables.readings(spark, sf001)


def test_recent_page_pushes_the_time_filter(readings):
    p = plan(traffic.recent_page(readings, defaults.AS_OF))
    assert p.count("GreaterThanOrEqual(timestamp") == 2


def test_recent_jobs_open_recent_days_only(spark, sf001, tmp_path):
    table_jobs.table_compaction(spark, sf001, str(tmp_path))
    for job in (jobs.recent_page, jobs.recent_filter, jobs.recent_link_stats, jobs.future_readings):
        found = job(spark, str(tmp_path))
        scan = plan(found).split("PartitionFilters: [")[1].split("]")[0]
        assert "event_date" in scan and (">= 2026-03-14" in scan or ">= 2026-03-15" in scan)
        assert found.count() == job(spark, sf001).count()


def test_reading_one_link_opens_few_row_groups(spark, sf001, tmp_path):
    """Rows lie by link within each day, so most row groups can't hold a given link."""
    spark.conf.set("parquet.block.size", "8192")
    try:
        total = table_jobs.table_compaction(spark, sf001, str(tmp_path)).count()
    finally:
        spark.conf.unset("parquet.block.size")
    quiet = jobs.link_stats(spark, sf001).orderBy("count", "link_id").first().link_id
    one = jobs.link_filter(spark, str(tmp_path), quiet)
    rows = len(one.collect())
    scanned = one._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().get("numOutputRows").get().value()
    assert 0 < rows <= scanned < 0.2 * total


def test_link_history_pushes_the_link_filter(readings):
    p = plan(traffic.link_history(readings, defaults.HISTORY_LINK_ID))
    assert "EqualTo(link_id,1000000057)" in p and "TakeOrderedAndProject" in p


def test_link_stats_reads_two_columns_and_combines_map_side(readings):
    p = plan(traffic.link_stats(readings))
    assert "partial_avg" in p and "partial_count" in p
    assert "ReadSchema: struct<link_id:string,avg_speed:double>" in p


def test_per_link_limits_run_before_the_shuffle(readings):
    for df in (traffic.link_history_all(readings), traffic.latest_per_link(readings)):
        p = plan(df)
        below_exchange = p.split("Exchange")[1]
        assert "WindowGroupLimit" in below_exchange


def test_only_the_xml_reader_runs_python(spark, sf001):
    p = plan(responses.classify_responses(tables.poll_responses(spark, sf001)))
    assert p.count("ArrowEvalPython") == 1
    assert "BatchEvalPython" not in p
    assert plan(traffic.link_dashboard(tables.readings(spark, sf001))).count("EvalPython") == 0
