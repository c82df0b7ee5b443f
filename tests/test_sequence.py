"""Bucketed neighbour search equals one window per link, across bucket edges."""

import math

import duckdb
import pyarrow as pa
import pytest

from roadflow.operators import analytics
from roadflow.plans import reference_sql
from roadflow.schemas import READINGS
from tests.compare import rows_of

NAN = float("nan")


def frozen_rows():
    rows = []
    t = 0.0
    # Link A: a run of 12 spanning two 10 s buckets, a short run, then a run of
    # 8 crossing an edge, a NaN run, a null-speed run and a run broken by one row.
    for values, n in [((5.0, 1), 12), ((6.0, 1), 3), ((5.0, 1), 8), ((NAN, 2), 6),
                      ((None, 3), 5), ((7.0, 4), 4), ((8.0, 4), 1), ((7.0, 4), 4)]:
        for _ in range(n):
            rows.append(("A", values[0], values[1], t))
            t += 1.7
    # Link B: one long frozen run over many buckets, with repeated rows and a
    # null timestamp that must be ignored.
    for i in range(40):
        rows.append(("B", 30.0, 9, 100.0 + 3 * i))
    rows.append(("B", 30.0, 9, 100.0))
    rows.append(("B", 30.0, 9, None))
    # Link C: equal timestamps ordered by speed, nulls first.
    rows += [("C", None, 1, 5.0), ("C", 1.0, 1, 5.0), ("C", 1.0, 1, 6.0), ("C", 1.0, 1, 7.0),
             ("C", 1.0, 1, 8.0), ("C", 1.0, 1, 9.0), ("C", 2.0, 1, 9.0)]
    return rows


def duck_of(rows):
    """DuckDB over the rows; Arrow keeps NaN and null apart."""
    cols = list(zip(*rows))
    table = pa.table({"link_id": pa.array(cols[0], pa.string()),
                      "avg_speed": pa.array(cols[1], pa.float64()),
                      "travel_time": pa.array(cols[2], pa.int32()),
                      "timestamp": pa.array(cols[3], pa.float64())})
    con = duckdb.connect()
    con.register("traffic_data", table)
    return con


@pytest.mark.parametrize("bucket", [1, 10, 3600])
def test_stuck_readings_any_bucket(spark, bucket):
    rows = frozen_rows()
    got = analytics.stuck_readings(spark.createDataFrame(rows, READINGS), 5, bucket)
    want = duck_of(rows).execute(reference_sql.statement("stuck_readings")).fetchall()
    assert rows_of(got.collect()) == rows_of(want)
    assert len(want) >= 5


@pytest.mark.parametrize("bucket", [1, 7, 3600])
def test_gaps_and_drops_any_bucket(spark, bucket):
    rows = [("A", 50.0, 1, float(t)) for t in (0, 100, 500, 501, 1200, 1500, 1501)]
    rows += [("A", 20.0, 1, 1502.0), ("A", 90.0, 1, 1600.0), ("A", 30.0, 1, 1650.0),
             ("B", 10.0, 1, 0.0), ("B", 4.0, 1, 400.0), ("B", 2.0, 1, 450.0), ("B", 2.0, 1, 450.0)]
    df = spark.createDataFrame(rows, READINGS)
    con = duck_of(rows)
    for name, got in [("link_gaps", analytics.link_gaps(df, 300, bucket)),
                      ("speed_drop_events", analytics.speed_drop_events(df, 0.5, 300, bucket))]:
        want = con.execute(reference_sql.statement(name)).fetchall()
        assert want
        assert rows_of(got.collect()) == rows_of(want), name


def test_link_gaps_small_buckets_on_sample(spark, sf001):
    from roadflow.sources import tables
    readings = tables.readings(spark, sf001)
    a = analytics.link_gaps(readings, 300, 3600)
    b = analytics.link_gaps(readings, 300, 97)
    assert rows_of(a.collect()) == rows_of(b.collect())
    assert not math.isnan(a.count())


def test_bucket_length_shrinks_for_dense_keys(spark):
    from roadflow.operators import sequence
    rows = spark.createDataFrame([("A", 1.0, 1, float(i) / 10) for i in range(5000)], READINGS)
    assert sequence.bucket_seconds_for(rows, "link_id", target_rows=100000) == 3600.0
    small = sequence.bucket_seconds_for(rows, "link_id", target_rows=1000)
    assert small == 3600.0 * 1000 / 5000
    got = analytics.link_gaps(rows, 0.05, small).count()
    assert got == analytics.link_gaps(rows, 0.05, 3600).count() == 4999
