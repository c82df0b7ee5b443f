"""Pages of recent readings at any depth equal slices of the whole order."""

import math

import pytest

from roadflow.operators import traffic
from roadflow.schemas import READINGS
from roadflow.sources import tables
from tests.compare import rows_of


@pytest.mark.parametrize(("skip", "limit"), [(0, 100), (20, 100), (690, 500), (10**9, 5), (3, 0)])
def test_pages_are_slices_of_the_order(spark, sf001, skip, limit):
    now = 1773532800
    readings = tables.readings(spark, sf001)
    whole = traffic.recent_filter(readings, now, 60).orderBy(*traffic.recent_order()).collect()
    page = traffic.recent_page(readings, now, minutes=60, skip=skip, limit=limit)
    want = [(skip + i + 1, *r) for i, r in enumerate(whole[skip:skip + limit])]
    assert rows_of(page.collect()) == rows_of(want)


def test_ties_and_far_times_keep_their_places(spark):
    times = [math.nan, math.inf, 1e300, 100.5, 100.5, 100.2, 100.0, 99.9, None]
    readings = spark.createDataFrame([(f"l{i % 2}", float(i), 1, t) for i, t in enumerate(times)], READINGS)
    order = [r.avg_speed for r in readings.where("timestamp is not null").orderBy(*traffic.recent_order()).collect()]
    found = [r.avg_speed for skip in range(0, 9, 3) for r in sorted(
        traffic.recent_page(readings, 100, 1, skip, 3).collect(), key=lambda r: r.position)]
    assert found == order and len(order) == 8
