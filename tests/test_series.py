"""Regular series and backtests against plain versions."""

import collections
import statistics

import pytest

from roadflow.operators import analytics
from roadflow.plans import defaults, reports
from roadflow.schemas import READINGS
from roadflow.sources import tables
from tests.compare import rows_of


def fine(spark, where):
    return [r for r in tables.readings(spark, where).collect() if r.timestamp is not None and r.avg_speed is not None
            and 0 < r.avg_speed < float("inf")]


def plain_series(rows, start, end, gap):
    hours = collections.defaultdict(lambda: collections.defaultdict(list))
    for r in rows:
        if start <= r.timestamp < end:
            hours[r.link_id][int(r.timestamp // 3600 * 3600)].append(r.avg_speed)
    for link, found in hours.items():
        means = {h: statistics.fmean(s) for h, s in found.items()}
        for h in range(start, end, 3600):
            if h in means:
                yield link, h, len(found[h]), "measured", means[h]
                continue
            a, b = max((x for x in means if x < h), default=None), min((x for x in means if x > h), default=None)
            if a is not None and b is not None and b - a <= gap:
                yield link, h, 0, "interpolated", means[a] + (means[b] - means[a]) * (h - a) / (b - a)
            else:
                yield link, h, 0, "missing", None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_series_has_every_hour_of_every_link(spark, data_root, folder):
    where = f"{data_root}/{folder}"
    want = list(plain_series(fine(spark, where), *defaults.COLLECTED, 6 * 3600))
    assert rows_of(reports.regular_speed_series(spark, where).collect()) == rows_of(want)


def test_series_bridges_short_gaps_only(spark):
    rows = [("a", 10.0, 1, 7200.0), ("a", 30.0, 1, 14400.0), ("a", 5.0, 1, 36000.0)]
    found = analytics.regular_speed_series(spark.createDataFrame(rows, READINGS), 3600, 43200, max_gap=7200)
    by_hour = {r.hour_start // 3600: (r.source, r.speed) for r in found.collect()}
    assert by_hour == {1: ("missing", None), 2: ("measured", 10.0), 3: ("interpolated", 20.0), 4: ("measured", 30.0),
                       **{h: ("missing", None) for h in (5, 6, 7, 8, 9, 11)}, 10: ("measured", 5.0)}


def test_backtest_learns_from_earlier_days_only(spark, sf001):
    rows = reports.forecast_backtest(spark, sf001).collect()
    by_hour, by_link = collections.defaultdict(list), collections.defaultdict(list)
    for r in fine(spark, sf001):
        by_hour[r.link_id, int(r.timestamp // 3600 * 3600)].append(r.avg_speed)
        by_link[r.link_id].append((r.timestamp, r.avg_speed))
    first, last = 1772928000, 1773532800
    want = {}
    for (link, hour), speeds in by_hour.items():
        before = [s for t, s in by_link[link] if t < hour // 86400 * 86400]
        if first <= hour < last and before:
            want[link, hour] = (statistics.fmean(speeds), statistics.fmean(before))
    assert {(r.link_id, r.hour_start) for r in rows} == set(want) and len(rows) == len(want) >= 500
    for r in rows:
        assert (r.actual, r.baseline) == pytest.approx(want[r.link_id, r.hour_start]) and 0 < r.forecast < float("inf")
    error = sum(abs(r.forecast - r.actual) for r in rows) / sum(abs(r.baseline - r.actual) for r in rows)
    assert error <= 0.8, error
