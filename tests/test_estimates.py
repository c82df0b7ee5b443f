"""Approximate reports within their stated bounds; sampling; forecasts."""

import math

import numpy as np
import pandas as pd

from roadflow.plans import reports
from tests.compare import rows_of


def speeds_by_link(tables_dir):
    df = pd.read_parquet(f"{tables_dir}/traffic_data.parquet")
    return df, df[df.avg_speed.notna() & df.avg_speed.map(lambda x: math.isfinite(x) if x == x else False)]


def test_approx_distinct_links(spark, sf001):
    df, _ = speeds_by_link(sf001)
    exact = df.link_id.dropna().nunique()
    [row] = reports.approx_distinct_links(spark, sf001).collect()
    assert abs(row.links - exact) <= 0.05 * exact


def test_approx_speed_quantiles(spark, sf001):
    _, finite = speeds_by_link(sf001)
    got = {r.link_id: r for r in reports.approx_speed_quantiles(spark, sf001).collect()}
    assert set(got) == set(finite.link_id.unique())
    for link, g in finite.groupby("link_id"):
        values = sorted(g.avg_speed)
        n = len(values)
        row = got[link]
        assert row.speeds == n
        assert row.p50 <= row.p85 <= row.p95
        for q, v in [(0.5, row.p50), (0.85, row.p85), (0.95, row.p95)]:
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (link, q, v)
            slack = math.ceil(0.01 * n)
            assert min(abs(r - exact_rank) for r in ranks) <= slack


def test_approx_heavy_links(spark, sf001):
    df, _ = speeds_by_link(sf001)
    counts = df.groupby("link_id").size()
    n = len(df)
    got = {r.link_id: r.approx_count for r in reports.approx_heavy_links(spark, sf001).collect()}
    assert set(counts[counts >= 0.05 * n].index) <= set(got)
    assert all(counts[k] >= 0.04 * n and abs(counts[k] - v) <= 0.01 * n for k, v in got.items())


def test_sample_readings_is_reproducible(spark, sf001):
    n = len(pd.read_parquet(f"{sf001}/traffic_data.parquet"))
    a = reports.sample_readings(spark, sf001, 0.01, 7).collect()
    b = reports.sample_readings(spark, sf001, 0.01, 7).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
    assert abs(len(a) - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99)


def test_the_sample_does_not_depend_on_how_files_are_split(spark, sf001):
    found = []
    for size in ("128m", "20k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        found.append(rows_of(reports.sample_readings(spark, sf001, 0.05, 7).collect()))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0] == found[1] and found[0]


def test_hourly_percentiles(spark, sf001):
    _, finite = speeds_by_link(sf001)
    finite = finite[finite.timestamp.notna()]
    hour = ((finite.timestamp + 9 * 3600) // 3600 % 24).astype(int)
    groups = {key: sorted(g.avg_speed) for key, g in finite.groupby([finite.link_id, hour])}
    rows = reports.link_speed_percentile_hourly(spark, sf001).collect()
    assert {(r.link_id, r.hour_of_day): r.speeds for r in rows} == {key: len(g) for key, g in groups.items()}
    for r in rows:
        values = groups[r.link_id, r.hour_of_day]
        for q, v in ((0.5, r.p50), (0.85, r.p85)):
            rank, slack = math.ceil(q * len(values)), math.ceil(0.01 * len(values))
            assert v in values[max(rank - 1 - slack, 0):rank + slack]


def test_link_groups_keep_links_near_their_own_centre(spark, sf001):
    df, finite = speeds_by_link(sf001)
    finite = finite[(finite.avg_speed > 0) & finite.timestamp.notna()]
    hour = ((finite.timestamp + 9 * 3600) // 3600 % 24).astype(int)
    table = finite.groupby([finite.link_id, hour]).avg_speed.mean().unstack().dropna()
    profiles = {link: row / row.mean() for link, row in zip(table.index, table.to_numpy(), strict=True)}
    for k in (4, 1, 200):
        rows = reports.link_pattern_groups(spark, sf001, k).collect()
        assert {r.link_id for r in rows} == set(profiles)
        groups = sorted({r.group_id for r in rows})
        assert groups == list(range(min(k, len(profiles)))) or k > len(profiles)
        centres = {g: np.mean([profiles[r.link_id] for r in rows if r.group_id == g], 0) for g in groups}
        nearer = 0
        for r in rows:
            own = np.linalg.norm(profiles[r.link_id] - centres[r.group_id])
            assert abs(own - r.distance) < 1e-6
            nearer += min(np.linalg.norm(profiles[r.link_id] - c) for c in centres.values()) < own - 1e-6
        assert nearer <= len(rows) // 100


def test_speed_forecast_shape(spark, sf001):
    rows = reports.speed_forecast(spark, sf001, horizon=3).collect()
    links = {r.link_id for r in rows}
    assert links and all(sum(1 for r in rows if r.link_id == k) == 3 for k in links)
    assert all(r.forecast_speed is not None and math.isfinite(r.forecast_speed) for r in rows)
