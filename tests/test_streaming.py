"""Streaming jobs: final results equal the batch rules, across restarts and replays.

The landed tables are split into several files that arrive in two steps; a
stream runs over the first step, stops, and is restarted over the rest. The
last micro-batch is then replayed by removing its commit mark, as after a
crash between the sink write and the commit.
"""

import math
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roadflow.streaming import collect as scollect
from roadflow.streaming import ingest as singest
from tests import brute
from tests.compare import rows_of

PARTS = 4


def split_into(folder, name, table, order_by):
    os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
    table = table.sort_by(order_by)
    step = math.ceil(table.num_rows / PARTS)
    return [table.slice(i * step, step) for i in range(PARTS)]


def land(folder, name, parts, which):
    for i in which:
        pq.write_table(parts[i], f"{folder}/{name}.parquet/part-{i}.parquet")


def replay_last_batch(out_dir, query):
    commits = f"{out_dir}/_checkpoints/{query}/commits"
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")


@pytest.fixture(scope="module")
def topic_run(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("topic"))
    out = f"{folder}/out"
    parts = split_into(folder, "reading_messages",
                       pq.read_table(f"{sf001}/reading_messages.parquet"),
                       [("timestamp", "ascending"), ("partition", "ascending"), ("offset", "ascending")])
    land(folder, "reading_messages", parts, [0, 1])
    singest.stream_ingest(spark, folder, out, files_per_trigger=1)
    land(folder, "reading_messages", parts, [2, 3])
    singest.stream_ingest(spark, folder, out, files_per_trigger=1)
    replay_last_batch(out, "ingest")
    table = singest.stream_ingest(spark, folder, out, files_per_trigger=1)
    return folder, out, table


def test_stream_ingest_equals_batch(topic_run, sf001):
    _, _, table = topic_run
    assert rows_of(table.collect()) == rows_of(brute.ingested(sf001))


def test_stream_quarantine_written_once(spark, topic_run, sf001):
    folder, out, _ = topic_run
    got = singest.stream_quarantine(spark, folder, out).collect()
    pdf = pd.read_parquet(f"{sf001}/reading_messages.parquet").drop_duplicates(
        ["topic", "partition", "offset"])
    want = []
    for r in pdf.astype(object).itertuples(index=False):
        ok, lid, _s, _t, ts = brute.decode_value(r.value)
        reason = ("not_an_object" if not ok else "null_link_id" if lid is None
                  else "long_link_id" if len(lid) > 50 else "null_timestamp" if ts is None else None)
        if reason:
            want.append((r.partition, r.offset, reason, r.value))
    assert rows_of(got) == rows_of(want)


def mean_of(values):
    """Mean as the service computes it: nulls skipped, NaN or +-inf kept."""
    values = [v for v in values if v is not None]
    if not values:
        return None
    if any(math.isnan(v) for v in values):
        return math.nan
    if math.inf in values and -math.inf in values:
        return math.nan
    return math.fsum(values) / len(values)


def finite_mean(values):
    return mean_of([v for v in values if v is not None and math.isfinite(v)])


def test_stream_reports_equal_batch(spark, topic_run, sf001):
    folder, out, _ = topic_run
    readings = brute.ingested(sf001)
    by_link = {}
    for r in readings:
        by_link.setdefault(r[0], []).append(r)

    stats = singest.stream_link_stats(spark, folder, out).collect()
    want = [(k, mean_of([r[1] for r in rs]), len(rs)) for k, rs in by_link.items()]
    assert rows_of(stats) == rows_of(want)

    latest = singest.stream_latest_upsert(spark, folder, out).collect()
    want = [max(rs, key=lambda r: r[3]) for rs in by_link.values()]
    assert rows_of(latest) == rows_of(want)

    windows = singest.stream_link_windows(spark, folder, out).collect()
    cells = {}
    for r in readings:
        cells.setdefault((r[0], int(r[3] // 300 * 300)), []).append(r[1])
    want = [(k[0], k[1], len(v), finite_mean(v)) for k, v in cells.items()]
    assert rows_of(windows) == rows_of(want)


def test_stream_lag_monitor(spark, topic_run, sf001):
    folder, out, _ = topic_run
    got = singest.stream_lag_monitor(spark, folder, out).collect()
    pdf = pd.read_parquet(f"{sf001}/reading_messages.parquet").drop_duplicates(
        ["topic", "partition", "offset"])
    hours = {}
    for r in pdf.astype(object).itertuples(index=False):
        ok, lid, _s, _t, ts = brute.decode_value(r.value)
        if not ok or lid is None or len(lid) > 50 or ts is None:
            continue
        broker = pd.Timestamp(r.timestamp).value / 1e9
        lag = broker - ts
        h = hours.setdefault(int(broker // 3600 * 3600), [0, 0, -math.inf])
        h[0] += 1
        h[1] += lag > 600
        h[2] = max(h[2], lag)
    want = [(k, a, b, round(c, 3)) for k, (a, b, c) in hours.items()]
    assert rows_of([(g[0], g[1], g[2], round(g[3], 3)) for g in got]) == rows_of(want)


@pytest.fixture(scope="module")
def responses_run(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("responses"))
    out = f"{folder}/out"
    parts = split_into(folder, "poll_responses", pq.read_table(f"{sf001}/poll_responses.parquet"),
                       [("fetched_at", "ascending")])
    land(folder, "poll_responses", parts, [0, 1])
    scollect.poll_stream(spark, folder, out, files_per_trigger=1)
    land(folder, "poll_responses", parts, [2, 3])
    scollect.poll_stream(spark, folder, out, files_per_trigger=1)
    replay_last_batch(out, "collect")
    readings = scollect.poll_stream(spark, folder, out, files_per_trigger=1)
    return folder, out, readings


def test_poll_stream_equals_batch(responses_run, sf001):
    _, _, readings = responses_run
    want = [(e[1], e[8], e[9], e[2]) for e in brute.classified(sf001) if e[4] == "ok"]
    assert rows_of(readings.collect()) == rows_of(want)


def test_stream_outcome_and_cycle_totals(spark, responses_run, sf001):
    folder, out, _ = responses_run
    expected = brute.classified(sf001)
    outcomes = {}
    cycles = {}
    for e in expected:
        outcomes[e[4]] = outcomes.get(e[4], 0) + 1
        c = cycles.setdefault(e[0], [0, 0])
        c[0] += 1
        c[1] += e[4] == "ok"
    got = scollect.stream_outcome_counts(spark, folder, out).collect()
    assert rows_of(got) == rows_of(list(outcomes.items()))
    got = scollect.stream_cycle_summary(spark, folder, out).collect()
    assert rows_of(got) == rows_of([(k, a, b) for k, (a, b) in cycles.items()])


def test_arrow_table_split_keeps_rows(sf001, tmp_path):
    table = pq.read_table(f"{sf001}/poll_responses.parquet")
    parts = split_into(str(tmp_path), "poll_responses", table, [("fetched_at", "ascending")])
    assert sum(p.num_rows for p in parts) == table.num_rows
    assert isinstance(parts[0], pa.Table)
