"""Response classification and reading collection against plain-Python rules."""

import pytest

from roadflow.plans import collect, ingest
from tests import brute
from tests.compare import rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    tables_dir = f"{data_root}/{request.param}"
    return tables_dir, brute.classified(tables_dir)


def test_classify_responses(spark, folder):
    tables_dir, expected = folder
    got = collect.classify_responses(spark, tables_dir)
    assert got.columns == ["cycle_id", "link_id", "fetched_at", "http_status", "outcome"]
    assert rows_of(got.collect()) == rows_of([e[:5] for e in expected])


def test_xml_first_row(spark, folder):
    tables_dir, expected = folder
    want = [(e[0], e[1], e[2], e[5], e[6]) for e in expected
            if e[4] in ("bad_value", "invalid_travel_time", "ok")]
    assert rows_of(collect.xml_first_row(spark, tables_dir).collect()) == rows_of(want)


def test_coerce_measures(spark, folder):
    tables_dir, expected = folder
    want = [(e[0], e[1], e[2], e[8], e[9]) for e in expected
            if e[4] in ("bad_value", "invalid_travel_time", "ok")]
    assert rows_of(collect.coerce_measures(spark, tables_dir).collect()) == rows_of(want)


def test_xml_error_message(spark, folder):
    tables_dir, expected = folder
    want = [(e[0], e[1], e[2], e[7]) for e in expected if e[4] == "api_error"]
    assert rows_of(collect.xml_error_message(spark, tables_dir).collect()) == rows_of(want)


def test_collect_readings_and_round_trip(spark, folder):
    tables_dir, expected = folder
    want = rows_of([(e[1], e[8], e[9], e[2]) for e in expected if e[4] == "ok"])
    assert rows_of(collect.collect_readings(spark, tables_dir).collect()) == want
    assert rows_of(collect.publish_readings(spark, tables_dir).collect()) == want


def test_cycle_summary(spark, folder):
    tables_dir, expected = folder
    totals = {}
    for e in expected:
        t = totals.setdefault(e[0], [0, 0])
        t[0] += 1
        t[1] += e[4] == "ok"
    want = [(c, a, b) for c, (a, b) in totals.items()]
    assert rows_of(collect.cycle_summary(spark, tables_dir).collect()) == rows_of(want)


def test_responses_to_table(spark, folder, tmp_path):
    tables_dir, expected = folder
    best = {}
    for e in expected:
        if e[4] != "ok":
            continue
        key = (e[1], e[2])
        cand = (e[8], e[9])
        order = (1 if cand[0] != cand[0] else 0, cand[0] if cand[0] == cand[0] else 0, cand[1])
        if key not in best or order < best[key][0]:
            best[key] = (order, (e[1], e[8], e[9], e[2]))
    want = rows_of([v[1] for v in best.values()])
    out = str(tmp_path / "chain")
    assert rows_of(ingest.responses_to_table(spark, tables_dir, out).collect()) == want
    # A second run over the same folder stores nothing new.
    assert rows_of(ingest.responses_to_table(spark, tables_dir, out).collect()) == want


def test_feed_reports(spark, folder):
    tables_dir, expected = folder
    by_link_outcome, avail, messages = {}, {}, {}
    for e in expected:
        cycle, link, fetched, _status, outcome = e[:5]
        by_link_outcome[(link, outcome)] = by_link_outcome.get((link, outcome), 0) + 1
        a = avail.setdefault(link, [0, 0, fetched, fetched])
        a[0] += 1
        a[1] += outcome == "ok"
        a[2], a[3] = min(a[2], fetched), max(a[3], fetched)
        if outcome == "api_error":
            m = messages.setdefault(e[7], [0, set(), fetched])
            m[0] += 1
            m[1].add(link)
            m[2] = min(m[2], fetched)
    got = collect.outcome_counts_by_link(spark, tables_dir).collect()
    assert rows_of(got) == rows_of([k + (v,) for k, v in by_link_outcome.items()])
    got = collect.link_availability(spark, tables_dir).collect()
    want = [(k, a, b, b / a, lo, hi) for k, (a, b, lo, hi) in avail.items()]
    assert rows_of(got) == rows_of(want)
    got = collect.api_error_messages(spark, tables_dir).collect()
    want = [(k, n, len(links), first) for k, (n, links, first) in messages.items()]
    assert rows_of(got) == rows_of(want)
    assert any("unknown API error" == w[0] for w in want) or want
