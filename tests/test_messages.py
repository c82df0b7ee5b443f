"""Topic decoding, vetting and ingest against plain-Python rules."""

import math

import pandas as pd
import pytest

from roadflow.plans import ingest
from tests import brute
from tests.compare import rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    tables_dir = f"{data_root}/{request.param}"
    pdf = pd.read_parquet(f"{tables_dir}/reading_messages.parquet").drop_duplicates(
        ["topic", "partition", "offset"])
    decoded = []
    for r in pdf.astype(object).itertuples(index=False):
        d = brute.decode_value(r.value)
        reason = None
        if not d[0]:
            reason = "not_an_object"
        elif d[1] is None:
            reason = "null_link_id"
        elif len(d[1]) > 50:
            reason = "long_link_id"
        elif d[4] is None:
            reason = "null_timestamp"
        decoded.append((r, d, reason))
    return tables_dir, decoded


def test_json_decode(spark, folder):
    tables_dir, decoded = folder
    want = [(r.partition, r.offset) + d for r, d, _ in decoded]
    assert rows_of(ingest.json_decode(spark, tables_dir).collect()) == rows_of(want)


def test_message_quarantine(spark, folder):
    tables_dir, decoded = folder
    want = [(r.partition, r.offset, why) for r, _, why in decoded if why]
    assert rows_of(ingest.message_quarantine(spark, tables_dir).collect()) == rows_of(want)


def test_message_duplicates(spark, folder):
    tables_dir, decoded = folder
    groups = {}
    for r, d, why in decoded:
        if why is None:
            groups.setdefault((d[1], d[4]), []).append((brute.nan_key(d[2]), d[3]))
    want = [(k[0], k[1], len(v), len(set(v))) for k, v in groups.items() if len(v) >= 2]
    assert rows_of(ingest.message_duplicates(spark, tables_dir).collect()) == rows_of(want)


def test_late_arrivals(spark, folder):
    tables_dir, decoded = folder
    want = []
    for r, d, why in decoded:
        if why is None:
            lag = pd.Timestamp(r.timestamp).value / 1e9 - d[4]
            if lag > 600:
                want.append((r.partition, r.offset, d[1], d[4], pd.Timestamp(r.timestamp), lag))
    got = ingest.late_arrivals(spark, tables_dir).collect()
    assert len(got) == len(want) and want
    assert rows_of([g[:4] for g in got]) == rows_of([w[:4] for w in want])
    assert all(math.isclose(a, b, abs_tol=1e-3) for a, b in
               zip(sorted(g[5] for g in got), sorted(w[5] for w in want)))


def test_backfill_ingest_is_idempotent(spark, folder, tmp_path):
    tables_dir, _ = folder
    want = rows_of(brute.ingested(tables_dir))
    out = str(tmp_path / "backfill")
    assert rows_of(ingest.backfill_ingest(spark, tables_dir, out).collect()) == want
    assert rows_of(ingest.backfill_ingest(spark, tables_dir, out).collect()) == want
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.count() == quarantine.dropDuplicates(["topic", "partition", "offset"]).count()
