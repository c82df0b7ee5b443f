"""Tables kept by streams, over made-up topic records that arrive in any order and more than once."""

import datetime
import json
import math
import random

import pytest
from pyspark.errors import StreamingQueryException

from roadflow.operators.quality import ConstraintViolation
from roadflow.plans import ingest as jobs
from roadflow.plans import traffic
from roadflow.schemas import READINGS, TOPIC_RECORDS
from roadflow.sources import tables
from roadflow.streaming import ingest
from tests.compare import rows_of
from tests.test_streaming import replay_last_batch

START = datetime.datetime(2026, 3, 1, 22, 0)
NOW = START.replace(tzinfo=datetime.timezone.utc).timestamp() + 7200


def record(offset, link, speed, when, at, partition=0):
    """A topic record that the broker got ``at`` seconds after the start."""
    value = json.dumps({"link_id": link, "avg_speed": speed, "travel_time": offset, "timestamp": when}).encode()
    return (None, value, "live", partition, offset, START + datetime.timedelta(seconds=at), 0)


def made_up_records():
    rng = random.Random(3)
    rows = []
    for offset in range(400):
        when = NOW - 7200 + 60 * rng.randint(0, 130)  # over midnight, and many keys twice
        speed = rng.choice([None, float("nan"), float("inf"), float("-inf")] + [float(rng.randint(1, 90))] * 40)
        rows.append(record(offset, f"link {offset % 7}", speed, when, rng.randint(0, 9000), offset % 3))
    return rows + [(None, b"[]", "live", 0, 900, START, 0), (None, None, "live", 0, 901, START, 0)]


def land(spark, folder, rows, name="reading_messages"):
    spark.createDataFrame(rows, TOPIC_RECORDS).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def stored(rows):
    """Of each (link, time) the earliest record's reading."""
    best = {}
    for _, value, _, partition, offset, at, _ in rows:
        reading = json.loads(value) if value else None
        if isinstance(reading, dict):
            key = reading["link_id"], reading["timestamp"]
            best[key] = min(best.get(key, ((datetime.datetime.max,),)), ((at, partition, offset), tuple(reading.values())),
                            key=lambda found: found[0])
    return [reading for _, reading in best.values()]


def mean(values):
    values = [v for v in values if v is not None]
    if math.inf in values and -math.inf in values:
        return math.nan
    return sum(values) / len(values) if values else None


def board(readings):
    links = {}
    for r in readings:
        links.setdefault(r[0], []).append(r)
    return [(link, *[max(rs, key=lambda r: r[3])[i] for i in (3, 1, 2)], mean([r[1] for r in rs]), len(rs),
             sum(r[3] >= NOW - 600 for r in rs)) for link, rs in links.items()]


@pytest.fixture(scope="module")
def arrivals(spark, tmp_path_factory):
    """The same records in five files, latest broker time first, half of them landed again."""
    folder = str(tmp_path_factory.mktemp("arrivals"))
    rows = sorted(made_up_records(), key=lambda r: r[5], reverse=True)
    return folder, rows, [rows[i:i + 90] for i in range(0, len(rows), 90)] + [rows[::2]]


def test_streams_keep_the_earliest_copy_and_current_totals(spark, arrivals):
    folder, rows, files = arrivals
    out = f"{folder}/out"
    for i, part in enumerate(files):
        land(spark, folder, part)
        if i in (0, 2):
            got = ingest.live_dashboard(spark, folder, out, NOW, files_per_trigger=1)
            assert rows_of(got.collect()) == rows_of(board(stored(sum(files[:i + 1], []))))
    got = ingest.live_dashboard(spark, folder, out, NOW, files_per_trigger=1)
    want = stored(rows)
    assert rows_of(got.collect()) == rows_of(board(want))
    replay_last_batch(out, "ingest")
    assert rows_of(ingest.live_dashboard(spark, folder, out, NOW).collect()) == rows_of(board(want))
    assert rows_of(ingest.stream_ingest(spark, folder, out).collect()) == rows_of(want)
    assert ingest.stream_quarantine(spark, folder, out).count() == 2

    # Serving jobs answer from the same table.
    stats = {r.link_id: r["count"] for r in traffic.link_stats(spark, out).collect()}
    assert stats == {r[0]: r[5] for r in board(want)}
    page = traffic.recent_page(spark, out, now=NOW, minutes=10, limit=5).collect()
    assert [r.timestamp for r in page] == sorted((r[3] for r in want if r[3] >= NOW - 600), reverse=True)[:5]
    assert traffic.link_history(spark, out, link_id="link 3").first().position == 1


def test_latest_readings_are_merged(spark, arrivals, tmp_path):
    _, rows, files = arrivals
    folder, out = str(tmp_path), f"{tmp_path}/out"
    for part in files:
        land(spark, folder, part)
        got = ingest.stream_latest_upsert(spark, folder, out, files_per_trigger=1)
    replay_last_batch(out, "latest")
    got = ingest.stream_latest_upsert(spark, folder, out)
    newest = {}
    for r in sorted(stored(rows), key=lambda r: r[3]):
        newest[r[0]] = r
    assert rows_of(got.collect()) == rows_of(newest.values())


def test_a_strict_load_stores_all_or_nothing(spark, tmp_path):
    folder, out = str(tmp_path), f"{tmp_path}/out"
    spark.createDataFrame([("a", 1.0, 1, 5.0)], READINGS).write.parquet(f"{folder}/traffic_data.parquet")
    good = [record(0, "a", 1.0, 6.0, 0), record(1, "b", None, 5.0, 0), record(1, "b", None, 5.0, 0)]
    bad = [record(2, "a", 1.0, 5.0, 0), record(3, "c", 1.0, 9.0, 5), record(4, "c", 1.0, 9.0, 3), record(5, None, 1.0, 9.0, 0),
           record(6, "x" * 51, 1.0, 9.0, 0), record(7, "a", 1.0, None, 0), (None, b"", "live", 0, 8, START, 0)]
    land(spark, folder, good + bad)
    found = jobs.strict_ingest(spark, folder, out)
    assert sorted((r.offset, r.reason) for r in found.collect()) == [
        (2, "repeated_key"), (3, "repeated_key"), (5, "null_link_id"), (6, "long_link_id"), (7, "null_timestamp"),
        (8, "not_an_object")]
    with pytest.raises(ConstraintViolation):
        jobs.strict_ingest(spark, folder, out, on_violation="fail")
    assert tables.readings(spark, folder).count() == 1 and not ingest.readings_table(spark, out).exists()

    clean = f"{folder}/clean"
    spark.createDataFrame([("a", 1.0, 1, 5.0)], READINGS).write.parquet(f"{clean}/traffic_data.parquet")
    land(spark, clean, good)
    assert jobs.strict_ingest(spark, clean, out, on_violation="fail").count() == 0
    assert tables.readings(spark, out).count() == 3
    assert jobs.strict_ingest(spark, clean, out).count() == 2  # the same records again


def test_a_strict_stream_stops_before_a_violating_batch(spark, tmp_path):
    folder, out = str(tmp_path), f"{tmp_path}/out"
    land(spark, folder, [record(0, "a", 1.0, 6.0, 0), record(1, "a", 1.0, 7.0, 0)])
    ingest.ingest_available(spark, folder, out, on_violation="fail")
    replay_last_batch(out, "ingest")
    ingest.ingest_available(spark, folder, out, on_violation="fail")
    assert tables.readings(spark, out).count() == 2
    land(spark, folder, [record(2, "b", 1.0, 6.0, 0), record(3, "a", 1.0, 7.0, 9)])
    with pytest.raises(StreamingQueryException, match="repeated_key"):
        ingest.ingest_available(spark, folder, out, on_violation="fail")
    assert tables.readings(spark, out).count() == 2
