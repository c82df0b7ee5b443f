"""The jam log and the live coverage against plain replays, over made-up topic records."""

import json
import math
import random

import pytest

from roadflow.plans import ingest
from roadflow.schemas import READINGS
from roadflow.sources import tables
from roadflow.streaming import ingest as stream_ingest
from roadflow.streaming import jams
from tests.compare import rows_of
from tests.test_live_tables import NOW, START, land, record, stored
from tests.test_streaming import replay_last_batch

HISTORY = [("a", 60.0, 1, 1.0), ("a", 20.0, 1, 2.0), ("a", 40.0, 1, None), ("a", -5.0, 1, 3.0), ("a", math.nan, 1, 4.0),
           ("b", 80.0, 1, 1.0), ("c", 40.0, 1, 1.0), ("c", math.inf, 1, 2.0), ("still", None, 1, 1.0)]
USUAL = {"a": 40.0, "b": 80.0, "c": 40.0}


def replayed(readings, start_share=0.5, end_share=0.7, max_gap=3600):
    """Walk through each link's readings in order of time."""
    found = []
    for link, usual in USUAL.items():
        jam = before = None
        for _, speed, _, at in sorted((r for r in readings if r[0] == link), key=lambda r: r[3]):
            if speed is None or not 0 < speed < math.inf:
                continue
            if jam and (speed >= end_share * usual or at - before > max_gap):
                jam = None
            if jam is None and speed < start_share * usual:
                jam = [link, at, at, 0, speed]
                found.append(jam)
            if jam:
                jam[2:] = at, jam[3] + 1, min(jam[4], speed)
            before = at
    return found


def drive(rng, offsets, links="abcd"):
    """Speeds that wander, so that jams last for a while, some of them over hours and midnight."""
    speeds = dict.fromkeys(links, 40.0)
    clock = NOW - 7200
    for offset in offsets:
        link = rng.choice(links)
        clock += rng.choice([20, 60, 200, 900]) if rng.random() < 0.99 else 4000
        speeds[link] = min(90.0, max(2.0, speeds[link] + rng.randint(-9, 9)))
        speed = rng.choice([None, 0.0, -3.0, math.nan, math.inf]) if rng.random() < 0.05 else speeds[link]
        yield record(offset, link, speed, clock, rng.randint(0, 90000), offset % 3)


@pytest.mark.parametrize("max_gap", [900, 3600, 200000])
def test_jam_log_equals_a_replay_whatever_the_arrival_order(spark, tmp_path, max_gap):
    folder, out = str(tmp_path), f"{tmp_path}/out"
    spark.createDataFrame(HISTORY, READINGS).write.parquet(f"{folder}/traffic_data.parquet")
    rng = random.Random(max_gap)
    rows = list(drive(rng, range(600)))
    # The same key again with another speed, and readings on the bounds of both shares.
    rows += [record(700 + i, "a", float(rng.randint(1, 80)), json.loads(r[1])["timestamp"], 5) for i, r in enumerate(rows[::40])]
    rows += [record(900 + i, "c", speed, NOW + 86400 * 9 + 60 * i, 9) for i, speed in enumerate([20.0, 19.9, 20.0, 27.9, 28.0, 19.0])]
    rng.shuffle(rows)
    files = [rows[:300], rows[300:] + rows[:50]]
    for i, part in enumerate(files):
        land(spark, folder, part)
        got = jams.live_jam_log(spark, folder, out, max_gap=max_gap)
        want = replayed(stored(sum(files[:i + 1], [])), max_gap=max_gap)
        assert rows_of(got.collect()) == rows_of(want)
    assert len(want) > 5 and max(j[3] for j in want) > 5
    replay_last_batch(out, "ingest")
    assert rows_of(jams.live_jam_log(spark, folder, out, max_gap=max_gap).collect()) == rows_of(want)
    with pytest.raises(ValueError, match="goes by"):
        jams.live_jam_log(spark, folder, out, max_gap=1)


def test_jam_log_without_readings(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([], READINGS).write.parquet(f"{folder}/traffic_data.parquet")
    land(spark, folder, [record(0, "a", 1.0, 6.0, 0)])
    assert jams.live_jam_log(spark, folder, f"{folder}/out").count() == 0
    assert tables.readings(spark, f"{folder}/out").count() == 1
    assert stream_ingest.readings_table(spark, f"{folder}/out").exists()


def covered(records, minutes):
    arrived = {}
    for _, value, _, partition, offset, at, _ in records:
        reading = json.loads(value) if value else None
        if isinstance(reading, dict) and reading["link_id"] and reading["timestamp"] is not None:
            arrived[partition, offset] = int((at - START.replace(hour=0)).total_seconds()), reading
    midnight = int(NOW - 86400)
    rows = []
    for end in sorted({(at // 3600 + 1) * 3600 for at, _ in arrived.values()}):
        newest = {}
        for at, r in arrived.values():
            if at < end:
                newest[r["link_id"]] = max(newest.get(r["link_id"], -math.inf), r["timestamp"])
        ages = sorted(midnight + end - t for t in newest.values())
        rows.append((midnight + end, len(ages), sum(a <= 60 * minutes for a in ages), ages[(len(ages) + 1) // 2 - 1]))
    return rows


@pytest.mark.parametrize("minutes", [1, 10, 60])
def test_coverage_counts_what_had_arrived(spark, tmp_path, minutes):
    folder = str(tmp_path)
    rng = random.Random(minutes)
    rows = [record(i, rng.choice("abcdefg") * rng.randint(1, 3), 5.0, NOW - 7200 + at + rng.randint(-4000, 300), at)
            for i, at in enumerate(rng.choice([0, 7200, 7200, 36000]) + rng.randint(0, 3599) for _ in range(60))]
    rows += rows[:9] + [record(90, None, 1.0, NOW, 99999), record(91, "a", 1.0, None, 99999),
                        (None, b"[]", "live", 0, 92, START, 0)]
    land(spark, folder, rows)
    want = covered(rows, minutes)
    assert len(want) >= 3
    assert rows_of(ingest.live_coverage_hourly(spark, folder, minutes).collect()) == rows_of(want)


def test_coverage_of_an_empty_topic(spark, tmp_path):
    land(spark, str(tmp_path), [])
    assert ingest.live_coverage_hourly(spark, str(tmp_path)).count() == 0
    with pytest.raises(ValueError):
        ingest.live_coverage_hourly(spark, str(tmp_path), 61)
