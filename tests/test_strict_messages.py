"""Odd topic values, all made up: which decode, and that ingest stores the good ones beside them."""

import pytest

from roadflow.functions.json import with_decoded
from roadflow.operators import messages
from roadflow.sources import store, topic

GOOD = b'{"link_id":"a","avg_speed":1.5,"travel_time":3,"timestamp":5}'


@pytest.mark.parametrize("value", [
    GOOD + b" junk", GOOD + GOOD, GOOD + b"," + GOOD, GOOD + b"]", GOOD + b"}", b"{'link_id':'a'}",
    GOOD.replace(b'"a"', b'"\xff"'), b"[]", b"null", b"", None])
def test_only_one_json_object_decodes(spark, value):
    rows = spark.createDataFrame([(GOOD,), (value,)], "value binary")
    assert [r.d.decodable for r in with_decoded(rows, "value", "d").collect()] == [True, False]


@pytest.mark.parametrize("number", ["1.50", "007e1", "-0.0", "12345678901234567890123", "1E5", "7"])
def test_numbers_as_ids_keep_their_spelling(spark, number):
    value = GOOD.replace(b'"a"', number.encode())
    [row] = with_decoded(spark.createDataFrame([(value,)], "value binary"), "value", "d").collect()
    assert row.d.link_id == (None if number.startswith("00") else number)


def test_offsets_go_on_with_a_second_write(spark, tmp_path):
    for _ in range(3):
        values = spark.createDataFrame([(str(i), GOOD) for i in range(40)], "key string, value binary")
        topic.write_folder(topic.publish(values, "t", 3, ["key"], ["key"]), str(tmp_path / "topic"))
    records = topic.read_folder(spark, str(tmp_path / "topic"))
    assert [(r.missing_offsets, r.min_offset) for r in messages.offset_gaps(records).collect()] == [(0, 0)] * 3
    assert records.select("partition", "offset").distinct().count() == 120


def test_bare_tokens_are_no_timestamps(spark):
    rows = spark.createDataFrame([(GOOD.replace(b"5}", t + b"}"),) for t in (b"NaN", b"Infinity")], "value binary")
    assert [r.d.timestamp for r in with_decoded(rows, "value", "d").collect()] == [None, None]


def test_far_timestamps_are_stored_once(spark, tmp_path):
    rows = [("a", 1773532800000000.0), ("a", 5.0), ("b", 1e300)]
    batch = spark.createDataFrame(rows, "link_id string, timestamp double").selectExpr(
        "link_id", "1D avg_speed", "1 travel_time", "timestamp", "timestamp'2026-03-01' record_time", "0 partition", "7L offset")
    table = store.readings_table(spark, str(tmp_path / "readings"))
    for part in (batch.where("timestamp < 10"), batch, batch):
        store.merge_readings(table, store.with_event_date(part))
    assert sorted(r.timestamp for r in table.read().collect()) == [5.0, 1773532800000000.0, 1e300]
