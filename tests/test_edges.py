"""Hand-built edge cases: XML bodies, JSON messages, filters, limits and keys."""

import datetime as dt
import math

import pytest

from roadflow import schemas
from roadflow.operators import cameras, messages, quality, responses, traffic

NOW = 1_773_532_800.0

# (body, outcome, speed, travel time); status 200 for all of them.
BODIES = [
    ("<T><row><prcs_spd>23.5</prcs_spd><prcs_trv_time>80</prcs_trv_time></row></T>", "ok", 23.5, 80),
    ("<T><row><prcs_trv_time>80</prcs_trv_time></row></T>", "ok", 0.0, 80),
    ("<T><row><prcs_spd>-4</prcs_spd><prcs_trv_time> 9 </prcs_trv_time></row></T>", "ok", -4.0, 9),
    ("<T><row><prcs_trv_time>7</prcs_trv_time></row><row><prcs_spd>99</prcs_spd>"
     "<prcs_trv_time>1</prcs_trv_time></row></T>", "ok", 0.0, 7),
    ("<T><row><prcs_spd>NaN</prcs_spd><prcs_trv_time>\n5\n</prcs_trv_time></row></T>", "ok", math.nan, 5),
    ("<T><row><prcs_spd>-INF</prcs_spd><prcs_trv_time>+5</prcs_trv_time></row></T>", "ok", -math.inf, 5),
    ("<T><row><prcs_spd><![CDATA[ 1e1 ]]></prcs_spd><prcs_trv_time>&#51;</prcs_trv_time></row></T>",
     "ok", 10.0, 3),
    ("<T><row><prcs_spd/><prcs_trv_time>80</prcs_trv_time></row></T>", "bad_value", None, None),
    ("<T><row><prcs_spd>20</prcs_spd><prcs_trv_time>12.0</prcs_trv_time></row></T>", "bad_value", None, None),
    ("<T><row><prcs_spd>fast</prcs_spd><prcs_trv_time>0</prcs_trv_time></row></T>", "bad_value", None, None),
    ("<T><row><prcs_spd>1</prcs_spd><prcs_trv_time>2147483648</prcs_trv_time></row></T>",
     "bad_value", None, None),
    ("<T><row><prcs_spd>20</prcs_spd><prcs_trv_time>-1</prcs_trv_time></row></T>",
     "invalid_travel_time", None, None),
    ("<T><row><prcs_spd>20</prcs_spd></row></T>", "invalid_travel_time", None, None),
    ("<T><row/></T>", "invalid_travel_time", None, None),
    ("<RESULT><MESSAGE>no data</MESSAGE></RESULT>", "api_error", None, None),
    ("<T><RESULT><MESSAGE>no data</MESSAGE></RESULT></T>", "api_error", None, None),
    ("<T><x><row><prcs_trv_time>5</prcs_trv_time></row></x></T>", "api_error", None, None),
    ("<T><row>", "xml_error", None, None),
    ("<T><row><prcs_spd>1</prcs_spd><prcs_trv_time>1</prcs_trv_time></row></T><junk/>",
     "xml_error", None, None),
    ("<T/><!-- trailing comment --> <?pi ok?>\n", "api_error", None, None),
]


def test_xml_bodies(spark):
    rows = [(i, "L", float(i), 200, body) for i, (body, *_rest) in enumerate(BODIES)]
    rows += [(100, "L", 100.0, None, BODIES[0][0]), (101, "L", 101.0, 404, BODIES[0][0]),
             (102, "L", 102.0, 200, None)]
    got = {r.cycle_id: r for r in responses.classify(
        spark.createDataFrame(rows, schemas.POLL_RESPONSES)).collect()}
    for i, (body, outcome, speed, travel) in enumerate(BODIES):
        r = got[i]
        assert r.outcome == outcome, body
        if outcome == "ok":
            assert (math.isnan(r.avg_speed) and math.isnan(speed)) or r.avg_speed == speed, body
            assert r.travel_time == travel, body
    assert [got[c].outcome for c in (100, 101, 102)] == ["network_error", "network_error", "xml_error"]


def test_error_messages(spark):
    bodies = ["<R><MESSAGE>a &amp; b</MESSAGE><MESSAGE>second</MESSAGE></R>",
              "<R><s><MESSAGE><![CDATA[<x>]]></MESSAGE></s></R>",
              "<MESSAGE> 공사 중 </MESSAGE>", "<R><MESSAGE/></R>", "<R><CODE>E</CODE></R>"]
    rows = [(i, "L", float(i), 200, b) for i, b in enumerate(bodies)]
    got = {r.cycle_id: r.message for r in responses.xml_error_message(
        spark.createDataFrame(rows, schemas.POLL_RESPONSES)).collect()}
    assert got == {0: "a & b", 1: "<x>", 2: " 공사 중 ", 3: "", 4: "unknown API error"}


def test_json_messages(spark):
    values = [
        b'{"link_id": "A", "avg_speed": 1.5, "travel_time": 3, "timestamp": 10.25, "extra": 1}',
        b'{"link_id": "B", "timestamp": 11}',
        b'{"link_id": 12, "avg_speed": NaN, "travel_time": 3000000000, "timestamp": 12}',
        b'{"link_id": "\\u0043", "avg_speed": "1.5", "travel_time": 3.5, "timestamp": "13"}',
        b'{bad', b'[{"link_id": "x"}]', b'null', b'', None,
        b'{"link_id": null, "timestamp": 1}', ('{"link_id": "' + "x" * 51 + '", "timestamp": 1}').encode(),
    ]
    rows = [(None, v, "t", 0, i, dt.datetime(2026, 3, 1), 0) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, schemas.TOPIC_RECORDS)
    got = {r.offset: r for r in messages.decoded(df).collect()}
    assert (got[0].link_id, got[0].avg_speed, got[0].travel_time, got[0].timestamp) == ("A", 1.5, 3, 10.25)
    assert (got[1].avg_speed, got[1].travel_time, got[1].reason) == (None, None, None)
    assert got[2].link_id == "12" and math.isnan(got[2].avg_speed) and got[2].travel_time is None
    assert (got[3].link_id, got[3].avg_speed, got[3].travel_time, got[3].reason) == (
        "C", None, None, "null_timestamp")
    assert [got[i].reason for i in (4, 5, 6, 7, 8)] == ["not_an_object"] * 5
    assert [got[i].decodable for i in (4, 5, 6, 7, 8)] == [False] * 5
    assert got[9].reason == "null_link_id" and got[10].reason == "long_link_id"


def readings_df(spark, rows):
    return spark.createDataFrame(rows, schemas.READINGS)


def test_recent_bounds_and_refusals(spark):
    df = readings_df(spark, [("a", 1.0, 1, NOW - 600), ("b", 1.0, 1, NOW - 600.001),
                             ("c", 1.0, 1, NOW + 5), ("d", 1.0, 1, None)])
    assert sorted(r.link_id for r in traffic.recent_filter(df, NOW, 10).collect()) == ["a", "c"]
    for bad in (lambda: traffic.recent_filter(df, NOW, 0), lambda: traffic.recent_filter(df, NOW, 61),
                lambda: traffic.recent_page(df, NOW, limit=501),
                lambda: traffic.recent_page(df, NOW, skip=-1),
                lambda: traffic.link_history(df, "a", limit=201)):
        with pytest.raises(ValueError):
            bad()
    assert traffic.recent_page(df, NOW, limit=0).count() == 0


def test_stats_history_and_latest(spark):
    df = readings_df(spark, [("a", 10.0, 1, 1.0), ("a", 20.0, 1, 2.0), ("a", None, 1, 3.0),
                             ("n", None, 1, 1.0), ("n", None, 2, 2.0)])
    stats = {r.link_id: (r.avg_speed_mean, r["count"]) for r in traffic.link_stats(df).collect()}
    assert stats == {"a": (15.0, 3), "n": (None, 2)}
    assert traffic.link_history(df, "a").count() == 3
    assert [r.timestamp for r in traffic.latest_per_link(df).collect() if r.link_id == "a"] == [3.0]
    servable = quality.check_servable(df).collect()
    assert ("stats", "n") in {(r.source, r.link_id) for r in servable}


def test_keys_and_lengths(spark):
    df = readings_df(spark, [("k", 1.0, 1, 5.0), ("k", 1.0, 1, 5.0), ("j", 1.0, 1, 5.0),
                             ("x" * 50, 1.0, 1, 6.0), ("y" * 51, 1.0, 1, 7.0)])
    keys = quality.check_primary_key(df).collect()
    assert [(r.link_id, r.row_count, r.distinct_rows) for r in keys] == [("k", 2, 1)]
    long_ids = [r.link_id for r in quality.check_columns(df).collect()]
    assert long_ids == ["y" * 51]


def test_seeding_keeps_stored_and_exact_ids(spark):
    stored = spark.createDataFrame([("1", "A", "u", dt.datetime(2025, 1, 1))], schemas.CAMERAS)
    offers = spark.createDataFrame(
        [(1, 0, "1", "renamed", "u2", dt.datetime(2026, 1, 1)),
         (1, 1, "01", "가" * 100, "u3", dt.datetime(2026, 1, 1)),
         (1, 2, "02", "가" * 101, "u4", dt.datetime(2026, 1, 1))], schemas.CAMERA_OFFERS)
    new = {r.id: r.name for r in cameras.insert_if_absent(stored, offers).collect()}
    assert new == {"01": "가" * 100}
    assert cameras.camera_lookup(stored, "01").count() == 0
    assert cameras.camera_lookup(stored, "1").count() == 1
