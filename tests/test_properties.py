"""Property tests: JSON round trips, page concatenation, outcome totals."""

import math
import struct

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadflow import schemas
from roadflow.functions.json import decode_reading, encode_reading
from roadflow.operators import responses, traffic

SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])

ids = st.one_of(st.none(), st.text(min_size=0, max_size=12))
doubles = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True))
ints = st.one_of(st.none(), st.integers(min_value=-2**31, max_value=2**31 - 1))
readings = st.lists(st.tuples(ids, doubles, ints, doubles), min_size=1, max_size=60)


def bits(x):
    if x is None:
        return None
    if math.isnan(x):
        return "nan"
    return struct.pack(">d", x)


@SETTINGS
@given(rows=readings)
@example(rows=[(None, math.inf, None, math.inf), ("1", math.nan, 1, math.nan)])
@example(rows=[("z", -0.0, 0, -0.0), ("z", 5e-324, -2**31, -1.7976931348623157e308)])
def test_json_round_trip_is_exact(spark, rows):
    df = spark.createDataFrame(rows, schemas.READINGS)
    enc = df.select("*", encode_reading(F.col("link_id"), F.col("avg_speed"), F.col("travel_time"),
                                        F.col("timestamp")).alias("value"))
    dec = enc.select("*", decode_reading(F.col("value")).alias("d")).collect()
    for r in dec:
        assert r.d.decodable
        assert r.d.link_id == r.link_id
        assert r.d.travel_time == r.travel_time
        assert bits(r.d.avg_speed) == bits(r.avg_speed)
        # NaN and Infinity are bare tokens, which are speeds but no times.
        finite = r.timestamp is not None and math.isfinite(r.timestamp)
        assert bits(r.d.timestamp) == (bits(r.timestamp) if finite else None)


stamps = st.floats(min_value=1.7735e9, max_value=1.7736e9)
page_rows = st.lists(st.tuples(st.sampled_from(["a", "b", " a", "c"]), doubles, ints, stamps),
                     min_size=1, max_size=80)


@SETTINGS
@given(rows=page_rows, size=st.integers(min_value=1, max_value=30))
def test_pages_concatenate_to_the_full_order(spark, rows, size):
    df = spark.createDataFrame(rows, schemas.READINGS)
    now = 1.7736e9 + 1
    whole = traffic.recent_page(df, now, minutes=60, skip=0, limit=500).collect()
    pieces = []
    for skip in range(0, len(whole) + size, size):
        pieces += traffic.recent_page(df, now, minutes=60, skip=skip, limit=size).collect()
    assert [r.position for r in pieces] == list(range(1, len(whole) + 1))
    def key(r):
        return (r.link_id, bits(r.avg_speed), r.travel_time, r.timestamp)
    assert sorted(map(key, pieces)) == sorted(map(key, whole))


bodies = st.one_of(
    st.none(),
    st.sampled_from(["<T><row><prcs_spd>1</prcs_spd><prcs_trv_time>2</prcs_trv_time></row></T>",
                     "<T><row/></T>", "<R><MESSAGE>x</MESSAGE></R>", "<T><row>"]),
    st.text(max_size=20))


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 3), st.sampled_from(["a", "b"]),
                               st.sampled_from([1.0, 2.0]), st.sampled_from([None, 200, 500]),
                               bodies), min_size=1, max_size=40))
def test_outcomes_sum_to_distinct_responses(spark, rows):
    df = spark.createDataFrame(rows, schemas.POLL_RESPONSES)
    counts = responses.classify_responses(df).groupBy("outcome").count().collect()
    assert sum(r["count"] for r in counts) == len(set(rows))
    assert {r.outcome for r in counts} <= set(responses.OUTCOMES)


space = st.sampled_from([" ", "\t", "\n", "\r", "　", " ", ""])
number_text = st.builds(
    lambda a, sign, whole, dot, frac, exp, b: f"{a}{sign}{whole}{dot}{frac}{exp}{b}",
    space, st.sampled_from(["", "+", "-"]), st.text("0123456789", max_size=4),
    st.sampled_from(["", "."]), st.text("0123456789", max_size=3),
    st.sampled_from(["", "e5", "E-2", "e+10", "e", "e999"]), space)
word_text = st.builds(lambda a, sign, w, b: f"{a}{sign}{w}{b}", space,
                      st.sampled_from(["", "+", "-"]),
                      st.sampled_from(["nan", "NaN", "inf", "INF", "Infinity", "infinity", "infx"]),
                      space)
texts = st.lists(st.one_of(number_text, word_text, st.text(max_size=6)), min_size=1, max_size=50)


@SETTINGS
@given(values=texts)
def test_measure_texts_follow_the_number_rules(spark, values):
    from tests import brute
    from roadflow.functions.numbers import to_speed, to_travel_time

    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = df.select("t", to_speed(F.col("t")).alias("s"), to_travel_time(F.col("t")).alias("i")).collect()
    for r in got:
        want_s, want_i = brute.speed_of(r.t), brute.travel_of(r.t)
        assert bits(r.s) == bits(want_s), r.t
        assert r.i == want_i, r.t
