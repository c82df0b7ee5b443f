"""Periodic runs against a plain search for maximal repetitions, on made-up texts."""

import random
import re

import numpy as np
import pytest

from roadflow.llm import periodic_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words, min_words=6, min_periods=4):
    found = []
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            stretch = words[start:start + length]
            if length >= max(min_words, min_periods * period) and not any(
                    all(stretch[i] == stretch[i + p] for i in range(length - p)) for p in range(1, period)):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up_texts():
    rng = random.Random(7)
    rows = [None, "", " \n", "one", "a a a a a", "a a a a a a", "a  a\ta a\na a a", "a b " * 3 + "a", "a b " * 4, "x" * 50_000]
    for _ in range(300):
        words = rng.choices("ab" if rng.random() < 0.5 else "abcdé", k=rng.randint(0, 40))
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(words))
            words[at:at] = rng.choices("abc", k=rng.randint(1, 6)) * rng.randint(2, 9)
        rows.append(" ".join(words))
    passage = " ".join(f"w{i}" for i in range(40))
    return [*rows, rows[-1], f"{passage} x {passage} y {passage}", " ".join([passage] * 30)]


@pytest.mark.parametrize("limits", [(6, 4), (4, 2), (1, 3), (30, 2)])
def test_runs_match_a_plain_search(spark, limits):
    texts = made_up_texts()
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "id long, text string, runs string")
    rows = periodic_runs.with_runs(df.repartition(3), "text", *limits).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = WORD.findall(texts[row.id] or "")
        want = plain_runs(words, *limits)
        assert [tuple(r) for r in row.runs] == want
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_the_run_with_most_periods_is_reported(spark):
    df = spark.createDataFrame([("x x x x x x y a b a b a b a b a b a b",), (None,), ("z c d c d c d c d e e e e e e e e e",)],
                               "text string")
    rows = periodic_runs.summarised(periodic_runs.with_runs(df)).collect()
    assert [(r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in rows] == [
        (2, 0, 6, 1, 6000), (0, None, None, None, None), (2, 9, 9, 1, 9000)]


def test_texts_of_a_slice_keep_apart():
    import pyarrow as pa

    from roadflow.llm.texts import split_words

    words = split_words(pa.array(["a a a", "a a a", "b " * 9, None]))
    assert periodic_runs.find_runs(words, 6, 4).tolist() == [[6, 9, 1]]
    assert periodic_runs.find_runs(split_words(pa.array([], pa.string())), 6, 4).shape == (0, 3)
    assert np.array_equal(words.starts, [0, 3, 6, 15, 15])


def test_no_rows(spark):
    none = spark.createDataFrame([], "id long, text string")
    assert periodic_runs.summarised(periodic_runs.with_runs(none)).count() == 0
