"""Phrases against a plain count, on made-up texts."""

import collections
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadflow.llm import phrases, tables


def pieces(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [re.findall(r"[^\x20\x09]+", p) for p in re.split(r"[.,;:!?\x0A-\x0D]", lower)]


def plain(rows, max_words, min_count, top):
    """What ``collocations`` returns, by counting every phrase of every piece."""
    counts, sizes = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        for words in pieces(text):
            sizes[lang or "und"] += len(words)
            for n in range(1, max_words + 1):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        frequent = [p for p in f if len(p) > 1 and f[p] >= min_count]
        inside = collections.defaultdict(int)
        for p in frequent:
            for i in range(len(p)):
                for k in range(i + 2, len(p) + 1):
                    if k - i < len(p):
                        inside[p[i:k]] = max(inside[p[i:k]], f[p])
        found = []
        for p in frequent:
            score, k = min((10**6 * f[p]**2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if 100 * inside[p] < 50 * f[p]:
                found.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(30)] + ["Été", "A", "a", "x y", "\U0001f600"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    found = [(None, None), ("en", ""), ("en", " \t\n..,"), ("und", "a b. a b"), ("fr", "one two"), ("en", "w0 " * 9000)]
    for _ in range(400):
        words = rng.choices(vocabulary, weights, k=rng.randint(0, 40))
        for _ in range(rng.randint(0, 2)):
            words[3:3] = rng.choice([["New", "york"], ["new", "york", "city"], ["of", "new", "york", "city"]])
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\r\n", "\x0b"]) for w in words)
        found.append((rng.choice(["en", "en", "de", None]), text))
    return found + found[-50:]


@pytest.mark.parametrize(("max_words", "min_count", "top"), [(3, 10, 2000), (4, 5, 40), (2, 1, 100)])
def test_phrases_match_a_plain_count(spark, rows, max_words, min_count, top):
    df = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, phrase int").repartition(5)
    found = phrases.collocations(df, tables.Workspace(spark, "test"), "text", "lang", max_words, min_count, top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in found.collect()) == plain(rows, max_words, min_count, top)


def test_scores_are_exact_beyond_64_bits(spark):
    counts = [(10**14 + 7, 10**14 + 9, 10**14 + 8), (3, 3, 3), (10, 10**14, 10**14), (10**12, 10**12 + 1, 10**12)]
    df = spark.createDataFrame(counts, "a long, l long, r long")
    found = df.select("*", phrases._score(F.col("a"), F.col("l"), F.col("r")).alias("score")).collect()
    assert [r.score for r in found] == [10**6 * r.a**2 // (r.l * r.r) for r in found]


def test_words_of_a_part_of_a_column():
    texts = pa.array(["zz", "A b.c", None, "", ",d  E", "f"])
    words, piece = phrases.split_pieces(texts.slice(1, 4))
    assert words.values.to_pylist() == ["a", "b", "c", "d", "e"] and words.starts.tolist() == [0, 3, 3, 3, 5]
    assert (piece[1:] == piece[:-1]).tolist() == [True, False, False, True]


def test_no_texts(spark):
    none = spark.createDataFrame([], "lang string, text string")
    assert phrases.collocations(none, tables.Workspace(spark, "test")).count() == 0
