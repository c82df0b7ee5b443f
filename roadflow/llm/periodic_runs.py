"""Stretches of a text that repeat with a period, such as one line pasted many times.

Suffixes that share a prefix form a class. Classes are united by falling length of
the shared prefix (LCP), as in Kruskal's algorithm: neighbours in suffix order are
the edges, a union-find holds the classes and the ordered positions of each. Two
positions that become neighbours in such a set, ``d`` apart at an LCP of ``L >= d``,
begin a stretch of ``d + L`` words with period ``d``. No shorter period fits: its
suffix would lie between the two in the set already. The stretch can't grow to the
right, as the LCP is exact, so it is a maximal run unless it grows to the left.

A text is worked on whole in one task; memory grows with the longest text and
never with the number of texts.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.llm.texts import Words, mix, ngrams, rows_of, slices, split_words, window_mask

MIN_WORDS = 6
MIN_PERIODS = 4

RUN = T.StructType([T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
                    T.StructField("period", T.LongType())])
ADDED = [T.StructField("runs", T.ArrayType(RUN, False)), T.StructField("collapsed", T.StringType())]


def with_runs(df: DataFrame, text: str = "text", min_words: int = MIN_WORDS,
              min_periods: int = MIN_PERIODS) -> DataFrame:
    """Add the runs of every text, and the text with each run cut to its first period.

    A run is a stretch of at least ``min_words`` words and ``min_periods`` (2 or more)
    times its smallest period that no neighbouring word extends. ``runs`` lists
    ``start`` (word number from 0), ``length`` and ``period`` in words, by start, then
    period. ``collapsed`` joins the words that stay by one space. Null and empty texts
    have no runs and collapse to an empty text. Columns of these names are replaced.
    """
    if min_periods < 2 or min_words < 1:
        raise ValueError(f"runs need 2 periods and a word at least, got {min_periods} and {min_words}")
    kept = df.drop("runs", "collapsed")
    schema = T.StructType(kept.schema.fields + ADDED)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                words = split_words(part.column(text))
                runs = find_runs(words, min_words, min_periods)
                yield pa.record_batch([*part.columns, _as_lists(words, runs), _collapsed(words, runs)], schema.names)

    return kept.mapInArrow(found, schema)


def find_runs(words: Words, min_words: int, min_periods: int) -> np.ndarray:
    """Rows of (first word in ``words.values``, length, period), by start, then period."""
    periods = np.arange(1, min_words + 1)
    least = int((np.maximum(min_words, min_periods * periods) - periods).min())
    texts, code = _with_repeats(words, least)
    if not len(texts):
        return np.zeros((0, 3), np.int64)
    place, end = _places(words.starts, texts)
    code = code[place]
    first, second, shared = _neighbours(code, end)
    kept = shared >= least
    order = np.argsort(-shared[kept], kind="stable")
    edges = zip(*(x[kept][order].tolist() for x in (first, second, shared)), strict=True)
    runs = [(a, d + common, d) for a, d, common in _newly_adjacent(edges)
            if d + common >= max(min_words, min_periods * d)]
    runs = np.array(runs, np.int64).reshape(-1, 3)
    before, after = runs[:, 0] - 1, runs[:, 0] + runs[:, 2] - 1
    inner = (before >= 0) & (end[before] == end[runs[:, 0]])
    runs = runs[~(inner & (code[before] == code[after]))]
    runs[:, 0] = place[runs[:, 0]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _with_repeats(words: Words, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts in which any ``least`` consecutive words occur twice, and a number for each word."""
    inside = np.flatnonzero(window_mask(words.starts, least))
    if not len(inside):
        return inside, inside
    text = rows_of(words.starts)[inside]
    grams = mix(ngrams(words.hashes(), least)[inside] + text.astype(np.uint64))
    order = np.argsort(grams)
    same = grams[order][1:] == grams[order][:-1]
    return np.unique(text[order][1:][same]), words.values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _places(starts: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the words of some texts, and where each one's text ends among them."""
    size = starts[texts + 1] - starts[texts]
    end = np.cumsum(size)
    return np.arange(end[-1]) + np.repeat(starts[texts] - (end - size), size), np.repeat(end, size)


def _neighbours(code: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes next to each other in suffix order, with the number of words they share.

    Ranks by the first 1, 2, 4, ... words; those of all lengths together give the LCP.
    """
    n = len(code)
    rank = np.unique(end * (code.max() + 1) + code, return_inverse=True)[1] + 1
    levels = [rank.astype(np.int32)]
    while rank.max() < n:
        step = 1 << (len(levels) - 1)
        after = np.zeros(n, np.int64)
        after[:n - step] = np.where(np.arange(step, n) < end[:n - step], rank[step:], 0)
        rank = np.unique(rank * (n + 1) + after, return_inverse=True)[1] + 1
        levels.append(rank.astype(np.int32))
    order = np.argsort(rank)
    first, second = order[:-1].copy(), order[1:].copy()
    a, b, shared = first.copy(), second.copy(), np.zeros(n - 1, np.int64)
    for power in range(len(levels) - 1, -1, -1):
        level = levels[power]
        same = (a < end[first]) & (b < end[second])
        same[same] = level[a[same]] == level[b[same]]
        shared[same] += 1 << power
        a[same] += 1 << power
        b[same] += 1 << power
    return first, second, shared


def _newly_adjacent(edges: Iterator[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Unite classes along edges of falling LCP; yield (position, distance, LCP) of new neighbours."""
    root: dict[int, int] = {}
    members: dict[int, list[int]] = {}

    def find(x: int) -> int:
        top = x
        while (up := root.get(top, top)) != top:
            top = up
        while x != top:
            root[x], x = top, root.get(x, x)
        return top

    for a, b, common in edges:
        a, b = find(a), find(b)
        small, large = members.pop(a, [a]), members.pop(b, [b])
        if len(small) > len(large):
            small, large, a, b = large, small, b, a
        last = -1
        for i, x in enumerate(small):
            at = bisect_left(large, x)
            if at and large[at - 1] > last and x - large[at - 1] <= common:
                yield large[at - 1], x - large[at - 1], common
            if at < len(large) and large[at] - x <= common and (i + 1 == len(small) or large[at] < small[i + 1]):
                yield x, large[at] - x, common
            large.insert(at, x)
            last = x
        root[a] = b
        members[b] = large


def _as_lists(words: Words, runs: np.ndarray) -> pa.Array:
    text = np.searchsorted(words.starts, runs[:, 0], side="right") - 1
    offsets = np.searchsorted(text, np.arange(len(words.starts)))
    columns = [runs[:, 0] - words.starts[text], runs[:, 1], runs[:, 2]]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
        [pa.array(c, pa.int64()) for c in columns], RUN.names))


def _collapsed(words: Words, runs: np.ndarray) -> pa.Array:
    gone = np.zeros(len(words.values) + 1, np.int32)
    np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
    np.add.at(gone, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(gone[:-1]) == 0
    offsets = np.concatenate([[0], np.cumsum(kept)])[words.starts]
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words.values.filter(pa.array(kept)))
    return pc.binary_join(lists, " ")


def summarised(found: DataFrame) -> DataFrame:
    """Add to rows of ``with_runs`` their number of runs, the run with most periods, and digests.

    The run with the greatest length / period is given by ``start``, ``length``, ``period``
    and ``exponent_milli``, 1000 times that ratio rounded down; ties go to the first.
    ``runs_sha256`` covers a line ``start,length,period`` for each run, ``collapsed_sha256``
    the collapsed text.
    """
    best = F.aggregate("runs", F.lit(None).cast(RUN), lambda best, run: F.when(
        best.isNull() | (run.length * best.period > best.length * run.period), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    return found.withColumn("__best", best).select(
        *found.columns, F.size("runs").cast("long").alias("n_runs"), "__best.start", "__best.length", "__best.period",
        F.expr("1000 * __best.length div __best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
