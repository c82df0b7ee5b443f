"""Removing passages that occur more than once in a corpus.

Each text is cut into reference blocks of ``BLOCK`` words, end to end. Every
window of as many words, at any place of any text, is probed against them. A
passage of ``WINDOW`` words holds a whole block wherever it starts, so each
repeated passage has such an anchor in all its copies. Around anchors, windows of
``WINDOW`` words are compared, which extends each hit as far as the texts agree.

The three passes over the texts compute hashes again instead of storing them.
What is shuffled are anchors and the windows around them, not the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.llm import tables
from roadflow.llm.hash_filter import HashFilter
from roadflow.llm.texts import (ngrams, rows_of, slices, split_words, window_mask,
                                 with_repeats)

WINDOW = 35
BLOCK = (WINDOW + 1) // 2
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _reference_blocks(texts: DataFrame) -> DataFrame:
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"))
                aligned = _aligned(words.starts) & window_mask(words.starts, BLOCK)
                found = np.unique(ngrams(words.hashes(), BLOCK)[aligned])
                yield pa.record_batch([found.view(np.int64)], ["h"])

    return texts.mapInArrow(blocks, "h long")


def _aligned(starts: np.ndarray) -> np.ndarray:
    """For each window position, whether a reference block starts there."""
    place = np.arange(starts[-1]) - np.repeat(starts[:-1], np.diff(starts))
    return (place % BLOCK == 0)[:max(int(starts[-1]) - BLOCK + 1, 0)]


def _anchors(texts: DataFrame, references: HashFilter) -> DataFrame:
    """Hashes of reference blocks that occur at two places or more, aligned or not."""
    shared = texts.sparkSession.sparkContext.broadcast(references)

    def probed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"))
                rolling = ngrams(words.hashes(), BLOCK)
                hit = np.flatnonzero(shared.value.may_hold(rolling) & window_mask(words.starts, BLOCK))
                found, which, times = np.unique(rolling[hit], return_inverse=True, return_counts=True)
                block = np.bincount(which, _aligned(words.starts)[hit], len(found)) > 0
                yield pa.record_batch([found.view(np.int64), times, pa.array(block)], ["h", "n", "block"])

    rows = texts.mapInArrow(probed, "h long, n long, block boolean")
    return rows.groupBy("h").agg(F.sum("n").alias("n"), F.bool_or("block").alias("block")).where(
        "block and n > 1").select("h")


SEEN = T.StructType([
    T.StructField("h", T.LongType()), T.StructField("key", T.LongType()),
    T.StructField("start", T.IntegerType()), T.StructField("length", T.IntegerType()),
    T.StructField("known", T.BooleanType())])


def _windows(texts: DataFrame, anchors: HashFilter) -> DataFrame:
    """Windows around anchors, as runs of starts ``start, length`` in the text ``key``.

    Windows found twice within a slice are ``known`` to be repeated; one row
    without a run tells the others of their hash. So a window that is everywhere
    makes one row for each slice, not one for each occurrence.
    """
    shared = texts.sparkSession.sparkContext.broadcast(anchors)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"))
                hashes = words.hashes()
                hit = shared.value.may_hold(ngrams(hashes, BLOCK)) & window_mask(words.starts, BLOCK)
                whole = window_mask(words.starts, WINDOW)
                near = np.zeros(len(hit) + BLOCK, np.int32)
                at = np.flatnonzero(hit)
                np.add.at(near, np.maximum(at - (WINDOW - BLOCK), 0), 1)
                np.add.at(near, at + 1, -1)
                place = np.flatnonzero((np.cumsum(near)[:len(whole)] > 0) & whole)
                found, which, times = np.unique(ngrams(hashes, WINDOW)[place],
                                                return_inverse=True, return_counts=True)
                key = part.column("key").to_numpy()[rows_of(words.starts)[place]] if len(place) else place
                start = place - words.starts[rows_of(words.starts)[place]]
                twice = times[which] > 1
                yield _seen(found[which[~twice]].view(np.int64), key[~twice], start[~twice], 1, False)
                yield _seen(found[times > 1].view(np.int64), 0, 0, 0, False)
                first, length = _runs(key[twice], start[twice])
                yield _seen(key[twice][first], key[twice][first], start[twice][first], length, True)

    return texts.mapInArrow(windows, SEEN)


def _runs(key: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run of consecutive starts in one text."""
    if not len(key):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = np.flatnonzero(np.concatenate([[True], (np.diff(key) != 0) | (np.diff(start) != 1)]))
    return first, np.diff(np.append(first, len(key)))


def _seen(h: np.ndarray, key, start, length, known: bool) -> pa.RecordBatch:
    wide = [np.broadcast_to(np.asarray(x, t), h.shape) for x, t in (
        (key, np.int64), (start, np.int32), (length, np.int32))]
    return pa.record_batch([h, *wide, pa.array(np.full(len(h), known))], SEEN.names)


def _repeated(windows: DataFrame) -> DataFrame:
    """The runs of windows whose hash is there twice, by comparing neighbours in order."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, twice in with_repeats(batches, "h"):
            known = batch.column("known").to_numpy(zero_copy_only=False)
            real = batch.column("length").to_numpy() > 0
            yield batch.filter(pa.array((twice | known) & real)).select(["key", "start", "length"])

    return windows.repartition("h").sortWithinPartitions("h").mapInArrow(
        compared, "key long, start int, length int")


CUT = T.StructType([T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType()),
                    T.StructField("n_removed", T.LongType())])


@F.arrow_udf(CUT)
def _cut(texts: pa.Array, starts: pa.Array, lengths: pa.Array) -> pa.Array:
    out, counts, removed = [], [], []
    for text, start, length in zip(texts, starts, lengths, strict=True):
        text = text.as_py()
        n = len((text or "").encode().split())
        gone = np.zeros(n + 1, np.int32)
        if start.is_valid:
            begin = start.values.to_numpy()
            np.add.at(gone, begin, 1)
            np.add.at(gone, begin + length.values.to_numpy() + WINDOW - 1, -1)
        cut = np.cumsum(gone[:n]) > 0
        out.append(_without(text, cut) if cut.any() else text)
        counts.append(n)
        removed.append(int(cut.sum()))
    return pa.StructArray.from_arrays(
        [pa.array(out, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], CUT.names)


def _without(text: str, cut: np.ndarray) -> str:
    """The text without the marked words and the white space after each."""
    kept, at, skipping = [], 0, False
    for word, gone in zip(WORD.finditer(text), cut.tolist(), strict=True):
        if gone != skipping:
            if gone:
                kept.append(text[at:word.start()])
            at, skipping = word.start(), gone
    return "".join(kept if skipping else [*kept, text[at:]])


def text_key(doc_id: str, text: str) -> Column:
    """Rows that share a key have equal ids and texts, and so the same repeats."""
    return F.xxhash64(F.col(doc_id).cast("string"), F.col(text))


def remove_repeats(df: DataFrame, work: tables.Workspace, text: str = "text",
                   doc_id: str = "doc_id") -> DataFrame:
    """Cut out every word of a 35-word window that also starts anywhere else.

    Windows are judged on the input: no copy stays, not even the first. Spacing
    around what stays is kept. Adds ``n_words`` (before) and ``n_removed``,
    replacing such columns. A null text stays null and has no words; texts with
    fewer words than a window never change; repeated rows count as copies.
    """
    keyed = df.drop("n_words", "n_removed", "__key").withColumn("__key", text_key(doc_id, text))
    texts = keyed.select(F.col("__key").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    plain = texts.select("text")
    anchors = work.store(_anchors(plain, HashFilter(_reference_blocks(plain))), "anchors")
    found = _repeated(_windows(texts, HashFilter(anchors)))
    runs = work.store(found.groupBy("key").agg(F.collect_list(F.struct("start", "length")).alias("runs")), "runs")
    joined = keyed.join(runs, keyed["__key"] == runs["key"], "left")
    cut = joined.withColumn("__cut", _cut(joined[text], joined["runs.start"], joined["runs.length"]))
    return cut.select(*[F.col("__cut.text").alias(c) if c == text else F.col(c) for c in df.columns
                        if c not in ("n_words", "n_removed", "__key")], "__cut.n_words", "__cut.n_removed")


@F.arrow_udf(T.StringType())
def words_sha256(texts: pa.Array) -> pa.Array:
    """SHA-256 of a text's words joined by one space."""
    import hashlib

    return pa.array([hashlib.sha256(b" ".join((t.as_py() or "").encode().split())).hexdigest() for t in texts],
                    pa.string())


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document once passages found elsewhere are removed."""
    documents = tables.read(spark, tables_dir, "documents").select("doc_id", "text")
    left = remove_repeats(documents, tables.Workspace(spark, "substring-dedup"))
    return left.select("doc_id", "n_words", "n_removed", words_sha256("text").alias("kept_sha256"))
