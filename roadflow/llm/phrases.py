"""Phrases whose words keep company more often than their counts explain.

Phrases are counted by length. Of length k only those are counted whose first and
last k - 1 words are frequent, as no other can be. The counts then flow as ordered
streams: one in prefix order, by all words but the last, one in suffix order, by all
words but the first. Merging each with the counts of the next shorter phrases, in
lockstep, gives the counts of every left and right part; merging the counts of longer
phrases back gives those of extensions. Spark splits a stream at a key that is hot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadflow.llm import tables
from roadflow.llm.hash_filter import HashFilter
from roadflow.llm.texts import Words, mix, ngrams, slices

MAX_WORDS = 3
MIN_COUNT = 10
TOP = 2000
#: A phrase goes if a longer one holds it in this share of its occurrences.
ABSORBED_PERCENT = 50
NO_LANGUAGE = "und"
#: Text bytes that a task counts at a time.
SLICE_BYTES = 2 << 20

#: Each byte of a text: 0 in a word, 1 between words, 2 between pieces.
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = 1
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2


def split_pieces(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Words with A-Z lower-cased, and for each the number of its piece.

    Pieces end at ``. , ; : ! ?`` and line breaks, words at spaces and tabs too.
    """
    texts = pc.ascii_lower(pc.fill_null(texts.cast(pa.string()), ""))
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    kind = _KIND[data]
    inside = kind == 0
    # A word starts after a byte of another kind or with its text.
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    start[begins] = inside[begins]
    at = np.flatnonzero(start)
    piece = np.searchsorted(np.flatnonzero(kind == 2), at) + np.searchsorted(offsets, at, side="right")
    ends = np.append(np.cumsum(inside, dtype=np.int32)[at] - 1, np.count_nonzero(inside)).astype(np.int32)
    values = pa.StringArray.from_buffers(len(at), pa.py_buffer(ends), pa.py_buffer(data[inside]))
    return Words(np.searchsorted(at, offsets), values), piece


def _hashes(words: Words, lang: np.ndarray, n: int) -> np.ndarray:
    """A hash of each n consecutive words and the language of the first."""
    grams = ngrams(words.hashes(), n)
    return mix(grams ^ lang[:len(grams)])


def _counts(texts: DataFrame, n: int, frequent: HashFilter | None) -> DataFrame:
    """How often each phrase of n words occurs in each language; those that can't be frequent may lack.

    With n = 1 a row without a phrase has the number of all words.
    """
    shared = None if frequent is None else texts.sparkSession.sparkContext.broadcast(frequent)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                words, piece = split_pieces(part.column("text"))
                langs = part.column("lang").dictionary_encode()
                lang = np.repeat(langs.indices.to_numpy(), words.counts).astype(np.int64)
                size = max(len(piece) - n + 1, 0)
                start = np.flatnonzero(piece[:size] == piece[n - 1:]) if size else np.zeros(0, np.int64)
                if shared is not None and len(start):
                    may = shared.value.may_hold(_hashes(words, _language_hashes(langs.dictionary)[lang], n - 1))
                    start = start[may[start] & may[start + 1]]
                coded = words.values.dictionary_encode()
                code = coded.indices.to_numpy().astype(np.int64)
                key = lang[start]
                for k in range(n):
                    key = np.unique(key * len(coded.dictionary) + code[start + k], return_inverse=True)[1]
                _, first, times = np.unique(key, return_index=True, return_counts=True)
                first = start[first]
                phrase = pc.binary_join_element_wise(
                    *[words.values.take(pa.array(first + k)) for k in range(n)], " ")
                yield _counted(langs.dictionary.take(pa.array(lang[first])), phrase, times)
                if n == 1:
                    total = np.bincount(lang, minlength=len(langs.dictionary))
                    yield _counted(langs.dictionary, pa.nulls(len(total), pa.string()), total)

    rows = texts.mapInArrow(counted, "lang string, phrase string, f long")
    return rows.groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def _counted(lang: pa.Array, phrase: pa.Array, times: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([lang, phrase, pa.array(times, pa.int64())], ["lang", "phrase", "f"])


def _language_hashes(names: pa.Array) -> np.ndarray:
    return Words(np.zeros(1, np.int64), names).hashes() if len(names) else np.zeros(1, np.uint64)


def _filter(counts: DataFrame, n: int) -> HashFilter:
    """A filter of phrases of n words; it thins out what is counted next and decides nothing."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                words = Words(np.arange(batch.num_rows + 1) * n, pc.split_pattern(batch.column("phrase"), " ").flatten())
                lang = np.repeat(_language_hashes(batch.column("lang")), n)
                yield pa.record_batch([_hashes(words, lang, n)[::n].view(np.int64)], ["h"])

    return HashFilter(counts.select("lang", "phrase").mapInArrow(hashed, "h long"))


def _merged(stream: DataFrame, other: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Two streams in order of ``lang`` and ``on``, merged in lockstep."""
    return stream.join(other.hint("merge"), ["lang", on], how)


def _with_parts(counts: DataFrame, shorter: DataFrame) -> DataFrame:
    """Phrases with the counts of their first 1, 2, ... words and of what then follows."""
    words = F.split("phrase", " ")
    n = F.size(words)
    ends = counts.withColumn("head", F.array_join(F.slice(words, 1, n - 1), " ")).withColumn(
        "tail", F.array_join(F.slice(words, 2, n - 1), " "))
    heads = shorter.select("lang", F.col("phrase").alias("head"), F.concat("left", F.array("f")).alias("left"))
    tails = shorter.select("lang", F.col("phrase").alias("tail"), F.concat(F.array("f"), "right").alias("right"))
    return _merged(_merged(ends, heads, "head"), tails, "tail")


def phrase_counts(texts: DataFrame, work: tables.Workspace, max_words: int = MAX_WORDS,
                  min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """Phrases of 2 to ``max_words`` words with ``f >= min_count``, and each language's number of words.

    ``texts`` has the columns ``lang`` and ``text``. A phrase has the counts ``left`` of its
    first 1, 2, ... words, ``right`` of the rest, and ``longest``, the highest count of a
    frequent phrase with one more word before or after it (null if there is none).
    """
    words = work.store(_counts(texts, 1, None).where(f"f >= {int(min_count)} or phrase is null"), "words")
    none = F.array().cast("array<long>")
    levels = [words.where("phrase is not null").select("lang", "phrase", "f", none.alias("left"), none.alias("right"))]
    for n in range(2, max_words + 1):
        frequent = work.store(_counts(texts, n, _filter(levels[-1], n - 1)).where(f"f >= {int(min_count)}"), "counts")
        levels.append(work.store(_with_parts(frequent, levels[-1]), "phrases"))
    found = None
    for level, longer in zip(levels[1:], [*levels[2:], None], strict=True):
        rows = level.select("lang", "phrase", "f", "left", "right")
        if longer is None:
            rows = rows.withColumn("longest", F.lit(None).cast("long"))
        else:
            for end in ("head", "tail"):
                most = longer.groupBy("lang", F.col(end).alias("phrase")).agg(F.max("f").alias(end))
                rows = _merged(rows, most, "phrase", "left")
            rows = rows.withColumn("longest", F.greatest("head", "tail")).drop("head", "tail")
        found = rows if found is None else found.unionByName(rows)
    return found, words.where("phrase is null").select("lang", F.col("f").alias("n"))


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 * a * a / (left * right)), exact for counts below 10**15."""
    a, left, right = (x.cast("decimal(15,0)") for x in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def collocations(df: DataFrame, work: tables.Workspace, text: str = "text", lang: str = "lang",
                 max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how much their parts belong together.

    A phrase of 2 to ``max_words`` words with at least ``min_count`` occurrences ``a`` is
    cut in two where that scores lowest; ``l`` and ``r`` count the parts. It goes if a
    longer such phrase holds at least half of its occurrences. ``n`` is the language's
    number of words. Ranks go by score, ``a``, then the phrase itself. Rows without a
    language count as ``und``; null texts have no words; repeated rows count as often as
    they occur; other columns are left out.
    """
    texts = df.select(F.coalesce(F.col(lang), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text).alias("text"))
    found, sizes = phrase_counts(texts, work, max_words, min_count)
    cuts = F.transform(F.arrays_zip("left", "right"), lambda cut, k: F.struct(
        _score(F.col("f"), cut["left"], cut["right"]).alias("score"), k.alias("k"),
        cut["left"].alias("l"), cut["right"].alias("r")))
    kept = found.where(f"longest is null or 100 * longest < {ABSORBED_PERCENT} * f").select(
        "lang", "phrase", F.col("f").alias("a"), F.array_min(cuts).alias("cut"))
    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    ranked = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(
        F.col("rank") <= top)
    return ranked.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return collocations(tables.read(spark, tables_dir, "documents"), tables.Workspace(spark, "phrases"))
