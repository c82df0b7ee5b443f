"""Language identification from averaged subword embeddings.

A text's vector is the mean embedding of the hashed character pieces of all its
words; a linear softmax turns it into languages. Both are trained by stochastic
gradient descent on a bounded sample of labelled texts. Part of the sample is
kept aside to scale the scores to frequencies of being right and to choose the
score below which a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.llm import sampling, tables
from roadflow.llm.texts import Words, ngrams, rows_of, slices, split_words, window_mask

#: Labelled texts to learn from, for each language at most about so many.
TEXTS_PER_LANGUAGE = 300
BUCKETS = 1 << 16
PIECES = (2, 3, 4)
UNKNOWN = "und"


def word_pieces(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each word's pieces start, and the bucket of each piece.

    Pieces are runs of 2 to 4 bytes of the lower-case word with its ends marked.
    """
    marked = pc.binary_join_element_wise("<", pc.utf8_lower(words), ">", "")
    marked = marked.combine_chunks() if isinstance(marked, pa.ChunkedArray) else marked
    offsets = np.concatenate([[0], np.cumsum(pc.binary_length(marked).to_numpy())]).astype(np.int64)
    letters = np.frombuffer("".join(marked.to_pylist()).encode(), np.uint8).astype(np.uint64) + np.uint64(1)
    owner, bucket = [], []
    word = rows_of(offsets)
    for n in PIECES:
        inside = np.flatnonzero(window_mask(offsets, n))
        owner.append(word[inside])
        bucket.append((ngrams(letters, n)[inside] % np.uint64(BUCKETS)).astype(np.int64))
    owners, buckets = np.concatenate(owner), np.concatenate(bucket)
    order = np.argsort(owners, kind="stable")
    return np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=len(words)))]), buckets[order]


class LanguageModel:
    """Embeddings and softmax weights, kept as one row of language scores per bucket."""

    def __init__(self, languages: list[str], dimensions: int = 16, seed: int = 7):
        self.languages = languages
        self.random = np.random.default_rng(seed)
        self.embeddings = self.random.normal(0, 0.1, (BUCKETS, dimensions))
        self.weights = self.random.normal(0, 0.1, (dimensions, len(languages)))
        self.sharpness, self.least = 1.0, 0.0

    def fit(self, bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray,
            epochs: int = 6, rate: float = 4.0, batch: int = 16) -> None:
        """``bags`` are (buckets, weights adding up to 1) of each text."""
        order = self.random.permutation(len(bags))
        aside, learn = order[:len(order) // 5], order[len(order) // 5:]
        for epoch in range(epochs):
            self.random.shuffle(learn)
            step = rate * (1 - epoch / epochs)
            for at in range(0, len(learn), batch):
                self._step([bags[i] for i in learn[at:at + batch]], labels[learn[at:at + batch]], step)
        self._calibrate([bags[i] for i in aside], labels[aside])

    def _step(self, bags: list, labels: np.ndarray, rate: float) -> None:
        ids = np.concatenate([b for b, _ in bags])
        weight = np.concatenate([w for _, w in bags])
        starts = np.concatenate([[0], np.cumsum([len(b) for b, _ in bags])])[:-1]
        vectors = np.add.reduceat(self.embeddings[ids] * weight[:, None], starts)
        error = softmax(vectors @ self.weights)
        error[np.arange(len(bags)), labels] -= 1
        error /= len(bags)
        back = np.repeat(error @ self.weights.T, [len(b) for b, _ in bags], 0)
        self.weights -= rate * vectors.T @ error
        np.subtract.at(self.embeddings, ids, rate * len(bags) * weight[:, None] * back)

    def _calibrate(self, bags: list, labels: np.ndarray, precision: float = 0.99) -> None:
        """Choose the sharpness with the least log loss, then the least score to accept."""
        if not bags:
            return
        table = self.table()
        scores = np.array([w @ table[b] for b, w in bags])
        rows = np.arange(len(bags))

        def loss(sharpness: float) -> float:
            return -np.log(softmax(scores * sharpness)[rows, labels] + 1e-12).mean()

        self.sharpness = min(np.geomspace(0.25, 8, 21), key=loss)
        found = softmax(scores * self.sharpness)
        best = found.max(axis=1)
        order = np.argsort(-best)
        right = np.cumsum((found.argmax(axis=1) == labels)[order]) / (rows + 1)
        good = np.flatnonzero(right >= precision)
        self.least = float(best[order[good[-1]]]) if len(good) else 1.0

    def table(self) -> np.ndarray:
        return self.embeddings @ self.weights

    def predict(self, table: np.ndarray, words: Words) -> np.ndarray:
        """The probability of each language for each text."""
        coded = words.values.dictionary_encode()
        starts, buckets = word_pieces(coded.dictionary)
        size = np.diff(starts)
        distinct = np.zeros((len(size), len(self.languages)))
        if len(buckets):
            distinct = np.add.reduceat(table[buckets], starts[:-1])
        code, row = coded.indices.to_numpy(), rows_of(words.starts)
        n = len(words.starts) - 1
        pieces = np.maximum(np.bincount(row, size[code], n), 1)
        sums = np.stack([np.bincount(row, distinct[code, k], n) for k in range(len(self.languages))], 1)
        return softmax(sums / pieces[:, None] * self.sharpness)


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


@F.arrow_udf(T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("counts", T.ArrayType(T.IntegerType()))]))
def _bags(texts: pa.Array) -> pa.Array:
    out = []
    for text in texts:
        words = split_words(pa.array([text.as_py()], pa.string()))
        coded = words.values.dictionary_encode()
        starts, buckets = word_pieces(coded.dictionary)
        times = np.repeat(np.bincount(coded.indices.to_numpy(), minlength=len(starts) - 1), np.diff(starts))
        count = np.bincount(buckets, times, BUCKETS) if len(buckets) else np.zeros(BUCKETS)
        ids = np.flatnonzero(count)
        out.append({"ids": ids.astype(np.int32), "counts": count[ids].astype(np.int32)})
    return pa.array(out, pa.struct([("ids", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))]))


def has_letter(text: Column) -> Column:
    return F.coalesce(F.rlike(text, F.lit(r"\p{L}")), F.lit(False))


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
          per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel | None:
    """Learn from about ``per_language`` texts of every language; None if there is no label."""
    usable = labelled.where(F.col(lang).isNotNull() & has_letter(F.col(text)))
    sizes = {r[0]: r[1] for r in usable.groupBy(lang).count().collect()}
    if not sizes:
        return None
    wanted = F.coalesce(*[F.when(F.col(lang) == k, F.lit(per_language / n)) for k, n in sizes.items()])
    rows = usable.where(sampling.share(key) < wanted).select(lang, _bags(F.col(text)).alias("bag")).collect()
    languages = sorted(sizes)
    bags = []
    for row in rows:
        counts = np.array(row.bag.counts, float)
        bags.append((np.array(row.bag.ids, np.int64), counts / max(counts.sum(), 1)))
    model = LanguageModel(languages)
    model.fit(bags, np.array([languages.index(r[0]) for r in rows], np.int64))
    return model


def identify(df: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted``; columns of these names are replaced.

    ``lang_pred`` is the likeliest language and ``score`` its probability.
    ``accepted`` is false below the calibrated score. A null text and one without
    a letter are ``und`` with score 0 and never accepted, as is every text if the
    model is None.
    """
    if model is None:
        return df.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "accepted": F.lit(False)})
    shared = df.sparkSession.sparkContext.broadcast((model, model.table()))

    @F.arrow_udf("struct<lang: string, score: double>")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, table = shared.value
        names = np.array(model.languages, object)
        for texts in batches:
            parts = [model.predict(table, split_words(part.column("t")))
                     for part in slices(pa.record_batch([texts], ["t"]), "t")]
            found = np.concatenate(parts) if parts else np.zeros((0, len(names)))
            best = found.argmax(axis=1) if len(found) else np.zeros(0, int)
            yield pa.StructArray.from_arrays(
                [pa.array(names[best], pa.string()), pa.array(found.max(axis=1, initial=0))], ["lang", "score"])

    out = df.withColumn("__found", predicted(df[text]))
    known = has_letter(df[text])
    return out.withColumns({
        "lang_pred": F.when(known, F.col("__found.lang")).otherwise(UNKNOWN),
        "score": F.when(known, F.col("__found.score")).otherwise(0.0),
        "accepted": known & (F.col("__found.score") >= model.least)}).drop("__found")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter is held out from learning to measure accuracy."""
    documents = tables.read(spark, tables_dir, "documents").select("doc_id", "lang", "text").withColumn(
        "held_out", sampling.fold("doc_id", 4) == 2)
    model = train(documents.where(~F.col("held_out")))
    return identify(documents, model).select("doc_id", "held_out", "lang_pred", "score", "accepted")
