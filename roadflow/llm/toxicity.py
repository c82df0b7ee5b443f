"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

No text is taken as clean for learning: unlabelled texts are a mixture that
holds the known share of toxic ones. The classifier minimises the risk that
this implies, with the part for clean texts kept from falling below zero
(non-negative positive-unlabelled learning).

A text is the set of its words. Words that tell toxic from unlabelled texts by
more than chance become inputs of a linear model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.llm import sampling, tables
from roadflow.llm.texts import rows_of, slices, split_alphanumeric

#: Confirmed toxic and unlabelled texts to learn from, at most about so many.
TOXIC_TEXTS = 4_000
UNLABELLED_TEXTS = 12_000
BUCKETS = 1 << 22


def word_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of every distinct word of every text, in order of texts."""
    words = split_alphanumeric(texts)
    bucket = (words.hashes() % np.uint64(BUCKETS)).astype(np.int64)
    pairs = np.unique(rows_of(words.starts) * BUCKETS + bucket)
    return pairs // BUCKETS, pairs % BUCKETS


class ToxicityModel:
    """A linear model on the presence of chosen words."""

    def __init__(self, toxic_share: float, seed: int = 7):
        self.prior = min(max(toxic_share, 1e-4), 0.9)
        self.random = np.random.default_rng(seed)
        self.words = np.zeros(0, np.int64)
        self.weights = np.zeros(1)  # the last one is the bias

    def fit(self, toxic: list[np.ndarray], unlabelled: list[np.ndarray],
            epochs: int = 60, batch: int = 256, rate: float = 0.1, decay: float = 1e-3) -> None:
        self._choose_words(toxic, unlabelled)
        p, u = self._inputs(toxic), self._inputs(unlabelled)
        weights = np.zeros(p.shape[1])
        weights[-1] = np.log(self.prior / (1 - self.prior))
        mean, square, step = np.zeros_like(weights), np.zeros_like(weights), 0
        batches = max(len(u) // batch, 1)
        for _ in range(epochs):
            for part in np.array_split(self.random.permutation(len(u)), batches):
                some = self.random.integers(0, len(p), min(batch, len(p)))
                slope = self._slope(weights, p[some], u[part]) + decay * np.append(weights[:-1], 0)
                step += 1
                mean = 0.9 * mean + 0.1 * slope
                square = 0.99 * square + 0.01 * slope ** 2
                weights = weights - rate * (mean / (1 - 0.9 ** step)) / (
                    np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        self.weights = weights
        if len(self.words):  # without a telling word the score stays at the known share
            self.weights[-1] -= self._border(p @ weights, u @ weights)

    def _border(self, toxic: np.ndarray, mixed: np.ndarray) -> float:
        """The score that splits toxic from clean texts with the fewest errors by the known share."""
        values = np.unique(np.concatenate([toxic, mixed]))
        found = 1 - np.searchsorted(np.sort(toxic), values) / len(toxic)
        marked = 1 - np.searchsorted(np.sort(mixed), values) / len(mixed)
        best = int(np.argmin(marked - 2 * self.prior * found))
        return float(values[best] + values[max(best - 1, 0)]) / 2

    def _choose_words(self, toxic: list[np.ndarray], unlabelled: list[np.ndarray],
                      most: int = 2_000, least_z: float = 5.0) -> None:
        a = np.bincount(np.concatenate(toxic), minlength=BUCKETS)
        b = np.bincount(np.concatenate(unlabelled), minlength=BUCKETS)
        rate = (a + b + 1) / (len(toxic) + len(unlabelled) + 2)
        error = np.sqrt(rate * (1 - rate) * (1 / len(toxic) + 1 / len(unlabelled)))
        z = (a / len(toxic) - b / len(unlabelled)) / error
        strong = np.flatnonzero(np.abs(z) >= least_z)
        self.words = np.sort(strong[np.argsort(-np.abs(z[strong]), kind="stable")[:most]])

    def _inputs(self, texts: list[np.ndarray]) -> np.ndarray:
        x = np.zeros((len(texts), len(self.words) + 1), np.float32)
        x[:, -1] = 1
        for row, words in zip(x, texts, strict=True):
            row[:-1] = np.isin(self.words, words)
        return x

    def _slope(self, weights: np.ndarray, p: np.ndarray, u: np.ndarray) -> np.ndarray:
        """Gradient of the corrected risk with logistic loss."""
        toxic, mixed = p @ weights, u @ weights
        clean_risk = np.logaddexp(0, mixed).mean() - self.prior * np.logaddexp(0, toxic).mean()
        clean = u.T @ sigmoid(mixed) / len(u) - self.prior * (p.T @ sigmoid(toxic)) / len(p)
        if clean_risk < 0:  # it fits the sample too closely: step back
            return -clean
        return clean - self.prior * (p.T @ sigmoid(-toxic)) / len(p)

    def score(self, texts: pa.Array) -> np.ndarray:
        row, bucket = word_sets(texts)
        total = np.full(len(texts), self.weights[-1])
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, bucket), len(self.words) - 1)
            hit = self.words[at] == bucket
            total += np.bincount(row[hit], self.weights[at[hit]], len(texts))
        return sigmoid(total)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _word_set(texts: pa.Array) -> pa.Array:
    parts = [word_sets(part.column("t")) for part in slices(pa.record_batch([texts], ["t"]), "t")]
    out: list[np.ndarray] = []
    for (row, bucket), part in zip(parts, slices(pa.record_batch([texts], ["t"]), "t"), strict=True):
        out += np.split(bucket.astype(np.int32), np.searchsorted(row, np.arange(1, part.num_rows)))
    return pa.array(out, pa.list_(pa.int32()))


def train(documents: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
          label: str = "toxic") -> ToxicityModel:
    """Learn from the rows of ``labels`` with label 1 and from any of ``documents``.

    The share of toxic texts is that among labelled ones; this is all that
    labels other than 1 are used for. Without a toxic text every score is low.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(key).agg(
        F.max(label).alias(label))
    share = known.agg(F.avg(label)).first()[0] or 0.0
    model = ToxicityModel(share)
    chosen = sampling.about(known.where(F.col(label) == 1), TOXIC_TEXTS, key).select(key)
    # The sample's size is bounded, so that its ids fit a broadcast.
    toxic = documents.join(F.broadcast(chosen), key).select(_word_set(text).alias("w"))
    mixed = sampling.about(documents, UNLABELLED_TEXTS, key).select(_word_set(text).alias("w"))
    found, rest = ([np.array(r.w, np.int64) for r in x.collect()] for x in (toxic, mixed))
    if found and rest:
        model.fit(found, rest)
    else:
        model.weights = np.array([np.log(model.prior / (1 - model.prior))])
    return model


def score(df: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on), replacing such columns.

    A null or empty text is scored as one without any telling word.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [shared.value.score(part.column("t"))
                     for part in slices(pa.record_batch([texts], ["t"]), "t")]
            yield pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return df.withColumn("score", scored(df[text])).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document; labels of a fifth are held out to measure accuracy."""
    documents = tables.read(spark, tables_dir, "documents").select("doc_id", "text").withColumn(
        "held_out", sampling.fold("doc_id", 5) == 0)
    labels = tables.read(spark, tables_dir, "labels").where(sampling.fold("doc_id", 5) != 0)
    model = train(documents.where(~F.col("held_out")), labels)
    return score(documents, model).select("doc_id", "held_out", "score", "predicted")
