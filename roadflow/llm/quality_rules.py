"""Quality rules on text statistics, with robust multivariate outliers.

Fixed rules reject texts that are too short or repeat themselves. Of the rest,
each language and source has its own idea of an ordinary text: the centre and
covariance of its transformed statistics, estimated by minimum covariance
determinant, so that odd texts don't shape what counts as ordinary. The fewer texts
a group has, the more its estimate leans on that of its language, and a language's
on that of the whole corpus. A text far from the centre by Mahalanobis distance is
rejected.

All of it is DataFrame expressions and aggregations. The estimates take a few
passes over a table of statistics, never over the texts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm import tables

SPACES = r"[ \t-\r]+"
NOT_SPACE = r"[^ \t-\r]"
NOT_SYMBOLS = r"[^#*$%&|<>]+"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Least spreads that fit into the range of a repetition statistic. The default limit lies
#: at 7.25: a short text with one line twice is within it, one with many such lines is not.
SPREADS = 6.5


@dataclass(frozen=True)
class Feature:
    """A transformed statistic, with the least spread that counts as variation."""
    name: str
    value: Column
    floor: float


def features() -> list[Feature]:
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return [
        Feature("word_length", F.log((F.col("word_chars") + 1) / words), 0.10),
        Feature("symbols", F.log1p(100 * F.col("n_symbols") / words), 0.35),
        Feature("same_lines", F.log1p(100 * F.col("n_dup_lines") / words), math.log1p(100) / SPREADS),
        Feature("repeats", F.log1p(100 * F.col("n_repeat_words") / words),
                math.log1p(MAX_REPEAT_PERCENT) / SPREADS),
    ]


def with_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``.

    Words are runs of characters other than ASCII white space. A null or empty
    text has zero of everything. Columns of these names are replaced.
    """
    raw = F.coalesce(F.col(text), F.lit(""))
    df = df.withColumn("__words", F.array_remove(F.split(raw, SPACES), ""))
    words = F.col("__words")
    # Each 3-word window by its hash and place, sorted: repeats are neighbours.
    windows = F.sort_array(F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.struct(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("h"),
                                 i.alias("i"))))
    lines = F.filter(F.split(raw, "\n"), lambda line: F.rlike(line, F.lit(NOT_SPACE)))
    df = df.withColumns({
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(raw, NOT_SYMBOLS, "")).cast("long"),
        "__lines": lines,
        "__windows": windows,
    }).drop("__words")
    found = F.col("__windows")
    same = F.filter(found, lambda x, i: (F.get(found, i - 1)["h"] == x["h"])
                    | (F.get(found, i + 1)["h"] == x["h"]))
    df = df.withColumns({
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "__places": F.sort_array(F.transform(same, lambda x: x["i"])),
    }).drop("__lines", "__windows")
    places = F.col("__places")
    covered = F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(
        F.get(places, i + 1) - p, F.lit(3))))
    total = F.aggregate(covered, F.lit(0), lambda total, x: total + x)
    # Tied to the partition, so that filters on statistics stay above them and don't compute them anew.
    return df.withColumn("n_repeat_words", (total + 0 * F.spark_partition_id()).cast("long")).drop("__places")


def base_rules() -> Column:
    """True where the fixed rules reject a text."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def chi_square_quantile(dimensions: int, z: float) -> float:
    """The value that chi-square exceeds as often as a normal variable exceeds ``z``."""
    part = 2 / (9 * dimensions)
    return dimensions * (1 - part + z * math.sqrt(part)) ** 3


class CovarianceEstimate:
    """Minimum covariance determinant per stratum, over a stored table of vectors.

    ``rows`` has a string column ``stratum`` and an array ``x`` of doubles. A
    round keeps the ``core`` share of a stratum's rows that lie nearest to the
    present centre and takes their mean and covariance. No round makes the
    determinant larger; after ``rounds`` of them it hardly changes.
    """

    def __init__(self, work: tables.Workspace, floors: list[float],
                 core: float = 0.75, rounds: int = 5):
        self.work, self.floors, self.core, self.rounds = work, floors, core, rounds
        self.size = len(floors)

    def fit(self, rows: DataFrame) -> DataFrame:
        """One row per stratum: its number of rows ``n``, ``centre``, ``covariance`` by rows up to the diagonal."""
        middle = rows.groupBy("stratum").agg(F.array(*[
            F.percentile_approx(F.col("x")[i], F.lit([0.25, 0.5, 0.75])) for i in range(self.size)
        ]).alias("q"))
        start = middle.select("stratum", F.transform("q", lambda q: q[1]).alias("centre"), F.array(*[
            1 / F.greatest((F.col("q")[i][2] - F.col("q")[i][0]) / 1.349, F.lit(self.floors[i]))
            if i == j else F.lit(0.0) for i in range(self.size) for j in range(i + 1)]).alias("w"))
        model = self.work.store(start, "start")
        for _ in range(self.rounds):
            near = self.distances(rows, model)
            limits = self.work.store(near.groupBy("stratum").agg(
                F.percentile_approx("distance", F.lit(self.core)).alias("limit")), "limits")
            core = near.join(limits, "stratum").where("distance <= limit")
            model = self.work.store(self.with_whitening(self._moments(core)), "model")
        middle = self.distances(rows, model).groupBy("stratum").agg(
            F.count("*").alias("n"), F.percentile_approx("distance", F.lit(0.5)).alias("median"))
        # The core spreads less than all rows do.
        scale = F.greatest(F.col("median") / chi_square_quantile(self.size, 0), F.lit(1.0))
        return self.work.store(model.join(middle, "stratum").withColumn("scale", scale).select(
            "stratum", "n", "centre", F.transform("covariance", lambda c: c * F.col("scale")).alias("covariance")),
            "fitted")

    def distances(self, rows: DataFrame, model: DataFrame, on: str = "stratum", how: str = "inner") -> DataFrame:
        """Add the squared Mahalanobis ``distance`` of ``x``; the model is one row per stratum."""
        joined = rows.join(model, on, how)
        terms = []
        for i in range(self.size):
            first = i * (i + 1) // 2
            whitened = sum((F.col("w")[first + j] * (F.col("x")[j] - F.col("centre")[j])
                            for j in range(i + 1)), F.lit(0.0))
            terms.append(whitened * whitened)
        return joined.withColumn("distance", sum(terms[1:], terms[0])).drop("centre", "covariance", "w")

    def _moments(self, core: DataFrame) -> DataFrame:
        x, n = [F.col("x")[i] for i in range(self.size)], self.size
        sums = core.groupBy("stratum").agg(
            *[F.avg(x[i]).alias(f"m{i}") for i in range(n)],
            *[F.covar_pop(x[i], x[j]).alias(f"c{i}_{j}") for i in range(n) for j in range(i + 1)])
        return sums.select("stratum", F.array(*[f"m{i}" for i in range(n)]).alias("centre"), F.array(*[
            F.col(f"c{i}_{j}") + (self.floors[i] ** 2 if i == j else 0.0)
            for i in range(n) for j in range(i + 1)]).alias("covariance"))

    def with_whitening(self, model: DataFrame) -> DataFrame:
        """Add ``w``, by rows up to the diagonal: the inverse of the Cholesky factor of ``covariance``."""
        n, columns = self.size, model.columns
        # The factor l, then its inverse w, entry by entry.
        for j in range(n):
            for i in range(j, n):
                rest = F.col("covariance")[i * (i + 1) // 2 + j] - sum(
                    (F.col(f"l{i}_{k}") * F.col(f"l{j}_{k}") for k in range(j)), F.lit(0.0))
                value = F.sqrt(rest) if i == j else rest / F.col(f"l{j}_{j}")
                model = model.withColumn(f"l{i}_{j}", value)
        for j in range(n):
            for i in range(j, n):
                value = 1 / F.col(f"l{i}_{i}") if i == j else -sum(
                    (F.col(f"l{i}_{k}") * F.col(f"w{k}_{j}") for k in range(j, i)),
                    F.lit(0.0)) / F.col(f"l{i}_{i}")
                model = model.withColumn(f"w{i}_{j}", value)
        return model.select(*columns, F.array(*[f"w{i}_{j}" for i in range(n) for j in range(i + 1)]).alias("w"))


def levels_of(by: list[str]) -> list[Column]:
    """Names of the groups that a row is in: the whole corpus, then by one more column of ``by`` each.

    Nulls are a value of their own.
    """
    return [F.to_json(F.struct(F.lit(k).alias("level"), *by[:k])) for k in range(len(by) + 1)]


def blended(groups: DataFrame, fitted: DataFrame, prior: int) -> DataFrame:
    """``key, centre, covariance`` of the groups of the last level, each blended with the levels above.

    ``groups`` has a column ``level0``, ``level1``, ... per level. A group of ``n`` rows
    has the weight ``n / (n + prior)`` against the blend of the levels above it.
    """
    last = len(groups.columns) - 1
    found = groups.join(fitted.withColumnRenamed("stratum", "level0").drop("n"), "level0")
    for k in range(1, last + 1):
        own = fitted.select(F.col("stratum").alias(f"level{k}"), (F.col("n") / (F.col("n") + prior)).alias("weight"),
                            F.col("centre").alias("own_centre"), F.col("covariance").alias("own_covariance"))
        found = found.join(own, f"level{k}").withColumns({
            name: F.zip_with(f"own_{name}", name, lambda x, above: above + F.col("weight") * (x - above))
            for name in ("centre", "covariance")}).drop("weight", "own_centre", "own_covariance")
    return found.select(F.col(f"level{last}").alias("key"), "centre", "covariance")


def judge_texts(df: DataFrame, work: tables.Workspace, by: tuple[str, ...] = ("lang", "source"),
                prior: int = 100, z: float = 6.0) -> DataFrame:
    """Add ``base_failed``, ``distance`` and ``kept`` to rows that have the statistics.

    ``kept`` is false where the fixed rules reject a text and where its scaled
    squared distance exceeds the chi-square quantile of ``z``. In the estimate of a
    group, that of its language counts as much as ``prior`` texts, and so does that
    of the whole corpus in a language's. Repeated rows are judged alike. If no text
    passes the fixed rules, none is kept.
    """
    chosen = features()
    model = CovarianceEstimate(work, [f.floor for f in chosen])
    df = df.drop("base_failed", "distance", "kept").withColumns(
        {"base_failed": base_rules(), "x": F.array(*[f.value for f in chosen])})
    usable = work.store(df.select(*by, "x", "base_failed"), "vectors").where("not base_failed").drop("base_failed")
    levels = levels_of(list(by))
    fitted = model.fit(work.store(usable.select(F.explode(F.array(*levels)).alias("stratum"), "x"), "rows"))
    groups = work.store(usable.select(*[c.alias(f"level{k}") for k, c in enumerate(levels)]).distinct(), "groups")
    estimates = work.store(model.with_whitening(blended(groups, fitted, prior)), "estimates")
    # A group without any usable text has no estimate and needs none.
    judged = model.distances(df.withColumn("key", levels[-1]), estimates, "key", "left")
    distance = F.when(~F.col("base_failed"), F.col("distance"))
    limit = chi_square_quantile(len(chosen), z)
    return judged.withColumn("distance", distance).withColumn(
        "kept", F.coalesce(F.col("distance") <= limit, F.lit(False))).drop("x", "key")


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict of the quality rules on every document, with the statistics behind it."""
    documents = tables.read(spark, tables_dir, "documents").select("doc_id", "lang", "source", "text")
    work = tables.Workspace(spark, "quality-rules")
    judged = judge_texts(work.store(with_statistics(documents).drop("text"), "statistics"), work)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "distance")
