"""Finding test items of benchmarks inside training documents.

Every run of ``WINDOW`` words of an item is a phrase to look for. A task cuts
its documents into shards of a few megabytes. Of a shard's words only those that
some phrase holds keep a symbol of their own; the rest, and runs of words too
short for any phrase, can't be part of an occurrence and are cut out. The
phrases are then searched in an FM-index of what remains.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.llm import tables
from roadflow.llm.fm_index import FMIndex
from roadflow.llm.texts import slices, split_alphanumeric

WINDOW = 10
SHARD_BYTES = 8 << 20
#: Item texts searched at once; a larger benchmark takes further passes over the documents.
ITEM_BYTES = 16 << 20
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(T.StructType([
        T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))),
    T.StructField("items", T.ArrayType(T.StringType())),
])


class Phrases:
    """The distinct phrases of some items as rows of word symbols."""

    def __init__(self, items: list[tuple[str, str | None]], window: int = WINDOW):
        words = split_alphanumeric(pa.array([text for _, text in items], pa.string()))
        coded = words.values.dictionary_encode()
        self.vocabulary = coded.dictionary
        symbols = coded.indices.to_numpy().tolist()
        owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for i, (item, _) in enumerate(items):
            own = [s + 1 for s in symbols[words.starts[i]:words.starts[i + 1]]]
            for at in range(max(len(own) - window, 0) + 1 if own else 0):
                owners[tuple(own[at:at + window])].add(item)
        self.owners = [sorted(x) for x in owners.values()]
        self.lengths = np.array([len(p) for p in owners], np.int64)
        self.rows = np.zeros((len(owners), window), np.int64)
        for row, phrase in zip(self.rows, owners, strict=True):
            row[window - len(phrase):] = phrase

    def search(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Where each text's words start; then phrase, first word and end of each occurrence."""
        words = split_alphanumeric(texts)
        none = np.zeros(0, np.int64)
        if not len(self.rows) or not len(words.values):
            return words.starts, none, none, none
        known = pc.index_in(words.values, value_set=self.vocabulary)
        symbols = np.zeros(len(words.values) + 2, np.int64)
        symbols[1:-1] = pc.fill_null(known, -1).to_numpy() + 1
        # A text's last word and the next text's first must not be neighbours.
        symbols = np.insert(symbols, words.starts[1:-1] + 1, 0)
        place = np.insert(np.arange(-1, len(words.values) + 1), words.starts[1:-1] + 1, -1)
        edges = np.flatnonzero(np.diff((symbols > 0).astype(np.int8)))
        first, last = edges[::2] + 1, edges[1::2] + 1
        long = last - first >= self.lengths.min()
        keep = np.zeros(len(symbols) + 1, np.int64)
        np.add.at(keep, first[long], 1)
        np.add.at(keep, last[long] + 1, -1)  # with the 0 that ends the run
        keep = np.cumsum(keep[:-1]) > 0
        if not keep.any():
            return words.starts, none, none, none
        phrase, at = FMIndex(symbols[keep]).locate(self.rows, self.lengths)
        start = place[keep][at]
        return words.starts, phrase, start, start + self.lengths[phrase]


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def find_items(df: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``spans`` and ``items`` to every document.

    ``items`` has ``item_id`` and ``text``. ``spans`` are the merged runs of words
    (from 0, end excluded) that lie in occurrences of phrases; ``items`` has the
    ids, as text, that the phrases come from. An item with fewer words than a
    phrase is looked for whole, one without words never. Null and empty texts
    have no words. Items with equal ids count as one; a null id reads ``null``.
    Columns of the added names are replaced.
    """
    df = df.drop("n_words", "spans", "items")
    plain = df.columns
    df = df.withColumn("__found", F.lit(None).cast(FOUND))
    for block in _blocks(items):
        search = _search_udf(df.sparkSession, block)
        df = df.withColumn("__found", search(df[text], df["__found"]))
    return df.select(*plain, "__found.*")


def _blocks(items: DataFrame) -> Iterator[list[tuple[str, str | None]]]:
    block: list[tuple[str, str | None]] = []
    size = 0
    for row in items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")),
                            "text").toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1] or "")
        if size >= ITEM_BYTES:
            yield block
            block, size = [], 0
    yield block


def _search_udf(spark: SparkSession, block: list[tuple[str, str | None]]):
    """A function of texts and of what earlier blocks of items found in them."""
    phrases = spark.sparkContext.broadcast(Phrases(block))

    @F.arrow_udf(FOUND)
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        found: list[dict] = []
        for shard in slices(pa.record_batch([texts], ["text"]), "text", SHARD_BYTES):
            found += _search_shard(phrases.value, shard.column("text"))
        if earlier.null_count < len(earlier):
            for new, old in zip(found, earlier.to_pylist(), strict=True):
                new["spans"] = _merged([*new["spans"], *((s["start"], s["end"]) for s in old["spans"])])
                new["items"] = sorted({*new["items"], *old["items"]})
        for new in found:
            new["spans"] = [{"start": a, "end": b} for a, b in new["spans"]]
        kind = pa.struct([("n_words", pa.int64()), ("items", pa.list_(pa.string())), (
            "spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
        whole = pa.array(found, kind)
        return pa.StructArray.from_arrays([whole.field(f.name) for f in FOUND], FOUND.names)

    return search


def _search_shard(phrases: Phrases, texts: pa.Array) -> list[dict]:
    starts, phrase, first, end = phrases.search(texts)
    found: list[dict] = [{"n_words": n, "spans": [], "items": []} for n in np.diff(starts).tolist()]
    spans: dict[int, list[tuple[int, int]]] = defaultdict(list)
    owners: dict[int, set[str]] = defaultdict(set)
    row = np.searchsorted(starts, first, "right") - 1
    for r, p, a, b in zip(row.tolist(), phrase.tolist(), (first - starts[row]).tolist(),
                          (end - starts[row]).tolist(), strict=True):
        spans[r].append((a, b))
        owners[r].update(phrases.owners[p])
    for r in spans:
        found[r] |= {"spans": _merged(spans[r]), "items": sorted(owners[r])}
    return found


def cut_spans(df: DataFrame, text: str = "text") -> DataFrame:
    """Cut the found ``spans`` out of each text; the text around them stays as it is."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_without(t, s) for t, s in zip(texts, spans, strict=True)], dtype=object)

    return df.withColumn(text, F.when(F.size("spans") > 0, cut(df[text], df["spans"])).otherwise(df[text]))


def _without(text: str | None, spans) -> str | None:
    if text is None or spans is None or not len(spans):
        return text
    words, kept, at = list(WORD.finditer(text)), [], 0
    for span in spans:
        kept.append(text[at:words[span["start"]].start()])
        at = words[span["end"] - 1].end()
    return "".join([*kept, text[at:]])


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document comes from benchmark items, and from which."""
    documents = tables.read(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_items(documents, tables.read(spark, tables_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0), lambda n, s: n + s["end"] - s["start"]).cast("long")
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("items"), ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"))
