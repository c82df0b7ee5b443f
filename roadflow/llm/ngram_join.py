"""Near-duplicate groups by a prefix-tree join on word n-grams.

A text is the set of its 5-word shingles in a global order, rare ones first.
Texts that are 75% alike share a shingle among the first quarter of both sets, so
only texts with such a shingle in common are compared. Equal sets are one class
and compared once.

Comparing: the sets that may match a probe form a prefix tree, since sorting them
puts sets with a common beginning side by side. Walking the tree in that order
counts the overlap of a shared beginning once for all sets below it, and leaves a
branch when what remains of either set can't reach the overlap needed.

A large group of copies has far more pairs than members. So the classes that have
a shingle are first compared with the least of them only, which joins most of
what there is to join. Then just those are compared that aren't in one group yet;
none that could join two groups is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm import tables
from roadflow.llm.components import components
from roadflow.llm.hash_filter import HashFilter
from roadflow.llm.texts import mix, ngrams, slices, split_words, window_mask, with_repeats

SHINGLE = 5
#: Texts link when 100 * shared shingles >= PERCENT * shingles of both together.
PERCENT = 75
#: The order counts how common shingles are in so many hash slots (a power of two).
SLOT_BITS = 22
#: Of the shingles beyond the first quarter, one in so many is looked at too.
EXTRA = 8
#: Classes that a task compares with as many others of a block.
PART = 512
#: Text bytes that a task turns into shingles at a time.
SLICE_BYTES = 1 << 20


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each text's distinct shingles start, and their hashes."""
    words = split_words(texts, fold_case=True)
    hashes, counts = words.hashes(), words.counts
    inside = np.flatnonzero(window_mask(words.starts, SHINGLE))
    row = np.searchsorted(words.starts, inside, "right") - 1
    found = ngrams(hashes, SHINGLE)[inside]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    whole = np.array([ngrams(hashes[words.starts[i]:words.starts[i + 1]], counts[i])[0] + np.uint64(counts[i])
                      for i in short], np.uint64)
    row, found = np.concatenate([row, short]), np.concatenate([found, whole])
    return _distinct(row, found, len(texts))


def _distinct(row: np.ndarray, values: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((values, row))
    row, values = row[order], values[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (values[1:] != values[:-1])
    row = row[new]
    return np.concatenate([[0], np.cumsum(np.bincount(row, minlength=n))]), values[new]


class ShingleOrder:
    """Shingles as numbers, the larger the more common; equal hashes get equal numbers."""

    def __init__(self, texts: DataFrame):
        def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(1 << SLOT_BITS, np.int32)
            for batch in batches:
                for part in slices(batch, "text", SLICE_BYTES):
                    _, found = shingle_sets(part.column("text"))
                    slot, times = np.unique(found >> np.uint64(64 - SLOT_BITS), return_counts=True)
                    total[slot.astype(np.int64)] += times.astype(np.int32)
            mean = total.mean()
            slot = np.flatnonzero(total >= max(2, mean + 4 * np.sqrt(mean)))  # more than chance
            yield pa.record_batch([slot.astype(np.int32), total[slot].astype(np.int64)], ["slot", "n"])

        rows = texts.select("text").mapInArrow(common, "slot int, n long").groupBy("slot").agg(
            F.floor(F.log2(F.sum("n"))).cast("int").alias("level")).toArrow()
        self.level = np.zeros(1 << SLOT_BITS, np.uint8)
        self.level[rows.column("slot").to_numpy()] = rows.column("level").to_numpy()

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each set starts, its shingles in order, and a hash that equal sets share."""
        starts, found = shingle_sets(texts)
        level = self.level[(found >> np.uint64(64 - SLOT_BITS)).astype(np.int64)].astype(np.uint64)
        number = (level << np.uint64(57)) | (found >> np.uint64(7))
        row = np.repeat(np.arange(len(texts)), np.diff(starts))
        starts, number = _distinct(row, number, len(texts))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(number), dtype=np.uint64)])
        with np.errstate(over="ignore"):
            name = mix(sums[starts[1:]] - sums[starts[:-1]] + np.diff(starts).astype(np.uint64))
        return starts, number.view(np.int64), name.view(np.int64)


def _shared_prefixes(texts: DataFrame, order: ShingleOrder, work: tables.Workspace) -> DataFrame:
    """``token, name, n, lead``: the first shingles of each class that another row has there as well.

    ``lead`` is 1 in the first quarter and 2 where a text that is no longer than the other one
    must share a shingle already (about the first seventh), else 0.
    """
    shared = texts.sparkSession.sparkContext.broadcast(order)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                starts, number, name = shared.value.sets(part.column("text"))
                _, first = np.unique(name, return_index=True)  # equal sets once per slice
                size = np.diff(starts)[first]
                # Linked sets share one of the first quarter, and one more for each further shingle.
                quarter = np.where(size > 0, size - -(-PERCENT * size // 100) + 1, 0)
                width = quarter + size // EXTRA
                ends = np.cumsum(width)
                place = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - width, width)
                at = place + np.repeat(starts[:-1][first], width)
                seventh = size - -(-2 * PERCENT * size // (100 + PERCENT)) + 1
                lead = (place < np.repeat(quarter, width)).astype(np.int32) + (place < np.repeat(seventh, width))
                yield pa.record_batch([number[at], np.repeat(name[first], width), np.repeat(size, width).astype(np.int32),
                                       lead], ["token", "name", "n", "lead"])

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, twice in with_repeats(batches, "token"):
            yield batch.filter(pa.array(twice))

    kind = "token long, name long, n int, lead int"
    rows = texts.select("text").mapInArrow(prefixes, kind).repartition("token")
    return work.store(rows.sortWithinPartitions("token").mapInArrow(kept, kind).distinct(), "prefixes")


def _blocks(prefixes: DataFrame, work: tables.Workspace) -> DataFrame:
    """``probe, name, n``: each shared shingle's classes, under the least class that has it.

    Two classes that may link meet in at least one block: a shingle of the longer
    one's first quarter is in the first seventh of the other. Further shingles form no
    block. A class that shares fewer of its first shingles than any linked one must is
    in none either.
    """
    least = prefixes.groupBy("token").agg(F.min("name").alias("least"), F.max("name").alias("last"))
    shared = work.store(prefixes.join(least.where("least < last").select("token"), "token"), "shared")
    needed = F.floor(F.floor(F.col("n") * PERCENT / 100) / EXTRA) + 1
    able = shared.groupBy("name", "n").count().where(F.col("count") >= needed).select("name")
    shared = work.store(shared.where("lead > 0").join(able, "name"), "able")
    least = shared.groupBy("token").agg(
        F.min("name").alias("probe"), F.max("name").alias("last"), F.max("lead").alias("most"))
    return work.store(shared.join(least.where("probe < last and most = 2"), "token").select(
        "probe", "name", "n").distinct(), "blocks")


def _may_link(a, b):
    return 100 * F.least(a, b) >= PERCENT * F.greatest(a, b)


class TreeWalk:
    """Compares a probe with sets in sorted order, as a walk through their prefix tree."""

    STEP = 64

    def __init__(self, probe: np.ndarray):
        self.probe = probe
        self.path = np.zeros(0, np.int64)
        self.overlap = np.zeros(1, np.int64)  # at each depth of the path that was counted

    def links(self, found: np.ndarray) -> bool:
        if 100 * min(len(self.probe), len(found)) < PERCENT * max(len(self.probe), len(found)):
            return False
        size = min(len(self.path), len(found), len(self.overlap) - 1)
        differs = np.flatnonzero(self.path[:size] != found[:size])
        depth = int(differs[0]) if len(differs) else size
        needed = -(-PERCENT * (len(self.probe) + len(found)) // (100 + PERCENT))
        counted = [self.overlap[:depth + 1]]
        total = int(self.overlap[depth])
        while depth < len(found) and total + len(found) - depth >= needed:
            step = found[depth:depth + self.STEP]
            at = np.searchsorted(self.probe, step)
            if total + len(self.probe) - int(at[0]) < needed:
                break
            same = self.probe[np.minimum(at, len(self.probe) - 1)] == step
            counted.append(total + np.cumsum(same))
            total, depth = int(counted[-1][-1]), depth + len(step)
        self.path, self.overlap = found, np.concatenate(counted)
        return depth == len(found) and total >= needed


def _first_links(blocks: DataFrame, sets: DataFrame, work: tables.Workspace) -> DataFrame:
    """Links between a block's least class and its others."""
    sizes = blocks.where("name = probe").select("probe", F.col("n").alias("m"))
    others = blocks.where("name != probe").join(sizes, "probe").where(_may_link(F.col("n"), F.col("m")))
    counts = others.groupBy("probe").agg(F.ceil(F.count("*") / PART).alias("parts"))
    parts = others.join(counts, "probe").select(
        "probe", "name", F.pmod(F.xxhash64("name"), "parts").cast("int").alias("part"), F.lit(0).alias("side"))
    probes = parts.select("probe", F.col("probe").alias("name"), "part", F.lit(0).alias("side")).distinct()
    return _compared(probes.withColumn("root", F.lit(0).cast("long")),
                     parts.withColumn("root", F.lit(1).cast("long")), sets, work, "first-links")


def _other_links(blocks: DataFrame, groups: DataFrame, sets: DataFrame, work: tables.Workspace) -> DataFrame:
    """Links between classes of a block that aren't in one group yet.

    Members of other groups than the block's largest are probes for all its
    classes. Both sides are cut into parts of about ``PART`` classes; each part of
    probes meets each part of classes in a task.
    """
    placed = work.store(blocks.join(groups, blocks["name"] == groups["node"], "left").select(
        "probe", "name", F.coalesce("root", "name").alias("root")), "placed")
    sizes = placed.groupBy("probe", "root").count().groupBy("probe").agg(
        F.max_by("root", "count").alias("main"), F.sum("count").alias("all"),
        (F.sum("count") - F.max("count")).alias("few")).where("few > 0")
    mixed = work.store(placed.join(sizes, "probe").withColumns(
        {"parts": F.ceil(F.col("all") / PART), "sides": F.ceil(F.col("few") / PART)}), "mixed")
    part, side = (F.pmod(F.xxhash64("name"), F.col(c)).cast("int") for c in ("parts", "sides"))
    probes = mixed.where("root != main").select(
        "probe", "name", F.explode(F.sequence(F.lit(0), (F.col("parts") - 1).cast("int"))).alias("part"),
        side.alias("side"), "root")
    classes = mixed.select("probe", "name", part.alias("part"), F.explode(
        F.sequence(F.lit(0), (F.col("sides") - 1).cast("int"))).alias("side"), "root")
    return _compared(probes, classes, sets, work, "other-links")


def _compared(probes: DataFrame, classes: DataFrame, sets: DataFrame, work: tables.Workspace,
              label: str) -> DataFrame:
    """Links ``a, b`` between the probes and the classes of each (probe, part, side)."""
    both = probes.select("probe", "part", "side", "root", "name", F.lit(0).alias("role")).union(
        classes.select("probe", "part", "side", "root", "name", F.lit(1).alias("role")))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, walks = None, []
        for batch in batches:
            tokens = batch.column("tokens")
            flat, offsets = tokens.values.to_numpy().copy(), tokens.offsets.to_numpy()
            keys = zip(*(batch.column(c).to_pylist() for c in ("probe", "part", "side")), strict=True)
            names, roots, roles = (batch.column(c).to_pylist() for c in ("name", "root", "role"))
            found = []
            for i, key in enumerate(keys):
                if key != place:
                    place, walks, joined = key, [], {}
                own = flat[offsets[i]:offsets[i + 1]]
                if roles[i] == 0:
                    walks.append((names[i], roots[i], TreeWalk(own)))
                    continue
                for name, root, walk in walks:
                    # A link tells all there is to know about two groups.
                    if _end(joined, root) != _end(joined, roots[i]) and walk.links(own):
                        found.append((names[i], name))
                        if label != "first-links":
                            joined[_end(joined, root)] = _end(joined, roots[i])
            yield pa.record_batch([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    rows = both.join(sets, "name").repartition("probe", "part", "side").sortWithinPartitions(
        "probe", "part", "side", "role", "tokens")
    return work.store(rows.mapInArrow(compared, "a long, b long"), label)


def _end(joined: dict[int, int], root: int) -> int:
    while root in joined:
        root = joined[root]
    return root


def _named_sets(texts: DataFrame, order: ShingleOrder, wanted: HashFilter) -> DataFrame:
    """``key, n, name`` of every text, with the ``tokens`` of classes that may be wanted."""
    shared = texts.sparkSession.sparkContext.broadcast((order, wanted))

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, wanted = shared.value
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                starts, number, name = order.sets(part.column("text"))
                first = np.zeros(len(name), bool)
                first[np.unique(name, return_index=True)[1]] = True
                first &= wanted.may_hold(name.view(np.uint64))
                kept = np.repeat(first, np.diff(starts))
                ends = np.concatenate([[0], np.cumsum(np.where(first, np.diff(starts), 0))]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(ends, number[kept], mask=pa.array(~first))
                yield pa.record_batch([part.column("key"), pa.array(np.diff(starts)), pa.array(name), tokens],
                                      ["key", "n", "name", "tokens"])

    return texts.mapInArrow(named, "key long, n long, name long, tokens array<long>")


def near_duplicates(df: DataFrame, work: tables.Workspace, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``df``.

    A component is all that links reach; its id is the least ``doc_id`` in it.
    Null and empty texts have no shingles and are linked with nothing, not even
    with each other. Texts of fewer words than a shingle are one whole. A null
    id gets the component's least id, or null if there is no other.
    """
    texts = df.select(F.col(doc_id).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    order = ShingleOrder(texts)
    prefixes = _shared_prefixes(texts, order, work)
    blocks = _blocks(prefixes, work)
    work.remove("prefixes", "shared", "able")
    found = work.store(_named_sets(texts, order, HashFilter(blocks, "name")), "sets")
    sets = work.store(found.where("tokens is not null").select("name", "tokens").dropDuplicates(["name"]), "classes")
    links = _first_links(blocks, sets, work)
    groups = components(links, work)
    more = _other_links(blocks, groups, sets, work)
    if not more.isEmpty():
        groups = components(links.union(more), work)
    placed = found.select("key", "n", "name").join(groups, found["name"] == groups["node"], "left").withColumn(
        "root", F.coalesce("root", "name"))
    least = placed.where("n > 0").groupBy("root").agg(F.min("key").alias("least"))
    return placed.join(least, "root", "left").select(
        F.col("key").alias(doc_id), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("key")).alias("component_id"))


def grouped_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    documents = tables.read(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicates(documents, tables.Workspace(spark, "ngram-join"))
