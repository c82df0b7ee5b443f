"""Corpora as files of compressed token ids, in order of document id.

A file is self-contained: a header with the sizes of its parts, the documents' ids and token counts, the chances of
token ids, and for each block its size, its number of ids that only these chances predict, its crc32 and its words.
Blocks are coded independently.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadflow.llm import id_coder, tables
from roadflow.llm.files import Folder
from roadflow.llm.texts import slices
from roadflow.llm.tokens import encoder_of, ids_crc32, tokenizer_json

MAGIC = b"RFTOKEN2"
#: The numbers that each part of a file is made of.
KINDS = "<i8", "<i8", "<u2", "<u4", "<u4", "<u2", "<u4", "<u2"
END_ID = 1
#: A file is closed once it holds so many ids; a document is never divided. Small files take longer for each id.
FILE_IDS = 5_000_000

WRITTEN = "part int, number int, file string, n_ids long"


class DamagedFile(ValueError):
    """A file or block that doesn't agree with its checksum."""


def to_bytes(keys: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> bytes:
    """One file: documents ``keys`` of ``sizes`` ids each (at least one id in all)."""
    found, chance = id_coder.id_chances(ids)
    words, counts, rests = id_coder.encode(ids, found, chance)
    sums = [zlib.crc32(ids[a:a + id_coder.BLOCK].astype("<u2").tobytes())
            for a in range(0, len(ids), id_coder.BLOCK)]
    parts = [np.asarray(part).astype(kind) for kind, part in
             zip(KINDS, (keys, sizes, found, chance, counts, rests, sums, words), strict=True)]
    body = np.array([len(ids), *map(len, parts)], "<i8").tobytes() + b"".join(p.tobytes() for p in parts)
    head = body[:len(body) - parts[-1].nbytes]
    return MAGIC + np.array([zlib.crc32(head)], "<u4").tobytes() + body


def from_bytes(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The keys, sizes and ids of a file; raises DamagedFile if it was changed."""
    if data[:8] != MAGIC:
        raise DamagedFile("not a token file")
    total, *lengths = np.frombuffer(data, "<i8", 1 + len(KINDS), 12).tolist()
    at, parts = 12 + 8 * (1 + len(KINDS)), []
    for kind, length in zip(KINDS, lengths, strict=True):
        parts.append(np.frombuffer(data, kind, length, at))
        at += parts[-1].nbytes
    keys, sizes, found, chance, counts, rests, sums, words = parts
    if zlib.crc32(data[12:at - words.nbytes]) != int.from_bytes(data[8:12], "little"):
        raise DamagedFile("header")
    ids = id_coder.decode(words, counts.astype(np.int64), rests.astype(np.int64), found, chance)[:total]
    for i, expected in enumerate(sums.tolist()):
        block = ids[i * id_coder.BLOCK:(i + 1) * id_coder.BLOCK]
        if zlib.crc32(block.astype("<u2").tobytes()) != expected:
            raise DamagedFile(f"block {i}")
    return keys, sizes, ids


def write_tokens(df: DataFrame, folder: str, tokenizer: str, text: str = "text",
                 doc_id: str = "doc_id") -> DataFrame:
    """Write every text's ids, in order of ``doc_id``; returns the rows that name the files.

    A null or empty text is the end id alone. A null id comes first and reads back
    as the smallest long. Files that failed tasks leave behind are named nowhere.
    """
    shared = df.sparkSession.sparkContext.broadcast(tokenizer)
    least = F.lit(-(1 << 63)).cast("long")
    ordered = df.select(F.coalesce(F.col(doc_id).cast("long"), least).alias("key"), F.col(text).alias("text"))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out, part = encoder_of(shared.value), Folder(folder), TaskContext.get().partitionId()
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        number = 0

        def close() -> pa.RecordBatch:
            keys, sizes, ids = (np.concatenate(x) for x in zip(*held, strict=True))
            name = out.write(f"{part:06d}-{number:06d}", ".tokens", to_bytes(keys, sizes, ids))
            held.clear()
            return pa.record_batch([pa.array([part], pa.int32()), pa.array([number], pa.int32()), [name],
                                    [len(ids)]], ["part", "number", "file", "n_ids"])

        for batch in batches:
            for piece in slices(batch, "text"):
                starts, ids = encoder.encode(piece.column("text"))
                held.append((piece.column("key").to_numpy(), np.diff(starts) + 1,
                             np.insert(ids.astype(np.uint16), starts[1:], END_ID)))
                if sum(len(x[2]) for x in held) >= FILE_IDS:
                    yield close()
                    number += 1
        if held:
            yield close()

    return ordered.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(written, WRITTEN)


def read_tokens(files: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, ids`` of every document; ``start`` counts the ids before it in all files.

    ``ids`` are little-endian 16-bit numbers.
    """
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("before", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = Folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with source.open(row["file"]) as file:
                    keys, sizes, ids = from_bytes(file.read())
                ends = np.cumsum(sizes)
                data = pa.py_buffer(ids.astype("<u2").tobytes())
                edges = pa.py_buffer(np.append(0, 2 * ends).astype(np.int32).tobytes())
                yield pa.record_batch([pa.array(keys), pa.array(row["before"] + ends - sizes),
                                       pa.BinaryArray.from_buffers(pa.binary(), len(keys), [None, edges, data])],
                                      ["doc_id", "start", "ids"])

    spread = max(files.sparkSession.sparkContext.defaultParallelism * 4, files.count())
    return placed.repartition(spread, "file").mapInArrow(read, "doc_id long, start long, ids binary")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the token files of all documents hold, read back from them."""
    work = tables.Workspace(spark, "token-files")
    folder = f"{work.path}/files"
    documents = tables.read(spark, tables_dir, "documents")
    files = work.store(write_tokens(documents, folder, tokenizer_json("word_bpe_49k.json")), "names")
    return read_tokens(files, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 2).cast("long").alias("n_tokens"), ids_crc32("ids").alias("ids_crc32"))
