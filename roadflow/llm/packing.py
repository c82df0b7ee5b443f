"""Packing documents into training sequences of a fixed length.

Each partition packs its documents as they come, with a fixed number of open
windows. A document's rest goes into the window it fills best. When it fits
nowhere, the fullest window takes as much of it as completes it and is emitted.
The windows left open at the end of partitions are merged in small groups of
partitions, so that a group leaves one sequence short of the full length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.llm import tables
from roadflow.llm.texts import release_memory, slices
from roadflow.llm.tokens import TextEncoder, encoder_of, ids_crc32, tokenizer_json

LENGTH = 2048
OPEN_WINDOWS = 64
#: Partitions whose open windows are merged together: at most 64 * 32 windows.
MERGED_PARTITIONS = 32
END_ID = 1

PIECES = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()), T.StructField("doc_tokens", T.LongType()),
    T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
    T.StructField("ids", T.BinaryType())])


@dataclass
class Piece:
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, size: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc_id, self.start, self.doc_tokens, self.ids[:size]),
                Piece(self.doc_id, self.start + size, self.doc_tokens, self.ids[size:]))


@dataclass
class Window:
    pieces: list[Piece] = field(default_factory=list)
    used: int = 0

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.used += len(piece.ids)


class Packer:
    """Bounded-space best fit."""

    def __init__(self, length: int = LENGTH, windows: int = OPEN_WINDOWS):
        self.length, self.windows = length, windows
        self.open: list[Window] = []

    def add(self, piece: Piece) -> Iterator[Window]:
        """Place a document; yields the windows that this completes."""
        while len(piece.ids) >= self.length:
            head, piece = piece.cut(self.length)
            yield Window([head], self.length)
        while len(piece.ids):
            fits = [w for w in self.open if w.used + len(piece.ids) <= self.length]
            if fits:
                best = max(fits, key=lambda w: w.used)
                best.add(piece)
                if best.used == self.length:
                    self.open.remove(best)
                    yield best
                return
            if len(self.open) < self.windows:
                self.open.append(Window([piece], len(piece.ids)))
                return
            fullest = max(self.open, key=lambda w: w.used)
            head, piece = piece.cut(self.length - fullest.used)
            fullest.add(head)
            self.open.remove(fullest)
            yield fullest


def _rows(windows: list[Window], first_id: int) -> pa.RecordBatch:
    rows = [(p.doc_id, p.start, len(p.ids), p.doc_tokens, first_id + i, at, p.ids.tobytes())
            for i, w in enumerate(windows)
            for p, at in zip(w.pieces, np.cumsum([0, *(len(p.ids) for p in w.pieces)]).tolist(), strict=False)]
    columns = list(zip(*rows, strict=True)) if rows else [[]] * len(PIECES)
    return pa.record_batch([pa.array(c, pa.binary() if n == "ids" else pa.int64())
                            for n, c in zip(PIECES.names, columns, strict=True)], PIECES.names)


def pack(df: DataFrame, work: tables.Workspace, tokenizer: str, text: str = "text", doc_id: str = "doc_id",
         length: int = LENGTH) -> DataFrame:
    """One row per piece of a document, with its place in a sequence and its token ids.

    ``ids`` are little-endian 16-bit numbers. A document's tokens end with id 1; a
    null or empty text is that id alone. A document is cut only where a window
    is completed or where it exceeds ``length``. Repeated rows are packed each.
    """
    shared = df.sparkSession.sparkContext.broadcast(tokenizer)
    documents = df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(shared.value)
        yield from windows(batches, encoder)
        encoder.forget_older()
        release_memory()

    def windows(batches: Iterator[pa.RecordBatch], encoder: TextEncoder) -> Iterator[pa.RecordBatch]:
        packer = Packer(length)
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text"):
                starts, ids = encoder.encode(part.column("text"))
                ids = np.insert(ids.astype("<u2"), starts[1:], END_ID)
                starts = starts + np.arange(len(starts))
                done: list[Window] = []
                for i, key in enumerate(part.column("doc_id").to_pylist()):
                    own = ids[starts[i]:starts[i + 1]]
                    done += packer.add(Piece(key, 0, len(own), own))
                yield _rows(done, number)
                number += len(done)
            release_memory()
        # Open windows have negative numbers until they are merged.
        yield _rows(packer.open, -1 - number - len(packer.open))

    stored = work.store(documents.mapInArrow(packed, PIECES), "packed")

    def merged(key: tuple, table: pa.Table) -> pa.Table:
        packer, done = Packer(length, windows=1), []
        for row in table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")]).to_pylist():
            done += packer.add(Piece(row["doc_id"], row["start"], row["doc_tokens"], np.frombuffer(row["ids"], "<u2")))
        return pa.Table.from_batches([_rows(done + packer.open, (1 << 62) + (key[0].as_py() << 32))])

    group = F.floor(F.shiftright(-F.col("sequence_id"), 32) / MERGED_PARTITIONS)
    rest = stored.where("sequence_id < 0").groupBy(group.alias("part")).applyInArrow(merged, PIECES)
    return stored.where("sequence_id >= 0").union(rest)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the pieces of every document lie in the training sequences."""
    documents = tables.read(spark, tables_dir, "documents")
    pieces = pack(documents, tables.Workspace(spark, "packing"), tokenizer_json("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", ids_crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
