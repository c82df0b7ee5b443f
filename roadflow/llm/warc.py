"""WARC archives as a data source: ``spark.read.format("warc").load(folder)``.

Every record is a gzip member of its own. Its extra field ``sl`` holds the
member's length, so that a reader decompresses the start of a record, looks at
the headers, and skips the rest if the record isn't wanted. Other archives can be
read as well; there a skipped record is still decompressed.

Filters on any column but ``payload`` reach the reader when
``spark.sql.python.filterPushdown.enabled`` is true. With the option
``payload=false`` no payload is decompressed.
"""

from __future__ import annotations

import datetime
import struct
import sys
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, StringStartsWith, WriterCommitMessage)

from roadflow.llm import files, tables
from roadflow.llm.files import Folder

SCHEMA = ("record_id string, record_type string, target_uri string, payload_digest string, "
          "refers_to string, payload_bytes long, payload binary")
COLUMNS = [c.split()[0] for c in SCHEMA.split(", ")]
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To"}
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Equal payloads from this size on are stored once.
REVISIT_BYTES = 1000
#: Size of an archive, and of what a task holds at once.
BATCH_BYTES = 16 << 20
HEAD_BYTES = 2048
SUFFIX = ".warc.gz"


def to_member(row: dict, date: str) -> bytes:
    """A record as a gzip member. A revisit holds the HTTP headers without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    block = http.encode() + (row["payload"] or b"")
    head = ["WARC/1.1", f"WARC-Date: {date}", "Content-Type: application/http; msgtype=response"]
    head += [f"{name}: {_one_line(row[c])}" for c, name in HEADERS.items() if row[c] is not None]
    if row["record_type"] == "revisit":
        head.append(f"WARC-Profile: {REVISIT}")
    data = "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush()
    start = b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H2sHQ", 12, b"sl", 8, 12 + 12 + len(body) + 8)
    return start + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def _one_line(value: str) -> str:
    return "".join(c if c >= " " else f"%{ord(c):02X}" for c in value)


def _headers(data: bytes) -> dict[str, str]:
    lines = data.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _members(file, wanted: Callable[[dict], bool], payload: bool) -> Iterator[tuple[dict, bytes]]:
    """(headers, block) of wanted records; without ``payload`` blocks may be cut short."""
    size, at = file.size(), 0
    while at < size:
        file.seek(at)
        start = file.read(HEAD_BYTES)
        if start[:2] != b"\x1f\x8b":
            raise ValueError(f"no gzip member at byte {at}")
        length = struct.unpack_from("<Q", start, 16)[0] if start[3] == 4 and start[12:14] == b"sl" else None
        unpacker = zlib.decompressobj(31)
        data = unpacker.decompress(start)
        while b"\r\n\r\n" not in data and not unpacker.eof and (more := file.read(HEAD_BYTES)):
            data += unpacker.decompress(more)
        head, _, block = data.partition(b"\r\n\r\n")
        headers = _headers(head)
        take = wanted(headers)
        if not length or take and (payload or b"\r\n\r\n" not in block):
            parts = [block]
            while not unpacker.eof and (more := file.read(1 << 16)):
                parts.append(unpacker.decompress(more))
            if not unpacker.eof:
                raise ValueError(f"the record at byte {at} is cut off")
            block = b"".join(parts)
            length = length or file.tell() - len(unpacker.unused_data) - at
        at += length
        if take:
            yield headers, block[:int(headers["content-length"])]


def _row(headers: dict[str, str], block: bytes, payload: bool) -> tuple:
    own = [headers.get(name.lower()) for name in HEADERS.values()]
    body, size = block, int(headers["content-length"])
    if "application/http" in headers.get("content-type", ""):
        head, _, body = block.partition(b"\r\n\r\n")
        size = int(_headers(head).get("content-length", size - len(head) - 4))
    return (*own, size, body if payload and headers.get("warc-type") != "revisit" else None)


@dataclass
class _Written(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, folder: str, date: str, overwrite: bool):
        self.folder, self.date, self.overwrite = folder, date, overwrite
        # Archives from elsewhere have no list; once there is one, they must be in it.
        self.found = [] if overwrite else Folder(folder).unlisted((SUFFIX,))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        out, names, held, size = Folder(self.folder), [], [], 0
        prefix = f"part-{TaskContext.get().partitionId():06d}"
        for batch in iterator:
            for i in range(batch.num_rows):
                held.append(to_member(batch.slice(i, 1).to_pylist()[0], self.date))
                size += len(held[-1])
                if size >= BATCH_BYTES:
                    names.append(out.write(prefix, SUFFIX, b"".join(held)))
                    held, size = [], 0
        if held:
            names.append(out.write(prefix, SUFFIX, b"".join(held)))
        return _Written(names)

    def commit(self, messages: list) -> None:
        written = [n for m in messages if m for n in m.names]
        Folder(self.folder).commit(self.found + written, self.overwrite)


class WarcReader(DataSourceReader):
    """Reads each archive in a partition of its own."""

    def __init__(self, folder: str, payload: bool):
        self.folder, self.payload = folder, payload
        self.tests: list[tuple[str, str, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            column = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if column in HEADERS and isinstance(f, (EqualTo, In, StringStartsWith)):
                self.tests.append((HEADERS[column].lower(), type(f).__name__, f.value))
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(name) for name in Folder(self.folder).committed((SUFFIX,))]

    def _wanted(self, headers: dict[str, str]) -> bool:
        for name, kind, value in self.tests:
            own = headers.get(name)
            if own is None or not (own == value if kind == "EqualTo" else own in value if kind == "In"
                                   else own.startswith(value)):
                return False
        return True

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # Spark asks so where there are no archives
            return
        kinds = [pa.string()] * len(HEADERS) + [pa.int64(), pa.binary()]
        rows, size = [], 0
        with Folder(self.folder).open(partition.value) as file:
            for headers, block in _members(file, self._wanted, self.payload):
                rows.append(_row(headers, block, self.payload))
                size += len(block)
                if size >= BATCH_BYTES:
                    yield _batch(rows, kinds)
                    rows, size = [], 0
        if rows:
            yield _batch(rows, kinds)


def _batch(rows: list[tuple], kinds: list[pa.DataType]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], COLUMNS)


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true") == "true")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        now = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        return WarcWriter(self.options["path"], self.options.get("date", now), overwrite)


def register(spark: SparkSession) -> None:
    """Make the format known. Its classes travel whole: Spark plans reads in a process of its own."""
    for module in (sys.modules[__name__], files):
        cloudpickle.register_pickle_by_value(module)
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def with_revisits(pages: DataFrame, work: tables.Workspace) -> DataFrame:
    """Records of ``page_id, url, html``: of equal large payloads, one is stored.

    That with the largest ``page_id`` is the response, the others revisit it.
    Repeated rows of that page are responses each; so are pages without an id
    if no page with the same payload has one. Null html is an empty payload.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    records = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"sha1": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("long")})
    # Stored, so that Spark knows its size and joins without moving pages if it is small.
    kept = work.store(records.where(f"payload_bytes >= {REVISIT_BYTES}").groupBy("sha1").agg(
        F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1 and kept is not null").drop("n"), "kept")
    revisits = F.col("kept").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("kept"))
    name = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))
    return records.join(kept, "sha1", "left").select(
        name.alias("record_id"), F.when(revisits, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"), F.concat(F.lit("sha1:"), F.col("sha1")).alias("payload_digest"),
        F.when(revisits, F.concat(F.lit("<urn:page:"), F.col("kept").cast("string"), F.lit(">"))).alias("refers_to"),
        "payload_bytes", F.when(~revisits, F.col("payload")).alias("payload"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its archive record says, after writing and reading the archives."""
    register(spark)
    work = tables.Workspace(spark, "warc")
    folder = f"{work.path}/archives"
    with_revisits(tables.read(spark, tables_dir, "pages"), work).write.format("warc").mode("append").save(folder)
    records = spark.read.format("warc").load(folder)

    def page(column: str):
        return F.nullif(F.regexp_extract(column, r"^<urn:page:(-?\d*)>$", 1), F.lit("")).cast("long")

    return records.select(
        page("record_id").alias("page_id"), "payload_bytes",
        F.coalesce(F.sha1("payload"), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
