"""Parquet tables whose readers always see one whole version.

Rows lie in parts, one folder for each value of a partition column. A change first
writes new folders that nobody reads yet. Then it lists, in one small file
``_versions/<number>.json``, which folders make up each part. The rename that puts
this file in place is the change: readers take the newest list before it or after it,
never a mix, and a failed run leaves no trace that is read. Parts that a change leaves
alone keep their files. A table has one writer at a time.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERSIONS = "_versions"
#: Files that a change replaces stay readable for this many further changes.
KEPT_VERSIONS = 20

#: For each part, by the name of its folder, the folders that hold its rows.
Parts = dict[str, list[str]]


class ConcurrentChange(RuntimeError):
    """Another writer has changed the table since this one read it."""


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, part: str):
        self.spark, self.path, self.schema, self.part = spark, path.rstrip("/"), schema, part
        jvm = spark.sparkContext._jvm
        self._hadoop_path = jvm.org.apache.hadoop.fs.Path
        self._to_text = jvm.org.apache.commons.io.IOUtils.toString
        self._fs = self._hadoop_path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._own: set[str] = set()
        self._replaced: list[tuple[int, str]] = []

    def _names(self, folder: str) -> list[str]:
        at = self._hadoop_path(f"{self.path}/{folder}")
        return [f.getPath().getName() for f in self._fs.listStatus(at)] if self._fs.exists(at) else []

    def version(self) -> int:
        """The number of the newest version; 0 if there is no table."""
        return max((int(n.removesuffix(".json")) for n in self._names(VERSIONS) if n.endswith(".json")), default=0)

    def exists(self) -> bool:
        return self.version() > 0

    def state(self) -> tuple[int, Parts, dict]:
        """The newest version's number, parts and notes."""
        version = self.version()
        if not version:
            return 0, {}, {}
        stream = self._fs.open(self._hadoop_path(self._list(version)))
        try:
            found = json.loads(self._to_text(stream, "UTF-8"))
        finally:
            stream.close()
        return version, found["parts"], found["notes"]

    def _list(self, version: int) -> str:
        return f"{self.path}/{VERSIONS}/{version:012d}.json"

    def read(self, only: set[str] | None = None) -> DataFrame:
        """The rows of the newest version, or of some of its parts; a later change doesn't alter them."""
        return self.rows({part: folders for part, folders in self.state()[1].items() if only is None or part in only})

    def rows(self, parts: Parts, *more: T.StructField) -> DataFrame:
        """The rows of the given folders, of whatever version, with more of their columns if asked for."""
        schema = T.StructType([*self.schema, *more])
        paths = [f"{self.path}/{folder}/{part}" for part, folders in parts.items() for folder in folders]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths).select(
            *schema.names)

    def write(self, rows: DataFrame, *order: str, dealt: bool = False) -> Parts:
        """Write ``rows`` to a new folder, sorted by ``order`` within each part; nobody reads them yet.

        Rows are dealt by range of part and order, so a part of many rows is written by many tasks.
        With ``dealt`` the caller has done so already.
        """
        folder = f"version={uuid.uuid4().hex}"
        self._own.add(folder)
        keys = [self.part, *order]
        ranges = rows if dealt else rows.repartitionByRange(*keys)
        ranges.sortWithinPartitions(*keys).write.partitionBy(self.part).parquet(f"{self.path}/{folder}")
        return {name: [folder] for name in self._names(folder) if name.startswith(f"{self.part}=")}

    def commit(self, before: int, parts: Parts, notes: dict | None = None) -> None:
        """Make ``parts`` the table's content, if ``before`` is still its newest version."""
        old = self.state()[1] if self._own else {}
        new = before + 1
        draft = self._hadoop_path(f"{self.path}/{VERSIONS}/{uuid.uuid4().hex}.draft")
        stream = self._fs.create(draft, False)
        try:
            stream.write(json.dumps({"parts": parts, "notes": notes or {}}, sort_keys=True).encode())
        finally:
            stream.close()
        place = self._hadoop_path(self._list(new))
        if self.version() != before or not self._fs.rename(draft, place):
            self._fs.delete(draft, False)
            raise ConcurrentChange(f"{self.path} is no longer at version {before}")
        self._tidy(new, old, parts)

    def append(self, rows: DataFrame, *order: str) -> None:
        """Add rows to the table, which is created if absent."""
        before, parts, notes = self.state()
        self.commit(before, joined(parts, self.write(rows, *order)), notes)

    def replace(self, rows: DataFrame, *order: str, notes: dict | None = None, dealt: bool = False) -> None:
        """Make ``rows`` the whole table."""
        self.commit(self.version(), self.write(rows, *order, dealt=dealt), notes)

    def _tidy(self, new: int, old: Parts, parts: Parts) -> None:
        """Delete what this object wrote itself and no version of late has used."""
        self._replaced += [(new, f"{self.path}/{folder}/{part}") for part, folders in old.items() for folder in folders
                           if folder in self._own and folder not in parts.get(part, [])]
        self._replaced.append((new + 1, self._list(new)))
        while self._replaced and self._replaced[0][0] < new - KEPT_VERSIONS:
            self._fs.delete(self._hadoop_path(self._replaced.pop(0)[1]), True)


def joined(parts: Parts, more: Parts) -> Parts:
    """The parts with more folders added to them."""
    return parts | {part: parts.get(part, []) + folders for part, folders in more.items()}
