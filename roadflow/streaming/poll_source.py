"""Live polling as a streaming source: one sweep of the link list per offset.

``LinkPollSource`` is a Python streaming data source. Its offset is the sweep
(cycle) number: a new sweep becomes available every ``sweep_seconds`` of wall
clock. Each sweep is split into ``shards`` input partitions; the executor
running a shard reads the prepared link table itself, keeps the links whose
line number falls in its shard, and requests them one after another at the
sweep's share of ``requests_per_second``. The driver never holds the link list.

A request cannot be replayed: sending it again returns new values. The
collection job therefore lands every raw response keyed by (cycle, line) before
anything else, so a replayed micro-batch lands nothing new, and classifies from
that landing.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from roadflow.operators import links as link_ops
from roadflow.operators import responses as response_ops
from roadflow.session import ensure_importable
from roadflow.sources import http, store, tables, workspace
from roadflow.streaming import sinks

SOURCE_NAME = "roadflow_link_poll"
SWEEP = T.StructType([T.StructField("line_no", T.LongType())] + http.POLL_RESPONSES.fields)
RAW_DATE = "fetch_date"
RAW = T.StructType(SWEEP.fields + [T.StructField(RAW_DATE, T.DateType())])


class SweepShard(InputPartition):
    def __init__(self, cycle_id: int, shard: int):
        self.cycle_id = cycle_id
        self.shard = shard


class LinkPollReader(DataSourceStreamReader):
    def __init__(self, options: dict, transport: Callable | None):
        self.links_path = options["links_path"]
        self.shards = int(options.get("shards", "4"))
        self.sweep_seconds = float(options.get("sweep_seconds", "21"))
        self.rps = float(options.get("requests_per_second", "5"))
        self.api_key = options.get("api_key")
        self.max_cycles = int(options["max_cycles"]) if "max_cycles" in options else None
        self.transport = transport
        self.first = int(options.get("first_cycle", int(time.time() // self.sweep_seconds)))

    def _due(self) -> int:
        due = int(time.time() // self.sweep_seconds)
        if self.max_cycles is not None:
            due = min(due, self.first + self.max_cycles - 1)
        return max(due, self.first - 1)

    def initialOffset(self) -> dict:
        return {"cycle": self.first - 1}

    def latestOffset(self) -> dict:
        return {"cycle": self._due()}

    def partitions(self, start: dict, end: dict):
        return [SweepShard(c, s) for c in range(start["cycle"] + 1, end["cycle"] + 1)
                for s in range(self.shards)]

    def read(self, partition: SweepShard) -> Iterator[tuple]:
        lines = pq.read_table(self.links_path).to_pylist()
        mine = [r for r in lines if r["line_no"] % self.shards == partition.shard]
        send = self.transport or http.urllib_transport
        pause = self.shards / self.rps
        for row in sorted(mine, key=lambda r: r["line_no"]):
            url = row["url"].replace(link_ops.KEY_PLACEHOLDER, self.api_key or "")
            status, body = send(url, http.REQUEST_TIMEOUT)
            yield (row["line_no"], partition.cycle_id, row["link_id"], time.time(), status, body)
            time.sleep(pause)

    def commit(self, end: dict) -> None:
        return None


class LinkPollSource(DataSource):
    """Streaming source of raw API responses, one sweep per offset."""

    transport: Callable | None = None

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return SWEEP.simpleString()[len("struct<"):-1].replace(":", " ")

    def streamReader(self, schema) -> DataSourceStreamReader:
        return LinkPollReader(self.options, type(self).transport)


def register(spark: SparkSession, transport: Callable | None = None) -> str:
    """Register the source (with an optional transport); return its format name."""
    ensure_importable(spark)
    if transport is None:
        spark.dataSource.register(LinkPollSource)
        return SOURCE_NAME
    name = f"{SOURCE_NAME}_{abs(hash(transport)) % 10**8}"
    bound = type("BoundLinkPollSource", (LinkPollSource,), {
        "transport": staticmethod(transport), "name": classmethod(lambda cls: name)})
    spark.dataSource.register(bound)
    return name


def prepare_links(spark: SparkSession, tables_dir: str, out_dir: str, base: str) -> str:
    """Write the numbered link list with request URLs (key as placeholder).

    Line numbers are unique, not consecutive; shards pick lines by their
    number modulo the shard count, so every line belongs to one shard.
    """
    path = f"{out_dir}/links"
    ids = link_ops.link_list_scan(tables.link_lines(spark, tables_dir))
    (link_ops.request_urls(ids, base)
     .withColumn("line_no", F.monotonically_increasing_id())
     .write.mode("overwrite").parquet(path))
    return path


def land_sweep(spark: SparkSession, batch: DataFrame, out_dir: str) -> None:
    """Land raw responses keyed by (cycle, line); readings are classified from there."""
    raw = (batch.withColumn(RAW_DATE, store.event_date(F.col("fetched_at")))
           .persist())
    try:
        store.append_absent(spark, f"{out_dir}/raw", raw, ["cycle_id", "line_no"], RAW_DATE, RAW)
    finally:
        raw.unpersist()


def poll_live(spark: SparkSession, tables_dir: str, api_key: str,
              base: str, out_dir: str | None = None, shards: int = 4,
              sweep_seconds: float = 21, max_cycles: int | None = None,
              transport: Callable | None = None, available_now: bool = False,
              requests_per_second: float = 5.0):
    """Start polling the link list sweep after sweep; returns the query.

    Raw responses land under ``<out_dir>/raw``; ``landed_readings`` turns them
    into readings with the collection rules.
    """
    out_dir = out_dir or workspace.new_run_dir(spark, "poll-live")
    links_path = prepare_links(spark, tables_dir, out_dir, base)
    fmt = register(spark, transport)
    reader = (spark.readStream.format(fmt).option("links_path", links_path)
              .option("shards", str(shards)).option("sweep_seconds", str(sweep_seconds))
              .option("api_key", api_key)
              .option("requests_per_second", str(requests_per_second)))
    if max_cycles is not None:
        reader = reader.option("max_cycles", str(max_cycles))
    if available_now:
        reader = reader.option("first_cycle", "0").option("sweep_seconds", "1e-9")
    writer = (reader.load().writeStream
              .foreachBatch(lambda batch, epoch_id: land_sweep(spark, batch, out_dir))
              .option("checkpointLocation", f"{out_dir}/_checkpoints/poll"))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=f"{sweep_seconds} seconds"))
    return writer.start(), out_dir


def landed_readings(spark: SparkSession, out_dir: str) -> DataFrame:
    raw = spark.read.schema(RAW).parquet(f"{out_dir}/raw").select(*http.POLL_RESPONSES.fieldNames())
    return response_ops.collect_readings(raw)


def run_sweeps(spark: SparkSession, tables_dir: str, api_key: str, base: str,
               cycles: int, out_dir: str | None = None, shards: int = 4,
               transport: Callable | None = None,
               requests_per_second: float = 5.0) -> DataFrame:
    """Poll ``cycles`` sweeps back to back; return the readings they produced."""
    query, out_dir = poll_live(spark, tables_dir, api_key, base, out_dir, shards,
                               max_cycles=cycles, transport=transport, available_now=True,
                               requests_per_second=requests_per_second)
    sinks.run_available(query)
    return landed_readings(spark, out_dir)
