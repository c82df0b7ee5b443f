"""Jobs over the link list: request URLs and one polling sweep."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import links
from roadflow.plans import defaults
from roadflow.sources import http, tables
from roadflow.session import ensure_importable
from roadflow.sources.workspace import ensure_checkpoint_dir

# Session setting, then environment variable, that holds the speed API key.
API_KEY_CONF = "spark.roadflow.apiKey"
API_KEY_ENV = "ROADFLOW_API_KEY"


class MissingApiKey(RuntimeError):
    """No API key is configured, so no request can be sent."""


def configured_api_key(spark: SparkSession) -> str:
    key = spark.conf.get(API_KEY_CONF, None) or os.environ.get(API_KEY_ENV)
    if not key:
        raise MissingApiKey(f"set {API_KEY_CONF} or {API_KEY_ENV} to the speed API key")
    return key


def request_urls(spark: SparkSession, tables_dir: str, base: str = defaults.API_BASE) -> DataFrame:
    """Request URL of every listed link; the key stays a placeholder.

    Fails when no API key is configured, since those URLs could never be sent.
    """
    configured_api_key(spark)
    ids = links.link_list_scan(tables.link_lines(spark, tables_dir))
    return links.request_urls(ids, base)


def link_poll(spark: SparkSession, tables_dir: str, base: str = defaults.API_BASE,
              cycle_id: int = 0, shards: int | None = None,
              transport: http.Transport | None = None) -> DataFrame:
    """One polling sweep: request every listed link once; land raw responses.

    The requests run on the executors, ``shards`` at a time. The result is
    computed once and read back from its checkpoint, so later actions never
    repeat the requests.
    """
    key = configured_api_key(spark)
    ensure_importable(spark)
    shards = shards or spark.sparkContext.defaultParallelism
    urls = request_urls(spark, tables_dir, base)
    ensure_checkpoint_dir(spark)
    return http.poll_sweep(urls, cycle_id, shards, key, transport).checkpoint(eager=True)
