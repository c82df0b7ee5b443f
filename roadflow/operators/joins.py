"""Joining per-key summaries back to detail rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_per_key(rows: DataFrame, summary: DataFrame, key: str | list[str],
                 how: str = "inner") -> DataFrame:
    """Join a per-key ``summary`` (one row per key) to detail ``rows``.

    Adaptive execution broadcasts the summary if its size in bytes allows it,
    and otherwise splits the skewed partitions of the detail side.
    """
    return rows.join(summary, key, how)
