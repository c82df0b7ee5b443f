"""Consecutive readings of a link, without sending a whole link to one task.

A window partitioned by link alone puts every reading of a link into one task;
a busy link may hold a large share of the table. Here each link's timeline is
cut into fixed time buckets: neighbours inside a bucket are found by a window
over (link, bucket), and the neighbours across a bucket edge are found from a
small per-bucket summary (first and last reading of every non-empty bucket),
windowed per link. The result is the same as one window over the link.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets are an hour long unless the busiest (key, hour) holds more rows
# than one task should sort; then they shrink in proportion.
HOUR = 3600.0
TARGET_BUCKET_ROWS = 2_000_000
DEFAULT_BUCKET_SECONDS = None


def bucket_seconds_for(rows: DataFrame, key: str, ts: str = "timestamp",
                       target_rows: int = TARGET_BUCKET_ROWS) -> float:
    """Bucket length that keeps the busiest (key, bucket) near ``target_rows``.

    One aggregate finds the most rows any key has in one clock hour; the hour
    is divided down so that such a bucket holds about ``target_rows`` rows.
    """
    peak = (rows.groupBy(key, F.floor(F.col(ts) / HOUR).alias("_h")).count()
            .agg(F.max("count")).first()[0])
    if not peak or peak <= target_rows:
        return HOUR
    return HOUR * target_rows / peak


def _bucket(ts: str, bucket_seconds: float) -> Column:
    return F.floor(F.col(ts) / F.lit(float(bucket_seconds))).cast("bigint")


def adjacent_pairs(rows: DataFrame, key: str, order: list[str], fields: list[str],
                   ts: str = "timestamp",
                   bucket_seconds: float | None = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Every pair of consecutive rows of a key under ``order`` (ascending).

    ``order`` must be a strict order within a key (callers remove ties first)
    and start with the timestamp ``ts``. Returns ``key`` and, for each name in
    ``fields``, ``from_<name>`` and ``to_<name>``. Without ``bucket_seconds``
    the bucket length is sized from the data.
    """
    if bucket_seconds is None:
        bucket_seconds = bucket_seconds_for(rows, key, ts)
    carried = list(dict.fromkeys(order + fields))
    row = F.struct(*[F.col(c) for c in carried])
    bucketed = rows.select(key, _bucket(ts, bucket_seconds).alias("_b"), row.alias("_r"))
    w = Window.partitionBy(key, "_b").orderBy(*[F.col(f"_r.{c}") for c in order])
    inside = (bucketed.withColumn("_next", F.lead("_r").over(w))
              .filter(F.col("_next").isNotNull())
              .select(key, F.col("_r").alias("_from"), F.col("_next").alias("_to")))
    ends = (bucketed.groupBy(key, "_b")
            .agg(F.min("_r").alias("_first"), F.max("_r").alias("_last")))
    wb = Window.partitionBy(key).orderBy("_b")
    across = (ends.withColumn("_to", F.lead("_first").over(wb))
              .filter(F.col("_to").isNotNull())
              .select(key, F.col("_last").alias("_from"), "_to"))
    pairs = inside.unionByName(across)
    return pairs.select(key, *[F.col(f"_from.{c}").alias(f"from_{c}") for c in fields],
                        *[F.col(f"_to.{c}").alias(f"to_{c}") for c in fields])


def runs(rows: DataFrame, key: str, order: list[str], values: list[str],
         ts: str = "timestamp",
         bucket_seconds: float | None = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Maximal runs of consecutive rows of a key sharing equal ``values``.

    Values compare null-safely (null equals null, NaN equals NaN). ``order``
    is a strict order starting with ``ts``, and the struct of ``order`` must
    sort as ``order`` does (ascending, nulls first). Returns ``key``,
    ``run_start`` and ``run_end`` (the ``ts`` of the first and last row),
    ``run_length`` and the shared ``values``. Without ``bucket_seconds`` the
    bucket length is sized from the data.
    """
    if bucket_seconds is None:
        bucket_seconds = bucket_seconds_for(rows, key, ts)
    o = F.struct(*[F.col(c) for c in order])
    v = F.struct(*[F.col(c) for c in values])
    bucketed = rows.select(key, _bucket(ts, bucket_seconds).alias("_b"),
                           o.alias("_o"), v.alias("_v"))
    w = Window.partitionBy(key, "_b").orderBy("_o")
    local = (bucketed.withColumn("_prev", F.lag("_v").over(w))
             .withColumn("_new", F.when(F.col("_prev").isNull()
                                        | ~F.col("_prev").eqNullSafe(F.col("_v")), 1).otherwise(0))
             .withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    pieces = (local.groupBy(key, "_b", "_run")
              .agg(F.min("_o").alias("_start"), F.max("_o").alias("_end"),
                   F.count(F.lit(1)).alias("_len"), F.first("_v").alias("_v")))
    last_run = F.max("_run").over(Window.partitionBy(key, "_b"))
    pieces = pieces.withColumn("_runs", last_run)
    interior = pieces.filter((F.col("_run") > 1) & (F.col("_run") < F.col("_runs")))
    edges = pieces.filter((F.col("_run") == 1) | (F.col("_run") == F.col("_runs")))
    # Edge pieces chain across buckets: a bucket's first piece continues the
    # previous bucket's last piece when their values agree.
    we = Window.partitionBy(key).orderBy("_b", "_run")
    prev = F.col("_prev")
    continues = ((F.col("_run") == 1) & prev.isNotNull()
                 & (prev["_b"] < F.col("_b")) & (prev["_run"] == prev["_runs"])
                 & prev["_v"].eqNullSafe(F.col("_v")))
    chained = (edges.withColumn("_prev", F.lag(F.struct("_b", "_run", "_runs", "_v")).over(we))
               .withColumn("_new", F.when(continues, 0).otherwise(1))
               .withColumn("_chain",
                           F.sum("_new").over(we.rowsBetween(Window.unboundedPreceding, 0)))
               .groupBy(key, "_chain")
               .agg(F.min("_start").alias("_start"), F.max("_end").alias("_end"),
                    F.sum("_len").alias("_len"), F.first("_v").alias("_v")))
    # Both branches read ``pieces``; adaptive execution reuses its shuffle.
    whole = interior.select(key, "_start", "_end", "_len", "_v").unionByName(
        chained.select(key, "_start", "_end", "_len", "_v"))
    return whole.select(key, F.col(f"_start.{ts}").alias("run_start"),
                        F.col(f"_end.{ts}").alias("run_end"),
                        F.col("_len").cast("bigint").alias("run_length"),
                        *[F.col(f"_v.{c}").alias(c) for c in values])
