"""Reports over the readings table: profiles, time buckets, outages, anomalies.

Aggregations are keyed by link and a time bucket and use partial (map-side)
aggregation. Operators that look at consecutive readings use the bucketed
neighbour search of ``roadflow.operators.sequence``, so no link is ever sent
whole to a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.operators import sequence
from roadflow.operators.joins import join_per_key
from roadflow.schemas import READING_COLUMNS
from roadflow.sources.store import event_date


def finite_speed() -> Column:
    s = F.col("avg_speed")
    return F.when(s.isNotNull() & ~F.isnan(s) & (F.abs(s) != float("inf")), s)


def timed(readings: DataFrame) -> DataFrame:
    return readings.filter(F.col("timestamp").isNotNull())


def utc_day(ts: Column) -> Column:
    return event_date(ts)


def link_hour_of_day_profile(readings: DataFrame, offset_hours: int = 9) -> DataFrame:
    """Per link and local hour of day: readings and speed mean, min and max."""
    hour = local_hour(offset_hours)
    return (timed(readings).withColumn("s", finite_speed()).filter(F.col("s").isNotNull())
            .groupBy("link_id", hour.alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("s").alias("mean_speed"),
                 F.min("s").alias("min_speed"), F.max("s").alias("max_speed")))


def link_speed_hourly(readings: DataFrame) -> DataFrame:
    """Per link and UTC clock hour: readings, finite speeds and their mean."""
    hour_start = (F.floor(F.col("timestamp") / 3600) * 3600).cast("bigint")
    return (timed(readings).withColumn("s", finite_speed())
            .groupBy("link_id", hour_start.alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("readings"), F.count("s").alias("speeds"),
                 F.avg("s").alias("mean_speed")))


def link_daily_stats(readings: DataFrame) -> DataFrame:
    """Per link and UTC day: volume, speed range and counts of suspect values."""
    s, t = F.col("avg_speed"), F.col("travel_time")
    bad_speed = F.isnan(s) | (F.abs(s) == float("inf")) | (s <= 0)
    return (timed(readings).withColumn("s", finite_speed())
            .groupBy("link_id", utc_day(F.col("timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg("s").alias("mean_speed"), F.min("s").alias("min_speed"),
                 F.max("s").alias("max_speed"),
                 F.count_if(s.isNull()).alias("null_speeds"),
                 F.count_if(s.isNotNull() & bad_speed).alias("bad_speeds"),
                 F.count_if(t.isNull() | (t <= 0)).alias("bad_travel_times")))


def _bucket_for(readings: DataFrame, bucket_seconds: float | None) -> float:
    """Bucket length for neighbour search, sized on the raw table.

    Sizing reads two columns of the stored table with a partial aggregate;
    doing it before any de-duplication keeps that shuffle from running twice.
    Raw counts bound the de-duplicated ones from above.
    """
    if bucket_seconds is not None:
        return bucket_seconds
    return sequence.bucket_seconds_for(timed(readings), "link_id")


def link_gaps(readings: DataFrame, gap_limit: float = 300,
              bucket_seconds: float | None = sequence.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Stretches longer than ``gap_limit`` s between a link's readings."""
    bucket_seconds = _bucket_for(readings, bucket_seconds)
    stamps = timed(readings).select("link_id", "timestamp").dropDuplicates()
    pairs = sequence.adjacent_pairs(stamps, "link_id", ["timestamp"], ["timestamp"],
                                    bucket_seconds=bucket_seconds)
    gap = F.col("to_timestamp") - F.col("from_timestamp")
    return (pairs.filter(gap > gap_limit)
            .select("link_id", F.col("from_timestamp").alias("gap_start"),
                    F.col("to_timestamp").alias("gap_end"), gap.alias("gap_seconds")))


def link_outage_summary(readings: DataFrame, gap_limit: float = 300,
                        bucket_seconds: float | None = sequence.DEFAULT_BUCKET_SECONDS,
                        ) -> DataFrame:
    """Per link and UTC day of a gap's start: gaps, their total and longest length."""
    gaps = link_gaps(readings, gap_limit, _bucket_for(readings, bucket_seconds))
    return (gaps.groupBy("link_id", utc_day(F.col("gap_start")).alias("day"))
            .agg(F.count(F.lit(1)).alias("gaps"),
                 F.sum("gap_seconds").alias("gap_seconds"),
                 F.max("gap_seconds").alias("longest_gap_seconds")))


def stuck_readings(readings: DataFrame, min_run: int = 5,
                   bucket_seconds: float | None = sequence.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Runs of at least ``min_run`` consecutive readings with frozen values."""
    bucket_seconds = _bucket_for(readings, bucket_seconds)
    rows = timed(readings).dropDuplicates(READING_COLUMNS)
    found = sequence.runs(rows, "link_id", ["timestamp", "avg_speed", "travel_time"],
                          ["avg_speed", "travel_time"], bucket_seconds=bucket_seconds)
    return (found.filter(F.col("run_length") >= min_run)
            .select("link_id", "run_start", "run_end", "run_length", "avg_speed", "travel_time"))


def speed_drop_events(readings: DataFrame, drop_share: float = 0.5,
                      within_seconds: float = 300,
                      bucket_seconds: float | None = sequence.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Consecutive readings where speed falls by ``drop_share`` within a short time."""
    bucket_seconds = _bucket_for(readings, bucket_seconds)
    s = F.col("avg_speed")
    rows = (timed(readings).filter(s.isNotNull() & ~F.isnan(s) & (s > 0) & (s != float("inf")))
            .dropDuplicates(READING_COLUMNS))
    pairs = sequence.adjacent_pairs(rows, "link_id", ["timestamp", "avg_speed", "travel_time"],
                                    ["timestamp", "avg_speed"], bucket_seconds=bucket_seconds)
    drop = ((F.col("to_timestamp") - F.col("from_timestamp") <= within_seconds)
            & (F.col("to_avg_speed") <= F.col("from_avg_speed") * (1 - drop_share)))
    return pairs.filter(drop).select(
        "link_id", "from_timestamp", "to_timestamp",
        F.col("from_avg_speed").alias("from_speed"), F.col("to_avg_speed").alias("to_speed"))


def congestion_anomalies(readings: DataFrame, min_rows: int = 30,
                         sigmas: float = 3.0) -> DataFrame:
    """Readings slower than their link's mean by more than ``sigmas`` deviations."""
    rows = timed(readings).withColumn("s", finite_speed()).filter(F.col("s").isNotNull())
    stats = (rows.groupBy("link_id")
             .agg(F.count(F.lit(1)).alias("n"), F.avg("s").alias("mean_speed"),
                  F.stddev_pop("s").alias("std_speed"))
             .filter((F.col("n") >= min_rows) & (F.col("std_speed") > 0))
             .drop("n"))
    joined = join_per_key(rows, stats, "link_id")
    z = (F.col("s") - F.col("mean_speed")) / F.col("std_speed")
    return (joined.filter(F.col("s") < F.col("mean_speed") - sigmas * F.col("std_speed"))
            .select("link_id", "timestamp", F.col("s").alias("avg_speed"),
                    "mean_speed", "std_speed", z.alias("z")))


def approx_distinct_links(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct links."""
    return readings.agg(F.approx_count_distinct("link_id", rsd).cast("bigint").alias("links"))


def approx_speed_quantiles(readings: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Per link p50, p85 and p95 speed from a mergeable quantile sketch.

    The sketch's rank error is at most n / accuracy; each value returned is one
    of the link's speeds.
    """
    rows = readings.withColumn("s", finite_speed()).filter(F.col("s").isNotNull())
    q = F.percentile_approx("s", [0.5, 0.85, 0.95], accuracy)
    return (rows.groupBy("link_id")
            .agg(F.count(F.lit(1)).alias("speeds"), q.alias("q"))
            .select("link_id", "speeds", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p85"), F.col("q")[2].alias("p95")))


def local_hour(offset_hours: int) -> Column:
    """The hour 0 to 23 of a reading on a clock ``offset_hours`` ahead of UTC."""
    return F.floor(F.pmod(F.col("timestamp") + 3600 * offset_hours, F.lit(86400.0)) / 3600).cast("int")


def link_speed_percentile_hourly(readings: DataFrame, offset_hours: int = 9, accuracy: int = 1_000) -> DataFrame:
    """Per link and local hour of day the number of speeds, their median and 85th percentile.

    The percentiles come from a mergeable sketch whose rank error is at most n / accuracy.
    """
    rows = timed(readings).where(F.abs("timestamp") < float("inf")).withColumn("s", finite_speed()).where("s is not null")
    return rows.groupBy("link_id", local_hour(offset_hours).alias("hour_of_day")).agg(
        F.count("*").alias("speeds"), F.percentile_approx("s", [0.5, 0.85], accuracy).alias("q")).select(
        "link_id", "hour_of_day", "speeds", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p85"))


def network_congestion(readings: DataFrame, offset_hours: int = 9) -> DataFrame:
    """Per clock hour how fast links run, as a share of each link's own free-flow speed.

    Free flow is a link's highest mean speed by local hour of day. Repeated rows count once,
    and every link weighs the same. Sums per link and clock hour feed both figures, so the
    readings are read and shuffled once.
    """
    rows = timed(readings).where(F.abs("timestamp") < float("inf")).withColumn("s", finite_speed()).where("s > 0").select(
        *READING_COLUMNS).distinct()
    start = (F.floor(F.col("timestamp") / 3600) * 3600).cast("long")
    hours = rows.groupBy("link_id", start.alias("hour_start"), local_hour(offset_hours).alias("hour")).agg(
        F.sum("avg_speed").alias("total"), F.count("*").alias("n"))
    free = hours.groupBy("link_id", "hour").agg((F.sum("total") / F.sum("n")).alias("speed")).groupBy("link_id").agg(
        F.max("speed").alias("free_flow"))
    per_hour = hours.groupBy("link_id", "hour_start").agg((F.sum("total") / F.sum("n")).alias("speed"))
    return join_per_key(per_hour, free, "link_id").groupBy("hour_start").agg(
        F.count("*").alias("links"), F.avg(F.col("speed") / F.col("free_flow")).alias("speed_index"))


def regular_speed_series(readings: DataFrame, start: int, end: int, max_gap: int = 6 * 3600) -> DataFrame:
    """One speed per link and clock hour from ``start`` up to ``end``, bridging short outages.

    Hours with readings are ``measured``. Those between two measured ones at most ``max_gap``
    seconds apart lie on a straight line between them; others are ``missing``. Each measured
    hour fills the gap up to the next one, so links and hours are never multiplied out.
    """
    if start % 3600 or end % 3600 or start >= end:
        raise ValueError(f"start and end must be whole hours in order, got {start} and {end}")
    at, speed = F.col("timestamp"), F.col("avg_speed")
    fine = readings.where((at >= start) & (at < end) & (speed > 0) & (speed < float("inf")))
    hours = fine.groupBy("link_id", (F.floor(at / 3600) * 3600).cast("long").alias("hour")).agg(
        F.count("*").alias("n"), F.avg("avg_speed").alias("speed"))
    link = Window.partitionBy("link_id").orderBy("hour")  # at most as many rows as there are hours
    hours = hours.withColumns({"next": F.lead("hour").over(link), "to": F.lead("speed").over(link),
                               "first": F.lag("hour").over(link).isNull()})
    begin = F.when(F.col("first"), F.lit(start).cast("long")).otherwise(F.col("hour"))
    until = F.coalesce("next", F.lit(end).cast("long")) - 3600
    filled = hours.withColumn("hour_start", F.explode(F.sequence(begin, until, F.lit(3600).cast("long"))))
    measured = F.col("hour_start") == F.col("hour")
    bridged = (F.col("hour_start") > F.col("hour")) & (F.col("next") - F.col("hour") <= max_gap)
    share = (F.col("hour_start") - F.col("hour")) / (F.col("next") - F.col("hour"))
    line = F.col("speed") + (F.col("to") - F.col("speed")) * share
    between = F.least(F.greatest(line, F.least("speed", "to")), F.greatest("speed", "to"))
    return filled.select(
        "link_id", "hour_start", F.when(measured, F.col("n")).otherwise(0).alias("readings"),
        F.when(measured, "measured").when(bridged, "interpolated").otherwise("missing").alias("source"),
        F.when(measured, F.col("speed")).when(bridged, between).alias("speed"))


def approx_heavy_links(readings: DataFrame, support: float = 0.05) -> DataFrame:
    """Links holding at least ``support`` of all readings, with their counts.

    Per-link counts come from a partial aggregate (one partial count per link
    per task), so they are exact; the table's row count sets the threshold.
    """
    n = readings.count()
    counts = readings.groupBy("link_id").agg(F.count(F.lit(1)).alias("approx_count"))
    return counts.filter(F.col("approx_count") >= F.lit(support * n))


def sample_readings(readings: DataFrame, fraction: float = 0.01, seed: int = 42,
                    place: tuple[str, ...] = ("_metadata.file_name", "_metadata.row_index")) -> DataFrame:
    """Bernoulli sample: each stored row kept with probability ``fraction``.

    Chance comes from a hash of the seed and the row's place in the stored files, so the
    same rows are drawn however Spark splits the files into tasks, and none is shuffled.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must be 0 to 1, got {fraction}")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *place), 11) / float(1 << 53)
    return readings.where(draw < fraction)
