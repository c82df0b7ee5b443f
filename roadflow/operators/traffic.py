"""Serving and reporting queries over the readings table.

Every operator takes the readings DataFrame (link_id, avg_speed, travel_time,
timestamp) and returns a DataFrame; parameters are plain values. Link ids are
compared exactly. Orderings follow the service: nulls of a measure sort first,
NaN above every number (Spark's double ordering), and the newest reading first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.format import speed_text
from roadflow.schemas import READING_COLUMNS

RECENT_MINUTES = (1, 60)
RECENT_PAGE_LIMIT = 500
HISTORY_LIMIT = 200


def check_range(name: str, value: int, low: int, high: int | None = None) -> int:
    """Refuse a parameter outside [low, high], as the service does."""
    if isinstance(value, bool) or not isinstance(value, int):
        raise ValueError(f"{name} must be an integer, got {value!r}")
    if value < low or (high is not None and value > high):
        bound = f"{low} to {high}" if high is not None else f">= {low}"
        raise ValueError(f"{name} must be {bound}, got {value}")
    return value


def history_order() -> list[Column]:
    """Newest first; nulls of the timestamp last; ties by the measures."""
    return [F.col("timestamp").desc_nulls_last(),
            F.col("avg_speed").asc_nulls_first(),
            F.col("travel_time").asc_nulls_first()]


def recent_order() -> list[Column]:
    """Newest first, then link id by code point, then the measures."""
    return [F.col("timestamp").desc_nulls_last(),
            F.col("link_id").asc_nulls_first(),
            F.col("avg_speed").asc_nulls_first(),
            F.col("travel_time").asc_nulls_first()]


def paginate(df: DataFrame, order: list[Column], limit: int) -> DataFrame:
    """The first ``limit`` rows of ``order`` with their ``position``.

    Plans as a top-k (``TakeOrderedAndProject``): each partition keeps its best
    ``limit`` rows, so no global sort happens; one task numbers the rest.
    """
    top = df.orderBy(*order).limit(limit)
    position = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return top.withColumn("position", position).select("position", *df.columns)


def found(df: DataFrame, require_rows: bool, what: str) -> DataFrame:
    """``df`` itself, or ``LookupError`` if rows are required and there are none."""
    if require_rows and df.isEmpty():
        raise LookupError(what)
    return df


def recent_filter(readings: DataFrame, now: float, minutes: int = 10) -> DataFrame:
    """Readings with timestamp >= now - 60 * minutes; no upper bound."""
    check_range("minutes", minutes, *RECENT_MINUTES)
    return readings.filter(F.col("timestamp") >= F.lit(float(now) - 60.0 * minutes))


def link_filter(readings: DataFrame, link_id: str) -> DataFrame:
    """Readings of one link, matched exactly (no trimming, case-sensitive)."""
    return readings.filter(F.col("link_id") == F.lit(link_id))


def recent_page(readings: DataFrame, now: float, minutes: int = 10,
                skip: int = 0, limit: int = 100) -> DataFrame:
    """One page of the newest readings of the last ``minutes`` minutes.

    Counts per second tell which seconds hold the page and how many rows come before
    each. Only readings of those seconds are put in order, so a page far down costs no
    more than the first one.
    """
    check_range("skip", skip, 0)
    check_range("limit", limit, 0, RECENT_PAGE_LIMIT)
    recent = recent_filter(readings, now, minutes).withColumn(
        "_second", F.when(F.isnan("timestamp"), F.lit(2**63 - 1)).otherwise(F.floor("timestamp")))
    newer = F.sum("_rows").over(Window.orderBy(F.desc("_second")).rowsBetween(Window.unboundedPreceding, -1))
    # One row per second of the window, so one task can add them up.
    seconds = recent.groupBy("_second").agg(F.count("*").alias("_rows")).withColumn(
        "_newer", F.coalesce(newer, F.lit(0))).where(
        (F.col("_newer") < skip + limit) & (F.col("_newer") + F.col("_rows") > skip)).select("_second", "_newer")
    place = F.row_number().over(Window.partitionBy("_second").orderBy(*recent_order()))
    page = recent.join(seconds, "_second").withColumn("position", F.col("_newer") + place)
    return page.where((F.col("position") > skip) & (F.col("position") <= skip + limit)).select(
        "position", *readings.columns).orderBy("position").limit(limit)


def link_history(readings: DataFrame, link_id: str, limit: int = 50) -> DataFrame:
    """The newest ``limit`` readings of one link, newest first, positioned."""
    check_range("limit", limit, 0, HISTORY_LIMIT)
    return paginate(link_filter(readings, link_id), history_order(), limit)


def first_per_link(df: DataFrame, order: list[Column], keep: int = 1,
                   position: str | None = None) -> DataFrame:
    """The first ``keep`` rows of every link under ``order``.

    A ``row_number`` filter with a small bound plans as ``WindowGroupLimit``:
    each map task keeps only its best rows per link before the shuffle, so a
    link holding a large share of the rows never lands whole in one task.
    """
    rank = F.row_number().over(Window.partitionBy("link_id").orderBy(*order))
    ranked = df.withColumn("_rank", rank).filter(F.col("_rank") <= keep)
    if position:
        ranked = ranked.withColumn(position, F.col("_rank").cast("bigint"))
    return ranked.drop("_rank")


def link_history_all(readings: DataFrame, limit: int = 50) -> DataFrame:
    """link_history for every link at once: first ``limit`` rows per link."""
    check_range("limit", limit, 0, HISTORY_LIMIT)
    if limit == 0:
        return readings.limit(0).select(
            "link_id", F.lit(0).cast("bigint").alias("position"),
            "avg_speed", "travel_time", "timestamp")
    ranked = first_per_link(readings, history_order(), limit, position="position")
    return ranked.select("link_id", "position", "avg_speed", "travel_time", "timestamp")


def latest_per_link(readings: DataFrame) -> DataFrame:
    """The newest stored reading of every link (link_history's first row)."""
    return first_per_link(readings, history_order()).select(*READING_COLUMNS)


def link_history_shipped(readings: DataFrame, link_id: str, limit: int = 50) -> DataFrame:
    """Link history collapsed to one row: only the newest reading of the link."""
    page = link_history(readings, link_id, limit)
    return page.filter(F.col("position") == 1).select(*READING_COLUMNS)


def recent_latest_per_link(readings: DataFrame, now: float, minutes: int = 10,
                           skip: int = 0, limit: int = 100) -> DataFrame:
    """A recent page collapsed to the first row of each link within the page."""
    page = recent_page(readings, now, minutes, skip, limit)
    first = F.min("position").over(Window.partitionBy("link_id"))
    return (page.withColumn("_first", first)
            .filter(F.col("position") == F.col("_first")).drop("_first"))


def link_stats(readings: DataFrame) -> DataFrame:
    """Per link: mean of the non-null speeds and the number of rows.

    A hash aggregate with map-side partial aggregation: each task ships one
    partial (sum, count) per link, so a busy link costs no more shuffle than a
    quiet one.
    """
    return readings.groupBy("link_id").agg(F.avg("avg_speed").alias("avg_speed_mean"),
                                           F.count(F.lit(1)).alias("count"))


def recent_link_stats(readings: DataFrame, now: float, minutes: int = 10) -> DataFrame:
    """link_stats over the readings of the last ``minutes`` minutes only."""
    return link_stats(recent_filter(readings, now, minutes))


def speed_report(readings: DataFrame) -> DataFrame:
    """Each link's mean speed as display text, beside its reading count."""
    return link_stats(readings).select(
        "link_id", "count", speed_text(F.col("avg_speed_mean")).alias("speed_text"))


def link_dashboard(readings: DataFrame) -> DataFrame:
    """One row per link: latest reading, all-time mean and count, speed text.

    Both sides are reduced to one row per link before they meet (a partial
    aggregate and a per-link top-1), so the join moves per-link rows only.
    """
    latest = latest_per_link(readings).select(
        "link_id",
        F.col("timestamp").alias("latest_timestamp"),
        F.col("avg_speed").alias("latest_avg_speed"),
        F.col("travel_time").alias("latest_travel_time"))
    stats = link_stats(readings)
    return (latest.join(stats, "link_id")
            .select("link_id", "latest_timestamp", "latest_avg_speed",
                    "latest_travel_time", "avg_speed_mean", "count",
                    speed_text(F.col("avg_speed_mean")).alias("speed_text")))


def valid_travel_time(readings: DataFrame) -> DataFrame:
    """Readings with a positive travel time; speeds are not examined."""
    return readings.filter(F.col("travel_time") > 0)


def preview(readings: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` stored rows: the quick check that ingest is landing rows."""
    return readings.limit(n)


def future_readings(readings: DataFrame, now: float, skew: float = 60) -> DataFrame:
    """Readings stamped more than ``skew`` seconds after ``now``."""
    return (readings.filter(F.col("timestamp") > F.lit(float(now) + skew))
            .withColumn("ahead_seconds", F.col("timestamp") - F.lit(float(now))))


def result_counts(readings: DataFrame, now: float, link_id: str,
                  minutes: int = 10, skip: int = 0, limit: int = 100,
                  history_limit: int = 50) -> DataFrame:
    """Rows and distinct links of the recent, history and statistics results."""
    def counted(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.lit(name).alias("result"),
                      F.count(F.lit(1)).alias("row_count"),
                      F.count_distinct("link_id").alias("link_count"))
    return (counted("recent", recent_page(readings, now, minutes, skip, limit))
            .unionByName(counted("history", link_history(readings, link_id, history_limit)))
            .unionByName(counted("stats", link_stats(readings))))


def endpoint_check(readings: DataFrame, link_ids: DataFrame, cameras: DataFrame, now: float, minutes: int = 10,
                   limit: int = 100, history_limit: int = 50) -> DataFrame:
    """What the service would answer to each request: ``ok``, ``not_found`` or ``error``.

    Requests are the recent page, the statistics, the camera list, and the history of every
    id in ``link_ids`` (column ``link_id``), all answered in one plan. An answer is an error
    if a row of it lacks a value that the service must fill.
    """
    def answer(rows: DataFrame, filled: list[str], *by: str) -> DataFrame:
        lacks = F.lit(False)
        for column in filled:
            lacks = lacks | F.col(column).isNull()
        return rows.groupBy(*by).agg(F.count("*").alias("row_count"), F.bool_or(lacks).alias("lacks"))

    def request(name: str, rows: DataFrame, filled: list[str]) -> DataFrame:
        return answer(rows, filled).select(F.lit(name).alias("endpoint"), F.lit("").alias("argument"), "row_count", "lacks")

    measures = ["avg_speed", "travel_time", "timestamp"]
    asked = link_ids.select("link_id").distinct()
    history = link_history_all(readings.join(asked, "link_id", "left_semi"), history_limit)
    histories = asked.join(answer(history, measures, "link_id"), "link_id", "left").select(
        F.lit("history").alias("endpoint"), F.col("link_id").alias("argument"),
        F.coalesce("row_count", F.lit(0)).alias("row_count"), "lacks")
    answers = histories.union(request("recent", recent_page(readings, now, minutes, 0, limit), measures)).union(
        request("stats", link_stats(readings), ["avg_speed_mean"])).union(request("cameras", cameras, []))
    none = F.col("endpoint").isin("history", "cameras") & (F.col("row_count") == 0)
    status = F.when(F.col("lacks"), "error").when(none, "not_found").otherwise("ok")
    return answers.select("endpoint", "argument", status.alias("status"), "row_count")
