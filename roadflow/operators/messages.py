"""Decoding, vetting and de-duplicating the readings topic.

A topic record is identified by (topic, partition, offset); records landed
twice with the same identity are one record. A record is accepted when its
value is one JSON object whose link_id is present (at most 50 characters)
and whose timestamp is a number. Among accepted records sharing a reading key
(link_id, timestamp) the earliest by (broker timestamp, partition, offset)
is the one stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.json import with_decoded
from roadflow.schemas import MAX_ID_CHARS

RECORD_ID = ["topic", "partition", "offset"]

NOT_AN_OBJECT = "not_an_object"
NULL_LINK_ID = "null_link_id"
LONG_LINK_ID = "long_link_id"
NULL_TIMESTAMP = "null_timestamp"
REPEATED_KEY = "repeated_key"
REASONS = [NOT_AN_OBJECT, NULL_LINK_ID, LONG_LINK_ID, NULL_TIMESTAMP]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record identity.

    Landed copies of a record are identical rows, so a plain distinct removes
    them; it plans as a hash aggregate, where de-duplicating on the identity
    alone would need a sort-based one.
    """
    return records.distinct()


def decoded(records: DataFrame) -> DataFrame:
    """Records with their decoded fields, first rejection reason and broker time.

    Works on batch and streaming frames alike; de-duplication of record copies
    is left to the caller.
    """
    d = with_decoded(records.select(*RECORD_ID, "value",
                                    F.col("timestamp").alias("record_time")), "value", "d")
    reason = (F.when(~F.col("d.decodable"), F.lit(NOT_AN_OBJECT))
              .when(F.col("d.link_id").isNull(), F.lit(NULL_LINK_ID))
              .when(F.length("d.link_id") > MAX_ID_CHARS, F.lit(LONG_LINK_ID))
              .when(F.col("d.timestamp").isNull(), F.lit(NULL_TIMESTAMP)))
    return d.select(
        *RECORD_ID, "value", "record_time",
        F.col("d.decodable").alias("decodable"),
        F.col("d.link_id").alias("link_id"),
        F.col("d.avg_speed").alias("avg_speed"),
        F.col("d.travel_time").alias("travel_time"),
        F.col("d.timestamp").alias("timestamp"),
        reason.alias("reason"))


def json_decode(records: DataFrame) -> DataFrame:
    return decoded(distinct_records(records)).select(
        "partition", "offset", "decodable", "link_id", "avg_speed", "travel_time", "timestamp")


def message_quarantine(records: DataFrame) -> DataFrame:
    return (decoded(distinct_records(records)).filter(F.col("reason").isNotNull())
            .select("partition", "offset", "reason"))


def accepted(decoded_records: DataFrame) -> DataFrame:
    return decoded_records.filter(F.col("reason").isNull())


def lag_seconds() -> Column:
    """Broker time minus reading time, in seconds."""
    return F.unix_micros(F.col("record_time")) / 1e6 - F.col("timestamp")


def earliest_per_key(accepted_records: DataFrame) -> DataFrame:
    """One reading per (link_id, timestamp): the earliest record's values and place.

    ``min_by`` with a (broker time, partition, offset) ordering key is a
    partial aggregate, so repeats of one reading collapse map-side.
    """
    order = F.struct("record_time", "partition", "offset")
    values = F.struct("avg_speed", "travel_time", "record_time", "partition", "offset")
    return accepted_records.groupBy("link_id", "timestamp").agg(F.min_by(values, order).alias("v")).select(
        "link_id", "v.avg_speed", "v.travel_time", "timestamp", "v.record_time", "v.partition", "v.offset")


def load_violations(decoded_records: DataFrame, stored: DataFrame) -> DataFrame:
    """Records that a table with a key would refuse, with the first reason that applies.

    Beside the reasons for rejection that is ``repeated_key``: a reading whose (link_id,
    timestamp) is among the keys of ``stored``, or which an earlier record has that none of
    those reasons holds back. The first holder of each key is found map-side, so a key
    that very many records share costs no more than others.
    """
    keys = ["link_id", "timestamp"]
    order = F.struct("record_time", "partition", "offset")
    taken = stored.select(*keys, F.lit(True).alias("taken"), F.lit(None).cast("struct<t:timestamp,p:int,o:bigint>").alias("order"))
    offered = accepted(decoded_records).select(*keys, F.lit(False).alias("taken"), order.alias("order"))
    holders = taken.union(offered).groupBy(*keys).agg(
        F.bool_or("taken").alias("taken"), F.min("order").alias("first")).where(F.col("link_id").isNotNull())
    repeated = accepted(decoded_records).join(holders, keys).where(
        F.col("taken") | (order > F.col("first"))).withColumn("reason", F.lit(REPEATED_KEY))
    columns = ["partition", "offset", "reason", "link_id", "timestamp"]
    return decoded_records.where(F.col("reason").isNotNull()).select(*columns).union(repeated.select(*columns))


def message_duplicates(records: DataFrame) -> DataFrame:
    """Reading keys carried by several accepted records; do the copies agree?"""
    return (accepted(decoded(distinct_records(records)))
            .groupBy("link_id", "timestamp")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct(F.struct("avg_speed", "travel_time")).alias("distinct_values"))
            .filter(F.col("records") >= 2))


def late_arrivals(records: DataFrame, lag_limit: float = 600) -> DataFrame:
    """Accepted records that reached the topic more than ``lag_limit`` s late."""
    return (accepted(decoded(distinct_records(records)))
            .withColumn("lag_seconds", lag_seconds())
            .filter(F.col("lag_seconds") > lag_limit)
            .select("partition", "offset", "link_id", "timestamp", "record_time", "lag_seconds"))


def offset_gaps(records: DataFrame) -> DataFrame:
    """Per topic partition: offset range, records present and offsets missing."""
    return (distinct_records(records.select(*RECORD_ID))
            .groupBy("topic", "partition")
            .agg(F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                 F.count(F.lit(1)).alias("records"))
            .withColumn("missing_offsets",
                        F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")))


def lag_by_hour(accepted_records: DataFrame, lag_limit: float = 600) -> DataFrame:
    """Per broker hour: accepted records, late ones and the worst lag."""
    hour = (F.floor(F.unix_micros(F.col("record_time")) / 3_600_000_000) * 3600).cast("bigint")
    return (accepted_records.withColumn("lag_seconds", lag_seconds())
            .groupBy(hour.alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("lag_seconds") > lag_limit).alias("late"),
                 F.max("lag_seconds").alias("max_lag_seconds")))


def newest_by_hour(accepted_records: DataFrame) -> DataFrame:
    """Per link and broker hour (counted since 1970): the newest reading time that arrived in it."""
    hour = F.floor(F.unix_micros("record_time") / 3_600_000_000)
    return accepted_records.groupBy("link_id", hour.alias("hour")).agg(F.max("timestamp").alias("newest"))


def live_coverage(newest: DataFrame, minutes: int = 10) -> DataFrame:
    """For each broker hour, how many links had a recent reading at its end, by what had arrived until then.

    ``newest`` comes from ``newest_by_hour``. A link counts in every hour from its first
    record on, with its newest reading so far; hours without any record are left out. So the
    work grows with links times hours, not with records.
    """
    if not 1 <= minutes <= 60:
        raise ValueError(f"minutes must be from 1 to 60, got {minutes}")
    # One row per hour of the topic's life, small enough for one task.
    hours = newest.select("hour").distinct().select(
        "hour", F.row_number().over(Window.orderBy("hour")).alias("place"), F.count("*").over(Window.partitionBy()).alias("hours"))
    link = Window.partitionBy("link_id").orderBy("place")
    until = F.coalesce(F.lead("place").over(link) - 1, F.col("hours"))
    known = newest.join(hours, "hour").select(
        F.max("newest").over(link.rowsBetween(Window.unboundedPreceding, 0)).alias("newest"),
        F.sequence(F.col("place").cast("long"), until.cast("long")).alias("places")).select(
        "newest", F.explode("places").alias("place"))
    hour_end = (F.col("hour") + 1) * 3600
    aged = known.join(hours, "place").select(hour_end.alias("hour_end"), (hour_end - F.col("newest")).alias("age"))
    return aged.groupBy("hour_end").agg(
        F.count("*").alias("known_links"), F.count_if(F.col("age") <= 60 * minutes).alias("live_links"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY age)").alias("median_age"))
