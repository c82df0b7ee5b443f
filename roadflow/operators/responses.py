"""Classifying landed API responses and turning the good ones into readings.

A response ends in exactly one outcome, the first that applies:

    network_error        no HTTP status, or a status of 400 and above
    xml_error            no body, or a body that is not well-formed XML
    api_error            the root element has no direct ``row`` child
    bad_value            the first row's speed is not a number, or its travel
                         time not a whole 32-bit number (a missing tag reads '0')
    invalid_travel_time  travel time <= 0
    ok                   a publishable reading

Identical landed rows (a response landed twice) count once. Each body is parsed
once, map-side; duplicates are then removed on the response's identity and a
SHA-256 digest of its body, so the shuffle carries a few small columns rather
than the bodies themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.numbers import to_speed, to_travel_time
from roadflow.functions.xml import parsed_body

NETWORK_ERROR = "network_error"
XML_ERROR = "xml_error"
API_ERROR = "api_error"
BAD_VALUE = "bad_value"
INVALID_TRAVEL_TIME = "invalid_travel_time"
OK = "ok"
OUTCOMES = [NETWORK_ERROR, XML_ERROR, API_ERROR, BAD_VALUE, INVALID_TRAVEL_TIME, OK]

# Message reported when an error document carries no MESSAGE element.
UNKNOWN_API_ERROR = "unknown API error"

RESPONSE_ID = ["cycle_id", "link_id", "fetched_at", "http_status"]


def classify(responses: DataFrame, keep_digest: bool = False) -> DataFrame:
    """Every distinct response with its parsed texts, numbers and outcome.

    With ``keep_digest`` the SHA-256 of the body is kept as ``body_sha``; with
    the four identity columns it identifies a landed response.
    """
    answered = F.col("http_status").isNotNull() & (F.col("http_status") < 400)
    parsed = responses.select(
        *RESPONSE_ID,
        F.sha2(F.col("body"), 256).alias("body_sha"),
        parsed_body(F.when(answered, F.col("body"))).alias("p"))
    speed = to_speed(F.coalesce(F.col("p.prcs_spd"), F.lit("0")))
    travel = to_travel_time(F.coalesce(F.col("p.prcs_trv_time"), F.lit("0")))
    outcome = (F.when(~answered, F.lit(NETWORK_ERROR))
               .when(~F.col("well_formed"), F.lit(XML_ERROR))
               .when(~F.col("has_row"), F.lit(API_ERROR))
               .when(F.col("avg_speed").isNull() | F.col("travel_time").isNull(),
                     F.lit(BAD_VALUE))
               .when(F.col("travel_time") <= 0, F.lit(INVALID_TRAVEL_TIME))
               .otherwise(F.lit(OK)))
    measured = parsed.select(
        *RESPONSE_ID, "body_sha",
        F.col("p.well_formed").alias("well_formed"),
        F.col("p.has_row").alias("has_row"),
        F.col("p.prcs_spd").alias("prcs_spd"),
        F.col("p.prcs_trv_time").alias("prcs_trv_time"),
        F.col("p.message").alias("message"),
        F.when(F.col("p.has_row"), speed).alias("avg_speed"),
        F.when(F.col("p.has_row"), travel).alias("travel_time"))
    # Every column is a function of the identity and the body digest, so a
    # plain distinct equals de-duplication on the identity, and it plans as a
    # hash aggregate rather than a sort-based one.
    distinct = measured.withColumn("outcome", outcome).distinct()
    return distinct if keep_digest else distinct.drop("body_sha")


def classify_responses(responses: DataFrame) -> DataFrame:
    return classify(responses).select(*RESPONSE_ID, "outcome")


def xml_first_row(responses: DataFrame) -> DataFrame:
    """Raw speed and travel-time texts of the first direct ``row``."""
    return (classify(responses).filter(F.col("has_row"))
            .select("cycle_id", "link_id", "fetched_at", "prcs_spd", "prcs_trv_time"))


def xml_error_message(responses: DataFrame) -> DataFrame:
    """The first MESSAGE text of each error document (api_error responses)."""
    return (classify(responses).filter(F.col("outcome") == API_ERROR)
            .select("cycle_id", "link_id", "fetched_at",
                    F.coalesce(F.col("message"), F.lit(UNKNOWN_API_ERROR)).alias("message")))


def coerce_measures(responses: DataFrame) -> DataFrame:
    """The first row's texts as numbers; a missing tag reads as '0'."""
    return (classify(responses).filter(F.col("has_row"))
            .select("cycle_id", "link_id", "fetched_at", "avg_speed", "travel_time"))


def to_readings(classified: DataFrame) -> DataFrame:
    """Readings of the ok responses: the requested link, stamped at fetch time."""
    return (classified.filter(F.col("outcome") == OK)
            .select("link_id", "avg_speed", "travel_time",
                    F.col("fetched_at").alias("timestamp")))


def collect_readings(responses: DataFrame) -> DataFrame:
    return to_readings(classify(responses))


def cycle_summary(responses: DataFrame) -> DataFrame:
    """Per sweep: distinct responses and how many gave a reading."""
    return classify(responses).groupBy("cycle_id").agg(
        F.count(F.lit(1)).alias("total_links"),
        F.count_if(F.col("outcome") == OK).alias("success_count"))


def outcome_counts_by_link(responses: DataFrame) -> DataFrame:
    return (classify(responses).groupBy("link_id", "outcome")
            .agg(F.count(F.lit(1)).alias("responses")))


def link_availability(responses: DataFrame) -> DataFrame:
    """Per link: requests, readings, their share and the request time span."""
    return (classify(responses).groupBy("link_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("outcome") == OK).alias("readings"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"))
        .select("link_id", "requests", "readings",
                (F.col("readings") / F.col("requests")).alias("ok_share"),
                "first_fetch", "last_fetch"))


def api_error_messages(responses: DataFrame) -> DataFrame:
    """Distinct API error messages: responses, links and first sighting."""
    return (xml_error_message(responses).groupBy("message").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_distinct("link_id").alias("links"),
        F.min("fetched_at").alias("first_seen")))
