"""Declared schemas of the stored tables, the landed feeds and the results.

Every schema is declared once here; readers enforce them instead of inferring.
"""

from pyspark.sql import types as T

READINGS = T.StructType([
    T.StructField("link_id", T.StringType()),
    T.StructField("avg_speed", T.DoubleType()),
    T.StructField("travel_time", T.IntegerType()),
    T.StructField("timestamp", T.DoubleType()),
])
READINGS_KEY = ("link_id", "timestamp")
READING_COLUMNS = [f.name for f in READINGS.fields]

CAMERAS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("stream_url", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])
CAMERAS_KEY = ("id",)

CAMERA_OFFERS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("stream_url", T.StringType()),
    T.StructField("offered_at", T.TimestampNTZType()),
])

LINK_LINES = T.StructType([T.StructField("value", T.StringType())])

POLL_RESPONSES = T.StructType([
    T.StructField("cycle_id", T.LongType()),
    T.StructField("link_id", T.StringType()),
    T.StructField("fetched_at", T.DoubleType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Records as a Kafka source delivers them.
TOPIC_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

LINK_STATS = T.StructType([
    T.StructField("link_id", T.StringType()),
    T.StructField("avg_speed_mean", T.DoubleType()),
    T.StructField("count", T.LongType()),
])

# Column limits of the stored tables.
MAX_ID_CHARS = 50
MAX_NAME_CHARS = 100

TABLE_SCHEMAS = {
    "traffic_data": READINGS,
    "cctv_streams": CAMERAS,
    "camera_offers": CAMERA_OFFERS,
    "link_lines": LINK_LINES,
    "poll_responses": POLL_RESPONSES,
    "reading_messages": TOPIC_RECORDS,
}
