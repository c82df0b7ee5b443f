"""The camera catalog: listing, lookup, and applying seed offers.

Camera ids are strings compared exactly: '01', ' 1' and '1' are three ids. The
catalog's column limits are an id of at most 50 characters and a name of at
most 100 (counted in Unicode code points); id, name and URL must be present.
A seeding run inserts only ids that are not stored; a stored camera always
wins, so running the same seed again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.schemas import MAX_ID_CHARS, MAX_NAME_CHARS

CAMERA_COLUMNS = ["id", "name", "stream_url"]


def camera_list(cameras: DataFrame) -> DataFrame:
    return cameras.select(*CAMERA_COLUMNS)


def camera_lookup(cameras: DataFrame, cctv_id: str) -> DataFrame:
    return cameras.filter(F.col("id") == F.lit(cctv_id)).select(*CAMERA_COLUMNS)


def offer_violations() -> Column:
    """Codes of the catalog constraints an offer breaks, in a fixed order."""
    return F.array_compact(F.array(
        F.when(F.col("id").isNull(), F.lit("null_id")),
        F.when(F.length("id") > MAX_ID_CHARS, F.lit("long_id")),
        F.when(F.col("name").isNull(), F.lit("null_name")),
        F.when(F.length("name") > MAX_NAME_CHARS, F.lit("long_name")),
        F.when(F.col("stream_url").isNull(), F.lit("null_url"))))


def distinct_offers(offers: DataFrame) -> DataFrame:
    """Offers with identical landed copies removed."""
    return offers.dropDuplicates()


def check_camera_columns(offers: DataFrame) -> DataFrame:
    return (distinct_offers(offers).withColumn("violations", offer_violations())
            .filter(F.size("violations") > 0)
            .select("batch_id", "seq", "id", "violations"))


def valid_offers(offers: DataFrame) -> DataFrame:
    return distinct_offers(offers).filter(F.size(offer_violations()) == 0)


def camera_offer_dedupe(offers: DataFrame) -> DataFrame:
    """One valid offer per id, the first offered by (batch_id, seq)."""
    first = F.min_by(F.struct("batch_id", "seq", "name", "stream_url"),
                     F.struct("batch_id", "seq"))
    return (valid_offers(offers).groupBy("id")
            .agg(first.alias("f"), F.count(F.lit(1)).alias("offers"))
            .select("id", "f.batch_id", "f.seq", "f.name", "f.stream_url", "offers"))


def insert_if_absent(cameras: DataFrame, offers: DataFrame) -> DataFrame:
    """Rows a seeding run inserts: the first valid offer of each new id."""
    return (camera_offer_dedupe(offers)
            .join(cameras.select("id"), "id", "left_anti")
            .select("id", "name", "stream_url", "batch_id", "seq"))


def check_camera_key(cameras: DataFrame, offers: DataFrame) -> DataFrame:
    """Offered ids that collide: several offers, or already in the catalog."""
    offered = distinct_offers(offers).filter(F.col("id").isNotNull())
    per_id = offered.groupBy("id").agg(
        F.count_distinct("batch_id", "seq").alias("offer_count"))
    stored = cameras.select("id", F.lit(True).alias("stored"))
    names = (offered.select("id", "name")
             .unionByName(cameras.join(per_id.select("id"), "id", "left_semi").select("id", "name"))
             .groupBy("id").agg((F.count_distinct("name") >= 2).alias("names_differ")))
    return (per_id.join(stored, "id", "left")
            .withColumn("stored", F.coalesce(F.col("stored"), F.lit(False)))
            .filter((F.col("offer_count") >= 2) | F.col("stored"))
            .join(names, "id")
            .select("id", "offer_count", "stored", "names_differ"))


def quarantined_offers(offers: DataFrame) -> DataFrame:
    """Invalid offers with the constraint codes they break."""
    return (distinct_offers(offers).withColumn("violations", offer_violations())
            .filter(F.size("violations") > 0))


def seeded_rows(cameras: DataFrame, offers: DataFrame, run_at) -> DataFrame:
    """Catalog rows a seeding run appends, stamped with ``run_at``."""
    return with_default_created_at(
        insert_if_absent(cameras, offers).select("id", "name", "stream_url"), run_at)


def with_default_created_at(rows: DataFrame, now) -> DataFrame:
    """Fill ``created_at`` with ``now`` when the column is not given.

    A given column is kept as it is, explicit nulls included.
    """
    if "created_at" in rows.columns:
        return rows
    # Built from the wall-clock text, so no time zone can shift it.
    text = now.isoformat(sep=" ") if hasattr(now, "isoformat") else str(now)
    return rows.withColumn("created_at", F.lit(text).cast("timestamp_ntz"))


def catalog_history(cameras: DataFrame, offers: DataFrame) -> DataFrame:
    """What each seeding run did with every offered id: inserted, kept as stored or quarantined.

    ``cameras`` is the catalog before the first run. Stored rows never change, so an id's whole
    story follows from the first run that made a valid offer for it; runs need not be replayed.
    ``name`` and ``stream_url`` are the catalog's after the run, null if it lacks the id.
    """
    valid = F.size(offer_violations()) == 0
    runs = distinct_offers(offers).groupBy("batch_id", "id").agg(
        F.count("*").alias("offers"), F.count_if(~valid).alias("invalid_offers"),
        F.min_by(F.when(valid, F.struct("name", "stream_url")), F.when(valid, F.col("seq"))).alias("offer"))
    offered = runs.where("offer is not null").groupBy("id").agg(
        F.min(F.struct("batch_id", "offer.name", "offer.stream_url")).alias("row"))
    # A camera of the catalog was there before any run.
    stored = cameras.select("id", F.struct(F.lit(None).cast("long").alias("batch_id"), "name", "stream_url").alias("row"))
    entered = stored.union(offered).groupBy("id").agg(F.min("row").alias("row"))
    since = F.col("row.batch_id")
    present = F.col("row").isNotNull() & (since.isNull() | (since <= F.col("batch_id")))
    effect = F.when(F.col("offer").isNull(), "quarantined").when(since == F.col("batch_id"), "inserted").otherwise("kept")
    return runs.join(entered, "id", "left").select(
        "batch_id", "id", effect.alias("effect"), "offers", "invalid_offers",
        F.when(present, F.col("row.name")).alias("name"), F.when(present, F.col("row.stream_url")).alias("stream_url"))
