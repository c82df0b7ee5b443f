"""JSON encoding and decoding of readings carried through the topic.

Encoding writes one UTF-8 JSON object per reading. Numbers are written in
Java's shortest round-trip form, so a decoded double equals the encoded one
bit for bit; NaN and the infinities are written as the bare tokens ``NaN``,
``Infinity`` and ``-Infinity`` (as Python's json module does), never as
strings.

Decoding parses each field into a VARIANT first, so that a field's JSON type
is known: a field of another type than declared decodes to null instead of
being coerced (a quoted "NaN" speed is not a number). Numbers keep their exact
value: decimals are converted from their text, doubles taken as parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FIELDS = ["link_id", "avg_speed", "travel_time", "timestamp"]
_CORRUPT = "_corrupt_record"
_VARIANT_SCHEMA = ", ".join(f"`{f}` variant" for f in _FIELDS) + f", {_CORRUPT} string"

_INTEGRAL = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_FLOATING = ["DOUBLE", "FLOAT"]


def _number_text(x: Column) -> Column:
    return F.coalesce(x.cast("string"), F.lit("null"))


def encode_reading(link_id: Column, avg_speed: Column, travel_time: Column,
                   timestamp: Column) -> Column:
    """UTF-8 JSON bytes of one reading."""
    id_object = F.to_json(F.struct(link_id.alias("link_id")), {"ignoreNullFields": "false"})
    id_member = F.regexp_replace(id_object, r"\}$", "")
    text = F.concat(id_member,
                    F.lit(',"avg_speed":'), _number_text(avg_speed),
                    F.lit(',"travel_time":'), _number_text(travel_time),
                    F.lit(',"timestamp":'), _number_text(timestamp),
                    F.lit("}"))
    return F.encode(text, "UTF-8")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _as_double(v: Column, text: Column, field: str) -> Column:
    """A JSON number as a double, exactly as written.

    Decimals are converted from their text (one rounding). A decimal zero has
    lost its sign, so a zero is re-read from the message itself to keep -0.0.
    """
    kind = _kind(v)
    decimal = F.try_variant_get(v, "$", "string").cast("double")
    written = F.get_json_object(text, f"$.{field}").cast("double")
    return (F.when(kind.isin(*_FLOATING) | kind.isin(*_INTEGRAL),
                   F.try_variant_get(v, "$", "double"))
            .when(kind.startswith("DECIMAL"),
                  F.when(decimal == 0, F.coalesce(written, decimal)).otherwise(decimal)))


def _as_int(v: Column) -> Column:
    return F.when(_kind(v).isin(*_INTEGRAL), F.try_variant_get(v, "$", "int"))


def _as_id(v: Column, text: Column) -> Column:
    """A string, or a number as it is spelt in the message (``1.50`` stays ``1.50``)."""
    kind = _kind(v)
    numeric = kind.isin(*_INTEGRAL) | kind.isin(*_FLOATING) | kind.startswith("DECIMAL")
    value = F.try_variant_get(v, "$", "string")
    # Of all numbers given for such a name the one with the parsed value, should others be nested.
    spelt = F.regexp_extract_all(text, F.lit(r'"link_id"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    own = F.filter(spelt, lambda number: number.try_cast("double") == value.try_cast("double"))
    return F.when(kind == "STRING", value).when(numeric, F.coalesce(F.get(own, F.size(own) - 1), value))


def parse_value(value: Column) -> Column:
    """The value parsed into VARIANT fields (the first half of ``decode_reading``)."""
    text = value.cast("string")
    parsed = F.from_json(text, _VARIANT_SCHEMA, {
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false"})
    return F.when(_is_one_value(text), parsed)


def _is_one_value(text: Column) -> Column:
    """Whether valid UTF-8 text is one JSON value and nothing else.

    Spark's reader stops after the first value. What may follow it can't fit
    both as the only element of an array and as the only member of an object.
    """
    strict = {"allowSingleQuotes": "false"}
    element = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", strict)
    member = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string", strict)
    return F.is_valid_utf8(text) & (F.size(element) == 1) & member["v"].isNotNull()


def reading_of(parsed: Column, text: Column) -> Column:
    """Struct(decodable, link_id, avg_speed, travel_time, timestamp) of a parse.

    ``parsed`` is ``parse_value`` of the value and ``text`` the value as text.
    """
    decodable = F.coalesce(parsed.isNotNull() & parsed[_CORRUPT].isNull(), F.lit(False))
    return F.struct(
        decodable.alias("decodable"),
        _as_id(parsed["link_id"], text).alias("link_id"),
        _as_double(parsed["avg_speed"], text, "avg_speed").alias("avg_speed"),
        _as_int(parsed["travel_time"]).alias("travel_time"),
        _finite(_as_double(parsed["timestamp"], text, "timestamp")).alias("timestamp"))


def _finite(x: Column) -> Column:
    """Null for the bare tokens NaN and Infinity, which are no JSON numbers."""
    return F.when(F.abs(x) < float("inf"), x)


def decode_reading(value: Column) -> Column:
    """Struct(decodable, link_id, avg_speed, travel_time, timestamp) of a value.

    ``decodable`` is true when the value is text holding one JSON object; the
    fields of anything else are null.
    """
    return reading_of(parse_value(value), value.cast("string"))


def with_decoded(df: DataFrame, value: str, name: str) -> DataFrame:
    """``df`` with a ``decode_reading`` struct column ``name``, parsed once per row.

    The parse is kept in a projection of its own. Catalyst would otherwise copy
    the whole decode into any filter on a decoded field that it pushes down, and
    parse every record twice; tying the parse to the (non-deterministic)
    partition id keeps that projection in place. The value is unchanged, since
    a partition id is never negative.
    """
    once = F.when(F.spark_partition_id() >= 0, parse_value(F.col(value)))
    parsed = df.withColumn("_parsed", once).withColumn("_text", F.col(value).cast("string"))
    return (parsed.withColumn(name, reading_of(F.col("_parsed"), F.col("_text")))
            .drop("_parsed", "_text"))
