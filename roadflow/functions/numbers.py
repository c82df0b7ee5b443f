"""Turning the API's measure texts into numbers, as the collector does.

A text is first trimmed of Unicode white space. A speed is a decimal number
with optional sign and exponent, or nan/inf/infinity in any case; a travel
time is a whole decimal number within the 32-bit range. Anything else is
null, which the collector reports as a bad value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TRIM = r"(?U)^\s+|\s+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
SPECIAL_PATTERN = r"(?i)^([+-]?)(nan|inf|infinity)$"
WHOLE_PATTERN = r"^[+-]?[0-9]+$"


def trimmed(text: Column) -> Column:
    return F.regexp_replace(text, _TRIM, "")


def to_speed(text: Column) -> Column:
    """Double of a trimmed decimal or special text; null otherwise."""
    t = trimmed(text)
    sign = F.regexp_extract(t, SPECIAL_PATTERN, 1)
    word = F.lower(F.regexp_extract(t, SPECIAL_PATTERN, 2))
    return (F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))
            .when(word == "nan", F.lit(float("nan")))
            .when((word != "") & (sign == "-"), F.lit(float("-inf")))
            .when(word != "", F.lit(float("inf"))))


def to_travel_time(text: Column) -> Column:
    """32-bit integer of a trimmed whole decimal text; null otherwise."""
    t = trimmed(text)
    return F.when(t.rlike(WHOLE_PATTERN), t.try_cast("int"))
