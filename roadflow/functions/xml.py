"""Reading the speed API's XML answers.

Well-formedness is the first thing the collector decides, and Spark's XML
functions are lenient (they accept junk after the root element), so the body is
parsed by the standard library's expat-based parser inside an Arrow-batched
pandas UDF. The UDF returns only the few texts the collector needs; the
classification and number parsing stay in Spark expressions.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.session import ensure_importable

BODY_FIELDS = T.StructType([
    T.StructField("well_formed", T.BooleanType()),
    T.StructField("has_row", T.BooleanType()),
    T.StructField("prcs_spd", T.StringType()),
    T.StructField("prcs_trv_time", T.StringType()),
    T.StructField("message", T.StringType()),
])

# Tags named by the speed API: the data row, its two measures, the error text.
ROW_TAG = "row"
SPEED_TAG = "prcs_spd"
TRAVEL_TIME_TAG = "prcs_trv_time"
MESSAGE_TAG = "MESSAGE"


def _text(element) -> str | None:
    """Character content of an element, '' when empty, None when absent."""
    if element is None:
        return None
    return "".join(element.itertext())


def read_body(body: str | None) -> tuple:
    """(well_formed, has_row, speed text, travel-time text, first MESSAGE text)."""
    if body is None:
        return (False, False, None, None, None)
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return (False, False, None, None, None)
    row = root.find(ROW_TAG)
    if row is not None:
        return (True, True, _text(row.find(SPEED_TAG)), _text(row.find(TRAVEL_TIME_TAG)), None)
    message = next(root.iter(MESSAGE_TAG), None)
    return (True, False, None, None, _text(message))


@F.pandas_udf(BODY_FIELDS)
def _parse_body(bodies: pd.Series) -> pd.DataFrame:
    parsed = [read_body(b) for b in bodies.tolist()]
    return pd.DataFrame(parsed, columns=BODY_FIELDS.fieldNames())


# Marked non-deterministic only so that the optimiser never copies the call
# into a pushed-down filter: each body is then parsed exactly once.
parse_body = _parse_body.asNondeterministic()


def parsed_body(body: Column) -> Column:
    """Struct of BODY_FIELDS for one response body (null body: not well-formed)."""
    spark = SparkSession.getActiveSession()
    if spark is not None:
        ensure_importable(spark)
    return parse_body(body)
