"""Plain-Python statements of the collector and ingest rules, for tests.

They run on the driver over small tables read with pandas and follow the rules
literally, one row at a time.
"""

from __future__ import annotations

import json
import math
import re
import xml.etree.ElementTree as ET

import pandas as pd

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
SPECIAL = re.compile(r"[+-]?(nan|inf|infinity)", re.IGNORECASE)
WHOLE = re.compile(r"[+-]?[0-9]+")


def speed_of(text):
    t = text.strip()
    if DECIMAL.fullmatch(t) or SPECIAL.fullmatch(t):
        return float(t)
    return None


def travel_of(text):
    t = text.strip()
    if WHOLE.fullmatch(t):
        v = int(t)
        if -2**31 <= v < 2**31:
            return v
    return None


def classify_one(status, body):
    """(outcome, speed text, travel text, message, speed, travel)."""
    if status is None or pd.isna(status) or status >= 400:
        return ("network_error", None, None, None, None, None)
    if body is None:
        return ("xml_error", None, None, None, None, None)
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return ("xml_error", None, None, None, None, None)
    row = None
    for child in root:
        if child.tag == "row":
            row = child
            break
    if row is None:
        msg = None
        for el in root.iter():
            if el.tag == "MESSAGE":
                msg = "".join(el.itertext())
                break
        return ("api_error", None, None, msg if msg is not None else "unknown API error", None, None)

    def first(tag):
        for child in row:
            if child.tag == tag:
                return "".join(child.itertext())
        return None
    st, tt = first("prcs_spd"), first("prcs_trv_time")
    s = speed_of(st if st is not None else "0")
    t = travel_of(tt if tt is not None else "0")
    if s is None or t is None:
        return ("bad_value", st, tt, None, s, t)
    if t <= 0:
        return ("invalid_travel_time", st, tt, None, s, t)
    return ("ok", st, tt, None, s, t)


def classified(tables_dir):
    df = pd.read_parquet(f"{tables_dir}/poll_responses.parquet")
    seen = set()
    out = []
    for r in df.astype(object).itertuples(index=False):
        status = None if pd.isna(r.http_status) else int(r.http_status)
        ident = (r.cycle_id, r.link_id, r.fetched_at, status, r.body)
        if ident in seen:
            continue
        seen.add(ident)
        out.append((r.cycle_id, r.link_id, r.fetched_at, status) + classify_one(status, r.body))
    return out


def decode_value(v):
    """(decodable, link_id, avg_speed, travel_time, timestamp) of a topic value."""
    if v is None:
        return (False, None, None, None, None)
    try:
        obj = json.loads(bytes(v).decode("utf-8"))
    except Exception:
        return (False, None, None, None, None)
    if not isinstance(obj, dict):
        return (False, None, None, None, None)

    def num(x):
        return isinstance(x, (int, float)) and not isinstance(x, bool)
    lid, s, t, ts = (obj.get(k) for k in ("link_id", "avg_speed", "travel_time", "timestamp"))
    lid = lid if isinstance(lid, str) else (str(lid) if num(lid) else None)
    s = float(s) if num(s) else None
    t = t if isinstance(t, int) and not isinstance(t, bool) and -2**31 <= t < 2**31 else None
    ts = float(ts) if num(ts) else None
    return (True, lid, s, t, ts)


def ingested(tables_dir):
    """The readings table a full ingest of the topic stores."""
    df = pd.read_parquet(f"{tables_dir}/reading_messages.parquet")
    best = {}
    seen = set()
    for r in df.astype(object).itertuples(index=False):
        ident = (r.topic, r.partition, r.offset)
        if ident in seen:
            continue
        seen.add(ident)
        ok, lid, s, t, ts = decode_value(r.value)
        if not ok or lid is None or len(lid) > 50 or ts is None:
            continue
        order = (pd.Timestamp(r.timestamp).value, r.partition, r.offset)
        key = (lid, ts)
        if key not in best or order < best[key][0]:
            best[key] = (order, (lid, s, t, ts))
    return [v[1] for v in best.values()]


def nan_key(x):
    return ("nan",) if isinstance(x, float) and math.isnan(x) else x
