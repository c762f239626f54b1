"""Plain-Python restatements of the topic rules, used as brute-force references in tests."""

import json
import math

import numpy as np
import pandas as pd

FIELDS = ["timestamp", "icao24", "callsign", "country", "longitude", "latitude", "altitude", "velocity"]
NUMERIC = {"longitude", "latitude", "altitude", "velocity"}


def _is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def decode(value):
    """(is_object, dict or None) for a message value."""
    if value is None:
        return False, None
    text = bytes(value).decode("utf-8", "replace")
    try:
        obj = json.loads(text)
    except ValueError:
        return False, None
    return (True, obj) if isinstance(obj, dict) else (False, None)


def field_ok(name, v):
    if name == "timestamp":
        return isinstance(v, int) and not isinstance(v, bool)
    if name == "icao24":
        return isinstance(v, str) or _is_number(v)
    if name in NUMERIC:
        return _is_number(v)
    return isinstance(v, str)


def parse(value):
    ok, obj = decode(value)
    out = dict.fromkeys(FIELDS)
    if not ok:
        return out
    for f in FIELDS:
        v = obj.get(f)
        if v is None or not field_ok(f, v):
            continue
        if f in NUMERIC:
            out[f] = float(np.float32(v))
        elif f == "icao24" and not isinstance(v, str):
            out[f] = str(v)
        else:
            out[f] = v
    return out


def in_box(lat, lon):
    if lat is None or lon is None or math.isnan(lat) or math.isnan(lon):
        return False
    return 33.0 <= lat <= 39.0 and 124.0 <= lon <= 132.0


def quarantine_reason(value):
    if value is None:
        return "null_value"
    ok, obj = decode(value)
    if not ok:
        return "not_json_object"
    if obj.get("icao24") is None:
        return "missing_icao24"
    for f in FIELDS:
        v = obj.get(f)
        if v is not None and not field_ok(f, v):
            return "wrong_type"
    return None


def parsed_frame(messages: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for m in messages.itertuples(index=False):
        rows.append({"topic": m.topic, "partition": m.partition, "offset": m.offset,
                     "arrival": m.timestamp, **parse(m.value)})
    return pd.DataFrame(rows, dtype=object)
