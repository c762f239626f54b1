"""Topic queries checked against plain-Python references over the whole sf0.01 topic."""

import collections
import math
import os

import numpy as np
import pandas as pd
import pytest

from flightfold.config import AIRLINES
from flightfold.plans import jobs, topic
from tests import pyref


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def messages(tables):
    return pd.read_parquet(os.path.join(tables, "messages.parquet"))


@pytest.fixture(scope="module")
def parsed(messages):
    return pyref.parsed_frame(messages)


def _same_float(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return np.float32(a) == np.float32(b)


def test_parse_reports(spark, tables, parsed):
    got = {(r.partition, r.offset): r for r in topic.parse_reports(spark, tables).collect()}
    assert len(got) == len(parsed)
    for row in parsed.to_dict("records"):
        g = got[(row["partition"], row["offset"])]
        for f in ("timestamp", "icao24", "callsign", "country"):
            assert g[f] == row[f], (f, row)
        for f in pyref.NUMERIC:
            assert _same_float(g[f], row[f]), (f, row)


def test_geofence_count(spark, tables, parsed):
    expected = sum(pyref.in_box(r["latitude"], r["longitude"]) for r in parsed.to_dict("records"))
    assert topic.geofence(spark, tables).count() == expected


def test_quarantine(spark, tables, messages):
    exp = {}
    for m in messages.itertuples(index=False):
        reason = pyref.quarantine_reason(m.value)
        if reason:
            exp[(m.topic, m.partition, m.offset)] = reason
    got = {(r.topic, r.partition, r.offset): r.reason
           for r in jobs.message_quarantine(spark, tables).collect()}
    assert got == exp


def test_parse_error_counts(spark, tables, messages):
    counts = {f: [0, 0, 0] for f in pyref.FIELDS}
    for v in messages.value:
        ok, obj = pyref.decode(v)
        if not ok:
            continue
        for f in pyref.FIELDS:
            if f not in obj:
                counts[f][0] += 1
            elif obj[f] is None:
                counts[f][1] += 1
            elif not pyref.field_ok(f, obj[f]):
                counts[f][2] += 1
    got = {r.field: [r.n_missing, r.n_null, r.n_wrong_type]
           for r in topic.parse_error_counts(spark, tables).collect()}
    assert got == counts


def _code(c):
    return c[:3].upper().strip()


def test_airline_labels_and_unknown_codes(spark, tables, parsed):
    labels = {r.callsign: r.airline for r in topic.airline_labels(spark, tables).collect()}
    callsigns = set(parsed["callsign"].where(parsed["callsign"].notna(), None))
    assert set(labels) == callsigns
    for c, a in labels.items():
        exp = "Unknown" if not c else AIRLINES.get(_code(c), _code(c))
        assert a == exp
    usable = [c for c in parsed["callsign"] if isinstance(c, str) and c != ""]
    codes = collections.defaultdict(list)
    for c in usable:
        if _code(c) not in AIRLINES:
            codes[_code(c)].append(c)
    got = {r.code: (r.n_reports, r.n_callsigns, r.example)
           for r in topic.unknown_airline_codes(spark, tables).collect()}
    exp = {k: (len(v), len(set(v)), min(v, key=lambda s: s.encode("utf-8"))) for k, v in codes.items()}
    assert got == exp


def _arrival_sorted(df):
    return df.sort_values(["arrival", "topic", "partition", "offset"], kind="mergesort")


def test_late_reports(spark, tables, parsed):
    rows = parsed[parsed.icao24.notna() & parsed.timestamp.notna()]
    exp = {}
    for _, g in _arrival_sorted(rows).groupby("icao24", sort=False):
        newest = None
        for r in g.itertuples(index=False):
            if newest is not None and newest > r.timestamp:
                exp[(r.partition, r.offset)] = (int(newest), int(newest - r.timestamp))
            newest = r.timestamp if newest is None else max(newest, r.timestamp)
    got = {(r.partition, r.offset): (r.newest_before, r.lag_seconds)
           for r in topic.late_reports(spark, tables).collect()}
    assert got == exp


def test_entry_exit_events(spark, tables, parsed):
    ok = parsed.icao24.notna() & parsed.timestamp.notna() & parsed.latitude.notna() \
        & parsed.longitude.notna()
    rows = parsed[ok].copy()
    rows = rows[~rows.latitude.astype(float).isna() & ~rows.longitude.astype(float).isna()]
    rows["inside"] = [pyref.in_box(a, b) for a, b in zip(rows.latitude, rows.longitude)]
    rows = rows.sort_values(["timestamp", "arrival", "topic", "partition", "offset"], kind="mergesort")
    exp = {}
    for _, g in rows.groupby("icao24", sort=False):
        prev = None
        for r in g.itertuples(index=False):
            if prev is not None and prev != r.inside:
                exp[(r.partition, r.offset)] = "enter" if r.inside else "exit"
            prev = r.inside
    got = {(r.partition, r.offset): r.event for r in topic.entry_exit_events(spark, tables).collect()}
    assert got == exp


def test_conflicting_positions(spark, tables, parsed):
    rows = parsed[parsed.icao24.notna() & parsed.timestamp.notna() & parsed.latitude.notna()
                  & parsed.longitude.notna()]
    rows = rows[~rows.latitude.astype(float).isna() & ~rows.longitude.astype(float).isna()]
    exp = {}
    for (i, t), g in rows.groupby(["icao24", "timestamp"]):
        n_pos = len({(np.float32(a), np.float32(b)) for a, b in zip(g.latitude, g.longitude)})
        if n_pos > 1:
            exp[(i, int(t))] = (len(g), n_pos)
    got = {(r.icao24, r.timestamp): (r.n_reports, r.n_positions)
           for r in topic.conflicting_positions(spark, tables).collect()}
    assert got == exp


def test_heavy_hitters_bounds(spark, tables, messages):
    day = messages.timestamp.dt.tz_convert("UTC").dt.date
    totals = day.value_counts()
    keys = messages.key.map(lambda k: None if k is None else bytes(k).decode("utf-8", "replace"))
    counts = pd.DataFrame({"day": day, "key": keys}).dropna().value_counts()
    got = {(r.day, r.key): r.n_est for r in topic.heavy_hitter_aircraft(spark, tables).collect()}
    for (d, k), n in counts.items():
        share = n / totals[d]
        if share >= 0.01:
            assert abs(got[(d, k)] - n) <= 0.01 * n
        if share < 0.005:
            assert (d, k) not in got


def test_upsert_active_last_arrival_wins(spark, tables, parsed):
    state = pd.read_parquet(os.path.join(tables, "active_flights.parquet"))
    fenced = parsed[[pyref.in_box(a, b) for a, b in zip(parsed.latitude, parsed.longitude)]]
    fenced = _arrival_sorted(fenced[fenced.icao24.notna()])
    last = fenced.groupby("icao24").tail(1).set_index("icao24")
    got = {r.icao24: r for r in topic.upsert_active(spark, tables).collect()}
    assert set(got) == set(state.icao24) | set(last.index)
    for icao, r in last.iterrows():
        assert got[icao].updated_at.timestamp() == r.timestamp
        assert got[icao].callsign == r.callsign
