"""History and snapshot queries without exact SQL, checked by brute force."""

import collections
import math
import os

import numpy as np
import pandas as pd
import pytest

from flightfold.plans import history, snapshots, topic
from tests import pyref


@pytest.fixture(scope="module")
def logs(tables):
    return pd.read_parquet(os.path.join(tables, "flight_logs.parquet"))


def test_quantiles_within_rank_tolerance(spark, tables, logs):
    got = {r.airline: r for r in history.approx_altitude_quantiles(spark, tables).collect()}
    rows = logs[logs.airline.notna() & logs.altitude.notna()]
    assert set(got) == set(rows.airline)
    for airline, g in rows.groupby("airline"):
        values = np.sort(g.altitude.to_numpy(dtype="float32"))
        n = len(values)
        assert got[airline].n_values == n
        for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = math.ceil(p * n)
            est = np.float32(got[airline][name])
            lo = np.searchsorted(values, est, "left") + 1
            hi = np.searchsorted(values, est, "right")
            assert hi >= lo and lo <= exact + 0.01 * n and hi >= exact - 0.01 * n


def test_approx_hourly_within_five_percent(spark, tables):
    exact = {r.hour: r.n_aircraft for r in history.hourly_active_aircraft(spark, tables).collect()}
    approx = {r.hour: r.n_aircraft_est for r in history.approx_hourly_aircraft(spark, tables).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[h] - n) <= 0.05 * n for h, n in exact.items())


def test_aircraft_paths(spark, tables, logs):
    lo, hi = pd.Timestamp("2024-03-07 23:00", tz="UTC"), pd.Timestamp("2024-03-08 00:00", tz="UTC")
    rows = logs[logs.icao24.notna() & logs.created_at.between(lo, hi)].sort_values(["created_at", "id"])
    got = {r.icao24: r for r in history.aircraft_paths(spark, tables).collect()}
    assert set(got) == set(rows.icao24)
    for icao, g in rows.groupby("icao24"):
        assert got[icao].n_points == len(g)
        assert [p.lat for p in got[icao].path] == [float(np.float32(v)) for v in g.lat]


def test_callsign_groups_union_find(spark, tables, logs):
    ok = logs.icao24.notna() & (logs.icao24 != "") & logs.callsign.notna() & (logs.callsign != "")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, c in zip(logs.icao24[ok], logs.callsign[ok]):
        ra, rc = find(("id", a)), find(("cs", c))
        if ra != rc:
            parent[ra] = rc
    members = collections.defaultdict(set)
    for a in logs.icao24[ok]:
        members[find(("id", a))].add(a)
    exp = {a: (min(m), len(m)) for m in members.values() for a in m}
    got = {r.icao24: (r.group_id, r.group_size)
           for r in history.callsign_aircraft_groups(spark, tables).collect()}
    assert got == exp


def test_reports_by_country_and_delay(spark, tables):
    msgs = pd.read_parquet(os.path.join(tables, "messages.parquet"))
    parsed = pyref.parsed_frame(msgs)
    fenced = parsed[[pyref.in_box(a, b) for a, b in zip(parsed.latitude, parsed.longitude)]]
    counts, aircraft = collections.Counter(), collections.defaultdict(set)
    for rec in fenced.to_dict("records"):
        counts[rec["country"]] += 1
        if rec["icao24"] is not None:
            aircraft[rec["country"]].add(rec["icao24"])
    exp = {c: (n, len(aircraft[c])) for c, n in counts.items()}
    got = {r.country: (r.n_reports, r.n_aircraft) for r in topic.reports_by_country(spark, tables).collect()}
    assert got == exp
    timed = parsed[parsed.timestamp.notna()].copy()
    arrival = pd.to_datetime(timed.arrival, utc=True)
    arrival_s = (arrival - pd.Timestamp(0, tz="UTC")).dt.total_seconds()
    timed["delay"] = arrival_s - timed.timestamp.astype("float64")
    timed["hour"] = arrival.dt.floor("h").dt.tz_localize(None)
    want = timed.groupby("hour").delay.agg(["count", "mean", "max"])
    rows = {r.hour: r for r in topic.ingest_delay_by_hour(spark, tables).collect()}
    assert len(rows) == len(want)
    for hour, w in want.iterrows():
        r = rows[hour.to_pydatetime()]
        assert r.n_messages == w["count"] and math.isclose(r.avg_delay_s, w["mean"], rel_tol=1e-6, abs_tol=1e-3)


def test_snapshot_reports_and_box_counts(spark, data_root):
    folder = os.path.join(data_root, "odd")
    snaps = pd.read_parquet(os.path.join(folder, "snapshots.parquet"))

    def num(v, i):
        if i >= len(v) or v[i] is None:
            return None
        try:
            return float(np.float32(float(v[i])))
        except ValueError:
            return None

    exp_rows, exp_box = [], collections.Counter()
    for t, states in zip(snaps.time, snaps.states):
        for pos, v in enumerate(states if states is not None else []):
            if v is None or len(v) == 0 or v[0] is None or v[0] == "":
                continue
            lat, lon = num(v, 6), num(v, 5)
            exp_rows.append((int(t), pos, v[0], lat, lon))
            exp_box[int(t)] += pyref.in_box(lat, lon)
    got = snapshots.snapshot_reports(spark, folder).collect()

    def same(a, b):
        return a == b or (isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b))

    got_rows = sorted((r.timestamp, r.pos, r.icao24, r.latitude, r.longitude) for r in got)
    assert len(got_rows) == len(exp_rows)
    for g, e in zip(got_rows, sorted(exp_rows, key=lambda x: (x[0], x[1], x[2]))):
        assert all(same(a, b) for a, b in zip(g, e))
    box = {r.time: r.n_in_box for r in snapshots.snapshot_box_counts(spark, folder).collect()}
    assert all(box[t] == n for t, n in exp_box.items())
