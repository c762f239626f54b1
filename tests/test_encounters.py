"""Close encounters against a comparison of all pairs, on made-up reports at awkward places and times."""

import random
from datetime import datetime, timedelta, timezone
from math import asin, cos, radians, sin, sqrt

import pytest

from flightfold.operators.encounters import close_encounters

START = datetime(2024, 3, 1, 23, 59, 40, tzinfo=timezone.utc)


def km(a, b):
    x, y = radians(b[3] - a[3]), radians(b[4] - a[4])
    return 2 * 6371.0 * asin(sqrt(min(1.0, sin(x / 2) ** 2 + cos(radians(a[3])) * cos(radians(b[3])) * sin(y / 2) ** 2)))


@pytest.mark.parametrize("crowded", [2000, 5])
def test_equals_all_pairs(spark, crowded):
    rng = random.Random(3)
    rows = []
    for lat, lon in [(36.0, 128.0), (0.0, 180.0), (89.99, 10.0), (-89.95, -170.0), (70.0, -180.0), (0.0, 0.0)]:
        for _ in range(45):
            place = lat + rng.uniform(-0.1, 0.1), lon + rng.uniform(-0.15, 0.15) / max(0.01, cos(radians(lat)))
            place = min(90.0, max(-90.0, place[0])), (place[1] + 180) % 360 - 180
            rows.append((rng.choice(["000000", "000000", "", *(f"{i:06x}" for i in range(12))]), START + timedelta(seconds=rng.choice([0, 5, 14.5, 15, 19.9, 20, 35.000001])),
                         float(rng.choice([0, 290, 300, 600, 1200, 1500])), *place))
    expected = {}
    for a in rows:
        for b in rows:
            if a[0] < b[0] and abs((a[1] - b[1]).total_seconds()) <= 15 and abs(a[2] - b[2]) <= 300 and km(a, b) <= 9.26:
                at = max(a[1], b[1])
                first, least = expected.get((a[0], b[0], at.date()), (at, 99.0))
                expected[a[0], b[0], at.date()] = min(first, at), min(least, km(a, b))
    odd = [(None, START, 0.0, 36.0, 128.0), ("a", None, 0.0, 36.0, 128.0), ("a", START, None, 36.0, 128.0), ("a", START, float("nan"), 36.0, 128.0)]
    frame = spark.createDataFrame(rows + rows[:50] + odd, "icao24 string, created_at timestamp, altitude double, lat double, lon double").repartition(4)
    found = {(r.icao24_a, r.icao24_b, r.day): (r.first_at.replace(tzinfo=timezone.utc), r.min_distance_km) for r in close_encounters(frame, crowded=crowded).collect()}
    assert len(expected) > 50 and {day for _, _, day in expected} == {START.date(), START.date() + timedelta(days=1)}
    assert {key: first for key, (first, _) in found.items()} == {key: first for key, (first, _) in expected.items()}
    assert all(least == pytest.approx(expected[key][1], abs=1e-9) for key, (_, least) in found.items())


def test_plan_joins_cells(spark, tables):
    from flightfold.plans.history import close_encounters as query
    plan = query(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
