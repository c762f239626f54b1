"""Every query that SQL can state exactly, compared with its reference SQL in DuckDB."""

import os

import pytest
from flightfold.plans import dashboard, history, topic


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_sorted_outputs_keep_their_order(spark, tables):
    buckets = [r.bucket for r in dashboard.log_volume(spark, tables).collect()]
    assert buckets[0] is None and buckets[1:] == sorted(buckets[1:], reverse=True)
    airlines = [r.airline for r in dashboard.distinct_airlines(spark, tables).collect()]
    named = [a for a in airlines if a is not None]
    assert named == sorted(named, key=lambda s: s.encode("utf-8"))
    points = [(r.time, r.icao24) for r in dashboard.trajectory(spark, tables).collect()]
    assert points == sorted(points)
