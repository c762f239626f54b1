"""Stored summaries of distinct aircraft, regions of any shape, and a topic that grows with every landing."""

import os
import random
import time
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest

from flightfold.operators import ingest, sketches
from flightfold.operators.regions import in_regions
from flightfold.plans import jobs, snapshots, streams
from flightfold.session import run_dir
from flightfold.sources.messages import read_message_stream, snapshot_stream
from flightfold.sources.store import TableStore
from flightfold.sources.tables import read_history
from flightfold.streaming.ingest import IngestJob
from flightfold.streaming.publishing import SnapshotPublisher
from tests.test_streaming import rowset

AS_OF = datetime(2024, 3, 8, tzinfo=timezone.utc)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_aircraft_of_any_period(spark, data_root, name):
    folder = os.path.join(data_root, name)
    store = TableStore(spark, run_dir(spark, "periods"))
    found = {(r.first_day, r.last_day): r.n_aircraft_est for r in jobs.aircraft_in_any_period(spark, folder, store).collect()}
    logs = pd.read_parquet(os.path.join(folder, "flight_logs.parquet")).dropna(subset=["created_at"])
    day = logs.created_at.dt.tz_convert("UTC").dt.date if logs.created_at.dt.tz else logs.created_at.dt.date
    days = sorted(set(day))
    exact = {(a, b): logs.icao24[(day >= a) & (day <= b)].nunique() for a in days for b in days if a <= b}
    assert found.keys() == exact.keys() and all(abs(found[x] - exact[x]) <= 0.05 * exact[x] for x in exact)
    # A second run over what retention has left gives the same answers.
    left = read_history(spark, folder).where("created_at >= '2024-03-05 10:30:00'")
    again = sketches.aircraft_by_period(jobs.summarise_aircraft(store, left))
    assert {(r.first_day, r.last_day): r.n_aircraft_est for r in again.collect()} == found
    summaries = store.read("aircraft_hours", sketches.SKETCH_SCHEMA)
    start = datetime(2024, 3, 6, 5, tzinfo=timezone.utc)
    hours = logs.icao24[(logs.created_at >= pd.Timestamp(start)) & (logs.created_at < pd.Timestamp(start + timedelta(hours=7)))].nunique()
    assert sketches.aircraft_between(summaries, start, start + timedelta(hours=7)) == pytest.approx(hours, rel=0.05)
    assert sketches.aircraft_between(summaries, AS_OF + timedelta(days=9), AS_OF + timedelta(days=10)) == 0


def test_regions_contain_their_edges(spark):
    """Made-up shapes: a star with a notch, a thin wedge and a square around the meridian of 0 degrees."""
    regions = {"notch": [(0, 0), (4, 0), (2, 1.5), (4, 3), (0, 3)], "wedge": [(0, 0), (0.25, 4), (0, 4)], "square": [(-1, -1), (-1, 1), (1, 1), (1, -1)]}
    rng = random.Random(5)
    points = [(y / 8, x / 8) for y in range(-10, 36) for x in range(-10, 36)] + [(rng.uniform(-1, 5), rng.uniform(-1, 5)) for _ in range(500)]

    def inside(corners, y, x):
        crossed = False
        for (y1, x1), (y2, x2) in zip(corners, corners[1:] + corners[:1]):
            side = (x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)
            if side == 0 and min(y1, y2) <= y <= max(y1, y2) and min(x1, x2) <= x <= max(x1, x2):
                return True
            if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
                crossed = not crossed
        return crossed

    expected = sorted((region, i) for region, corners in regions.items() for i, (y, x) in enumerate(points) if inside(corners, y, x))
    rows = [(i, float(y), float(x)) for i, (y, x) in enumerate(points)] + [(-1, None, 1.0), (-2, float("nan"), 1.0)]
    frame = spark.createDataFrame(rows, "i int, latitude double, longitude double")
    assert sorted((r.region, r.i) for r in in_regions(frame, regions).collect()) == expected
    turned = {region: corners[2:][::-1] + corners[:2][::-1] for region, corners in regions.items()}
    assert sorted((r.region, r.i) for r in in_regions(frame, turned, size=3.0).collect()) == expected


def test_a_topic_that_grows(spark, tables, tmp_path):
    landed = pd.read_parquet(os.path.join(tables, "snapshots.parquet")).sort_values("time", kind="mergesort")
    polls = landed.time.drop_duplicates().tolist()
    cuts = [polls[0], polls[len(polls) // 3], polls[len(polls) // 3 + 1], polls[len(polls) // 2], polls[-1] + 1]
    folder = tmp_path / "snapshots.parquet"
    folder.mkdir()

    def land(i):
        path = folder / f"part-{i}.parquet"
        landed[(landed.time >= cuts[i]) & (landed.time < cuts[i + 1])].to_parquet(path, index=False)
        os.utime(path, (time.time() + i, time.time() + i))

    publisher = SnapshotPublisher(TableStore(spark, run_dir(spark, "topic")))
    land(0), land(1)
    publisher.run(snapshot_stream(spark, str(tmp_path), 1))
    before = rowset(publisher.messages())
    publisher.publish(spark.read.parquet(str(folder / "part-1.parquet")), 1)  # a replay of a finished batch
    assert rowset(publisher.messages()) == before
    land(2), land(3)
    later = SnapshotPublisher(publisher.store)
    later.run(snapshot_stream(spark, str(tmp_path)))
    after = later.messages()
    assert set(before) <= set(rowset(after))
    table = after.toPandas().sort_values(["partition", "offset"])
    for _, own in table.groupby("partition"):
        assert own.offset.tolist() == list(range(len(own))) and own.time.is_monotonic_increasing
    assert table.groupby("key", dropna=False).partition.nunique().max() == 1
    columns = ["time", "pos", "key", "value"]
    expected = rowset(snapshots.publish_snapshots(spark, tables).select(*columns))
    assert rowset(after.selectExpr("time", "pos", "string(key)", "string(value)")) == expected
    assert rowset(streams.publish_snapshot_stream(spark, tables).select(*columns)) == expected
    job = IngestJob(TableStore(spark, run_dir(spark, "from-topic")), clock=lambda: AS_OF)
    job.run(read_message_stream(spark, later.path))
    assert job.history().count() == ingest.geofence(snapshots.snapshot_reports(spark, tables)).count()
