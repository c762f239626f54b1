import pytest
"""Edge cases of state merges, expiry, retention and the daily rollup, on hand-written rows."""

import os
from datetime import date, datetime, timedelta, timezone

import pandas as pd
from pyspark.sql import functions as F

from flightfold.config import DAILY_STATS_SCHEMA, HISTORY_SCHEMA, STATE_SCHEMA
from flightfold.operators import history as hist
from flightfold.operators import maintenance as mt
from flightfold.operators import state as st
from flightfold.plans import jobs, snapshots
from flightfold.session import run_dir
from flightfold.sources.store import TableStore

AS_OF = datetime(2024, 1, 6, tzinfo=timezone.utc)


def ts(**kw):
    return (AS_OF + timedelta(**kw)).replace(tzinfo=None)


def batch_rows(spark, rows):
    ddl = ("icao24 string, callsign string, lat float, lon float, velocity float, altitude float, "
           "airline string, updated_at timestamp, arrival timestamp, topic string, partition int, "
           "offset long")
    return spark.createDataFrame(rows, ddl)


def state_rows(spark, rows):
    return spark.createDataFrame(rows, STATE_SCHEMA)


def test_upsert_last_arrival_whole_row(spark):
    stored = state_rows(spark, [("a", "KAL1", 35.0, 127.0, 200.0, 9000.0, "Korean Air", ts(hours=-1)),
                                ("b", "JNA2", 36.0, 128.0, 210.0, 8000.0, "Jin Air", ts(hours=-1))])
    batch = batch_rows(spark, [
        ("a", "KAL1", 35.5, 127.5, 205.0, None, "Korean Air", ts(minutes=-5), ts(minutes=-5), "t", 0, 10),
        ("a", "KAL1", 35.1, 127.1, 201.0, 9100.0, "Korean Air", ts(minutes=-30), ts(minutes=-4), "t", 0, 11),
        ("c", None, 34.0, 126.0, None, None, "Unknown", ts(minutes=-1), ts(minutes=-1), "t", 1, 5),
        (None, "X1", 34.0, 126.0, None, None, "X1", ts(minutes=-1), ts(minutes=-1), "t", 1, 6),
    ])
    by_arrival = {r.icao24: r for r in st.upsert_active(stored, batch).collect()}
    assert set(by_arrival) == {"a", "b", "c"}
    assert by_arrival["a"].lon == 127.1 or by_arrival["a"].velocity == 201.0
    assert by_arrival["a"].altitude == 9100.0
    assert by_arrival["b"].callsign == "JNA2"
    by_event = {r.icao24: r for r in st.upsert_active(stored, batch, order="event_time").collect()}
    assert by_event["a"].lat == 35.5 and by_event["a"].velocity == 205.0 and by_event["a"].altitude is None


def test_expiry_bounds(spark):
    rows = [("a", None, 1.0, 1.0, None, None, None, ts(hours=-2)),
            ("b", None, 1.0, 1.0, None, None, None, ts(hours=-2, seconds=-1)),
            ("c", None, 1.0, 1.0, None, None, None, None),
            ("d", None, 1.0, 1.0, None, None, None, ts(minutes=5))]
    kept = {r.icao24 for r in st.expire_active(state_rows(spark, rows), AS_OF).collect()}
    assert kept == {"a", "c", "d"}


def history_rows(spark, rows):
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def test_retention_and_daily_summary(spark):
    rows = [(1, "a", "K1", 35.0, 127.0, 1.0, 100.0, "X", ts(days=-3)),
            (2, "a", "K1", 35.0, 127.0, 1.0, None, "X", ts(days=-3, seconds=-1)),
            (3, "a", "K1", 35.0, 127.0, 1.0, 300.0, "X", None),
            (4, "b", "K2", 35.0, 127.0, 1.0, 100.0, "X", ts(days=-1, hours=3)),
            (5, "b", "K2", 35.0, 127.0, 1.0, None, "X", ts(days=-1, hours=4)),
            (6, "b", "K2", 35.0, 127.0, 1.0, 300.0, "X", ts(days=-1, hours=5))]
    logs = history_rows(spark, rows)
    kept = {r.id for r in mt.retain_history(logs, AS_OF).collect()}
    assert kept == {1, 3, 4, 5, 6}
    day = hist.daily_summary(logs, date(2024, 1, 5)).collect()
    assert [tuple(r) for r in day] == [(date(2024, 1, 5), 3, 200.0)]
    empty = hist.daily_summary(logs, date(2023, 1, 1)).collect()
    assert [tuple(r) for r in empty] == [(date(2023, 1, 1), 0, None)]


def test_daily_stats_upsert_keeps_created_at(spark):
    created = datetime(2024, 1, 5, 0, 0, 7)
    stats = spark.createDataFrame([(date(2024, 1, 5), 10, 5.0, created),
                                   (date(2024, 1, 4), 3, 1.0, created)], DAILY_STATS_SCHEMA)
    new = spark.createDataFrame([(date(2024, 1, 5), 0, None)],
                                "summary_date date, total_flights long, avg_altitude double")
    out = {r.summary_date: r for r in mt.upsert_daily_stats(stats, new, AS_OF).collect()}
    assert (out[date(2024, 1, 5)].total_flights, out[date(2024, 1, 5)].avg_altitude) == (0, None)
    assert out[date(2024, 1, 5)].created_at == created and out[date(2024, 1, 4)].total_flights == 3


def test_jobs_rerun_change_nothing(spark, tables):
    store = TableStore(spark, run_dir(spark, "rerun"))
    first = sorted(map(tuple, jobs.daily_stats_job(spark, tables, store=store).collect()))
    second = sorted(map(tuple, jobs.daily_stats_job(spark, tables, store=store).collect()))
    assert first == second
    removed = jobs.cleanup_history
    jobs.log_cleanup_job(spark, tables, store=store)
    again = removed(store, jobs.analysis_time(spark))
    assert again.n_removed == 0
    full = pd.read_parquet(os.path.join(tables, "flight_logs.parquet"))
    cutoff = pd.Timestamp("2024-03-05", tz="UTC")
    kept = jobs.log_cleanup_job(spark, tables, store=store).count()
    assert kept == int((full.created_at.isna() | (full.created_at >= cutoff)).sum())


def test_partition_history_round_trip(spark, tables):
    out = run_dir(spark, "by-day")
    once = jobs.partition_history_by_day(spark, tables, target=out).count()
    twice = jobs.partition_history_by_day(spark, tables, target=out)
    assert once == twice.count() == pd.read_parquet(
        os.path.join(tables, "flight_logs.parquet")).shape[0]
    assert twice.where(F.col("log_date").isNull()).count() == \
        twice.where(F.col("created_at").isNull()).count()


def test_publish_law(spark, tables):
    from flightfold.operators import ingest
    published = snapshots.publish_snapshots(spark, tables)
    msgs = published.select(F.col("value").cast("binary").alias("value"), F.lit("t").alias("topic"),
                            F.col("pos").alias("partition"), F.col("time").alias("offset"),
                            F.current_timestamp().alias("timestamp"))
    back = ingest.parse_reports(msgs).select(
        F.col("offset").alias("timestamp_key"), F.col("partition").alias("pos"), "timestamp", "icao24",
        "callsign", "country", "longitude", "latitude", "altitude", "velocity")
    expected = snapshots.snapshot_reports(spark, tables)
    assert sorted(map(str, back.drop("timestamp_key").collect())) == \
        sorted(map(str, expected.select("pos", "timestamp", "icao24", "callsign", "country", "longitude",
                                        "latitude", "altitude", "velocity").collect()))


def test_callsign_cleaning_matches_python_strip(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = {r.raw_callsign: r.cleaned for r in snapshots.callsign_cleaning(spark, folder).collect()}
    assert got and all(v == k.strip() for k, v in got.items())


def test_published_snapshots_feed_the_ingest(spark, tables):
    from flightfold.operators import ingest
    from flightfold.sources.messages import read_message_stream
    from flightfold.streaming.ingest import IngestJob
    out = run_dir(spark, "published")
    snapshots.publish_snapshots(spark, tables, target=out)
    published = spark.read.parquet(out)
    assert published.select("partition", "offset").distinct().count() == published.count()
    job = IngestJob(TableStore(spark, run_dir(spark, "from-snapshots")), clock=lambda: AS_OF)
    job.run(read_message_stream(spark, out))
    reports = ingest.geofence(ingest.snapshot_reports(
        spark.read.parquet(os.path.join(tables, "snapshots.parquet"))))
    assert job.history().count() == reports.count()


def test_select_values_rules(spark):
    df = spark.createDataFrame([("T'way Air",), ("Jin Air",), (None,), ("",)], "airline string")
    assert hist.select_values(df, "airline", []).count() == 0
    assert hist.select_values(df, "airline", None).count() == 3
    assert [r[0] for r in hist.select_values(df, "airline", ["T'way Air"]).collect()] == ["T'way Air"]


def test_hourly_top_airline_ties_to_lower_name(spark):
    rows = [(i, "a", "K", 35.0, 127.0, 100.0, 1.0, name, ts(hours=-5, minutes=i))
            for i, name in enumerate(["Jin Air", "Air Busan", "Jin Air", "Air Busan", None, None, None])]
    out = hist.hourly_stats(history_rows(spark, rows)).collect()
    assert [(r.total_flights, r.top_airline) for r in out] == [(7, "Air Busan")]


def test_empty_batch_writes_nothing(spark):
    from flightfold.streaming.ingest import IngestJob
    from flightfold.config import MESSAGE_SCHEMA
    store = TableStore(spark, run_dir(spark, "empty"))
    job = IngestJob(store, clock=lambda: AS_OF)
    job.process_batch(spark.createDataFrame([], MESSAGE_SCHEMA), 0)
    assert job.batch_counts().count() == 0 and job.history().count() == 0
    assert store.versions("active_flights") == []


def test_dashboards_read_the_ingest_store(spark, tables):
    from flightfold.plans import dashboard, streams
    from flightfold.session import analysis_time
    job = streams.run_ingest(spark, tables)
    store_dir = job.store.root
    as_of = analysis_time(spark)
    expected_live = dashboard.live_positions(job.state(as_of), as_of)
    assert sorted(map(tuple, dashboard.live_by_speed(spark, store_dir).drop("speed_band").collect())) == \
        sorted(map(tuple, expected_live.collect()))
    points = dashboard.trajectory(spark, store_dir)
    plan = points._jdf.queryExecution().executedPlan().toString()
    assert "log_date" in plan and "PartitionFilters: [isnotnull(log_date" in plan
    assert points.count() == job.history().where(
        "created_at BETWEEN '2024-03-07 23:00:00' AND '2024-03-08 00:00:00' "
        "AND airline IS NOT NULL AND callsign IS NOT NULL").count()


def test_jobs_on_a_store_of_their_own(spark, tables):
    from flightfold.plans import streams
    job = streams.run_ingest(spark, tables)
    root = job.store.root
    stats = jobs.daily_stats_job(spark, root, store=job.store).collect()
    assert [r.summary_date for r in stats] == [date(2024, 3, 7)]
    expected = hist.daily_summary(job.history(), date(2024, 3, 7)).first()
    assert stats[0].total_flights == expected.total_flights
    assert jobs.daily_stats_job(spark, root, store=job.store).count() == 1


def test_cleanup_of_an_empty_history(spark):
    from flightfold.sources.store import create_tables
    store = TableStore(spark, run_dir(spark, "empty-history"))
    create_tables(store)
    result = jobs.cleanup_history(store, AS_OF)
    assert result.n_removed == 0 and store.read("flight_logs", jobs.PARTITIONED_HISTORY_SCHEMA).count() == 0


def test_a_large_date_is_written_by_many_tasks(spark, tmp_path):
    from flightfold.plans.jobs import write_history_by_day
    name, size = "spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k"
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        rows = spark.range(0, 200_000, 1, 8).selectExpr("id", "timestamp '2024-03-01 10:00:00' as created_at", "sha2(string(id), 256) as icao24")
        write_history_by_day(rows, str(tmp_path / "history"))
    finally:
        spark.conf.set(name, before)
    files = [f for f in (tmp_path / "history" / "log_date=2024-03-01").iterdir() if f.suffix == ".parquet"]
    assert len(files) > 1


def test_visits_are_split_by_fractions_of_a_second(spark):
    from flightfold.operators.tracks import box_visits
    rows = spark.sql("""select 'a' as icao24, explode(array(timestamp '2024-03-01 10:00:00', timestamp '2024-03-01 12:00:00.8')) as created_at""")
    assert box_visits(rows).count() == 2


def test_only_decimal_text_is_a_number(spark):
    from flightfold.operators.ingest import snapshot_reports
    texts = ["36.1", " 7 ", "-1e2", "NaN", "36.1d", "36.1f", "0x1p3", "x", None]
    states = [["abc123", None, None, None, None, "1", text, None, None, None] for text in texts]
    rows = snapshot_reports(spark.createDataFrame([(1, states)], "time long, states array<array<string>>")).orderBy("pos").collect()
    found = [row.latitude for row in rows]
    assert found[:1] == [pytest.approx(36.1)] and found[1:3] == [7.0, -100.0] and found[3] != found[3] and found[4:] == [None] * 5
