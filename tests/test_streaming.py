"""Streams over many micro-batches equal the batch result, also across a restart and a replay."""

import json
import os
import shutil
import subprocess
import sys
import time
from datetime import timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from flightfold.operators import ingest, state, tracks
from flightfold.operators.history import log_volume
from flightfold.plans import streams, topic
from flightfold.session import analysis_time, run_dir
from flightfold.sources.messages import read_message_stream, topic_stream
from flightfold.sources.store import TableStore
from flightfold.sources.tables import read_messages, read_state
from flightfold.streaming import stateful
from flightfold.streaming.ingest import IngestJob

N_FILES = 6


def land_in_files(src_tables, dest, n_files=N_FILES, first=None):
    """Copy the topic into arrival-ordered files (and the state table) under ``dest``."""
    msgs = pd.read_parquet(os.path.join(src_tables, "messages.parquet"))
    msgs = msgs.sort_values(["timestamp", "topic", "partition", "offset"], kind="mergesort")
    folder = os.path.join(dest, "messages.parquet")
    os.makedirs(folder, exist_ok=True)
    size = -(-len(msgs) // n_files)
    parts = [msgs.iloc[i * size:(i + 1) * size] for i in range(n_files)]
    for i, part in enumerate(parts[:first] if first else parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        part.to_parquet(path, index=False)
        os.utime(path, (time.time() + i, time.time() + i))
    shutil.copy(os.path.join(src_tables, "active_flights.parquet"), dest)
    return parts


def add_remaining(parts, dest, start):
    folder = os.path.join(dest, "messages.parquet")
    for i in range(start, len(parts)):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        parts[i].to_parquet(path, index=False)
        os.utime(path, (time.time() + 10 + i, time.time() + 10 + i))


@pytest.fixture(scope="module")
def landed(tables, tmp_path_factory):
    dest = str(tmp_path_factory.mktemp("landed"))
    land_in_files(tables, dest)
    return dest


def keys(df, cols=("topic", "partition", "offset")):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def rowset(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_ingest_stream_equals_batch(spark, tables, landed):
    as_of = analysis_time(spark)
    job = streams.run_ingest(spark, landed, max_per_trigger=1)
    counts = job.batch_counts().collect()
    assert len(counts) == N_FILES
    history = job.history()
    batch = ingest.enriched_from_messages(read_messages(spark, tables))
    assert keys(history) == keys(batch)
    assert history.select("id").distinct().count() == history.count()
    expected = state.expire_active(state.upsert_active(read_state(spark, tables), batch), as_of)
    assert rowset(job.state(as_of)) == rowset(expected.select(*state.STATE_COLUMNS))
    assert sum(r.n_rows for r in counts) == history.count()


def test_ingest_restart_and_replay(spark, tables, tmp_path):
    dest = str(tmp_path)
    parts = land_in_files(tables, dest, first=3)
    as_of = analysis_time(spark)
    store = TableStore(spark, run_dir(spark, "restart"))
    first = IngestJob(store, clock=lambda: as_of)
    first.seed_state(read_state(spark, dest))
    first.run(topic_stream(spark, dest, 1))
    add_remaining(parts, dest, 3)
    second = IngestJob(store, clock=lambda: as_of)
    second.run(topic_stream(spark, dest, 1))
    batch = ingest.enriched_from_messages(read_messages(spark, tables))
    assert keys(second.history()) == keys(batch)
    # Replaying an already committed batch id rewrites its own output only.
    replay = spark.read.parquet(os.path.join(dest, "messages.parquet", "part-001.parquet"))
    second.process_batch(replay.select(*read_messages(spark, tables).columns), 1)
    assert keys(second.history()) == keys(batch)
    expected = state.expire_active(state.upsert_active(read_state(spark, tables), batch), as_of)
    assert rowset(second.state(as_of)) == rowset(expected.select(*state.STATE_COLUMNS))


def test_latest_positions_do_not_depend_on_batch_order(spark, tables):
    as_of = analysis_time(spark)
    messages = read_messages(spark, tables)
    seed = read_state(spark, tables)
    expected = state.expire_active(state.upsert_active(seed, ingest.enriched_from_messages(messages)), as_of)
    times = messages.selectExpr("percentile(unix_micros(timestamp), array(0.5, 0.98)) as p").first().p
    micros = F.unix_micros("timestamp")
    parts = [messages.where(micros > times[1]), messages.where((micros > times[0]) & (micros <= times[1])),
             messages.where(micros <= times[0])]
    job = IngestJob(TableStore(spark, run_dir(spark, "newest-first")), clock=lambda: as_of)
    job.seed_state(seed)
    for i, part in enumerate(parts):
        if i == 2:  # a restart
            job = IngestJob(job.store, clock=lambda: as_of)
        job.process_batch(part, i)
    assert rowset(job.state(as_of)) == rowset(expected.select(*state.STATE_COLUMNS))


def test_ids_are_unique_across_topics(spark, tables):
    as_of = analysis_time(spark)
    one = ingest.geofence(ingest.parse_reports(read_messages(spark, tables))).select("topic", "partition", "offset").limit(1)
    message = read_messages(spark, tables).join(one, ["topic", "partition", "offset"]).select(*read_messages(spark, tables).columns)
    # Made-up topic names: the same message in a hundred topics.
    many = message.withColumn("topic", F.explode(F.transform(F.sequence(F.lit(0), F.lit(99)), lambda i: F.format_string("feed-%02d", i))))
    job = IngestJob(TableStore(spark, run_dir(spark, "topics")), clock=lambda: as_of)
    job.process_batch(many.where("topic >= 'feed-50'"), 0)
    job.process_batch(many, 1)
    ids = {(r.topic, r.id) for r in job.history().collect()}
    assert len(ids) == len({id for _, id in ids}) == 100
    IngestJob(job.store, clock=lambda: as_of).process_batch(many, 1)
    assert {(r.topic, r.id) for r in job.history().collect()} == ids


def test_stream_enriched_and_tap(spark, tables, landed):
    assert keys(streams.stream_enriched(spark, landed, 1)) == keys(topic.enriched_reports(spark, tables))
    assert streams.message_debug_tap(spark, landed, 1).count() == read_messages(spark, tables).count()


def test_running_aggregates(spark, tables, landed):
    enriched = ingest.enriched_from_messages(read_messages(spark, tables))
    assert rowset(streams.stream_log_volume(spark, landed, 1)) == \
        rowset(log_volume(enriched.select("created_at")))
    daily = enriched.where(F.col("created_at").isNotNull()).groupBy(
        F.to_date("created_at").alias("summary_date")).agg(
        F.count(F.lit(1)).alias("total_flights"), F.avg("altitude").alias("avg_altitude"))
    got = {r.summary_date: (r.total_flights, round(r.avg_altitude or 0, 6))
           for r in streams.stream_daily_stats(spark, landed, 1).collect()}
    exp = {r.summary_date: (r.total_flights, round(r.avg_altitude or 0, 6)) for r in daily.collect()}
    assert got == exp


def test_stream_dedup_keeps_first_arrival(spark, tables, landed):
    msgs = pd.read_parquet(os.path.join(tables, "messages.parquet"))
    msgs = msgs.sort_values(["timestamp", "topic", "partition", "offset"], kind="mergesort")
    first = msgs.assign(k=msgs.key.map(lambda b: b if b is None else bytes(b)),
                        v=msgs.value.map(lambda b: b if b is None else bytes(b)))
    first = first.drop_duplicates(["k", "v"], keep="first")
    got = sorted(tuple(r) for r in streams.stream_dedup_messages(spark, landed, 1)
                 .select("partition", "offset").collect())
    assert got == sorted(zip(first.partition, first.offset))


def test_stream_box_entries_equal_arrival_order_batch(spark, tables, landed):
    batch = tracks.box_transitions(ingest.parse_reports(read_messages(spark, tables)), by="arrival")
    got = streams.stream_box_entries(spark, landed, 1)
    assert rowset(got.select("partition", "offset", "event")) == \
        rowset(batch.select("partition", "offset", "event"))


def test_stream_active_state_equals_batch(spark, tables, landed):
    as_of = analysis_time(spark)
    batch = ingest.enriched_from_messages(read_messages(spark, tables))
    empty = spark.createDataFrame([], read_state(spark, tables).schema)
    expected = state.expire_active(state.upsert_active(empty, batch), as_of)
    got = streams.stream_active_state(spark, landed, max_per_trigger=1)
    assert rowset(got) == rowset(expected.select(*state.STATE_COLUMNS))


def test_expired_aircraft_leave_the_state_and_late_reports_do_not_replace_them(spark, tables, tmp_path):
    now = time.time()
    schema = read_messages(spark, tables).schema

    def land(number, rows):
        """Made-up reports: (icao24, callsign, seconds from now of the report, seconds from now of its arrival)."""
        values = [json.dumps({"icao24": i, "callsign": name, "latitude": 36.0, "longitude": 128.0, "timestamp": int(now + reported)}).encode()
                  for i, name, reported, _ in rows]
        frame = pd.DataFrame({"key": None, "value": values, "topic": "made-up", "partition": 0, "offset": [number * 10 + n for n in range(len(rows))],
                              "timestamp": [pd.Timestamp(now + arrived, unit="s", tz="UTC") for *_, arrived in rows], "timestampType": 0})
        spark.createDataFrame(frame, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/messages")

    def run():
        """Read what has landed; the number of aircraft in the state, and the latest callsigns."""
        stream = stateful.active_state_stream(read_message_stream(spark, f"{tmp_path}/messages"), ttl=timedelta(seconds=90))
        streams._changelog_sink(stream, f"{tmp_path}/out", 2)
        changes = spark.read.schema(stateful.LATEST_SCHEMA).parquet(f"{tmp_path}/out/changes")
        state = spark.read.format("statestore").load(f"{tmp_path}/out/_checkpoint")
        return state.count(), {r.icao24: r.callsign for r in stateful.read_latest(changes).collect()}

    land(0, [("a", "A1", -50, -50), ("b", "B1", 3600, -50), ("c", "C1", -500, -50)])  # c has expired on arrival
    assert run() == (2, {"a": "A1", "b": "B1", "c": "C1"})
    time.sleep(max(0.0, now + 41 - time.time()))
    land(1, [("b", "B2", 3600, -20)])
    assert run() == (1, {"a": "A1", "b": "B2", "c": "C1"})  # the state has forgotten a
    land(2, [("a", "A0", 3600, -70), ("b", "B0", 3600, -70), ("c", "C2", 3600, -40)])  # arrived before what is known of a and b
    assert run()[1] == {"a": "A1", "b": "B2", "c": "C2"}


def test_ingest_sets_aside_bad_messages(spark, tables, landed):
    from flightfold.operators.messages import message_quarantine
    as_of = analysis_time(spark)
    job = IngestJob(TableStore(spark, run_dir(spark, "quarantine")), clock=lambda: as_of, quarantine=True)
    job.run(topic_stream(spark, landed, 2))
    got = spark.read.parquet(job.quarantine_path).select("topic", "partition", "offset", "reason")
    expected = message_quarantine(read_messages(spark, tables))
    assert rowset(got) == rowset(expected)


def test_debug_tap_decodes_like_python(spark, tables, landed):
    msgs = pd.read_parquet(os.path.join(tables, "messages.parquet"))

    def text(b):
        return None if b is None else bytes(b).decode("utf-8", "replace")

    expected = sorted(((text(k), text(v)) for k, v in zip(msgs.key, msgs.value)), key=str)
    got = sorted((tuple(r) for r in streams.message_debug_tap(spark, landed, 2).collect()), key=str)
    assert got == expected


def test_ingest_runs_retention_in_the_stream(spark, tables, landed):
    from datetime import timedelta
    as_of = analysis_time(spark)
    job = IngestJob(TableStore(spark, run_dir(spark, "retention")), clock=lambda: as_of,
                    retention=timedelta(days=3))
    # One micro-batch: retention runs after it, once for the day of the clock.
    job.run(topic_stream(spark, landed, N_FILES))
    batch = ingest.enriched_from_messages(read_messages(spark, tables))
    kept = batch.where(F.col("created_at").isNull() | (F.col("created_at") >= F.lit(as_of - timedelta(days=3))))
    assert keys(job.history()) == keys(kept)
    assert spark.read.parquet(job.retention_log_path).count() == 1


def test_history_ids_are_reproducible(spark, tables, landed):
    first = streams.ingest_history_stream(spark, landed, max_per_trigger=1)
    second = streams.ingest_history_stream(spark, tables)
    assert rowset(first.select("id", "topic", "partition", "offset")) == \
        rowset(second.select("id", "topic", "partition", "offset"))
    assert first.select("id").distinct().count() == first.count()


def test_active_state_does_not_depend_on_the_order_of_files(spark, tables, tmp_path):
    """The newest messages are read first; older ones must neither replace them nor be dropped."""
    land_in_files(tables, str(tmp_path))
    folder = os.path.join(tmp_path, "messages.parquet")
    for i, name in enumerate(sorted(os.listdir(folder), reverse=True)):
        os.utime(os.path.join(folder, name), (time.time() + i, time.time() + i))
    expected = rowset(streams.stream_active_state(spark, tables))
    assert expected and rowset(streams.stream_active_state(spark, str(tmp_path), max_per_trigger=1)) == expected


def test_batch_without_reports_in_the_box_writes_nothing(spark, tables):
    job = IngestJob(TableStore(spark, run_dir(spark, "outside")))
    outside = read_messages(spark, tables).limit(3).withColumn("value", F.lit(
        '{"timestamp": 1709300000, "icao24": "abc123", "longitude": 1.0, "latitude": 1.0}').cast("binary"))
    job.process_batch(outside, 0)
    assert job.store.current_version("active_flights") is None
    assert not job.store._exists(job.history_path) and not job.store._exists(job.batches_path)


SHOW = """
import sys
from flightfold.operators.ingest import decode_messages
from flightfold.session import build_session
from flightfold.sources.messages import console_tap, read_message_stream
query = console_tap(decode_messages(read_message_stream(build_session(master="local[2]"), sys.argv[1])), sys.argv[2])
query.processAllAvailable()
query.stop()
"""


def test_the_console_shows_whole_values(spark, tmp_path):
    """Spark prints to the output of its own process, so the view runs in one of its own."""
    from flightfold.config import MESSAGE_SCHEMA
    # Made-up message with a long value.
    row = (bytearray(b"abc123"), bytearray(b"x" * 300 + b"!"), "t", 0, 1, None, 0)
    spark.createDataFrame([row], MESSAGE_SCHEMA).write.parquet(str(tmp_path / "topic"))
    shown = subprocess.run([sys.executable, "-c", SHOW, str(tmp_path / "topic"), str(tmp_path / "progress")], capture_output=True, text=True, timeout=120,
                           env=os.environ | {"PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__)))})
    assert "abc123" in shown.stdout and "x" * 300 + "!" in shown.stdout, shown.stderr[-2000:]
