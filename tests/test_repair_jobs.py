"""Jobs that repair, load and relabel stored history, and what they leave untouched."""

import os
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from flightfold.config import AIRLINES, HISTORY_SCHEMA, STATE_SCHEMA
from flightfold.operators import maintenance as mt
from flightfold.plans import jobs, streams
from flightfold.session import analysis_time, run_dir
from flightfold.sources.messages import topic_stream
from flightfold.sources.store import TableStore
from flightfold.sources.tables import read_history, read_state
from flightfold.streaming.ingest import REPORTS_SCHEMA, IngestJob
from tests.sqlcompare import assert_same, duck
from tests.test_streaming import add_remaining, land_in_files, rowset

AS_OF = datetime(2024, 3, 8, tzinfo=timezone.utc)


def new_store(spark, tables, *names):
    store = TableStore(spark, run_dir(spark, "repair"))
    jobs.seed_store(spark, tables, store, "flight_logs", *names)
    return store


def data_files(root):
    return {os.path.join(folder, f): os.stat(os.path.join(folder, f)).st_mtime_ns for folder, _, files in os.walk(root) for f in files if f.endswith(".parquet")}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_lost_reports_are_recovered_once(spark, data_root, name):
    folder = os.path.join(data_root, name)
    store = new_store(spark, folder)
    before = rowset(read_history(spark, folder))
    files = data_files(store.table_dir("flight_logs").replace("file:", ""))
    recovered = jobs.recover_lost_reports(spark, folder, store)
    assert_same(recovered.drop("id"), duck(folder), jobs.RECOVER_LOST_REPORTS_SQL)
    after = store.read("flight_logs", HISTORY_SCHEMA)
    assert rowset(after.join(recovered, "id", "left_anti").select(*HISTORY_SCHEMA.fieldNames())) == before
    assert after.select("id").distinct().count() == after.count() == len(before) + recovered.count()
    assert files.items() <= data_files(store.table_dir("flight_logs").replace("file:", "")).items()
    assert jobs.recover_lost_reports(spark, folder, store).count() == 0
    assert [row.n_rows for row in jobs.job_log(store).orderBy("ran_at").collect()] == [recovered.count(), 0]


def test_reports_are_equal_if_nulls_and_nan_agree(spark):
    stored = [(1, None, None, 35.0, 127.0, float("nan"), None, "old label", None), (2, "a", "K ", 35.0, 127.0, 1.0, 1.0, "K", AS_OF)]
    history = spark.createDataFrame(stored, HISTORY_SCHEMA)
    again = history.unionByName(history).unionByName(history.where("id = 2").withColumn("callsign", F.lit("K")))
    assert [(r.icao24, r.callsign, r.airline) for r in mt.lost_reports(again, history).collect()] == [("a", "K", "K")]


def test_defaults_fill_only_absent_columns(spark, tables):
    store = new_store(spark, tables)
    untimed = read_state(spark, tables).drop("updated_at")
    loaded = jobs.load_reports(store, untimed, AS_OF)
    assert {row.created_at for row in loaded.collect()} == {AS_OF.replace(tzinfo=None)}
    assert rowset(loaded.select(*untimed.columns)) == rowset(untimed)
    timed = jobs.load_reports(store, untimed.limit(5).withColumn("created_at", F.lit(None).cast("timestamp")).drop("velocity"), AS_OF)
    assert {(row.created_at, row.velocity) for row in timed.collect()} == {(None, None)}
    after = store.read("flight_logs", HISTORY_SCHEMA)
    assert after.select("id").distinct().count() == after.count() == read_history(spark, tables).count() + untimed.count() + 5


def test_loads_into_an_ingest_store_keep_clear_of_message_ids(spark, tables):
    job = streams.run_ingest(spark, tables)
    n = job.history().count()
    loaded = jobs.load_reports(job.store, read_state(spark, tables).drop("updated_at"), AS_OF)
    assert job.history().select("id").distinct().count() == n + loaded.count()
    assert loaded.agg(F.min("id")).first()[0] > job.history().where("topic is not null").agg(F.max("id")).first()[0]


def test_relabelling_rewrites_only_changed_dates(spark, tables):
    store = new_store(spark, tables, "active_flights")
    jobs.relabel_tables(store)
    day = date(2024, 3, 6)
    one = store.read("flight_logs", jobs.PARTITIONED_HISTORY_SCHEMA).groupBy(F.upper(F.left("callsign", F.lit(3))).alias("code")).agg(
        F.collect_set("log_date").alias("days"), F.count("*").alias("n"))
    codes = {row.code: row for row in one.collect() if row.code in AIRLINES}
    rare = min(codes, key=lambda code: (len(codes[code].days), code))
    renamed = AIRLINES | {rare: "Renamed"}
    files = data_files(store.table_dir("flight_logs").replace("file:", ""))
    version = store.current_version("flight_logs")
    result = jobs.relabel_tables(store, renamed)
    assert result.n_history == codes[rare].n
    rewritten = {folder for folder in store._subfolders(f"flight_logs/v={version + 1}")}
    assert len(rewritten) <= len(codes[rare].days) + 1 and files.items() <= data_files(store.table_dir("flight_logs").replace("file:", "")).items()
    expected = mt.relabelled(read_history(spark, tables), renamed).drop("_changed")
    assert rowset(store.read("flight_logs", HISTORY_SCHEMA)) == rowset(expected.select(*HISTORY_SCHEMA.fieldNames()))
    state = mt.relabelled(read_state(spark, tables), renamed).drop("_changed").select(*STATE_SCHEMA.fieldNames())
    assert rowset(store.read("active_flights", STATE_SCHEMA)) == rowset(state)
    again = jobs.relabel_tables(store, renamed)
    assert (again.n_history, again.n_state) == (0, 0) and store.current_version("flight_logs") == version + 1
    assert day in {row.log_date for row in store.read("flight_logs", jobs.PARTITIONED_HISTORY_SCHEMA).select("log_date").distinct().collect()}


def test_the_ingest_goes_on_from_relabelled_tables(spark, tables, tmp_path):
    parts = land_in_files(tables, str(tmp_path), first=3)
    job = IngestJob(TableStore(spark, run_dir(spark, "relabelled")), clock=lambda: AS_OF)
    job.run(topic_stream(spark, str(tmp_path), 1))
    jobs.relabel_tables(job.store, {code: name.upper() for code, name in AIRLINES.items()})
    add_remaining(parts, str(tmp_path), 3)
    later = IngestJob(job.store, clock=lambda: AS_OF, airlines={code: name.upper() for code, name in AIRLINES.items()})
    later.run(topic_stream(spark, str(tmp_path), 1))
    for rows in (later.history(), later.store.read("latest_reports", REPORTS_SCHEMA)):
        assert rows.where("airline = 'Korean Air'").count() == 0 and rows.where("airline = 'KOREAN AIR'").count() > 0


def test_retention_leaves_kept_dates_alone(spark, tables):
    store = new_store(spark, tables)
    files = data_files(store.table_dir("flight_logs").replace("file:", ""))
    when = AS_OF + timedelta(hours=5)
    result = jobs.cleanup_history(store, when)
    history = read_history(spark, tables)
    assert result.n_removed == mt.expired_history(history, when).count() > 0
    assert rowset(store.read("flight_logs", HISTORY_SCHEMA)) == rowset(mt.retain_history(history, when))
    assert [x.rsplit("=", 1)[1] for x in store._subfolders(f"flight_logs/v={result.version}")] == ["2024-03-05"]
    assert files.items() <= data_files(store.table_dir("flight_logs").replace("file:", "")).items()
    assert jobs.cleanup_history(store, when) == jobs.CleanupResult(result.version, 0)
    everything = jobs.cleanup_history(store, AS_OF + timedelta(days=30))
    assert store.read("flight_logs", HISTORY_SCHEMA).where("created_at is not null").count() == 0 and everything.n_removed > 0


def test_a_batch_replayed_after_retention_counts_once(spark, tables):
    messages = spark.read.parquet(os.path.join(tables, "messages.parquet"))
    job = IngestJob(TableStore(spark, run_dir(spark, "replay")), clock=lambda: AS_OF, retention=timedelta(days=3))
    job.process_batch(messages, 0)
    kept = rowset(job.history().where("created_at >= '2024-03-05'").select("topic", "partition", "offset"))
    again = IngestJob(job.store, clock=lambda: AS_OF, retention=timedelta(days=3))
    again.process_batch(messages, 0)
    assert rowset(again.history().where("created_at >= '2024-03-05'").select("topic", "partition", "offset")) == kept


def test_an_ingest_that_starts_at_the_latest_message(spark, tables, tmp_path):
    """One batch, many batches, and a stop while messages arrive all give the same history."""
    expected = rowset(streams.ingest_from_latest(spark, tables))
    parts = land_in_files(tables, str(tmp_path), first=5)
    store = TableStore(spark, run_dir(spark, "latest"))
    first = streams.ingest_from_latest(spark, str(tmp_path), max_per_trigger=1, store=store).count()
    add_remaining(parts, str(tmp_path), 5)
    resumed = IngestJob(store, clock=lambda: AS_OF)
    resumed.run(topic_stream(spark, str(tmp_path), 1), starting="latest")  # a restart keeps the first start
    columns = [c for c in streams.HISTORY_COLUMNS if c != "id"]
    assert 0 < first < len(expected) and rowset(resumed.history().select(*columns)) == expected
    assert resumed.first_start("earliest") == analysis_time(spark) - timedelta(days=1)
