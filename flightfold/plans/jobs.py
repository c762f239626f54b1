"""Scheduled jobs that change stored tables: partitioning, retention, rollups, quarantine.

Jobs work on a :class:`TableStore`. When no store is given, a new one is made
under the session's work folder and seeded from ``tables_dir``, and the job's
resulting table is returned as a DataFrame read back from storage.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightfold.config import DAILY_STATS_SCHEMA, HISTORY_RETENTION, HISTORY_SCHEMA, HOURLY_STATS_SCHEMA
from flightfold.operators import history as hist
from flightfold.operators import maintenance as mt
from flightfold.operators import messages as msg
from flightfold.operators import sketches
from flightfold.operators.ingest import enriched_from_messages
from flightfold.plans.topic_sql import AIRLINE_SQL, ENRICHED_SQL
from flightfold.session import analysis_time, run_dir, use_utc, work_dir
from flightfold.sources.store import TableStore, create_tables
from flightfold.sources.tables import read_daily_stats, read_history, read_messages, read_state, table_exists
from flightfold.streaming.ingest import topic_numbers

log = logging.getLogger(__name__)

PARTITIONED_HISTORY_SCHEMA = T.StructType(
    HISTORY_SCHEMA.fields + [T.StructField("log_date", T.DateType())])
JOB_LOG_SCHEMA = T.StructType([
    T.StructField("job", T.StringType()), T.StructField("ran_at", T.TimestampType()), T.StructField("n_rows", T.LongType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("reason", T.StringType()),
])


def write_history_by_day(history: DataFrame, target: str) -> None:
    """Write history partitioned by UTC report date; a rerun replaces only its own dates."""
    (mt.with_log_date(history).hint("rebalance", "log_date").write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("log_date").parquet(target))


def read_history_by_day(spark: SparkSession, target: str) -> DataFrame:
    """Read a history folder partitioned by UTC report date."""
    return spark.read.schema(PARTITIONED_HISTORY_SCHEMA).parquet(target)


def partition_history_by_day(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Rewrite history into a folder partitioned by UTC report date and read it back."""
    use_utc(spark)
    out = target or run_dir(spark, "history-by-day")
    write_history_by_day(read_history(spark, tables_dir), out)
    return read_history_by_day(spark, out)


# ---------------------------------------------------------------- retention

@dataclass
class CleanupResult:
    version: int
    n_removed: int


def report_run(store: TableStore, job: str, n_rows: int) -> None:
    """Log how many rows a job changed, and keep it in the store's table ``job_log``."""
    log.info("%s: %d rows", job, n_rows)
    now = datetime.now(timezone.utc)
    row = store.spark.createDataFrame([(job, now, n_rows)], JOB_LOG_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(f"{store.root}/job_log")


def job_log(store: TableStore) -> DataFrame:
    """(job, ran_at, n_rows) of all runs so far."""
    return store.spark.read.schema(JOB_LOG_SCHEMA).parquet(f"{store.root}/job_log")


def stored_history(store: TableStore, schema: T.StructType | None = None) -> DataFrame:
    """The stored history with every column it has (the streaming ingest adds message identity and a batch_id)."""
    version = store.current_version("flight_logs")
    if version is None:
        raise FileNotFoundError(f"no history table in {store.root}")
    try:
        return store.scan("flight_logs", version, schema)
    except AnalysisException:  # a version with no data files yet: the plain layout
        return store.scan("flight_logs", version, PARTITIONED_HISTORY_SCHEMA)


def _partition_columns(history: DataFrame) -> list[str]:
    return [c for c in ("log_date", "batch_id") if c in history.columns]


def _date_of(folder: str) -> date | None:
    """The report date of a partition folder; None for reports without a time."""
    value = next(part for part in folder.split("/") if part.startswith("log_date=")).split("=", 1)[1]
    return None if value.startswith("__") else date.fromisoformat(value)


def cleanup_history(store: TableStore, as_of, keep=HISTORY_RETENTION,
                    schema: T.StructType | None = None) -> CleanupResult:
    """Drop stored history older than ``as_of - keep``; report how many rows went.

    Expired dates leave the table with their whole partition folders, and only the date of the
    cutoff is rewritten, without its expired rows. All later dates are kept as they are.
    """
    current = stored_history(store, schema)
    version = store.current_version("flight_logs")
    cutoff = mt.retention_cutoff(as_of, keep)
    last = cutoff.date()
    expired = mt.expired_history(current.where(F.col("log_date") <= F.lit(last)), as_of, keep)
    removed = {row.log_date: row["count"] for row in expired.groupBy("log_date").count().collect()}  # one row per date
    if removed:
        folders = [(folder, _date_of(folder)) for folder in store.partitions("flight_logs", version)]
        kept = [folder for folder, day in folders if day is None or day > last or (day == last and last not in removed)]
        columns = _partition_columns(current)
        rest = current.where((F.col("log_date") == F.lit(last)) & (F.col("created_at") >= F.lit(cutoff)))
        version = store.replace_partitions("flight_logs", kept, rest.hint("rebalance", *columns) if last in removed else None, columns)
    return CleanupResult(version, sum(removed.values()))


def seed_store(spark: SparkSession, tables_dir: str, store: TableStore, *names: str) -> None:
    """Give a store the tables it lacks: copied from ``tables_dir`` when that holds
    them (the same folder as the store is fine), otherwise created empty."""
    for name in names:
        if store.exists(name):
            continue
        if tables_dir.rstrip("/") == store.root or not table_exists(spark, tables_dir, name):
            create_tables(store, names=[name])
        elif name == "flight_logs":
            store.write(name, mt.with_log_date(read_history(spark, tables_dir)).hint("rebalance", "log_date"),
                        partition_by=["log_date"])
        elif name == "daily_stats":
            store.write(name, read_daily_stats(spark, tables_dir).coalesce(1))
        elif name == "active_flights":
            store.write(name, read_state(spark, tables_dir))
        else:
            raise ValueError(name)


def log_cleanup_job(spark: SparkSession, tables_dir: str, as_of=None,
                    store: TableStore | None = None) -> DataFrame:
    """Daily retention: history after removing rows older than three days."""
    use_utc(spark)
    store = store or TableStore(spark, run_dir(spark, "store"))
    seed_store(spark, tables_dir, store, "flight_logs")
    report_run(store, "log_cleanup", cleanup_history(store, analysis_time(spark, as_of)).n_removed)
    return store.read("flight_logs", PARTITIONED_HISTORY_SCHEMA).drop("log_date")


# ---------------------------------------------------------------- repair and loads

#: Rows that no message brought take their ids from a range of their own; no topic can have this name.
LOADS = "(loads)"


def append_history(store: TableStore, rows: DataFrame) -> DataFrame:
    """Append ``rows`` (all columns of history but the id) to the stored history and return them with their new ids.

    The ids follow the largest one of their range. Each task numbers its own rows, from where the
    tasks before it end, so no task sees all rows. Stored rows and their files stay as they are.
    """
    spark = store.spark
    history = stored_history(store)
    columns = [c for c in HISTORY_SCHEMA.fieldNames() if c != "id"]
    first = topic_numbers(store, [LOADS])[LOADS] << 52
    largest = history.where(F.col("id").between(first, first + (1 << 52) - 1)).agg(F.max("id")).first()[0]
    start = first if largest is None else largest + 1

    work = run_dir(spark, "load")
    rows.select(*columns, F.monotonically_increasing_id().alias("_place")).write.parquet(f"{work}/rows")
    placed = spark.read.parquet(f"{work}/rows").withColumn("_task", F.shiftright("_place", 33))
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)  # one row per task
    tasks = placed.groupBy("_task").count().select("_task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    inside = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    placed.join(tasks, "_task").select((F.lit(start) + F.col("_before") + inside).cast("long").alias("id"), *columns).write.parquet(f"{work}/numbered")
    numbered = spark.read.schema(HISTORY_SCHEMA).parquet(f"{work}/numbered")

    stored = mt.with_log_date(numbered)
    stored = stored.select(*[c if c in stored.columns else F.lit(None).cast(history.schema[c].dataType).alias(c) for c in history.columns])
    (stored.hint("rebalance", "log_date").write.mode("append").partitionBy(*_partition_columns(history))
     .parquet(store.version_dir("flight_logs", store.current_version("flight_logs"))))
    return numbered


def recover_lost_reports(spark: SparkSession, tables_dir: str, store: TableStore | None = None, airlines: dict | None = None) -> DataFrame:
    """Repair after an outage: append the topic's in-box reports that history lacks, each once, and return them."""
    use_utc(spark)
    store = store or TableStore(spark, run_dir(spark, "store"))
    seed_store(spark, tables_dir, store, "flight_logs")
    reports = enriched_from_messages(read_messages(spark, tables_dir), airlines)
    recovered = append_history(store, mt.lost_reports(reports, stored_history(store), airlines))
    report_run(store, "recover_lost_reports", recovered.count())
    return recovered


def load_reports(store: TableStore, rows: DataFrame, as_of) -> DataFrame:
    """Append reports from elsewhere to the stored history and return them as stored.

    The load may lack columns: ``id`` is always given anew, a missing ``created_at`` becomes ``as_of``,
    other missing columns are null. Columns that the load has are copied, nulls included.
    """
    loaded = append_history(store, mt.with_history_defaults(rows, as_of))
    report_run(store, "load_reports", loaded.count())
    return loaded


@dataclass
class RelabelResult:
    n_history: int
    n_state: int


def relabel_tables(store: TableStore, airlines: dict | None = None) -> RelabelResult:
    """Give all stored rows the airline label that the dictionary has now; report how many changed.

    Only dates with a changed label are rewritten. The new versions of history and of the latest positions are
    shown to readers together, once both are complete. Run it while the streaming ingest is stopped.
    """
    history = mt.relabelled(stored_history(store), airlines)
    changed = {row.log_date: row["count"] for row in history.where("_changed").groupBy("log_date").count().collect()}  # one row per date
    ready = []
    if changed:
        columns = _partition_columns(history)
        kept = [folder for folder in store.partitions("flight_logs", store.current_version("flight_logs")) if _date_of(folder) not in changed]
        dated = F.when(F.col("log_date").isNull(), F.lit(None in changed)).otherwise(F.col("log_date").isin([day for day in changed if day]))
        rows = history.where(dated).drop("_changed")
        ready.append(("flight_logs", store.replace_partitions("flight_logs", kept, rows.hint("rebalance", *columns), columns, finished=False)))
    n_state = 0
    for name in ("latest_reports", "active_flights"):  # the streaming ingest keeps both
        version = store.current_version(name)
        if version is not None:
            rows = mt.relabelled(store.scan(name, version), airlines)
            n_state = rows.where("_changed").count()
            if n_state:
                ready.append((name, store.write(name, rows.drop("_changed"), finished=False)))
    for name, version in ready:
        store.mark_finished(name, version)
    return RelabelResult(sum(changed.values()), n_state)


def relabel_history(spark: SparkSession, tables_dir: str, store: TableStore | None = None, airlines: dict | None = None) -> DataFrame:
    """After a change to the airline dictionary: history with the current label in every row."""
    use_utc(spark)
    store = store or TableStore(spark, run_dir(spark, "store"))
    seed_store(spark, tables_dir, store, "flight_logs", "active_flights")
    result = relabel_tables(store, airlines)
    report_run(store, "relabel_history", result.n_history)
    report_run(store, "relabel_active_flights", result.n_state)
    return store.read("flight_logs", HISTORY_SCHEMA)


# ---------------------------------------------------------------- rollups

def run_daily_stats(store: TableStore, history: DataFrame, as_of) -> int:
    """Summarise the UTC day before ``as_of`` and upsert it; creates the table if absent."""
    spark = store.spark
    stats = store.read_or_empty("daily_stats", DAILY_STATS_SCHEMA)
    day = hist.previous_day(as_of)
    new = hist.daily_summary(history, day)
    merged = mt.upsert_daily_stats(stats, new, as_of)
    # The new version is computed from the old one: cut the lineage (in the
    # session's checkpoint folder) before overwriting anything.
    work_dir(spark)
    return store.write("daily_stats", merged.checkpoint(eager=True).coalesce(1))


def daily_stats_job(spark: SparkSession, tables_dir: str, as_of=None,
                    store: TableStore | None = None) -> DataFrame:
    """Nightly rollup of the previous UTC day into the daily statistics table."""
    use_utc(spark)
    store = store or TableStore(spark, run_dir(spark, "store"))
    seed_store(spark, tables_dir, store, "daily_stats")
    run_daily_stats(store, read_history(spark, tables_dir), analysis_time(spark, as_of))
    return store.read("daily_stats", DAILY_STATS_SCHEMA)


def hourly_stats(spark: SparkSession, tables_dir: str, as_of=None,
                 store: TableStore | None = None) -> DataFrame:
    """Fill the hourly statistics table and return its rows."""
    use_utc(spark)
    store = store or TableStore(spark, run_dir(spark, "store"))
    stats = hist.hourly_stats(read_history(spark, tables_dir)) \
        .withColumn("created_at", F.lit(analysis_time(spark, as_of)))
    store.write("hourly_flight_stats", stats)
    return store.read("hourly_flight_stats", HOURLY_STATS_SCHEMA).drop("created_at")


def summarise_aircraft(store: TableStore, history: DataFrame) -> DataFrame:
    """Add the hours of ``history`` to the stored summaries of distinct aircraft, and return all summaries."""
    merged = sketches.unite(store.read_or_empty("aircraft_hours", sketches.SKETCH_SCHEMA), sketches.hourly_sketches(history))
    store.write("aircraft_hours", merged.hint("rebalance"))
    return store.read("aircraft_hours", sketches.SKETCH_SCHEMA)


def aircraft_in_any_period(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Approximate distinct aircraft of every period of whole days, answered from stored hourly summaries."""
    use_utc(spark)
    store = store or TableStore(spark, run_dir(spark, "store"))
    return sketches.aircraft_by_period(summarise_aircraft(store, read_history(spark, tables_dir)))


def message_quarantine(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write messages that cannot yield a well-typed report, with the reason, and return them."""
    out = target or run_dir(spark, "quarantine")
    msg.message_quarantine(read_messages(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(out)


# Reference SQL (DuckDB) for the jobs' resulting tables at the default analysis time.
PARTITION_HISTORY_BY_DAY_SQL = """
SELECT *, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS log_date FROM flight_logs
"""
LOG_CLEANUP_JOB_SQL = """
SELECT * FROM flight_logs
WHERE created_at IS NULL OR created_at >= TIMESTAMPTZ '2024-03-05 00:00:00+00'
"""
DAILY_STATS_JOB_SQL = """
WITH day AS (
  SELECT DATE '2024-03-07' AS summary_date, count(*) AS total_flights, avg(altitude) AS avg_altitude
  FROM flight_logs
  WHERE created_at >= TIMESTAMPTZ '2024-03-07 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-03-08 00:00:00+00')
SELECT summary_date, total_flights, avg_altitude, created_at FROM daily_stats
WHERE summary_date <> DATE '2024-03-07'
UNION ALL
SELECT day.summary_date, day.total_flights, day.avg_altitude,
       coalesce((SELECT created_at FROM daily_stats WHERE summary_date = DATE '2024-03-07'),
                TIMESTAMPTZ '2024-03-08 00:00:00+00')
FROM day
"""
RELABEL_HISTORY_SQL = f"SELECT * REPLACE ({AIRLINE_SQL} AS airline) FROM flight_logs"
RECOVER_LOST_REPORTS_SQL = f"""
WITH r AS (SELECT DISTINCT icao24, callsign, lat, lon, velocity, altitude, airline, created_at FROM ({ENRICHED_SQL}))
SELECT * FROM r WHERE NOT EXISTS (
  SELECT 1 FROM flight_logs h
  WHERE {" AND ".join(f"h.{c} IS NOT DISTINCT FROM r.{c}" for c in mt.REPORT_COLUMNS)})
"""
