"""Queries over landed poll snapshots, and the publishing job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightfold.functions.callsign import clean_callsign
from flightfold.operators import ingest
from flightfold.session import run_dir
from flightfold.sources.messages import publish_messages, read_published
from flightfold.sources.tables import read_snapshots


def flatten_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per state vector of every landed snapshot, stamped with its time."""
    return ingest.flatten_snapshots(read_snapshots(spark, tables_dir))


def snapshot_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named report fields of every state vector that has an aircraft id."""
    return ingest.snapshot_reports(read_snapshots(spark, tables_dir))


def callsign_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw callsign text with its cleaned form."""
    flat = ingest.flatten_snapshots(read_snapshots(spark, tables_dir))
    raw = flat.select(F.get("state", 1).alias("raw_callsign")).where(F.col("raw_callsign").isNotNull())
    return raw.distinct().select("raw_callsign", clean_callsign("raw_callsign").alias("cleaned"))


def snapshot_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State vectors per landed snapshot, before any filter."""
    snaps = read_snapshots(spark, tables_dir)
    return snaps.select("time", F.coalesce(F.array_size("states"), F.lit(0)).cast("long")
                        .alias("n_states"))


def snapshot_box_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll time: snapshot rows, state vectors and vectors inside the box."""
    counts = ingest.snapshot_vector_counts(read_snapshots(spark, tables_dir))
    return counts.groupBy("time").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("n_vectors").cast("long").alias("n_vectors"),
        F.sum("n_in_box").cast("long").alias("n_in_box"))


def publish_snapshots(spark: SparkSession, tables_dir: str, target: str | None = None,
                      topic: str = "flight-positions") -> DataFrame:
    """Flatten landed snapshots and publish one keyed JSON message per report.

    Messages go to an envelope folder (``target``, default a new folder under
    the work folder); the result is read back from it.
    """
    reports = ingest.snapshot_reports(read_snapshots(spark, tables_dir))
    out = target or run_dir(spark, "published")
    encoded = ingest.encode_messages(reports, extra=(F.col("timestamp").alias("time"), "pos"))
    publish_messages(encoded, out, topic=topic)
    return read_published(spark, out).select(
        "time", "pos", F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"))


SNAPSHOT_COUNTS_SQL = "SELECT time, CAST(coalesce(len(states), 0) AS BIGINT) AS n_states FROM snapshots"
FLATTEN_SNAPSHOTS_SQL = """
SELECT time, CAST(pos - 1 AS INTEGER) AS pos, state
FROM (SELECT time, unnest(states) AS state, generate_subscripts(states, 1) AS pos FROM snapshots)
"""

# Whitespace stripped from callsigns (the characters Python's str.isspace accepts), for DuckDB.
WHITESPACE_SQL = " || ".join(f"chr({c})" for c in (
    9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, 8192, 8193, 8194, 8195, 8196, 8197, 8198,
    8199, 8200, 8201, 8202, 8232, 8233, 8239, 8287, 12288))
CALLSIGN_CLEANING_SQL = f"""
SELECT DISTINCT state[2] AS raw_callsign, trim(state[2], {WHITESPACE_SQL}) AS cleaned
FROM (SELECT unnest(states) AS state FROM snapshots)
WHERE state[2] IS NOT NULL
"""
SNAPSHOT_REPORTS_SQL = f"""
SELECT time AS timestamp, CAST(pos - 1 AS INTEGER) AS pos, state[1] AS icao24,
       trim(state[2], {WHITESPACE_SQL}) AS callsign, state[3] AS country,
       try_cast(state[6] AS FLOAT) AS longitude, try_cast(state[7] AS FLOAT) AS latitude,
       try_cast(state[8] AS FLOAT) AS altitude, try_cast(state[10] AS FLOAT) AS velocity
FROM (SELECT time, unnest(states) AS state, generate_subscripts(states, 1) AS pos FROM snapshots)
WHERE state[1] IS NOT NULL AND state[1] <> ''
"""
SNAPSHOT_BOX_COUNTS_SQL = f"""
WITH v AS (SELECT time, count(*) AS n_rows, CAST(sum(coalesce(len(states), 0)) AS BIGINT) AS n_vectors
           FROM snapshots GROUP BY time),
     b AS (SELECT timestamp AS time, count(*) AS n FROM ({SNAPSHOT_REPORTS_SQL}) r
           WHERE latitude BETWEEN 33 AND 39 AND longitude BETWEEN 124 AND 132 GROUP BY 1)
SELECT v.time, v.n_rows, v.n_vectors, coalesce(b.n, 0) AS n_in_box FROM v LEFT JOIN b USING (time)
"""
