"""Queries over the message topic: parsing, fencing, labelling, state merges and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightfold.operators import ingest
from flightfold.operators import messages as msg
from flightfold.operators import regions as regional
from flightfold.operators import state as st
from flightfold.operators import tracks
from flightfold.session import analysis_time, use_utc
from flightfold.sources.tables import read_messages, read_state

REPORT_OUTPUT = ["topic", "partition", "offset", "timestamp", "icao24", "callsign", "country",
                 "longitude", "latitude", "altitude", "velocity"]
ENRICHED_OUTPUT = ["topic", "partition", "offset", "icao24", "callsign", "lat", "lon", "velocity",
                   "altitude", "airline", "updated_at", "created_at"]


def _reports(spark, tables_dir) -> DataFrame:
    return ingest.parse_reports(read_messages(spark, tables_dir))


def parse_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message value parsed into the eight-field report, with the message identity."""
    return _reports(spark, tables_dir).select(*REPORT_OUTPUT)


def geofence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed reports inside the box, edges included."""
    return ingest.geofence(_reports(spark, tables_dir)).select(*REPORT_OUTPUT)


def enriched_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-box reports in the nine-column form history and state are written from."""
    return ingest.enriched_from_messages(read_messages(spark, tables_dir)).select(*ENRICHED_OUTPUT)


def airline_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct callsign of the topic with its airline label."""
    return msg.airline_labels(_reports(spark, tables_dir))


def unknown_airline_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Callsign codes missing from the airline dictionary, with usage counts."""
    return msg.unknown_airline_codes(_reports(spark, tables_dir))


def reports_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-box reports and aircraft per origin country."""
    return msg.reports_by_country(ingest.geofence(_reports(spark, tables_dir)))


def duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads published more than once under the same key."""
    return msg.duplicate_messages(read_messages(spark, tables_dir))


def source_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset range and arrival span per topic partition."""
    return msg.source_offset_ranges(read_messages(spark, tables_dir))


def heavy_hitter_aircraft(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys carrying at least one percent of a day's messages."""
    use_utc(spark)
    return msg.heavy_hitters(read_messages(spark, tables_dir))


def conflicting_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aircraft ids reported at two or more places at the same instant."""
    return msg.conflicting_positions(_reports(spark, tables_dir))


def ingest_delay_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay between report time and broker arrival, per arrival hour."""
    use_utc(spark)
    return msg.ingest_delay_by_hour(_reports(spark, tables_dir))


def parse_error_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report field: objects missing it, holding null, or holding another type."""
    return msg.parse_error_counts(read_messages(spark, tables_dir))


def late_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports arriving after a newer report of the same aircraft, with the lag."""
    return tracks.late_reports(_reports(spark, tables_dir))


def entry_exit_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box entries and exits per aircraft, ordered by report time."""
    return tracks.box_transitions(_reports(spark, tables_dir), by="report_time")


def upsert_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored latest-position table merged with every enriched report, no expiry."""
    batch = ingest.enriched_from_messages(read_messages(spark, tables_dir))
    return st.upsert_active(read_state(spark, tables_dir), batch)


def expire_active(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The latest-position table without rows more than two hours old."""
    return st.expire_active(read_state(spark, tables_dir), analysis_time(spark, as_of))


#: Regions for traffic reports when the caller names none: their (latitude, longitude) corners in order.
REGIONS = {
    "west": [(33, 124), (39, 124), (36, 126), (39, 128), (33, 128)],
    "east": [(33, 128), (39, 128), (36, 132)],
    "north": [(38, 122), (41, 128), (38, 134), (39, 128)],
}


def region_traffic(spark: SparkSession, tables_dir: str, regions: dict | None = None) -> DataFrame:
    """Reports and aircraft per region and UTC hour, for regions of any shape."""
    use_utc(spark)
    return regional.region_traffic(_reports(spark, tables_dir), regions or REGIONS)


# Reference SQL (DuckDB) for queries over raw message bytes.
DUPLICATE_MESSAGES_SQL = """
SELECT key, value, count(*) AS copies, min(timestamp) AS first_arrival
FROM messages GROUP BY key, value HAVING count(*) > 1
"""
SOURCE_OFFSET_RANGES_SQL = """
SELECT topic, partition, count(*) AS n_messages, min("offset") AS min_offset,
       max("offset") AS max_offset, min(timestamp) AS first_arrival, max(timestamp) AS last_arrival
FROM messages GROUP BY topic, partition
"""
EXPIRE_ACTIVE_SQL = """
SELECT * FROM active_flights
WHERE updated_at IS NULL OR updated_at >= TIMESTAMPTZ '2024-03-07 22:00:00+00'
"""
HEAVY_HITTER_AIRCRAFT_SQL = """
WITH m AS (SELECT CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day, decode(key) AS key FROM messages),
     totals AS (SELECT day, count(*) AS total FROM m GROUP BY day),
     counts AS (SELECT day, key, count(*) AS n FROM m WHERE key IS NOT NULL GROUP BY day, key)
SELECT counts.day, counts.key, CAST(counts.n AS DOUBLE) AS n_est
FROM counts JOIN totals USING (day) WHERE counts.n * 100 >= totals.total
"""
