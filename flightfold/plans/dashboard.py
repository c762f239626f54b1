"""Dashboard queries: trajectory points, live maps, daily series and pick lists."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightfold.config import LIVE_WINDOW, LOCAL_TIME_SHIFT, STATE_TTL
from flightfold.functions.labels import carrier_class, speed_band
from flightfold.operators import history as ops
from flightfold.session import analysis_time, use_utc
from flightfold.sources.tables import read_daily_stats, read_history, read_state

LIVE_COLUMNS = ["time", "callsign", "airline", "lat", "lon", "velocity", "altitude"]


def trajectory(spark: SparkSession, tables_dir: str, as_of=None, airlines=None,
               callsigns=None) -> DataFrame:
    """History points of the last hour for the chosen airlines and callsigns, oldest first."""
    use_utc(spark)
    return ops.trajectory(read_history(spark, tables_dir), analysis_time(spark, as_of),
                          airlines, callsigns)


def live_positions(state: DataFrame, as_of, window: timedelta = LIVE_WINDOW,
                   shift: timedelta = timedelta(0)) -> DataFrame:
    """Aircraft with a position updated in [as_of - window, as_of], tested on updated_at - shift."""
    rows = ops.time_range(
        state.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()),
        "updated_at", as_of - window, as_of, shift)
    return rows.select(F.col("updated_at").alias("time"), *LIVE_COLUMNS[1:])


def live_by_speed(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Live map: aircraft updated in the last fifteen minutes, each with its speed band."""
    use_utc(spark)
    live = live_positions(read_state(spark, tables_dir), analysis_time(spark, as_of))
    return live.select(*LIVE_COLUMNS, speed_band("velocity").alias("speed_band"))


def live_by_airline(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Live map: aircraft updated in the last fifteen minutes, each with its carrier class."""
    use_utc(spark)
    live = live_positions(read_state(spark, tables_dir), analysis_time(spark, as_of))
    return live.select(*LIVE_COLUMNS, carrier_class("airline").alias("carrier_class"))


def live_shifted(spark: SparkSession, tables_dir: str, as_of=None,
                 shift: timedelta = LOCAL_TIME_SHIFT) -> DataFrame:
    """The live map with its range tested on updated_at minus ``shift``; time is unshifted."""
    use_utc(spark)
    live = live_positions(read_state(spark, tables_dir), analysis_time(spark, as_of), shift=shift)
    return live.select(*LIVE_COLUMNS, carrier_class("airline").alias("carrier_class"))


def live_airline_counts(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Live aircraft per carrier class, for the map legend."""
    return live_by_airline(spark, tables_dir, as_of).groupBy("carrier_class") \
        .agg(F.count(F.lit(1)).alias("n_aircraft"))


def live_speed_band_counts(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Legend counts for the speed-coloured live map: live aircraft per speed band."""
    return live_by_speed(spark, tables_dir, as_of).groupBy("speed_band") \
        .agg(F.count(F.lit(1)).alias("n_aircraft"))


def overdue_state_rows(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Rows of the latest-position table that expiry should already have removed.

    Expiry only runs after a non-empty micro-batch, so a quiet topic leaves stale
    rows behind; this lists them with how far past the two-hour limit they are.
    """
    use_utc(spark)
    when = analysis_time(spark, as_of)
    state = read_state(spark, tables_dir)
    stale = state.where(F.col("updated_at") < F.lit(when - STATE_TTL))
    overdue = F.unix_seconds(F.lit(when - STATE_TTL)) - F.unix_seconds("updated_at")
    return stale.select("icao24", "callsign", "airline", "updated_at", overdue.alias("overdue_s"))


def daily_total_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard series: stored report count per summarised day."""
    return ops.daily_series(read_daily_stats(spark, tables_dir), "total_flights")


def daily_altitude_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard series: stored mean altitude per summarised day."""
    return ops.daily_series(read_daily_stats(spark, tables_dir), "avg_altitude")


def log_volume(spark: SparkSession, tables_dir: str, unit: str = "hour") -> DataFrame:
    """Monitoring panel: history rows per hour, newest hour first."""
    use_utc(spark)
    return ops.log_volume(read_history(spark, tables_dir), unit)


def distinct_airlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pick list: every airline label in the history, sorted."""
    return ops.distinct_airlines(read_history(spark, tables_dir))


def distinct_callsigns(spark: SparkSession, tables_dir: str, airlines=None) -> DataFrame:
    """Pick list: every callsign of the chosen airlines (default: all), sorted."""
    return ops.distinct_callsigns(read_history(spark, tables_dir), airlines)


# Reference SQL (DuckDB) for the dashboard queries at the default analysis time.
TRAJECTORY_SQL = """
SELECT created_at AS time, airline, callsign, icao24, lat, lon, velocity, altitude
FROM flight_logs
WHERE created_at BETWEEN TIMESTAMPTZ '2024-03-07 23:00:00+00' AND TIMESTAMPTZ '2024-03-08 00:00:00+00'
  AND airline IS NOT NULL AND callsign IS NOT NULL
ORDER BY time, icao24
"""

_LIVE_SQL = """
SELECT updated_at AS time, callsign, airline, lat, lon, velocity, altitude, {extra}
FROM active_flights
WHERE lat IS NOT NULL AND lon IS NOT NULL
  AND updated_at BETWEEN TIMESTAMPTZ '{lo}' AND TIMESTAMPTZ '{hi}'
"""
_SPEED_BAND_SQL = """CAST(CASE WHEN velocity IS NULL THEN NULL WHEN velocity >= 300 THEN 300
  WHEN velocity >= 200 THEN 200 WHEN velocity >= 100 THEN 100 WHEN velocity >= 50 THEN 50
  ELSE 0 END AS INTEGER) AS speed_band"""
_CARRIER_CLASS_SQL = """CASE WHEN airline IN ('Korean Air', 'Asiana Airlines') THEN 'Korean FCO'
  WHEN airline IN ('Aero K', 'Air Busan', 'Air Incheon', 'Air Premia', 'Air Seoul', 'Eastar Jet',
                   'Jeju Air', 'Jin Air', 'T''way Air') THEN 'Korean LCC'
  ELSE airline END AS carrier_class"""
LIVE_BY_SPEED_SQL = _LIVE_SQL.format(extra=_SPEED_BAND_SQL, lo="2024-03-07 23:45:00+00",
                                     hi="2024-03-08 00:00:00+00")
LIVE_BY_AIRLINE_SQL = _LIVE_SQL.format(extra=_CARRIER_CLASS_SQL, lo="2024-03-07 23:45:00+00",
                                       hi="2024-03-08 00:00:00+00")
LIVE_SHIFTED_SQL = _LIVE_SQL.format(extra=_CARRIER_CLASS_SQL, lo="2024-03-08 08:45:00+00",
                                    hi="2024-03-08 09:00:00+00")
LIVE_AIRLINE_COUNTS_SQL = f"""
SELECT carrier_class, count(*) AS n_aircraft FROM ({LIVE_BY_AIRLINE_SQL}) GROUP BY carrier_class
"""
DAILY_TOTAL_SERIES_SQL = "SELECT summary_date, total_flights FROM daily_stats"
DAILY_ALTITUDE_SERIES_SQL = "SELECT summary_date, avg_altitude FROM daily_stats"
LOG_VOLUME_SQL = """
SELECT date_trunc('hour', created_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS bucket,
       count(*) AS n_rows
FROM flight_logs GROUP BY 1 ORDER BY bucket DESC NULLS FIRST
"""
DISTINCT_AIRLINES_SQL = """
SELECT DISTINCT airline FROM flight_logs ORDER BY airline ASC NULLS LAST
"""
DISTINCT_CALLSIGNS_SQL = """
SELECT DISTINCT callsign FROM flight_logs WHERE airline IS NOT NULL
ORDER BY callsign ASC NULLS LAST
"""
LIVE_SPEED_BAND_COUNTS_SQL = f"""
SELECT speed_band, count(*) AS n_aircraft FROM ({LIVE_BY_SPEED_SQL}) GROUP BY speed_band
"""
OVERDUE_STATE_ROWS_SQL = """
SELECT icao24, callsign, airline, updated_at,
       CAST(epoch(TIMESTAMPTZ '2024-03-07 22:00:00+00') - epoch(updated_at) AS BIGINT) AS overdue_s
FROM active_flights WHERE updated_at < TIMESTAMPTZ '2024-03-07 22:00:00+00'
"""
