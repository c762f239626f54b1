"""Queries over the stored history and state tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from flightfold.operators import encounters, graph
from flightfold.operators import history as ops
from flightfold.operators import state as st
from flightfold.operators import tracks
from flightfold.session import analysis_time, use_utc
from flightfold.sources.tables import read_history, read_state


def latest_by_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest stored history row per aircraft, by storage order (largest id)."""
    return st.latest_by_arrival(read_history(spark, tables_dir))


def latest_by_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest history row per aircraft by report time; late-stored rows cannot win."""
    return st.latest_by_event_time(read_history(spark, tables_dir))


def state_as_of(spark: SparkSession, tables_dir: str, at=None, as_of=None,
                lookback: timedelta = timedelta(hours=6)) -> DataFrame:
    """The latest-position table rebuilt from history as it stood at ``at``.

    ``at`` defaults to six hours before the analysis time.
    """
    when = analysis_time(spark, at) if at is not None else analysis_time(spark, as_of) - lookback
    return st.state_from_history(read_history(spark, tables_dir), when)


def state_history_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aircraft whose stored state disagrees with their latest history row, or is on one side only."""
    history = read_history(spark, tables_dir)
    return st.reconcile_state(read_state(spark, tables_dir), st.latest_by_arrival(history))


def dedup_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair at-least-once writes: one row per set of rows equal in every column but id."""
    return ops.dedup_history(read_history(spark, tables_dir))


def daily_summary(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """One row for the UTC day before the analysis time."""
    use_utc(spark)
    day = ops.previous_day(analysis_time(spark, as_of))
    return ops.daily_summary(read_history(spark, tables_dir), day)


def daily_stats_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily summary for every date of the history, empty dates included."""
    use_utc(spark)
    return ops.daily_summaries(read_history(spark, tables_dir))


def airline_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports and distinct aircraft per airline per UTC day."""
    use_utc(spark)
    return ops.airline_daily_volume(read_history(spark, tables_dir))


def hourly_active_aircraft(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct aircraft in the box per UTC hour."""
    use_utc(spark)
    return ops.hourly_active_aircraft(read_history(spark, tables_dir))


def approx_hourly_aircraft(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct aircraft per UTC hour from mergeable HyperLogLog sketches."""
    use_utc(spark)
    return ops.approx_hourly_aircraft(read_history(spark, tables_dir))


def hourly_speed_band_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History reports per UTC hour and speed band."""
    use_utc(spark)
    return ops.hourly_speed_band_mix(read_history(spark, tables_dir))


def density_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heat map: reports and aircraft per tenth-of-a-degree cell."""
    return ops.density_grid(read_history(spark, tables_dir))


def approx_altitude_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Altitude percentiles per airline from quantile sketches."""
    return ops.approx_altitude_quantiles(read_history(spark, tables_dir))


def aircraft_paths(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The last hour of each aircraft's history as one ordered path."""
    return ops.aircraft_paths(read_history(spark, tables_dir), analysis_time(spark, as_of))


def box_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each aircraft's visits to the box, split by silences longer than two hours."""
    return tracks.box_visits(read_history(spark, tables_dir))


def distance_flown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Great-circle distance between consecutive points per aircraft and UTC day."""
    use_utc(spark)
    return tracks.distance_flown(read_history(spark, tables_dir))


# Reference SQL (DuckDB); UTC hours and dates are taken explicitly.
_UTC = "AT TIME ZONE 'UTC'"
LATEST_BY_ARRIVAL_SQL = """
SELECT id, icao24, callsign, lat, lon, velocity, altitude, airline, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY icao24 ORDER BY id DESC) AS rn
      FROM flight_logs WHERE icao24 IS NOT NULL) WHERE rn = 1
"""
LATEST_BY_EVENT_TIME_SQL = """
SELECT id, icao24, callsign, lat, lon, velocity, altitude, airline, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY icao24
                                   ORDER BY created_at DESC NULLS LAST, id DESC) AS rn
      FROM flight_logs WHERE icao24 IS NOT NULL) WHERE rn = 1
"""
STATE_AS_OF_SQL = """
SELECT icao24, callsign, lat, lon, velocity, altitude, airline, created_at AS updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY icao24 ORDER BY created_at DESC, id DESC) AS rn
      FROM flight_logs
      WHERE icao24 IS NOT NULL AND created_at BETWEEN TIMESTAMPTZ '2024-03-07 16:00:00+00'
                                              AND TIMESTAMPTZ '2024-03-07 18:00:00+00')
WHERE rn = 1
"""
STATE_HISTORY_RECONCILE_SQL = f"""
WITH h AS ({LATEST_BY_ARRIVAL_SQL})
SELECT coalesce(s.icao24, h.icao24) AS icao24,
       CASE WHEN h.icao24 IS NULL THEN 'state_only' WHEN s.icao24 IS NULL THEN 'history_only'
            ELSE 'differs' END AS status
FROM active_flights s FULL OUTER JOIN h ON s.icao24 = h.icao24
WHERE h.icao24 IS NULL OR s.icao24 IS NULL
   OR s.callsign IS DISTINCT FROM h.callsign OR s.lat IS DISTINCT FROM h.lat
   OR s.lon IS DISTINCT FROM h.lon OR s.velocity IS DISTINCT FROM h.velocity
   OR s.altitude IS DISTINCT FROM h.altitude OR s.airline IS DISTINCT FROM h.airline
   OR s.updated_at IS DISTINCT FROM h.created_at
"""
DEDUP_HISTORY_SQL = """
SELECT min(id) AS id, icao24, callsign, lat, lon, velocity, altitude, airline, created_at
FROM flight_logs GROUP BY ALL
"""
DAILY_SUMMARY_SQL = """
SELECT DATE '2024-03-07' AS summary_date, count(*) AS total_flights, avg(altitude) AS avg_altitude
FROM flight_logs
WHERE created_at >= TIMESTAMPTZ '2024-03-07 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-03-08 00:00:00+00'
"""
DAILY_STATS_BACKFILL_SQL = f"""
WITH d AS (SELECT CAST(created_at {_UTC} AS DATE) AS day, altitude FROM flight_logs
           WHERE created_at IS NOT NULL),
     cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
             FROM d),
     agg AS (SELECT day, count(*) AS n, avg(altitude) AS a FROM d GROUP BY day)
SELECT cal.day AS summary_date, coalesce(agg.n, 0) AS total_flights, agg.a AS avg_altitude
FROM cal LEFT JOIN agg USING (day)
"""
AIRLINE_DAILY_VOLUME_SQL = f"""
SELECT CAST(created_at {_UTC} AS DATE) AS day, airline, count(*) AS n_reports,
       count(DISTINCT icao24) AS n_aircraft
FROM flight_logs WHERE created_at IS NOT NULL GROUP BY 1, 2
"""
HOURLY_ACTIVE_AIRCRAFT_SQL = f"""
SELECT date_trunc('hour', created_at {_UTC}) {_UTC} AS hour, count(DISTINCT icao24) AS n_aircraft
FROM flight_logs WHERE created_at IS NOT NULL GROUP BY 1
"""
HOURLY_SPEED_BAND_MIX_SQL = f"""
SELECT date_trunc('hour', created_at {_UTC}) {_UTC} AS hour,
       CAST(CASE WHEN velocity IS NULL THEN NULL WHEN velocity >= 300 THEN 300
                 WHEN velocity >= 200 THEN 200 WHEN velocity >= 100 THEN 100
                 WHEN velocity >= 50 THEN 50 ELSE 0 END AS INTEGER) AS speed_band,
       count(*) AS n_reports
FROM flight_logs WHERE created_at IS NOT NULL GROUP BY 1, 2
"""
DENSITY_GRID_SQL = """
SELECT CAST(floor(CAST(lat AS DOUBLE) * 10) AS INTEGER) AS lat_cell,
       CAST(floor(CAST(lon AS DOUBLE) * 10) AS INTEGER) AS lon_cell,
       count(*) AS n_reports, count(DISTINCT icao24) AS n_aircraft
FROM flight_logs GROUP BY 1, 2
"""
HOURLY_STATS_SQL = f"""
WITH r AS (SELECT date_trunc('hour', created_at {_UTC}) {_UTC} AS stat_time, airline, velocity
           FROM flight_logs WHERE created_at IS NOT NULL),
     top AS (SELECT stat_time, airline,
                    row_number() OVER (PARTITION BY stat_time ORDER BY count(*) DESC, airline) AS rn
             FROM r WHERE airline IS NOT NULL GROUP BY stat_time, airline)
SELECT r.stat_time, count(*) AS total_flights, avg(r.velocity) AS avg_velocity,
       any_value(top.airline) AS top_airline
FROM r LEFT JOIN top ON r.stat_time = top.stat_time AND top.rn = 1
GROUP BY r.stat_time
"""
AIRCRAFT_PATHS_SQL = """
SELECT icao24, count(*) AS n_points,
       list(struct_pack(time := created_at, lat := lat, lon := lon) ORDER BY created_at, id) AS path
FROM flight_logs
WHERE icao24 IS NOT NULL
  AND created_at BETWEEN TIMESTAMPTZ '2024-03-07 23:00:00+00' AND TIMESTAMPTZ '2024-03-08 00:00:00+00'
GROUP BY icao24
"""
BOX_VISITS_SQL = """
WITH r AS (SELECT icao24, created_at,
                  lag(created_at) OVER (PARTITION BY icao24 ORDER BY created_at) AS prev
           FROM flight_logs WHERE icao24 IS NOT NULL AND created_at IS NOT NULL),
     v AS (SELECT *, sum(CASE WHEN prev IS NULL OR created_at - prev > INTERVAL 2 HOUR THEN 1 ELSE 0 END)
                     OVER (PARTITION BY icao24 ORDER BY created_at
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit
           FROM r)
SELECT icao24, min(created_at) AS visit_start, max(created_at) AS visit_end, count(*) AS n_reports
FROM v GROUP BY icao24, visit
"""
DISTANCE_FLOWN_SQL = f"""
WITH r AS (SELECT icao24, created_at, lat, lon,
                  lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
           FROM flight_logs WHERE icao24 IS NOT NULL AND created_at IS NOT NULL
           WINDOW w AS (PARTITION BY icao24 ORDER BY created_at, id))
SELECT icao24, CAST(created_at {_UTC} AS DATE) AS day, count(*) AS n_points,
       coalesce(sum(2 * 6371.0 * asin(sqrt(
           pow(sin(radians(CAST(lat AS DOUBLE) - CAST(plat AS DOUBLE)) / 2), 2)
           + cos(radians(CAST(plat AS DOUBLE))) * cos(radians(CAST(lat AS DOUBLE)))
             * pow(sin(radians(CAST(lon AS DOUBLE) - CAST(plon AS DOUBLE)) / 2), 2))))
         , 0.0) AS distance_km
FROM r GROUP BY 1, 2
"""


def callsign_aircraft_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aircraft ids grouped by connected components of shared callsigns."""
    return graph.callsign_aircraft_groups(read_history(spark, tables_dir))


def position_clusters(spark: SparkSession, tables_dir: str, k: int = 12) -> DataFrame:
    """Traffic hot spots: k-means clusters of history positions."""
    from flightfold.operators import models
    return models.position_clusters(read_history(spark, tables_dir), k=k)


def altitude_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Velocity z-score of each report within its altitude band."""
    from flightfold.operators import models
    return models.altitude_anomaly_scores(read_history(spark, tables_dir))


def next_position_forecast(spark: SparkSession, tables_dir: str, as_of=None,
                           horizon: timedelta = timedelta(minutes=5)) -> DataFrame:
    """Each live aircraft's position ``horizon`` after its last report."""
    from flightfold.operators import models
    return models.next_position_forecast(read_history(spark, tables_dir), read_state(spark, tables_dir),
                                         analysis_time(spark, as_of), horizon)


def close_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Safety review: pairs of aircraft that came close to each other, per UTC day."""
    use_utc(spark)
    return encounters.close_encounters(read_history(spark, tables_dir))
