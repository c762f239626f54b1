"""Reference SQL (DuckDB) for the queries over parsed messages, as tests of their Spark plans.

The parse is restated with DuckDB's JSON functions: a value is one JSON
object, and each field keeps its value only when its JSON type is right.
"""

from flightfold.config import AIRLINES
from flightfold.plans.snapshots import WHITESPACE_SQL
from flightfold.plans.topic import REGIONS

_NUMBER = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def _field(name: str, kind: str) -> str:
    path = f"'$.{name}'"
    t = f"json_type(txt, {path})"
    s = f"json_extract_string(txt, {path})"
    if kind == "int":
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({s} AS BIGINT) END AS {name}"
    if kind == "id":
        return (f"CASE WHEN {t} IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN {s} "
                f"WHEN {t} = 'DOUBLE' THEN CAST(CAST({s} AS DOUBLE) AS VARCHAR) END AS {name}")
    if kind == "text":
        return f"CASE WHEN {t} = 'VARCHAR' THEN {s} END AS {name}"
    return f"CASE WHEN {t} IN {_NUMBER} THEN CAST({s} AS FLOAT) END AS {name}"


_FIELDS = [("timestamp", "int"), ("icao24", "id"), ("callsign", "text"), ("country", "text"),
           ("longitude", "num"), ("latitude", "num"), ("altitude", "num"), ("velocity", "num")]

# Parsed reports with identity and arrival time (the broker timestamp).
PARSED_SQL = f"""
SELECT topic, partition, "offset", arrival, {", ".join(_field(n, k) for n, k in _FIELDS)}
FROM (SELECT topic, partition, "offset", timestamp AS arrival,
             CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS txt
      FROM (SELECT *, try(decode(value)) AS txt FROM messages))
"""
_REPORT = 'topic, partition, "offset", timestamp, icao24, callsign, country, longitude, latitude, altitude, velocity'
PARSE_REPORTS_SQL = f"SELECT {_REPORT} FROM ({PARSED_SQL})"
_IN_BOX = "latitude BETWEEN 33 AND 39 AND longitude BETWEEN 124 AND 132"
GEOFENCE_SQL = f"SELECT {_REPORT} FROM ({PARSED_SQL}) WHERE {_IN_BOX}"

# Airline dictionary as a DuckDB table expression.
_DICTIONARY = ", ".join("('{}', '{}')".format(k, v.replace("'", "''")) for k, v in sorted(AIRLINES.items()))
_CODE = f"trim(upper(substr(callsign, 1, 3)), {WHITESPACE_SQL})"
AIRLINE_SQL = (f"CASE WHEN callsign IS NULL OR callsign = '' THEN 'Unknown' "
            f"ELSE coalesce((SELECT name FROM (VALUES {_DICTIONARY}) d(code, name) WHERE d.code = {_CODE}), "
            f"{_CODE}) END")
ENRICHED_SQL = f"""
SELECT topic, partition, "offset", arrival, icao24, callsign, latitude AS lat, longitude AS lon, velocity,
       altitude, {AIRLINE_SQL} AS airline, to_timestamp(timestamp) AS updated_at,
       to_timestamp(timestamp) AS created_at
FROM ({PARSED_SQL}) WHERE {_IN_BOX}
"""
ENRICHED_REPORTS_SQL = f"""
SELECT topic, partition, "offset", icao24, callsign, lat, lon, velocity, altitude, airline, updated_at,
       created_at FROM ({ENRICHED_SQL})
"""
AIRLINE_LABELS_SQL = f"SELECT DISTINCT callsign, {AIRLINE_SQL} AS airline FROM ({PARSED_SQL})"
UNKNOWN_AIRLINE_CODES_SQL = f"""
SELECT code, count(*) AS n_reports, count(DISTINCT callsign) AS n_callsigns, min(callsign) AS example
FROM (SELECT callsign, {_CODE} AS code FROM ({PARSED_SQL}) WHERE callsign IS NOT NULL AND callsign <> '')
WHERE code NOT IN (SELECT code FROM (VALUES {_DICTIONARY}) d(code, name))
GROUP BY code
"""
REPORTS_BY_COUNTRY_SQL = f"""
SELECT country, count(*) AS n_reports, count(DISTINCT icao24) AS n_aircraft FROM ({GEOFENCE_SQL}) GROUP BY country
"""
CONFLICTING_POSITIONS_SQL = f"""
SELECT icao24, timestamp, count(*) AS n_reports, count(DISTINCT (latitude, longitude)) AS n_positions
FROM ({PARSED_SQL})
WHERE icao24 IS NOT NULL AND timestamp IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND NOT isnan(latitude) AND NOT isnan(longitude)
GROUP BY icao24, timestamp HAVING count(DISTINCT (latitude, longitude)) > 1
"""
INGEST_DELAY_BY_HOUR_SQL = f"""
SELECT date_trunc('hour', arrival AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour, count(*) AS n_messages,
       avg(d) AS avg_delay_s, max(d) AS max_delay_s
FROM (SELECT arrival, (epoch_us(arrival) - timestamp * 1000000) / 1e6 AS d
      FROM ({PARSED_SQL}) WHERE timestamp IS NOT NULL)
GROUP BY 1
"""
LATE_REPORTS_SQL = f"""
SELECT topic, partition, "offset", icao24, timestamp, newest_before, newest_before - timestamp AS lag_seconds
FROM (SELECT *, max(timestamp) OVER (PARTITION BY icao24 ORDER BY arrival, topic, partition, "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
      FROM ({PARSED_SQL}) WHERE icao24 IS NOT NULL AND timestamp IS NOT NULL)
WHERE newest_before > timestamp
"""
_TRANSITIONS = """
SELECT topic, partition, "offset", icao24, timestamp,
       CASE WHEN inside AND NOT prev THEN 'enter' WHEN NOT inside AND prev THEN 'exit' END AS event
FROM (SELECT *, lag(inside) OVER (PARTITION BY icao24 ORDER BY {order}) AS prev
      FROM (SELECT *, ({box}) AS inside FROM ({parsed})
            WHERE icao24 IS NOT NULL AND timestamp IS NOT NULL AND latitude IS NOT NULL
              AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)))
WHERE prev IS NOT NULL AND inside <> prev
"""
ENTRY_EXIT_EVENTS_SQL = _TRANSITIONS.format(
    order='timestamp, arrival, topic, partition, "offset"', box=_IN_BOX, parsed=PARSED_SQL)
STREAM_BOX_ENTRIES_SQL = _TRANSITIONS.format(
    order='arrival, topic, partition, "offset"', box=_IN_BOX, parsed=PARSED_SQL)
_LATEST = f"""
SELECT icao24, callsign, lat, lon, velocity, altitude, airline, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY icao24 ORDER BY arrival DESC, topic DESC, partition DESC,
                                   "offset" DESC) AS rn
      FROM ({ENRICHED_SQL}) WHERE icao24 IS NOT NULL) WHERE rn = 1
"""
UPSERT_ACTIVE_SQL = f"""
WITH latest AS ({_LATEST})
SELECT * FROM latest
UNION ALL
SELECT * FROM active_flights WHERE icao24 NOT IN (SELECT icao24 FROM latest)
"""
_EXPIRE = "WHERE updated_at IS NULL OR updated_at >= TIMESTAMPTZ '2024-03-07 22:00:00+00'"
INGEST_ACTIVE_STREAM_SQL = f"SELECT * FROM ({UPSERT_ACTIVE_SQL}) {_EXPIRE}"
STREAM_ACTIVE_STATE_SQL = f"SELECT * FROM ({_LATEST}) {_EXPIRE}"
INGEST_FROM_LATEST_SQL = f"""
SELECT topic, partition, "offset", icao24, callsign, lat, lon, velocity, altitude, airline, created_at
FROM ({ENRICHED_SQL}) WHERE arrival >= TIMESTAMPTZ '2024-03-07 00:00:00+00'
"""
STREAM_ENRICHED_SQL = ENRICHED_REPORTS_SQL
STREAM_LOG_VOLUME_SQL = f"""
SELECT date_trunc('hour', created_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS bucket, count(*) AS n_rows
FROM ({ENRICHED_SQL}) GROUP BY 1
"""
STREAM_DAILY_STATS_SQL = f"""
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS summary_date, count(*) AS total_flights,
       avg(altitude) AS avg_altitude
FROM ({ENRICHED_SQL}) WHERE created_at IS NOT NULL GROUP BY 1
"""
STREAM_DEDUP_MESSAGES_SQL = """
SELECT topic, partition, "offset", key, value
FROM (SELECT *, row_number() OVER (PARTITION BY key, value ORDER BY timestamp, topic, partition, "offset")
                AS rn FROM messages)
WHERE rn = 1
"""

_ALLOWED = {"timestamp": "('BIGINT', 'UBIGINT')", "icao24": "('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')",
            "callsign": "('VARCHAR')", "country": "('VARCHAR')", "longitude": _NUMBER,
            "latitude": _NUMBER, "altitude": _NUMBER, "velocity": _NUMBER}


def _wrong(name: str) -> str:
    t = f"json_type(txt, '$.{name}')"
    return f"({t} IS NOT NULL AND {t} <> 'NULL' AND {t} NOT IN {_ALLOWED[name]})"


_CHECKED = """
SELECT topic, partition, "offset", null_value, txt IS NOT NULL AS is_object, txt
FROM (SELECT topic, partition, "offset", value IS NULL AS null_value,
             CASE WHEN raw IS NOT NULL AND json_valid(raw) AND json_type(raw) = 'OBJECT' THEN raw END AS txt
      FROM (SELECT *, try(decode(value)) AS raw FROM messages))
"""
MESSAGE_QUARANTINE_SQL = f"""
SELECT topic, partition, "offset",
       CASE WHEN null_value THEN 'null_value'
            WHEN NOT is_object THEN 'not_json_object'
            WHEN coalesce(json_type(txt, '$.icao24'), 'NULL') = 'NULL' THEN 'missing_icao24'
            WHEN {" OR ".join(_wrong(n) for n, _ in _FIELDS)} THEN 'wrong_type' END AS reason
FROM ({_CHECKED})
WHERE null_value OR NOT is_object OR coalesce(json_type(txt, '$.icao24'), 'NULL') = 'NULL'
   OR {" OR ".join(_wrong(n) for n, _ in _FIELDS)}
"""
PARSE_ERROR_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{n}' AS field,
       count(*) FILTER (WHERE json_type(txt, '$.{n}') IS NULL) AS n_missing,
       count(*) FILTER (WHERE json_type(txt, '$.{n}') = 'NULL') AS n_null,
       count(*) FILTER (WHERE {_wrong(n)}) AS n_wrong_type
FROM ({_CHECKED}) WHERE is_object"""
    for n, _ in _FIELDS)

# Every report is compared with every edge of every region.
_EDGES = ", ".join(f"('{name}', {y1}.0, {x1}.0, {y2}.0, {x2}.0)" for name, corners in REGIONS.items()
                   for (y1, x1), (y2, x2) in zip(corners, corners[1:] + corners[:1]))
REGION_TRAFFIC_SQL = f"""
WITH p AS (SELECT row_number() OVER () AS n, icao24, timestamp, CAST(latitude AS DOUBLE) AS y, CAST(longitude AS DOUBLE) AS x
           FROM ({PARSED_SQL})
           WHERE timestamp IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)),
     s AS (SELECT n, region, any_value(icao24) AS icao24, any_value(timestamp) AS timestamp,
                  bool_or((x2 - x1) * (y - y1) = (x - x1) * (y2 - y1) AND y BETWEEN least(y1, y2) AND greatest(y1, y2)
                          AND x BETWEEN least(x1, x2) AND greatest(x1, x2)) AS on_edge,
                  count(*) FILTER (WHERE (y1 > y) <> (y2 > y) AND x < (x2 - x1) * (y - y1) / (y2 - y1) + x1) AS crossed
           FROM p, (VALUES {_EDGES}) e(region, y1, x1, y2, x2) GROUP BY n, region)
SELECT region, date_trunc('hour', to_timestamp(timestamp) AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour,
       count(*) AS n_reports, count(DISTINCT icao24) AS n_aircraft
FROM s WHERE on_edge OR crossed % 2 = 1 GROUP BY 1, 2
"""
