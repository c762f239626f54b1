"""Fixed lookup data, defaults and schemas shared across the library."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import types as T

# Geographic box around Korea kept by the geofence: (south, north), (west, east), edges included.
BOX_LAT = (33.0, 39.0)
BOX_LON = (124.0, 132.0)

# Airline dictionary: ICAO callsign prefix -> airline name (47 codes, 45 names).
AIRLINES = {
    # Korea
    "AAR": "Asiana Airlines", "ABL": "Air Busan", "AIH": "Air Incheon", "APZ": "Air Premia",
    "ASV": "Air Seoul", "EOK": "Aero K", "ESR": "Eastar Jet", "JJA": "Jeju Air",
    "JNA": "Jin Air", "KAL": "Korean Air", "TWB": "T'way Air",
    # Japan
    "ANA": "All Nippon Airways", "APJ": "Peach Aviation", "JAL": "Japan Airlines",
    "JJP": "Jetstar Japan", "JTA": "Japan Transocean", "SJO": "J-Air", "SKY": "Skymark Airlines",
    # China, Hong Kong and Malaysia
    "AXM": "Air Asia", "CCA": "Air China", "CES": "China Eastern", "CHH": "Hainan Airlines",
    "CKK": "China Cargo", "CPA": "Cathay Pacific", "CQH": "Spring Airlines",
    "CSN": "China Southern", "HDA": "Cathay Dragon", "HKE": "HK Express",
    # Other passenger carriers
    "ACA": "Air Canada", "AIQ": "Thai AirAsia", "CEB": "Cebu Pacific", "DAL": "Delta Air Lines",
    "FIN": "Finnair", "JST": "Jetstar Airways", "PTA": "Jetstar Asia", "QTR": "Qatar Airways",
    "SIA": "Singapore Airlines", "THY": "Turkish Airlines", "UAE": "Emirates",
    "UAL": "United Airlines",
    # Cargo
    "CKS": "Kalitta Air", "FDX": "FedEx Express", "GTI": "Atlas Air", "UPS": "UPS Airlines",
    # Mongolia
    "MG1": "MIAT Mongolian", "MG6": "MIAT Mongolian", "MGL": "MIAT Mongolian",
}

# Label given to a report whose callsign is null or empty.
UNKNOWN_AIRLINE = "Unknown"

# Carrier classes used to colour the live map: airline name -> class.
CARRIER_CLASSES = {
    "Korean Air": "Korean FCO", "Asiana Airlines": "Korean FCO",
    "Aero K": "Korean LCC", "Air Busan": "Korean LCC", "Air Incheon": "Korean LCC",
    "Air Premia": "Korean LCC", "Air Seoul": "Korean LCC", "Eastar Jet": "Korean LCC",
    "Jeju Air": "Korean LCC", "Jin Air": "Korean LCC", "T'way Air": "Korean LCC",
}

# Lower edges of the live-map speed bands, ascending.
SPEED_BAND_EDGES = (0, 50, 100, 200, 300)

# Characters stripped from both ends of a callsign: every character Python's
# str.isspace() accepts (ASCII whitespace, the separators U+001C-U+001F, NEL,
# no-break, Ogham, the U+2000 block, line/paragraph separators, narrow and
# medium mathematical spaces, ideographic space), as a Java regex class.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

# Retention and expiry windows of the reference deployment.
STATE_TTL = timedelta(hours=2)
HISTORY_RETENTION = timedelta(days=3)
LIVE_WINDOW = timedelta(minutes=15)
TRAJECTORY_WINDOW = timedelta(hours=1)
LOCAL_TIME_SHIFT = timedelta(hours=9)

# Analysis time of the bundled sample period. Live callers pass ``as_of`` or
# set the session option ``flightfold.as_of``.
DEFAULT_AS_OF = "2024-03-08 00:00:00"
AS_OF_OPTION = "flightfold.as_of"


def parse_time(value) -> datetime:
    """An aware UTC datetime from a datetime, epoch seconds or 'YYYY-MM-DD HH:MM:SS' text."""
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    if isinstance(value, (int, float)):
        return datetime.fromtimestamp(value, tz=timezone.utc)
    text = str(value).strip().replace("T", " ")
    if text.endswith("Z"):
        text = text[:-1]
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


# Report as published on the topic: one JSON object per message value.
REPORT_FIELDS = (
    "timestamp", "icao24", "callsign", "country", "longitude", "latitude", "altitude", "velocity",
)
REPORT_SCHEMA = T.StructType([
    T.StructField("timestamp", T.LongType()),
    T.StructField("icao24", T.StringType()),
    T.StructField("callsign", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("longitude", T.FloatType()),
    T.StructField("latitude", T.FloatType()),
    T.StructField("altitude", T.FloatType()),
    T.StructField("velocity", T.FloatType()),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("time", T.LongType()),
    T.StructField("states", T.ArrayType(T.ArrayType(T.StringType()))),
])

_SHARED = [
    T.StructField("icao24", T.StringType()),
    T.StructField("callsign", T.StringType()),
    T.StructField("lat", T.FloatType()),
    T.StructField("lon", T.FloatType()),
    T.StructField("velocity", T.FloatType()),
    T.StructField("altitude", T.FloatType()),
    T.StructField("airline", T.StringType()),
]
SHARED_COLUMNS = [f.name for f in _SHARED]

HISTORY_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())] + _SHARED + [T.StructField("created_at", T.TimestampType())]
)
STATE_SCHEMA = T.StructType(_SHARED + [T.StructField("updated_at", T.TimestampType())])
DAILY_STATS_SCHEMA = T.StructType([
    T.StructField("summary_date", T.DateType()),
    T.StructField("total_flights", T.LongType()),
    T.StructField("avg_altitude", T.DoubleType()),
    T.StructField("created_at", T.TimestampType()),
])
HOURLY_STATS_SCHEMA = T.StructType([
    T.StructField("stat_time", T.TimestampType()),
    T.StructField("total_flights", T.LongType()),
    T.StructField("avg_velocity", T.DoubleType()),
    T.StructField("top_airline", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "messages": MESSAGE_SCHEMA,
    "snapshots": SNAPSHOT_SCHEMA,
    "flight_logs": HISTORY_SCHEMA,
    "active_flights": STATE_SCHEMA,
    "daily_stats": DAILY_STATS_SCHEMA,
}
