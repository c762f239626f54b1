"""Ingest path: snapshots -> reports -> messages -> parsed, fenced, enriched reports.

All operators are narrow (no shuffle): they run per partition inside
whole-stage code generation, in batch and in streaming alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightfold.config import BOX_LAT, BOX_LON, REPORT_FIELDS, SHARED_COLUMNS
from flightfold.functions.callsign import airline_name, clean_callsign
from flightfold.functions.reports import json_values, message_text, one_object, report_columns
from flightfold.functions.times import epoch_to_timestamp

IDENTITY = ("topic", "partition", "offset")
# Arrival order of messages: broker time, then the message's position in the topic.
ARRIVAL_ORDER = ("arrival", "topic", "partition", "offset")


# ---------------------------------------------------------------- messages

def decode_messages(messages: DataFrame) -> DataFrame:
    """Key and value bytes as UTF-8 text, invalid bytes replaced; nothing else changes."""
    return messages.select(message_text("key").alias("key"), message_text("value").alias("value"))


def parse_reports(messages: DataFrame) -> DataFrame:
    """One report per message, with the message identity and its arrival time.

    Columns: topic, partition, offset, arrival, then the eight report fields.
    A null value or text that is not exactly one JSON object gives eight nulls.
    """
    parsed = messages.select(
        *IDENTITY,
        F.col("timestamp").alias("arrival"),
        json_values(message_text("value")).alias("_values"),
    ).select(*IDENTITY, "arrival", one_object("_values").alias("_report"))
    # inline(array(struct)) emits exactly one row per message. As a generator it
    # keeps later filters (such as the geofence) above the parse, so each value
    # is parsed once instead of once per filtered and once per projected field.
    fields = F.struct(*report_columns("_report"))
    return parsed.select(*IDENTITY, "arrival", F.inline(F.array(fields)))


def _float(x) -> Column:
    return F.lit(x).cast("float")


def in_box(lat="latitude", lon="longitude", box_lat=BOX_LAT, box_lon=BOX_LON) -> Column:
    """Both coordinates inside the box, edges included, compared as 32-bit floats.

    Null fails; NaN fails because Spark orders NaN above every number.
    """
    la = F.col(lat) if isinstance(lat, str) else lat
    lo = F.col(lon) if isinstance(lon, str) else lon
    return la.between(_float(box_lat[0]), _float(box_lat[1])) & lo.between(
        _float(box_lon[0]), _float(box_lon[1]))


def geofence(reports: DataFrame, box_lat=BOX_LAT, box_lon=BOX_LON) -> DataFrame:
    """Keep reports inside the box. Nothing else is checked."""
    return reports.where(in_box("latitude", "longitude", box_lat, box_lon))


def enrich_reports(reports: DataFrame, airlines: dict | None = None) -> DataFrame:
    """The nine-column enriched form, plus any identity/arrival columns present."""
    keep = [c for c in (*IDENTITY, "arrival") if c in reports.columns]
    ts = epoch_to_timestamp("timestamp")
    return reports.select(
        *keep,
        "icao24",
        "callsign",
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
        "velocity",
        "altitude",
        airline_name("callsign", airlines).alias("airline"),
        ts.alias("updated_at"),
        ts.alias("created_at"),
    )


def enriched_from_messages(messages: DataFrame, airlines: dict | None = None) -> DataFrame:
    """parse -> geofence -> enrich, the whole stateless ingest transform."""
    return enrich_reports(geofence(parse_reports(messages)), airlines)


def history_rows(enriched: DataFrame) -> DataFrame:
    keep = [c for c in (*IDENTITY, "arrival") if c in enriched.columns]
    return enriched.select(*keep, *SHARED_COLUMNS, "created_at")


def state_rows(enriched: DataFrame) -> DataFrame:
    keep = [c for c in (*IDENTITY, "arrival") if c in enriched.columns]
    return enriched.select(*keep, *SHARED_COLUMNS, "updated_at")


#: Topics that row ids can tell apart.
MAX_TOPICS = 2048


def history_id(topics: dict[str, int], topic="topic", partition="partition", offset="offset") -> Column:
    """A 64-bit row id that a replay of the same message reproduces.

    11 bits for the topic's number in ``topics`` (a null topic counts as ""), 12 bits of partition and 40 bits of offset.
    """
    t = F.col(topic) if isinstance(topic, str) else topic
    p = F.col(partition) if isinstance(partition, str) else partition
    o = F.col(offset) if isinstance(offset, str) else offset
    numbers = F.create_map(*[F.lit(x) for pair in topics.items() for x in pair])
    topic_bits = F.shiftleft(numbers[F.coalesce(t, F.lit(""))].cast("long"), 52)
    part_bits = F.shiftleft(p.cast("long").bitwiseAND(F.lit(0xFFF)), 40)
    return topic_bits.bitwiseOR(part_bits).bitwiseOR(o.bitwiseAND(F.lit(0xFFFFFFFFFF)))


# ---------------------------------------------------------------- snapshots

def flatten_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per state vector: (time, pos, state). Null or empty states give no rows."""
    return snapshots.select("time", F.posexplode("states").alias("pos", "state"))


#: Decimal text as JSON and poll snapshots write it, and NaN; a cast alone also takes 36.1d or 0x1p3.
NUMBER_TEXT = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\s*$"


def _number(state: Column, i: int) -> Column:
    text = F.get(state, i)
    return F.when(text.rlike(NUMBER_TEXT), text.try_cast("float"))


def project_state_vectors(flat: DataFrame) -> DataFrame:
    """Name the positional fields; short vectors and non-numeric text give nulls."""
    s = F.col("state")
    return flat.select(
        F.col("time").alias("timestamp"),
        "pos",
        F.get(s, 0).alias("icao24"),
        clean_callsign(F.get(s, 1)).alias("callsign"),
        F.get(s, 2).alias("country"),
        _number(s, 5).alias("longitude"),
        _number(s, 6).alias("latitude"),
        _number(s, 7).alias("altitude"),
        _number(s, 9).alias("velocity"),
    )


def drop_missing_id(reports: DataFrame) -> DataFrame:
    return reports.where(F.col("icao24").isNotNull() & (F.col("icao24") != ""))


def snapshot_reports(snapshots: DataFrame) -> DataFrame:
    """Flatten, name the fields and drop vectors without an aircraft id."""
    return drop_missing_id(project_state_vectors(flatten_snapshots(snapshots)))


def encode_messages(reports: DataFrame, extra: tuple = ()) -> DataFrame:
    """Key = icao24 as UTF-8, value = JSON object of the eight fields, nulls written out.

    Non-finite floats are written as bare NaN/Infinity tokens so that they read
    back as numbers.
    """
    payload = F.to_json(F.struct(*[F.col(c) for c in REPORT_FIELDS]), {"ignoreNullFields": "false"})
    payload = F.regexp_replace(
        payload, '"(longitude|latitude|altitude|velocity)":"(NaN|-?Infinity)"', '"$1":$2'
    )
    return reports.select(*extra, F.col("icao24").alias("key"), payload.alias("value"))


def snapshot_vector_counts(snapshots: DataFrame, box_lat=BOX_LAT, box_lon=BOX_LON) -> DataFrame:
    """Per snapshot row: its vectors and those with an id inside the box, with no explode."""
    def keep(s):
        ident = F.get(s, 0)
        return ident.isNotNull() & (ident != "") & in_box(
            _number(s, 6), _number(s, 5), box_lat, box_lon)

    return snapshots.select(
        "time",
        F.coalesce(F.array_size("states"), F.lit(0)).cast("long").alias("n_vectors"),
        F.coalesce(F.array_size(F.filter("states", keep)), F.lit(0)).cast("long").alias("n_in_box"),
    )
