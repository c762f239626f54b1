"""Column functions and the ingest path on hand-written rows."""

import json
import math

from pyspark.sql import functions as F

from flightfold.config import AIRLINES
from flightfold.functions import airline_name, carrier_class, clean_callsign, speed_band
from flightfold.operators import ingest


def one_column(spark, values, ddl="c string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_clean_callsign_strips_every_kind_of_space(spark):
    raw = ["KAL1 ", "\tKAL2\n", "KAL3　", " KAL4 ", "\x1cKAL5\x1f", "K A L", "   ", None]
    got = [r[0] for r in one_column(spark, raw).select(clean_callsign("c")).collect()]
    assert got == [None if v is None else v.strip() for v in raw]


def test_airline_name_rule(spark):
    cases = {None: "Unknown", "": "Unknown", "kal123": "Korean Air", "MG61": "MIAT Mongolian",
             "TWB7": "T'way Air", "ZZZ9": "ZZZ", "N1": "N1", " KAL1": "KA", "   ": ""}
    df = spark.createDataFrame([(k,) for k in cases], "c string")
    got = {r[0]: r[1] for r in df.select("c", airline_name("c")).collect()}
    assert got == cases


def test_dictionary_size():
    assert len(AIRLINES) == 47 and len(set(AIRLINES.values())) == 45


def test_speed_band_edges(spark):
    df = one_column(spark, [-1.0, 49.75, 50.0, 300.0, 1000.0, None], "c float")
    assert [r[0] for r in df.select(speed_band("c")).collect()] == [0, 0, 50, 300, 300, None]


def test_carrier_class(spark):
    df = one_column(spark, ["Korean Air", "Eastar Jet", "Finnair", None])
    got = [r[0] for r in df.select(carrier_class("c")).collect()]
    assert got == ["Korean FCO", "Korean LCC", "Finnair", None]


def _messages(spark, values):
    rows = [(None if v is None else v.encode("utf-8") if isinstance(v, str) else v, "t", 0, i)
            for i, v in enumerate(values)]
    return (spark.createDataFrame(rows, "value binary, topic string, partition int, offset long")
            .withColumn("timestamp", F.current_timestamp()))


def test_parse_reports_dirty_values(spark):
    # Made-up payloads covering malformed and mistyped reports.
    values = [
        '{"timestamp": 1709313599, "icao24": "abc123", "callsign": "KAL1", "country": "X", '
        '"longitude": 126.5, "latitude": 37.25, "altitude": null, "velocity": 230}',
        "not json", "", "null", "[]", None, '{"timestamp": 17',
        '{"timestamp": "x", "icao24": 710001, "latitude": "36.1", "longitude": 127, "extra": [1]}',
        '{"latitude": NaN, "callsign": 12, "country": ["a"], "icao24": {"a": 1}}',
        b'{"icao24": "\xff\xfe", "callsign": " lower "}',
    ]
    rows = ingest.parse_reports(_messages(spark, values)).orderBy("offset").collect()
    assert (rows[0].timestamp, rows[0].icao24, rows[0].callsign, rows[0].altitude, rows[0].velocity) == \
        (1709313599, "abc123", "KAL1", None, 230.0)
    for r in rows[1:7]:
        assert all(r[f] is None for f in ("timestamp", "icao24", "latitude", "longitude"))
    assert (rows[7].timestamp, rows[7].icao24, rows[7].latitude, rows[7].longitude) == \
        (None, "710001", None, 127.0)
    assert math.isnan(rows[8].latitude) and rows[8].callsign is None and rows[8].country is None
    assert rows[8].icao24 is None
    assert rows[9].icao24 == "��" and rows[9].callsign == " lower "


def test_geofence_edges(spark):
    pts = [(33.0, 124.0), (39.0, 132.0), (39.000001, 130.0), (39.00001, 130.0), (None, 130.0),
           (float("nan"), 130.0), (127.0, 37.0)]
    df = spark.createDataFrame(pts, "latitude float, longitude float")
    kept = [(r.latitude, r.longitude) for r in ingest.geofence(df).collect()]
    assert len(kept) == 3 and kept[2][0] == 39.0


def test_encode_then_parse_is_identity(spark):
    rows = [(1704067200, "710001", "KAL101", "Republic of Korea", 126.5, 37.25, None, 230.5),
            (1704067215, "710002", None, None, float("nan"), 33.0, 1.0e4, -3.0)]
    reports = spark.createDataFrame(
        rows, "timestamp long, icao24 string, callsign string, country string, longitude float, "
              "latitude float, altitude float, velocity float")
    encoded = ingest.encode_messages(reports)
    first = json.loads(encoded.collect()[0].value)
    assert first["altitude"] is None and set(first) == {
        "timestamp", "icao24", "callsign", "country", "longitude", "latitude", "altitude", "velocity"}
    msgs = encoded.select(F.col("value").cast("binary").alias("value"), F.lit("t").alias("topic"),
                          F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
                          F.current_timestamp().alias("timestamp"))
    back = ingest.parse_reports(msgs).drop("topic", "partition", "offset", "arrival")
    got = sorted(back.collect(), key=lambda r: r.timestamp)
    assert got[0] == reports.collect()[0]
    assert math.isnan(got[1].longitude) and got[1].velocity == -3.0


def test_snapshot_projection(spark):
    snaps = spark.createDataFrame([
        (100, [["a1", "KAL1  ", "Korea", "0", "0", "126.5", "37.25", "9000.0", "false", "230.5"],
               ["b2"], [None, "X"], ["", "Y"], ["c3", None, None, None, None, "NaN", "x"]]),
        (101, None), (102, []),
    ], "time long, states array<array<string>>")
    rows = ingest.snapshot_reports(snaps).orderBy("pos").collect()
    assert [r.icao24 for r in rows] == ["a1", "b2", "c3"]
    assert rows[0].callsign == "KAL1" and rows[0].longitude == 126.5 and rows[0].velocity == 230.5
    assert rows[1].callsign is None and rows[1].latitude is None
    assert math.isnan(rows[2].longitude) and rows[2].latitude is None


def test_no_python_udf_in_ingest_plan(spark, tables):
    from flightfold.sources.tables import read_messages
    plan = ingest.enriched_from_messages(read_messages(spark, tables))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dictionary_join_equals_map_lookup(spark):
    from flightfold.functions.callsign import label_with_dictionary
    calls = one_column(spark, ["kal123", "ZZZ9", None, "", " KAL1", "MG61"])
    table = spark.createDataFrame(sorted(AIRLINES.items()), "code string, name string")
    joined = {r.c: r.airline for r in label_with_dictionary(calls, table, "c").collect()}
    mapped = {r[0]: r[1] for r in calls.select("c", airline_name("c")).collect()}
    assert joined == mapped


def test_create_tables(spark):
    from flightfold.session import run_dir
    from flightfold.sources.store import TableStore, create_tables
    store = TableStore(spark, run_dir(spark, "create"))
    assert len(create_tables(store)) == 4
    assert create_tables(store) == []
    assert len(create_tables(store, reset=True)) == 4
    assert store.versions("daily_stats") == [0, 1]


def test_parse_rejects_what_strict_json_rejects(spark):
    # Made-up payloads: trailing content, single quotes.
    values = ['{"icao24": "a", "latitude": 36.5} extra', "{'icao24': 'b'}", '{"icao24": "c"}\n ']
    rows = ingest.parse_reports(_messages(spark, values)).orderBy("offset").collect()
    assert [r.icao24 for r in rows] == [None, None, "c"]


def test_quoted_special_numbers_are_another_type(spark):
    # Made-up payload: special float values written as strings.
    values = ['{"icao24": "d", "latitude": "NaN", "longitude": "Infinity", "altitude": NaN, "velocity": 1e3}']
    row = ingest.parse_reports(_messages(spark, values)).first()
    assert row.latitude is None and row.longitude is None
    assert math.isnan(row.altitude) and row.velocity == 1000.0


def test_analysis_time_now_is_the_wall_clock(spark):
    from datetime import datetime, timezone
    from flightfold.session import analysis_time
    before = datetime.now(timezone.utc)
    assert before <= analysis_time(spark, "now") <= datetime.now(timezone.utc)
    assert analysis_time(spark, "2024-03-08 00:00:00") == datetime(2024, 3, 8, tzinfo=timezone.utc)


def test_only_exactly_one_json_object_is_a_report(spark):
    # Made-up payloads: one object with white space around it, then texts that hold more or less than one.
    values = [b' {"icao24":"a"}\n', b'{"icao24":"a"} {"icao24":"b"}', b'{"icao24":"a"} junk}', b'{"icao24":"a"},{"icao24":"b"}', b'{"icao24":"a"}] x}',
              b'{"icao24":"a"}},{"x":1}', b'[{"icao24":"a"}]', b'{"icao24":"a"', b"null", b""]
    messages = _messages(spark, values)
    rows = ingest.parse_reports(messages).orderBy("offset").collect()
    assert [row.icao24 for row in rows] == ["a"] + [None] * 9
    from flightfold.operators.messages import message_quarantine
    reasons = {row.offset: row.reason for row in message_quarantine(messages).collect()}
    assert reasons == {row.offset: "not_json_object" for row in rows[1:]}
