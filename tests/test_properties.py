"""Property tests: encode-then-parse identity, callsign cleaning and upsert laws.

All inputs are generated by hypothesis for the test; none is real traffic.
"""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flightfold.functions import clean_callsign
from flightfold.operators import ingest
from flightfold.operators import state as state_ops

REPORT_DDL = ("timestamp long, icao24 string, callsign string, country string, longitude float, "
              "latitude float, altitude float, velocity float")

texts = st.one_of(st.none(), st.text(max_size=12))
floats = st.one_of(st.none(), st.floats(width=32, allow_infinity=False))
reports = st.lists(st.tuples(
    st.one_of(st.none(), st.integers(-2**40, 2**40)), texts, texts, texts, floats, floats, floats, floats),
    min_size=1, max_size=60)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@settings(max_examples=5, deadline=None)
@given(reports)
def test_encode_then_parse_is_identity(spark, rows):
    df = spark.createDataFrame(rows, REPORT_DDL)
    encoded = ingest.encode_messages(df, extra=(F.monotonically_increasing_id().alias("offset"),))
    msgs = encoded.select(F.col("value").cast("binary").alias("value"), F.lit("t").alias("topic"),
                          F.lit(0).alias("partition"), "offset", F.current_timestamp().alias("timestamp"))
    back = sorted(ingest.parse_reports(msgs).collect(), key=lambda r: r.offset)
    originals = [r for _, r in sorted(zip([r.offset for r in encoded.select("offset").collect()],
                                          df.collect()), key=lambda x: x[0])]
    for got, want in zip(back, originals):
        for f in ("timestamp", "icao24", "callsign", "country", "longitude", "latitude", "altitude",
                  "velocity"):
            assert _same(got[f], want[f]), (f, got, want)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("AB1 \t\n\x1c\x1f　  \u0085z")),
                        max_size=8), min_size=1, max_size=50))
def test_clean_callsign_is_python_strip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    assert [r[0] for r in df.select(clean_callsign("c")).collect()] == [v.strip() for v in values]


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", "000000"]), st.integers(0, 50),
                          st.floats(33, 39, width=32)), min_size=1, max_size=40,
                unique_by=lambda r: (r[0], r[1])))
def test_upsert_is_idempotent_with_one_row_per_key(spark, rows):
    batch = spark.createDataFrame(
        [(k, "X1", lat, 127.0, None, None, "X1", None, None, "t", 0, off) for k, off, lat in rows],
        "icao24 string, callsign string, lat float, lon float, velocity float, altitude float, "
        "airline string, updated_at timestamp, arrival timestamp, topic string, partition int, offset long")
    empty = spark.createDataFrame([], "icao24 string, callsign string, lat float, lon float, "
                                      "velocity float, altitude float, airline string, updated_at timestamp")
    once = state_ops.upsert_active(empty, batch)
    twice = state_ops.upsert_active(once, batch)
    a, b = sorted(map(tuple, once.collect())), sorted(map(tuple, twice.collect()))
    assert a == b and len({r[0] for r in a}) == len(a)
    last = {}
    for k, off, lat in rows:
        if k not in last or off > last[k][0]:
            last[k] = (off, float(np.float32(lat)))
    assert {r[0]: r[2] for r in a} == {k: v[1] for k, v in last.items()}
