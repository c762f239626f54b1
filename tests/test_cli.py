"""The command line lists the queries and runs one into a Parquet folder."""

import os

from flightfold.__main__ import catalog, main
from flightfold.config import AS_OF_OPTION


def test_catalog_has_every_query_kind():
    names = set(catalog())
    assert {"trajectory", "daily_stats_job", "stream_active_state", "parse_reports"} <= names


def test_run_one_query_to_parquet(spark, tables, scratch):
    out = os.path.join(scratch, "live")
    try:
        main(["live_by_speed", tables, "--out", out, "--as-of", "2024-03-08 00:00:00"])
    finally:
        spark.conf.unset(AS_OF_OPTION)
    written = spark.read.parquet(out)
    assert "speed_band" in written.columns
    assert written.count() == catalog()["live_by_speed"](spark, tables).count()
