"""Order-insensitive comparison of a Spark result with a DuckDB query over the same tables."""

import datetime
import decimal
import math

import duckdb

TABLES = ("messages", "snapshots", "flight_logs", "active_flights", "daily_stats")


def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime) and v.tzinfo:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def rows(seq):
    return sorted((tuple(norm(x) for x in r) for r in seq), key=_key)


def assert_same(df, con, sql):
    got = rows(df.collect())
    exp = rows(con.sql(sql).fetchall())
    assert len(got) == len(exp)
    assert got == exp
