"""Pairs of aircraft that came close to each other, found by a join in space and time.

Rows are put into cells of time, altitude, latitude and longitude. Each row stands once in the
cell that it lies in, and once more, as a possible partner, in every cell that its reach touches; so
two close rows meet in exactly one cell, across midnight, cell edges and the 180th meridian alike.
The join compares rows within their cells only and emits none but close pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import degrees, sin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightfold.operators.tracks import EARTH_RADIUS_KM, haversine_km
from flightfold.session import run_dir

#: A cell spans this many times the reach in time and altitude, and in latitude and longitude.
TALL, WIDE = 4, 2
#: Cells with more rows are dealt into parts of about this many, each compared with all possible partners.
CROWDED = 2000
CELL = ["_time", "_height", "_row", "_column"]


@dataclass(frozen=True)
class Reach:
    """Two reports are close if they differ by no more than this."""

    seconds: float = 15.0
    altitude: float = 300.0
    km: float = 9.26


def _cell(value: Column, width: float) -> Column:
    return F.floor(value / F.lit(width))


def _touched(value: Column, reach: Column | float, width: float) -> Column:
    """All cells between ``value - reach`` and ``value + reach``; a little more, as rounding must not lose a pair."""
    more = reach * F.lit(1 + 1e-9) + F.lit(1e-9)
    return F.sequence(_cell(value - more, width), _cell(value + more, width))


def usable_reports(history: DataFrame) -> DataFrame:
    """Distinct places and times of all reports with an id, a time, an altitude and a position."""
    known = [F.col(c).isNotNull() for c in ("icao24", "created_at", "altitude", "lat", "lon")]
    known += [~F.isnan(c) for c in ("altitude", "lat", "lon")]
    for condition in known:
        history = history.where(condition)
    return history.select("icao24", "created_at", *(F.col(c).cast("double").alias(c) for c in ("altitude", "lat", "lon"))).distinct()


def close_encounters(history: DataFrame, reach: Reach = Reach(), crowded: int = CROWDED) -> DataFrame:
    """(icao24_a, icao24_b, day, first_at, min_distance_km): each pair of aircraft once per UTC day on which they were close.

    icao24_a is the smaller id. The time of two close reports is the later one's; ``first_at`` is the
    earliest such time of the day. Repeated reports change nothing; an id that many
    aircraft share is never paired with itself.
    """
    spark = history.sparkSession
    angle = reach.km / EARTH_RADIUS_KM
    columns = int(360 // (WIDE * degrees(angle))) or 1
    seconds, height, row, column = TALL * reach.seconds, TALL * reach.altitude, WIDE * degrees(angle), 360 / columns
    time = F.unix_micros("created_at") / 1e6

    reports = usable_reports(history)
    at_home = reports.select("*", _cell(time, seconds).alias("_time"), _cell(F.col("altitude"), height).alias("_height"),
                             _cell(F.col("lat"), row).alias("_row"), F.pmod(_cell(F.col("lon"), column), F.lit(columns)).alias("_column"))
    # Towards the poles the same distance spans more degrees of longitude, and all of them at a pole.
    nearest_pole = F.cos(F.radians("lat"))
    sideways = F.when(nearest_pole > sin(angle), F.degrees(F.asin(F.lit(sin(angle)) / nearest_pole))).otherwise(F.lit(180.0))
    partners = reports.select("*", F.explode(_touched(time, reach.seconds, seconds)).alias("_time")) \
        .select("*", F.explode(_touched(F.col("altitude"), reach.altitude, height)).alias("_height")) \
        .select("*", F.explode(_touched(F.col("lat"), degrees(angle), row)).alias("_row")) \
        .select("*", F.explode(F.array_distinct(F.transform(_touched(F.col("lon"), sideways, column), lambda x: F.pmod(x, F.lit(columns))))).alias("_column"))

    # Written down, the list of crowded cells has a known size: Spark broadcasts it only if it is small.
    folder = f"{run_dir(spark, 'crowded-cells')}/cells"
    at_home.groupBy(*CELL).count().where(F.col("count") > crowded) \
        .select(*CELL, F.ceil(F.col("count") / crowded).cast("int").alias("_parts")).write.parquet(folder)
    dealt = spark.read.parquet(folder)
    keys = [*CELL]
    if not dealt.isEmpty():
        parts = F.coalesce("_parts", F.lit(1))
        at_home = at_home.join(dealt, CELL, "left").withColumn("_part", F.pmod(F.xxhash64("icao24", "created_at", "lat", "lon"), parts).cast("int"))
        partners = partners.join(dealt, CELL, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
        keys.append("_part")

    a, b = at_home.alias("a"), partners.alias("b")
    distance = haversine_km(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon"))
    close = (F.col("a.icao24") < F.col("b.icao24")) \
        & (F.abs(F.unix_micros("a.created_at") - F.unix_micros("b.created_at")) <= int(reach.seconds * 1e6)) \
        & (F.abs(F.col("a.altitude") - F.col("b.altitude")) <= reach.altitude) & (distance <= reach.km)
    for key in keys:
        close = close & (F.col(f"a.{key}") == F.col(f"b.{key}"))
    pairs = a.join(b, close).select(
        F.col("a.icao24").alias("icao24_a"), F.col("b.icao24").alias("icao24_b"), F.greatest("a.created_at", "b.created_at").alias("at"), distance.alias("km"))
    return pairs.groupBy("icao24_a", "icao24_b", F.to_date("at").alias("day")).agg(
        F.min("at").alias("first_at"), F.min("km").alias("min_distance_km"))


# Reference SQL (DuckDB): every report is compared with all others of the same 15 seconds.
CLOSE_ENCOUNTERS_SQL = """
WITH r AS (SELECT DISTINCT icao24, created_at, CAST(altitude AS DOUBLE) AS alt, CAST(lat AS DOUBLE) AS lat, CAST(lon AS DOUBLE) AS lon
           FROM flight_logs
           WHERE icao24 IS NOT NULL AND created_at IS NOT NULL AND altitude IS NOT NULL
             AND NOT isnan(altitude) AND NOT isnan(lat) AND NOT isnan(lon)),
     p AS (SELECT a.icao24 AS icao24_a, b.icao24 AS icao24_b, greatest(a.created_at, b.created_at) AS met,
                  2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2)
                    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS km
           FROM r a JOIN r b ON b.created_at BETWEEN a.created_at - INTERVAL 15 SECOND AND a.created_at + INTERVAL 15 SECOND
            AND a.icao24 < b.icao24 AND abs(a.alt - b.alt) <= 300)
SELECT icao24_a, icao24_b, CAST(met AT TIME ZONE 'UTC' AS DATE) AS day, min(met) AS first_at, min(km) AS min_distance_km
FROM p WHERE km <= 9.26 GROUP BY ALL
"""
