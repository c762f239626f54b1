"""Distinct aircraft over any period from small stored summaries, one HyperLogLog sketch per hour.

Sketches of different hours can be united, so an aircraft seen in several of them counts once. A stored
sketch only ever grows: uniting it with one of the same or of fewer rows changes nothing, so the
summaries stay right after the history behind them is gone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightfold.functions.times import hour_start

#: 2**14 registers: a standard error of 0.8 %, and at most 16 KB per hour.
REGISTERS = 14
SKETCH_SCHEMA = T.StructType([T.StructField("hour", T.TimestampType()), T.StructField("aircraft", T.BinaryType())])


def hourly_sketches(history: DataFrame) -> DataFrame:
    return history.where(F.col("created_at").isNotNull()).groupBy(hour_start("created_at").alias("hour")) \
        .agg(F.hll_sketch_agg(F.concat(F.lit("id "), "icao24"), F.lit(REGISTERS)).alias("aircraft"))  # sketches skip empty text


def unite(stored: DataFrame, new: DataFrame) -> DataFrame:
    return stored.unionByName(new).groupBy("hour").agg(F.hll_union_agg("aircraft").alias("aircraft"))


def _estimate(sketch: str) -> Column:
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias("n_aircraft_est")


def aircraft_between(sketches: DataFrame, start, end) -> float:
    """Distinct aircraft from the hour ``start`` up to, but without, the hour ``end``."""
    hours = sketches.where((F.col("hour") >= F.lit(start)) & (F.col("hour") < F.lit(end)))
    return hours.agg(F.hll_union_agg("aircraft").alias("all")).select(_estimate("all")).first()[0]


def aircraft_by_period(sketches: DataFrame) -> DataFrame:
    """(first_day, last_day, n_aircraft_est) for every pair of UTC days with reports, the days between included."""
    days = sketches.groupBy(F.to_date("hour").alias("last_day")).agg(F.hll_union_agg("aircraft").alias("aircraft"))
    first = days.agg(F.min("last_day")).first()[0]
    if first is None:
        return sketches.sparkSession.createDataFrame([], "first_day date, last_day date, n_aircraft_est double")
    starts = days.select(F.col("last_day").alias("first_day"))
    periods = days.withColumn("first_day", F.explode(F.sequence(F.lit(first), "last_day"))).join(starts, "first_day")
    sofar = Window.partitionBy("first_day").orderBy("last_day").rowsBetween(Window.unboundedPreceding, 0)
    return periods.select("first_day", "last_day", F.hll_union_agg("aircraft").over(sofar).alias("all")).select("first_day", "last_day", _estimate("all"))
