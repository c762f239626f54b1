"""Queries over the stored history: dashboard pick lists, rollups and heat maps.

Every grouping here is a hash aggregation with a map-side partial step, so
the shuffle carries at most one row per group per task; time filters are
plain range predicates on ``created_at`` that reach the Parquet scan (and the
``log_date`` partition filter when history is stored partitioned).
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightfold.config import TRAJECTORY_WINDOW
from flightfold.functions.labels import speed_band
from flightfold.functions.times import hour_start, utc_date


def prune_days(df: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """On history stored by day, add the matching ``log_date`` range so that only
    the partitions of those days are listed and read."""
    if "log_date" not in df.columns:
        return df
    lo = start.astimezone(timezone.utc).date()
    hi = end.astimezone(timezone.utc).date()
    return df.where(F.col("log_date").between(F.lit(lo), F.lit(hi)))


def time_range(df: DataFrame, column: str, start: datetime, end: datetime,
               shift: timedelta = timedelta(0)) -> DataFrame:
    """Keep ``start <= column - shift <= end``; the bounds move, not the column."""
    lo, hi = start + shift, end + shift
    if column == "created_at":
        df = prune_days(df, lo, hi)
    return df.where(F.col(column).between(F.lit(lo), F.lit(hi)))


def select_values(df: DataFrame, column: str, values=None) -> DataFrame:
    """Multi-value selection: None means every listed (non-null) value; [] selects nothing."""
    if values is None:
        return df.where(F.col(column).isNotNull())
    return df.where(F.col(column).isin(list(values)))


def log_volume(history: DataFrame, unit: str = "hour") -> DataFrame:
    """Rows per hour (or minute) of created_at, newest first; null times form one bucket."""
    return (history.groupBy(F.date_trunc(unit, "created_at").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .orderBy(F.col("bucket").desc_nulls_first()))


def distinct_airlines(history: DataFrame) -> DataFrame:
    return history.select("airline").distinct().orderBy(F.col("airline").asc_nulls_last())


def distinct_callsigns(history: DataFrame, airlines=None) -> DataFrame:
    return (select_values(history, "airline", airlines).select("callsign").distinct()
            .orderBy(F.col("callsign").asc_nulls_last()))


def trajectory(history: DataFrame, as_of: datetime, airlines=None, callsigns=None,
               lookback: timedelta = TRAJECTORY_WINDOW) -> DataFrame:
    """History points of the last ``lookback`` for the chosen airlines and callsigns, oldest first."""
    rows = time_range(history, "created_at", as_of - lookback, as_of)
    rows = select_values(select_values(rows, "airline", airlines), "callsign", callsigns)
    return rows.select(
        F.col("created_at").alias("time"), "airline", "callsign", "icao24", "lat", "lon",
        "velocity", "altitude",
    ).orderBy("time", "icao24")


def aircraft_paths(history: DataFrame, as_of: datetime,
                   lookback: timedelta = TRAJECTORY_WINDOW) -> DataFrame:
    """Per aircraft, its points of the last ``lookback`` as one path ordered by (time, id)."""
    rows = time_range(history.where(F.col("icao24").isNotNull()), "created_at",
                      as_of - lookback, as_of)
    points = F.array_sort(F.collect_list(F.struct("created_at", "id", "lat", "lon")))
    path = F.transform(points, lambda p: F.struct(
        p["created_at"].alias("time"), p["lat"].alias("lat"), p["lon"].alias("lon")))
    return rows.groupBy("icao24").agg(F.count(F.lit(1)).alias("n_points"), path.alias("path"))


def _day_bounds(day: date) -> tuple[datetime, datetime]:
    start = datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
    return start, start + timedelta(days=1)


def previous_day(as_of: datetime) -> date:
    return (as_of.astimezone(timezone.utc) - timedelta(days=1)).date()


def daily_summary(history: DataFrame, day: date) -> DataFrame:
    """Exactly one row for ``day``: report count and mean non-null altitude ((day, 0, null) if empty).

    An ungrouped aggregate always yields one row, so an empty day is not lost.
    """
    start, end = _day_bounds(day)
    rows = prune_days(history, start, start)
    rows = rows.where((F.col("created_at") >= F.lit(start)) & (F.col("created_at") < F.lit(end)))
    return rows.agg(
        F.count(F.lit(1)).alias("total_flights"),
        F.avg("altitude").alias("avg_altitude"),
    ).select(F.lit(day).alias("summary_date"), "total_flights", "avg_altitude")


def daily_summaries(history: DataFrame) -> DataFrame:
    """daily_summary for every date from the first to the last report date, gaps included."""
    dated = history.where(F.col("created_at").isNotNull()).select(
        utc_date("created_at").alias("summary_date"), "altitude")
    per_day = dated.groupBy("summary_date").agg(
        F.count(F.lit(1)).alias("total_flights"),
        F.sum("altitude").alias("_sum"),
        F.count("altitude").alias("_n"),
    )
    calendar = per_day.agg(F.min("summary_date").alias("lo"), F.max("summary_date").alias("hi")) \
        .select(F.explode(F.sequence("lo", "hi")).alias("summary_date"))
    return calendar.join(per_day, "summary_date", "left").select(
        "summary_date",
        F.coalesce("total_flights", F.lit(0)).cast("long").alias("total_flights"),
        (F.col("_sum") / F.col("_n")).alias("avg_altitude"),
    )


def hourly_stats(history: DataFrame) -> DataFrame:
    """Per hour: reports, mean velocity and the most frequent airline (ties to the smallest name).

    One scan: a partial aggregate per (hour, airline), then a tiny per-hour reduce.
    """
    per_airline = (history.where(F.col("created_at").isNotNull())
                   .groupBy(hour_start("created_at").alias("stat_time"), "airline")
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.sum(F.col("velocity").cast("double")).alias("v_sum"),
                        F.count("velocity").alias("v_n")))
    named = F.col("airline").isNotNull()
    top = F.min_by(F.when(named, F.col("airline")),
                   F.when(named, F.struct((-F.col("n")).alias("neg_n"), F.col("airline"))))
    return per_airline.groupBy("stat_time").agg(
        F.sum("n").cast("long").alias("total_flights"),
        (F.sum("v_sum") / F.sum("v_n")).alias("avg_velocity"),
        top.alias("top_airline"),
    )


def airline_daily_volume(history: DataFrame) -> DataFrame:
    return (history.where(F.col("created_at").isNotNull())
            .groupBy(utc_date("created_at").alias("day"), "airline")
            .agg(F.count(F.lit(1)).alias("n_reports"),
                 F.count_distinct("icao24").alias("n_aircraft")))


def hourly_active_aircraft(history: DataFrame) -> DataFrame:
    return (history.where(F.col("created_at").isNotNull())
            .groupBy(hour_start("created_at").alias("hour"))
            .agg(F.count_distinct("icao24").alias("n_aircraft")))


def approx_hourly_aircraft(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct aircraft per hour: fixed-size sketches, mergeable across tasks."""
    return (history.where(F.col("created_at").isNotNull())
            .groupBy(hour_start("created_at").alias("hour"))
            .agg(F.approx_count_distinct("icao24", rsd).cast("double").alias("n_aircraft_est")))


def hourly_speed_band_mix(history: DataFrame) -> DataFrame:
    return (history.where(F.col("created_at").isNotNull())
            .groupBy(hour_start("created_at").alias("hour"), speed_band("velocity").alias("speed_band"))
            .agg(F.count(F.lit(1)).alias("n_reports")))


def grid_cell(c, cells_per_degree: int = 10) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.floor(col.cast("double") * F.lit(float(cells_per_degree))).cast("int")


def density_grid(history: DataFrame, cells_per_degree: int = 10) -> DataFrame:
    return (history.groupBy(grid_cell("lat", cells_per_degree).alias("lat_cell"),
                            grid_cell("lon", cells_per_degree).alias("lon_cell"))
            .agg(F.count(F.lit(1)).alias("n_reports"),
                 F.count_distinct("icao24").alias("n_aircraft")))


def approx_altitude_quantiles(history: DataFrame, percentiles=(0.5, 0.9, 0.99),
                              accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantile sketches per airline; rank error at most n / accuracy."""
    rows = history.where(F.col("airline").isNotNull() & F.col("altitude").isNotNull())
    q = F.percentile_approx("altitude", list(percentiles), accuracy)
    out = rows.groupBy("airline").agg(F.count("altitude").alias("n_values"), q.alias("_q"))
    names = [f"p{round(p * 100):d}" for p in percentiles]
    return out.select("airline", "n_values",
                      *[F.col("_q")[i].cast("float").alias(n) for i, n in enumerate(names)])


def dedup_history(history: DataFrame) -> DataFrame:
    """Collapse rows equal in every column but id (nulls equal) to the one with the smallest id."""
    others = [c for c in history.columns if c != "id"]
    return history.groupBy(*others).agg(F.min("id").alias("id")).select(*history.columns)


def daily_series(stats: DataFrame, measure: str) -> DataFrame:
    return stats.select("summary_date", measure)
