"""Per-aircraft sequence analytics: visits, distances, box entries and late reports.

A per-aircraft window would put every row of a key in one task, and the
shared default transponder code alone can carry a large share of all rows.
These operators therefore split each aircraft's sequence into time chunks:
the window runs per (aircraft, chunk), and only the last row of each chunk is
carried into the next through a small per-key window over chunk summaries,
whose length is bounded by the time span, not by the data volume.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightfold.operators.ingest import in_box

EARTH_RADIUS_KM = 6371.0
DEFAULT_CHUNK = timedelta(hours=1)


def _seconds(td: timedelta) -> int:
    return int(td.total_seconds())


def time_chunk(epoch_seconds: Column, width: timedelta = DEFAULT_CHUNK) -> Column:
    return F.floor(epoch_seconds / F.lit(_seconds(width))).cast("long")


def with_previous(df: DataFrame, key: str, chunk: str, order: list, carry: list) -> DataFrame:
    """Add ``prev_<c>`` for each carried column: its value on the previous row of the key.

    Ordering is by ``order`` within the key; chunks must be monotone in that order.
    """
    w = Window.partitionBy(key, chunk).orderBy(*order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first_in_chunk = F.row_number().over(w) == 1
    # The chunk's last row comes from the same window operator, so both branches
    # below share one shuffle of the input (the second is a reused exchange).
    inner = df.select("*", first_in_chunk.alias("_first"),
                      *[F.lag(c).over(w).alias(f"_lag_{c}") for c in carry],
                      F.last(F.struct(*carry)).over(whole).alias("_chunk_last"))
    ends = inner.where(F.col("_first")).select(key, chunk, F.col("_chunk_last").alias("_last"))
    wc = Window.partitionBy(key).orderBy(chunk)
    carried = ends.select(key, chunk, F.lag("_last").over(wc).alias("_carry"))
    joined = inner.join(carried, [key, chunk], "left")
    prev = [F.when(F.col("_first"), F.col("_carry")[c]).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}")
            for c in carry]
    return joined.select(*df.columns, *prev)


def haversine_km(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_KM) -> Column:
    p1, p2 = F.radians(lat1.cast("double")), F.radians(lat2.cast("double"))
    dphi = p2 - p1
    dlmb = F.radians(lon2.cast("double")) - F.radians(lon1.cast("double"))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def distance_flown(history: DataFrame, chunk: timedelta = DEFAULT_CHUNK) -> DataFrame:
    """Great-circle km between consecutive points per aircraft, credited to the later point's date."""
    rows = history.where(F.col("icao24").isNotNull() & F.col("created_at").isNotNull()).select(
        "icao24", "created_at", "id", "lat", "lon",
        time_chunk(F.unix_seconds("created_at"), chunk).alias("_chunk"))
    paired = with_previous(rows, "icao24", "_chunk", ["created_at", "id"], ["lat", "lon"])
    step = F.when(F.col("prev_lat").isNotNull() | F.col("prev_lon").isNotNull(),
                  haversine_km(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon")))
    return (paired.groupBy("icao24", F.to_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_points"),
                 F.coalesce(F.sum(step), F.lit(0.0)).alias("distance_km")))


def box_visits(history: DataFrame, gap: timedelta = timedelta(hours=2)) -> DataFrame:
    """Visits: maximal runs of an aircraft's reports with consecutive gaps of at most ``gap``.

    Reports are first reduced per (aircraft, gap-wide time bin): all reports of a
    bin lie less than ``gap`` apart, so they share a visit. Only the bin summaries
    (bounded per key by the time span) are ordered per aircraft.
    """
    g = _seconds(gap)
    rows = history.where(F.col("icao24").isNotNull() & F.col("created_at").isNotNull())
    bins = rows.groupBy("icao24", F.floor(F.unix_seconds("created_at") / F.lit(g)).alias("_bin")).agg(
        F.min("created_at").alias("lo"), F.max("created_at").alias("hi"),
        F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("icao24").orderBy("_bin")
    gap_before = F.unix_micros("lo") - F.unix_micros(F.lag("hi").over(w))
    starts = bins.select("*", F.when(gap_before.isNull() | (gap_before > g * 1_000_000), 1).otherwise(0).alias("_new"))
    numbered = starts.select("*", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
                             .alias("_visit"))
    return numbered.groupBy("icao24", "_visit").agg(
        F.min("lo").alias("visit_start"), F.max("hi").alias("visit_end"),
        F.sum("n").cast("long").alias("n_reports")).drop("_visit")


def _usable_reports(reports: DataFrame) -> DataFrame:
    return reports.where(
        F.col("icao24").isNotNull() & F.col("timestamp").isNotNull()
        & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & ~F.isnan("latitude") & ~F.isnan("longitude"))


def box_transitions(reports: DataFrame, by: str = "report_time",
                    chunk: timedelta = DEFAULT_CHUNK) -> DataFrame:
    """'enter'/'exit' events per aircraft, by report time or by arrival order."""
    rows = _usable_reports(reports).select(
        "topic", "partition", "offset", "arrival", "icao24", "timestamp",
        in_box("latitude", "longitude").alias("inside"))
    if by == "report_time":
        order = ["timestamp", "arrival", "topic", "partition", "offset"]
        chunk_col = time_chunk(F.col("timestamp"), chunk)
    elif by == "arrival":
        order = ["arrival", "topic", "partition", "offset"]
        chunk_col = time_chunk(F.unix_seconds("arrival"), chunk)
    else:
        raise ValueError(f"unknown order {by!r}")
    rows = rows.withColumn("_chunk", chunk_col)
    paired = with_previous(rows, "icao24", "_chunk", order, ["inside"])
    event = (F.when(F.col("inside") & ~F.col("prev_inside"), F.lit("enter"))
             .when(~F.col("inside") & F.col("prev_inside"), F.lit("exit")))
    return paired.select("topic", "partition", "offset", "icao24", "timestamp", event.alias("event")) \
        .where(F.col("event").isNotNull())


def late_reports(reports: DataFrame, chunk: timedelta = DEFAULT_CHUNK) -> DataFrame:
    """Reports arriving after a newer report of the same aircraft, with the lag behind it."""
    rows = reports.where(F.col("icao24").isNotNull() & F.col("timestamp").isNotNull()).select(
        "topic", "partition", "offset", "arrival", "icao24", "timestamp",
        time_chunk(F.unix_seconds("arrival"), chunk).alias("_chunk"))
    order = ["arrival", "topic", "partition", "offset"]
    ordered = Window.partitionBy("icao24", "_chunk").orderBy(*order)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    inner = rows.select("*", F.max("timestamp").over(before).alias("_inner"),
                        F.max("timestamp").over(whole).alias("_chunk_max"),
                        (F.row_number().over(ordered) == 1).alias("_first"))
    chunk_max = inner.where(F.col("_first")).select("icao24", "_chunk", F.col("_chunk_max").alias("_m"))
    wc = Window.partitionBy("icao24").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunk_max.select("icao24", "_chunk", F.max("_m").over(wc).alias("_carry"))
    joined = inner.join(carried, ["icao24", "_chunk"], "left")
    newest = F.greatest("_inner", "_carry")
    return joined.select(
        "topic", "partition", "offset", "icao24", "timestamp",
        newest.alias("newest_before"),
        (newest - F.col("timestamp")).alias("lag_seconds"),
    ).where(F.col("newest_before") > F.col("timestamp"))
