"""Table maintenance as pure functions from old contents to new: retention and upserts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightfold.config import HISTORY_RETENTION, HISTORY_SCHEMA
from flightfold.functions.callsign import airline_name

#: What tells two stored reports apart. Labels and ids may differ for the same report.
REPORT_COLUMNS = [c for c in HISTORY_SCHEMA.fieldNames() if c not in ("id", "airline")]


def retention_cutoff(as_of: datetime, keep=HISTORY_RETENTION) -> datetime:
    return as_of - keep


def retain_history(history: DataFrame, as_of: datetime, keep=HISTORY_RETENTION) -> DataFrame:
    """Rows at or after ``as_of - keep``, plus rows with no time; strictly older rows go."""
    cutoff = F.lit(retention_cutoff(as_of, keep))
    return history.where(F.col("created_at").isNull() | (F.col("created_at") >= cutoff))


def expired_history(history: DataFrame, as_of: datetime, keep=HISTORY_RETENTION) -> DataFrame:
    return history.where(F.col("created_at") < F.lit(retention_cutoff(as_of, keep)))


def upsert_daily_stats(stats: DataFrame, new: DataFrame, as_of: datetime) -> DataFrame:
    """Insert each new day, or replace its two measures; created_at keeps its first value.

    A full outer join on the date; the side is chosen by row presence, so a new
    null average replaces an old value.
    """
    old = stats.select(F.col("summary_date"), F.col("total_flights").alias("o_total"),
                       F.col("avg_altitude").alias("o_avg"), F.col("created_at").alias("o_created"),
                       F.lit(True).alias("o_present"))
    fresh = new.select(F.col("summary_date"), F.col("total_flights").alias("n_total"),
                       F.col("avg_altitude").alias("n_avg"), F.lit(True).alias("n_present"))
    joined = old.join(fresh, "summary_date", "full_outer")
    has_new = F.coalesce(F.col("n_present"), F.lit(False))
    return joined.select(
        "summary_date",
        F.when(has_new, F.col("n_total")).otherwise(F.col("o_total")).cast("long").alias("total_flights"),
        F.when(has_new, F.col("n_avg")).otherwise(F.col("o_avg")).alias("avg_altitude"),
        F.coalesce(F.col("o_created"), F.lit(as_of)).alias("created_at"),
    )


def with_log_date(history: DataFrame) -> DataFrame:
    """Add the UTC report date, the partition column of stored history."""
    return history.withColumn("log_date", F.to_date("created_at"))


def lost_reports(reports: DataFrame, history: DataFrame, airlines: dict | None = None) -> DataFrame:
    """Each distinct report of ``reports`` that ``history`` lacks, once, with its current airline label.

    Both sides are reduced together, so nulls equal nulls and NaN equals NaN, and a report that is
    repeated very often costs one row per task.
    """
    known = history.select(*REPORT_COLUMNS, F.lit(True).alias("_stored"))
    both = known.unionByName(reports.select(*REPORT_COLUMNS, F.lit(False).alias("_stored")))
    lost = both.groupBy(*REPORT_COLUMNS).agg(F.max("_stored").alias("_stored")).where(~F.col("_stored")).drop("_stored")
    return lost.withColumn("airline", airline_name("callsign", airlines))


def relabelled(rows: DataFrame, airlines: dict | None = None) -> DataFrame:
    """``rows`` with the airline label that their callsign has now, and ``_changed`` where it was another."""
    label = airline_name("callsign", airlines)
    return rows.withColumn("_changed", ~F.col("airline").eqNullSafe(label)).withColumn("airline", label)


def with_history_defaults(rows: DataFrame, as_of: datetime) -> DataFrame:
    """``rows`` with the columns of history but the id. One that is absent gets its default: the time of the load for
    ``created_at``, null for others. A column that is there keeps its nulls."""
    defaults = {"created_at": F.lit(as_of)}
    return rows.select(*[
        (F.col(f.name) if f.name in rows.columns else defaults.get(f.name, F.lit(None))).cast(f.dataType).alias(f.name)
        for f in HISTORY_SCHEMA.fields if f.name != "id"])
