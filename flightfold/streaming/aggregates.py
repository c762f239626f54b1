"""Running aggregates and de-duplication as update-mode streaming aggregations.

State lives in Spark's state store keyed by the grouping columns, with
partial aggregation before the state update, so a hot key is reduced per
task first. No watermark: late reports keep updating old hours and days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightfold.functions.times import hour_start, utc_date
from flightfold.operators import ingest


def running_log_volume(messages: DataFrame) -> DataFrame:
    """In-box reports per hour of report time; null times form one bucket."""
    enriched = ingest.enriched_from_messages(messages)
    return enriched.groupBy(hour_start("created_at").alias("bucket")) \
        .agg(F.count(F.lit(1)).alias("n_rows"))


def running_daily_stats(messages: DataFrame) -> DataFrame:
    """Report count and mean altitude per UTC day of report time."""
    enriched = ingest.enriched_from_messages(messages).where(F.col("created_at").isNotNull())
    return enriched.groupBy(utc_date("created_at").alias("summary_date")).agg(
        F.count(F.lit(1)).alias("total_flights"),
        F.sum(F.col("altitude").cast("double")).alias("alt_sum"),
        F.count("altitude").alias("alt_n"))


def first_arrivals(messages: DataFrame) -> DataFrame:
    """Per distinct (key, value): the identity of the message first in arrival order."""
    first = F.min_by(F.struct("topic", "partition", "offset"),
                     F.struct("timestamp", "topic", "partition", "offset"))
    return messages.groupBy("key", "value").agg(first.alias("first")).select(
        "key", "value", F.col("first.topic").alias("topic"),
        F.col("first.partition").alias("partition"), F.col("first.offset").alias("offset"))
