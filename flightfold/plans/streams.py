"""Streaming jobs run over the landed topic of a tables folder.

Each function starts the stream with an ``availableNow`` trigger, so it
consumes everything landed and stops, with its checkpoint and output in a new
folder under the session's work folder; the result is read back from the
sink. Pointing the same jobs at Kafka only changes the source.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightfold.config import STATE_TTL
from flightfold.operators import ingest
from flightfold.operators import state as st
from flightfold.plans.topic import ENRICHED_OUTPUT
from flightfold.session import analysis_time, run_dir, settings, shuffle_partitions, use_utc
from flightfold.sources.messages import snapshot_stream, topic_stream
from flightfold.sources.store import TableStore
from flightfold.sources.tables import read_state
from flightfold.streaming import aggregates as agg
from flightfold.streaming import stateful
from flightfold.streaming.ingest import HISTORY_COLUMNS, IngestJob
from flightfold.streaming.publishing import SnapshotPublisher
from flightfold.streaming.sinks import changelog_writer, read_changelog, run_available


def _small_state(spark: SparkSession) -> int:
    """State partitions for state bounded by aircraft, hours or days, not by messages."""
    return spark.sparkContext.defaultParallelism


def _file_sink(stream: DataFrame, out: str, mode: str = "append", state_partitions: int | None = None) -> None:
    with settings(stream.sparkSession, shuffle_partitions(state_partitions)):
        query = (stream.writeStream.format("parquet").outputMode(mode)
                 .option("checkpointLocation", f"{out}/_checkpoint")
                 .trigger(availableNow=True).start(f"{out}/data"))
    run_available(query)


def _changelog_sink(stream: DataFrame, out: str, state_partitions: int | None = None) -> None:
    # A state with timers asks for one more batch for ever, so a run that ends with its input has none without data.
    only_data = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    with settings(stream.sparkSession, only_data | shuffle_partitions(state_partitions)):
        query = (stream.writeStream.outputMode("update")
                 .foreachBatch(changelog_writer(f"{out}/changes"))
                 .option("checkpointLocation", f"{out}/_checkpoint")
                 .trigger(availableNow=True).start())
    run_available(query)


def run_ingest(spark: SparkSession, tables_dir: str, as_of=None,
               max_per_trigger: int | None = None) -> IngestJob:
    """Run the streaming ingest over the landed topic, starting from the stored state table."""
    use_utc(spark)
    when = analysis_time(spark, as_of)
    job = IngestJob(TableStore(spark, run_dir(spark, "ingest")), clock=lambda: when)
    job.seed_state(read_state(spark, tables_dir))
    job.run(topic_stream(spark, tables_dir, max_per_trigger))
    return job


def ingest_history_stream(spark: SparkSession, tables_dir: str, as_of=None,
                          max_per_trigger: int | None = None) -> DataFrame:
    """History rows appended by the streaming ingest."""
    return run_ingest(spark, tables_dir, as_of, max_per_trigger).history().select(*HISTORY_COLUMNS)


def ingest_active_stream(spark: SparkSession, tables_dir: str, as_of=None,
                         max_per_trigger: int | None = None) -> DataFrame:
    """The latest-position table the streaming ingest leaves, read at the analysis time."""
    when = analysis_time(spark, as_of)
    return run_ingest(spark, tables_dir, as_of, max_per_trigger).state(when)


def ingest_from_latest(spark: SparkSession, tables_dir: str, as_of=None, running: timedelta = timedelta(days=1),
                       max_per_trigger: int | None = None, store: TableStore | None = None) -> DataFrame:
    """History of an ingest that first started ``running`` before the analysis time, at what was then the latest message.

    What was in the topic before is never read. With a ``store`` of an earlier run the job resumes where that stopped.
    """
    use_utc(spark)
    when = analysis_time(spark, as_of)
    job = IngestJob(store or TableStore(spark, run_dir(spark, "ingest")), clock=lambda: when)
    job.seed_state(read_state(spark, tables_dir))
    job.run(topic_stream(spark, tables_dir, max_per_trigger), starting=when - running)
    return job.history().select(*[c for c in HISTORY_COLUMNS if c != "id"])


def batch_counts(spark: SparkSession, tables_dir: str, as_of=None,
                 max_per_trigger: int | None = None) -> DataFrame:
    """Rows written per non-empty micro-batch of the streaming ingest."""
    return run_ingest(spark, tables_dir, as_of, max_per_trigger).batch_counts()


def stream_enriched(spark: SparkSession, tables_dir: str, max_per_trigger: int | None = None) -> DataFrame:
    """Parse, fence and label the topic continuously; stateless, append mode, no watermark."""
    use_utc(spark)
    out = run_dir(spark, "stream-enriched")
    enriched = ingest.enriched_from_messages(topic_stream(spark, tables_dir, max_per_trigger))
    _file_sink(enriched.select(*ENRICHED_OUTPUT), out)
    return spark.read.parquet(f"{out}/data")


def message_debug_tap(spark: SparkSession, tables_dir: str, max_per_trigger: int | None = None) -> DataFrame:
    """Raw keys and values as text, every message, untruncated (see ``console_tap`` for live use)."""
    out = run_dir(spark, "debug-tap")
    _file_sink(ingest.decode_messages(topic_stream(spark, tables_dir, max_per_trigger)), out)
    return spark.read.parquet(f"{out}/data")


def publish_snapshot_stream(spark: SparkSession, tables_dir: str, max_per_trigger: int | None = None,
                            store: TableStore | None = None) -> DataFrame:
    """The topic after every landed poll snapshot was published to it, in the order of landing."""
    use_utc(spark)
    publisher = SnapshotPublisher(store or TableStore(spark, run_dir(spark, "publish")))
    publisher.run(snapshot_stream(spark, tables_dir, max_per_trigger))
    return publisher.messages().select("partition", "offset", "time", "pos", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def stream_log_volume(spark: SparkSession, tables_dir: str, max_per_trigger: int | None = None) -> DataFrame:
    """Running in-box report count per hour of report time, kept as streaming state."""
    use_utc(spark)
    out = run_dir(spark, "stream-log-volume")
    _changelog_sink(agg.running_log_volume(topic_stream(spark, tables_dir, max_per_trigger)), out,
                    _small_state(spark))
    schema = T.StructType([T.StructField("bucket", T.TimestampType()),
                           T.StructField("n_rows", T.LongType())])
    return read_changelog(spark, f"{out}/changes", schema, ["bucket"])


def stream_daily_stats(spark: SparkSession, tables_dir: str, max_per_trigger: int | None = None) -> DataFrame:
    """Running report count and mean altitude per UTC day, kept as streaming state."""
    use_utc(spark)
    out = run_dir(spark, "stream-daily-stats")
    _changelog_sink(agg.running_daily_stats(topic_stream(spark, tables_dir, max_per_trigger)), out,
                    _small_state(spark))
    schema = T.StructType([T.StructField("summary_date", T.DateType()),
                           T.StructField("total_flights", T.LongType()),
                           T.StructField("alt_sum", T.DoubleType()),
                           T.StructField("alt_n", T.LongType())])
    latest = read_changelog(spark, f"{out}/changes", schema, ["summary_date"])
    return latest.select("summary_date", "total_flights",
                         (F.col("alt_sum") / F.col("alt_n")).alias("avg_altitude"))


def stream_dedup_messages(spark: SparkSession, tables_dir: str,
                          max_per_trigger: int | None = None) -> DataFrame:
    """Each distinct key and value once, at its first arrival; producer retries dropped."""
    out = run_dir(spark, "stream-dedup")
    _changelog_sink(agg.first_arrivals(topic_stream(spark, tables_dir, max_per_trigger)), out)
    schema = T.StructType([T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
                           T.StructField("topic", T.StringType()),
                           T.StructField("partition", T.IntegerType()),
                           T.StructField("offset", T.LongType())])
    latest = read_changelog(spark, f"{out}/changes", schema, ["key", "value"])
    return latest.select("topic", "partition", "offset", "key", "value")


def stream_active_state(spark: SparkSession, tables_dir: str, as_of=None,
                        max_per_trigger: int | None = None) -> DataFrame:
    """Latest report per aircraft kept in streaming state until it expires, read at the analysis time."""
    use_utc(spark)
    when = analysis_time(spark, as_of)
    out = run_dir(spark, "stream-active")
    _changelog_sink(stateful.active_state_stream(topic_stream(spark, tables_dir, max_per_trigger)), out,
                    _small_state(spark))
    changes = spark.read.schema(stateful.LATEST_SCHEMA).parquet(f"{out}/changes")
    return st.expire_active(stateful.read_latest(changes), when, STATE_TTL).select(*st.STATE_COLUMNS)


def stream_box_entries(spark: SparkSession, tables_dir: str, max_per_trigger: int | None = None) -> DataFrame:
    """Streaming box entries and exits, judged per aircraft in arrival order."""
    out = run_dir(spark, "stream-box-entries")
    _file_sink(stateful.box_entry_stream(topic_stream(spark, tables_dir, max_per_trigger)), out,
               state_partitions=_small_state(spark))
    return spark.read.parquet(f"{out}/data")
