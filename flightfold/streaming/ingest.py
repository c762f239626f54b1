"""The streaming ingest: topic -> history (append) and latest-position state (upsert + expiry).

Per non-empty micro-batch (``foreachBatch``):

1. parse, geofence and label the batch once and persist it;
2. append it to history, partitioned by (log_date, batch_id) with dynamic
   overwrite, so a replayed batch id rewrites exactly its own files;
3. reduce it to one report per aircraft (a partial aggregate, safe for hot
   keys) and merge it into the latest reports below this batch id. These keep
   every aircraft and the message its report came from, so batches may come in
   any order; the rows that have not expired are the new state version;
4. record the batch's row count;
5. when retention is on and the clock's date has changed since the last run,
   rewrite history without rows older than the retention window. Running it
   inside the stream serialises it with the appends, so no row is lost.

History is a versioned table (``flight_logs/v=<n>``): appends go into the
newest version, and retention writes the next one.

The checkpoint makes a restart resume after the last committed batch; the
batch-id-addressed writes make a re-run of an uncommitted batch idempotent.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightfold.config import HISTORY_SCHEMA, STATE_SCHEMA, STATE_TTL
from flightfold.operators import ingest
from flightfold.operators.messages import message_quarantine
from flightfold.operators import state as st
from flightfold.sources.store import TableStore
from flightfold.sources.tables import spread
from flightfold.streaming.sinks import run_available

HISTORY_COLUMNS = ["id", "topic", "partition", "offset", "icao24", "callsign", "lat", "lon",
                   "velocity", "altitude", "airline", "created_at"]
STORED_HISTORY_SCHEMA = T.StructType(
    [HISTORY_SCHEMA["id"]]
    + [T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
       T.StructField("offset", T.LongType()), T.StructField("arrival", T.TimestampType())]
    + [f for f in HISTORY_SCHEMA.fields if f.name != "id"]
    + [T.StructField("log_date", T.DateType()), T.StructField("batch_id", T.LongType())])
REPORTS_SCHEMA = T.StructType(STATE_SCHEMA.fields + [STORED_HISTORY_SCHEMA[name] for name in st.MESSAGE_COLUMNS])
TOPICS_SCHEMA = T.StructType([T.StructField("topic", T.StringType()), T.StructField("number", T.IntegerType())])
START_SCHEMA = T.StructType([T.StructField("first_start", T.TimestampType())])
BATCH_LOG_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()),
                                 T.StructField("n_rows", T.LongType())])
RETENTION_LOG_SCHEMA = T.StructType([T.StructField("day", T.DateType()),
                                     T.StructField("version", T.LongType()),
                                     T.StructField("n_removed", T.LongType())])


#: State versions are this far apart, which leaves room for maintenance jobs between two batches.
VERSIONS_PER_BATCH = 1000


def topic_numbers(store: TableStore, topics, known: dict[str, int] | None = None) -> dict[str, int]:
    """A number for each topic seen so far, kept in the store before any row id uses it."""
    if known is None:
        known = {row.topic: row.number for row in store.read_or_empty("topics", TOPICS_SCHEMA).collect()}
    new = sorted(set(topics) - set(known))
    if new:
        known = known | {topic: len(known) + i for i, topic in enumerate(new)}
        if len(known) > ingest.MAX_TOPICS:
            raise ValueError(f"one history holds at most {ingest.MAX_TOPICS} topics")
        store.write("topics", store.spark.createDataFrame([*known.items()], TOPICS_SCHEMA))
    return known


def wall_clock() -> datetime:
    return datetime.now(timezone.utc)


class IngestJob:
    """History and state maintenance for one topic, stored in a :class:`TableStore`."""

    def __init__(self, store: TableStore, clock: Callable[[], datetime] = wall_clock,
                 ttl=STATE_TTL, order: str = "arrival", airlines: dict | None = None,
                 quarantine: bool = False, retention=None):
        self.store = store
        self.spark = store.spark
        self.clock = clock
        self.ttl = ttl
        self.order = order
        self.airlines = airlines
        self.quarantine = quarantine
        self._last_version = None
        self._topics: dict[str, int] | None = None
        self._written: list[int] = []
        self.retention = retention
        self._history_version = None
        self._retained_on = None

    @property
    def history_path(self) -> str:
        if self._history_version is None:
            current = self.store.current_version("flight_logs")
            self._history_version = 0 if current is None else current
        return self.store.version_dir("flight_logs", self._history_version)

    @property
    def retention_log_path(self) -> str:
        return f"{self.store.root}/history_retention"

    @property
    def batches_path(self) -> str:
        return f"{self.store.root}/ingest_batches"

    @property
    def quarantine_path(self) -> str:
        return f"{self.store.root}/quarantine"

    @property
    def checkpoint(self) -> str:
        return f"{self.store.root}/_checkpoints/ingest"

    def seed_state(self, state: DataFrame) -> None:
        """Start from an existing latest-position table (as version -1)."""
        if self.store.current_version("active_flights") is None:
            self.store.write("active_flights", state.select(*STATE_SCHEMA.fieldNames()), version=0)

    def first_start(self, starting: str | datetime) -> datetime | None:
        """The arrival time from which messages are ingested, or None for all.

        It is fixed when the job first starts and kept beside its progress: a restart resumes where the
        job stopped, whatever ``starting`` then says.
        """
        if starting not in ("earliest", "latest") and not isinstance(starting, datetime):
            raise ValueError(f"unknown start position {starting!r}")
        known = self.store.read("ingest_start", START_SCHEMA)
        if known is None:
            first = {"earliest": None, "latest": self.clock()}.get(starting, starting)
            if self.store._exists(self.checkpoint):  # it has been reading from the beginning
                first = None
            self.store.write("ingest_start", self.spark.createDataFrame([(first,)], START_SCHEMA), version=0)
            return first
        at = known.select(F.unix_micros("first_start")).first()[0]
        return None if at is None else datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=at)

    def _forget_replayed(self, batch_id: int) -> None:
        """Leave out what a batch wrote before retention kept it as part of an earlier version: it is about to be written again."""
        version = self.store.current_version("flight_logs")
        if version is None:
            return
        folders = self.store.partitions("flight_logs", version)
        own, batch = f"flight_logs/v={version}/", f"/batch_id={batch_id}"
        inner = {folder: self.store._subfolders(folder) or [folder] for folder in folders if not folder.startswith(own)}
        if any(folder.endswith(batch) for found in inner.values() for folder in found):
            kept = [x for folder in folders for x in inner.get(folder, [folder]) if folder.startswith(own) or not x.endswith(batch)]
            self._history_version = self.store.replace_partitions("flight_logs", kept, None, ["log_date", "batch_id"])

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        if self._last_version is None:  # only the first batch after a start can be a replay
            self._forget_replayed(batch_id)
        enriched = ingest.enriched_from_messages(spread(batch), self.airlines).persist()
        try:
            if self.quarantine:
                # Messages that cannot yield a well-typed report are set aside with their reason.
                (message_quarantine(batch).write.mode("overwrite")
                 .parquet(f"{self.quarantine_path}/batch_id={batch_id}"))
            per_topic = {row.topic: row["count"] for row in
                         enriched.groupBy(F.coalesce("topic", F.lit("")).alias("topic")).count().collect()}
            n_rows = sum(per_topic.values())
            if n_rows == 0:
                return  # nothing inside the box: no history, no new state version, no log entry
            self._topics = topic_numbers(self.store, per_topic, self._topics)
            history = enriched.select(
                ingest.history_id(self._topics).alias("id"), "topic", "partition", "offset", "arrival",
                *[c for c in HISTORY_SCHEMA.fieldNames() if c != "id"],
                F.to_date("created_at").alias("log_date"),
                F.lit(batch_id).cast("long").alias("batch_id"))
            # Small dates get one file per batch; a date with much data is split over many tasks.
            (history.hint("rebalance", "log_date").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic")
             .partitionBy("log_date", "batch_id").parquet(self.history_path))
            self.store.mark_finished("flight_logs", self._history_version)

            # Versions begin above 0, so the seeded table stays version 0. The
            # last version written by this job is remembered, so the table folder
            # is listed only on the first batch after a start.
            version = (batch_id + 1) * VERSIONS_PER_BATCH
            if self._last_version is not None and self._last_version < version:
                previous = self.spark.read.schema(REPORTS_SCHEMA).parquet(
                    self.store.version_dir("latest_reports", self._last_version))
            else:
                previous = self.store.read("latest_reports", REPORTS_SCHEMA, below=version)
                if previous is None:
                    previous = self.store.read_or_empty("active_flights", STATE_SCHEMA, below=version)
            merged = st.merge_reports(previous, enriched, order=self.order)
            self.store.write("latest_reports", merged.hint("rebalance"), version=version)
            latest = self.spark.read.schema(REPORTS_SCHEMA).parquet(self.store.version_dir("latest_reports", version))
            current = st.expire_active(latest, self.clock(), self.ttl).select(*STATE_SCHEMA.fieldNames())
            self.store.write("active_flights", current.hint("rebalance"), version=version)
            self._last_version = version
            self._forget_old_versions(version)

            log = self.spark.createDataFrame([(batch_id, n_rows)], BATCH_LOG_SCHEMA)
            log.write.mode("overwrite").parquet(f"{self.batches_path}/batch={batch_id}")

            if self.retention is not None:
                self._retain_if_due()
        finally:
            enriched.unpersist()

    def _retain_if_due(self) -> None:
        """Run history retention once per UTC day of the clock."""
        from flightfold.plans.jobs import cleanup_history

        now = self.clock()
        today = now.astimezone(timezone.utc).date()
        if self._retained_on is None and self.store._exists(self.retention_log_path):
            done = self.spark.read.schema(RETENTION_LOG_SCHEMA).parquet(self.retention_log_path)
            last = done.agg(F.max("day")).first()[0]
            self._retained_on = last
        if self._retained_on == today:
            return
        result = cleanup_history(self.store, now, self.retention, schema=STORED_HISTORY_SCHEMA)
        self._history_version = result.version
        record = self.spark.createDataFrame([(today, result.version, result.n_removed)],
                                            RETENTION_LOG_SCHEMA)
        record.write.mode("overwrite").parquet(f"{self.retention_log_path}/run={today.isoformat()}")
        self._retained_on = today

    def _forget_old_versions(self, version: int, keep: int = 2) -> None:
        """Delete state versions this job wrote earlier in this run, keeping the
        newest ``keep`` so a replay of the next batch still finds its input."""
        if version not in self._written:
            self._written.append(version)
        self._written.sort()
        while len(self._written) > keep:
            old = self._written.pop(0)
            self.store.drop_version("active_flights", old)
            self.store.drop_version("latest_reports", old)

    def start(self, messages: DataFrame, available_now: bool = True, starting: str | datetime = "earliest"):
        """Start the stream; with ``available_now`` it stops once the input is consumed.

        With ``starting="latest"`` a job that starts for the first time leaves out all messages that had
        arrived before, with a time those that had arrived before it. (A Kafka source can skip them by itself; see ``read_message_stream``.)
        """
        first = self.first_start(starting)
        if first is not None:
            messages = messages.where(F.col("timestamp") >= F.lit(first))
        writer = (messages.writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", self.checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def run(self, messages: DataFrame, starting: str | datetime = "earliest") -> None:
        """Consume everything available and wait for it."""
        run_available(self.start(messages, available_now=True, starting=starting))

    # -- reads ---------------------------------------------------------------
    def history(self) -> DataFrame:
        return self.store.read_or_empty("flight_logs", STORED_HISTORY_SCHEMA)

    def state(self, as_of: datetime | None = None) -> DataFrame:
        """The latest-position table, with expiry applied on read."""
        current = self.store.read_or_empty("active_flights", STATE_SCHEMA)
        return st.expire_active(current, as_of or self.clock(), self.ttl)

    def batch_counts(self) -> DataFrame:
        if not self.store._exists(self.batches_path):
            return self.spark.createDataFrame([], BATCH_LOG_SCHEMA)
        return self.spark.read.schema(BATCH_LOG_SCHEMA).parquet(self.batches_path) \
            .select(*BATCH_LOG_SCHEMA.fieldNames())
