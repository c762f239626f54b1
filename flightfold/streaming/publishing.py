"""Publishing poll snapshots, as they land, to a topic that keeps growing.

Every micro-batch adds one folder of messages. Where its offsets begin is read from the table of the
offsets that earlier batches ended with, so a replay gives the same messages the same offsets; a batch that is already
complete isn't written again. Messages and their files never change once they are there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightfold.operators import ingest
from flightfold.sources.store import TableStore
from flightfold.streaming.sinks import run_available

ENDS_SCHEMA = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("next_offset", T.LongType())])


class SnapshotPublisher:
    """One stored topic, ``messages.parquet`` in the folder of ``store``, which the ingest can read as a stream."""

    def __init__(self, store: TableStore, topic: str = "flight-positions", n_partitions: int = 8):
        self.store, self.topic, self.n_partitions = store, topic, n_partitions

    @property
    def path(self) -> str:
        return f"{self.store.root}/messages.parquet"

    def publish(self, snapshots: DataFrame, batch_id: int) -> None:
        """Append the messages of ``snapshots``, none of which is older than those of earlier batches."""
        target = f"{self.path}/batch_id={batch_id}"
        if self.store._exists(f"{target}/_SUCCESS"):
            return
        reports = ingest.snapshot_reports(snapshots)
        messages = ingest.encode_messages(reports, extra=(F.col("timestamp").alias("time"), "pos")) \
            .withColumn("partition", F.pmod(F.hash(F.col("key").cast("binary")), F.lit(self.n_partitions)))
        # Messages are numbered within each poll; polls follow each other. No task sorts a whole partition.
        polls = messages.groupBy("partition", "time").count()
        before = Window.partitionBy("partition").orderBy("time").rowsBetween(Window.unboundedPreceding, -1)
        began = self.store.read_or_empty("topic_ends", ENDS_SCHEMA, below=batch_id)
        starts = polls.join(F.broadcast(began), "partition", "left").select(  # one row per topic partition
            "partition", "time", "count", (F.coalesce("next_offset", F.lit(0)) + F.coalesce(F.sum("count").over(before), F.lit(0))).alias("start"))
        ended = starts.select("partition", (F.col("start") + F.col("count")).alias("next_offset")).unionByName(began)
        self.store.write("topic_ends", ended.groupBy("partition").agg(F.max("next_offset").alias("next_offset")).coalesce(1), version=batch_id)
        inside = F.row_number().over(Window.partitionBy("partition", "time").orderBy("pos", "key", "value")) - 1
        (messages.withColumn("inside", inside).join(starts, ["partition", "time"]).select(
            F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), F.lit(self.topic).alias("topic"), "partition",
            (F.col("start") + F.col("inside")).alias("offset"), F.timestamp_seconds("time").alias("timestamp"), F.lit(0).alias("timestampType"), "time", "pos")
         .write.mode("overwrite").parquet(target))

    def run(self, snapshots: DataFrame) -> None:
        """Publish everything that has landed since the last run, and stop."""
        run_available(snapshots.writeStream.foreachBatch(self.publish).trigger(availableNow=True)
                      .option("checkpointLocation", f"{self.store.root}/_checkpoints/publish").start())

    def messages(self) -> DataFrame:
        return self.store.spark.read.parquet(self.path)
