"""Message sources and sinks.

Live deployments read and write a Kafka topic. Landed topics (and tests)
use envelope folders: Parquet files with the same columns a Kafka source
produces (key, value, topic, partition, offset, timestamp, timestampType).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightfold.config import MESSAGE_SCHEMA, SNAPSHOT_SCHEMA


def read_message_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                        topic: str | None = None, starting: str = "earliest",
                        max_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """A streaming DataFrame of messages.

    ``fmt="kafka"``: ``source`` is the bootstrap servers and ``topic`` the
    subscription; ``max_per_trigger`` caps offsets per micro-batch.
    ``fmt="parquet"``: ``source`` is an envelope folder, ``file_glob``
    optionally picks files in it by name; ``max_per_trigger`` caps files per
    micro-batch.
    """
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", source)
                  .option("subscribe", topic)
                  .option("startingOffsets", starting))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        return reader.load()
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format(fmt)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.load(source)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def topic_stream(spark: SparkSession, tables_dir: str, max_per_trigger: int | None = None) -> DataFrame:
    """The landed ``messages`` table of a tables folder, read as a stream.

    ``messages.parquet`` may be one file or a folder of files (landed batches).
    """
    path = f"{tables_dir.rstrip('/')}/messages.parquet"
    if _is_dir(spark, path):
        return read_message_stream(spark, path, max_per_trigger=max_per_trigger)
    # A single landed file is one scan task; spread its rows so that parsing
    # uses every core (a folder of files is already split by file).
    stream = read_message_stream(spark, tables_dir, max_per_trigger=max_per_trigger,
                                 file_glob="messages.parquet")
    return stream.repartition(spark.sparkContext.defaultParallelism)


def snapshot_stream(spark: SparkSession, tables_dir: str, max_per_trigger: int | None = None) -> DataFrame:
    """The landed ``snapshots`` table of a tables folder, one file or a folder of files, read as a stream."""
    path = f"{tables_dir.rstrip('/')}/snapshots.parquet"
    reader = spark.readStream.schema(SNAPSHOT_SCHEMA)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", "snapshots.parquet").parquet(tables_dir)


def publish_messages(messages: DataFrame, target: str, topic: str = "flight-positions",
                     fmt: str = "parquet", n_partitions: int = 8, servers: str | None = None) -> None:
    """Write keyed messages: one per row, key and value as UTF-8 bytes.

    A key always maps to the same partition (hash of the key), so one
    aircraft's messages stay in order. Extra columns ride along in envelope
    folders (for tracing back to the snapshot); Kafka gets key and value only.
    """
    extra = [c for c in messages.columns if c not in ("key", "value")]
    keyed = messages.select(
        *extra,
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.pmod(F.hash("key"), F.lit(n_partitions)).alias("partition"),
    )
    if fmt == "kafka":
        (keyed.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", servers).option("topic", topic).save())
        return
    # Envelope files carry what a broker would add: offsets that increase within
    # each topic partition (in the order given by the extra columns) and the
    # publish time.
    order = extra or ["key"]
    stamped = (keyed.repartition(n_partitions, "partition").sortWithinPartitions("partition", *order)
               .withColumn("offset", F.monotonically_increasing_id())
               .withColumn("timestamp", F.current_timestamp())
               .withColumn("timestampType", F.lit(0)))
    stamped.write.mode("overwrite").format(fmt).save(target)


def read_published(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(target)


def console_tap(stream: DataFrame, checkpoint: str, truncate: bool = False) -> StreamingQuery:
    """Print each micro-batch of a stream to the console, untruncated by default."""
    return (stream.writeStream.format("console").option("truncate", truncate)
            .option("checkpointLocation", checkpoint).start())
