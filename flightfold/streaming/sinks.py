"""Replay-safe sinks for foreachBatch.

A *changelog* table keeps, per micro-batch, the rows a stateful query
updated: ``<path>/batch_id=<n>/``. A replayed batch overwrites its own
folder, so it never adds rows twice. Reading takes, per key, the row of the
latest batch; rows flagged as removed drop out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def write_batch_folder(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def changelog_writer(path: str):
    """A foreachBatch function appending each batch's updated rows under its batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_folder(batch, path, batch_id)
    return write


def read_changelog(spark: SparkSession, path: str, schema: T.StructType, keys: list,
                   removed: str | None = None) -> DataFrame:
    """Latest row per key across all batches of a changelog."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    rows = spark.read.schema(full).parquet(path)
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_r"))
    out = latest.select(*keys, *[F.col("_r")[c].alias(c) for c in values])
    if removed:
        out = out.where(~F.coalesce(F.col(removed), F.lit(False))).drop(removed)
    return out


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
    return query
