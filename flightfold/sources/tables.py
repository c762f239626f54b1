"""Readers for the stored tables, each with its fixed schema (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightfold.config import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def table_exists(spark: SparkSession, tables_dir: str, name: str) -> bool:
    return _exists(spark, table_path(tables_dir, name)) or _exists(spark, f"{tables_dir.rstrip('/')}/{name}")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a tables folder.

    The table is ``<name>.parquet`` (a file or a folder), or, in a table store
    written by the jobs and the streaming ingest, ``<name>/`` with either whole
    versions (the newest finished one is read) or date partitions.
    """
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    path = table_path(tables_dir, name)
    if _exists(spark, path):
        return reader.parquet(path)
    from flightfold.sources.store import TableStore
    store = TableStore(spark, tables_dir)
    if store.versions(name):
        return store.read(name, schema)
    return reader.parquet(store.table_dir(name))


def spread(df: DataFrame) -> DataFrame:
    """Give a scan with fewer splits than cores one round-robin shuffle, so per-row work
    (JSON parsing) uses every core. Large inputs already have enough splits and are
    left as they are."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def read_messages(spark, tables_dir):
    """The message topic as landed; message values are parsed per row, so small scans are spread."""
    return spread(read_table(spark, tables_dir, "messages"))


def read_snapshots(spark, tables_dir):
    return read_table(spark, tables_dir, "snapshots")


def read_history(spark, tables_dir):
    return read_table(spark, tables_dir, "flight_logs")


def read_state(spark, tables_dir):
    return read_table(spark, tables_dir, "active_flights")


def read_daily_stats(spark, tables_dir):
    return read_table(spark, tables_dir, "daily_stats")
