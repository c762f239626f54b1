"""A folder of named tables with whole-table versions.

Plain Parquet has no MERGE or DELETE, so every table change (an upsert, an
expiry, a retention run) writes a complete new version folder
``<root>/<table>/v=<n>/`` and readers take the newest version that finished
(has ``_SUCCESS``). Versions are numbered by the caller when a streaming batch
id must make a replay rewrite the same version. Nothing is deleted here: old
versions stay until an operator vacuums them.

A version of a partitioned table may also keep partition folders of earlier
versions as they are: it lists them in its file ``_kept``, and only partitions that
changed are written anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

KEPT = "_kept"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system -------------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def version_dir(self, name: str, version: int) -> str:
        return f"{self.table_dir(name)}/v={version}"

    def versions(self, name: str) -> list[int]:
        """Finished versions of a table, ascending."""
        fs, p = self._fs_path(self.table_dir(name))
        if not fs.exists(p):
            return []
        found = []
        for status in fs.listStatus(p):
            leaf = status.getPath().getName()
            if status.isDirectory() and leaf.startswith("v="):
                try:
                    n = int(leaf[2:])
                except ValueError:
                    continue
                if self._exists(f"{self.version_dir(name, n)}/_SUCCESS"):
                    found.append(n)
        return sorted(found)

    def current_version(self, name: str, below: int | None = None) -> int | None:
        vs = [v for v in self.versions(name) if below is None or v < below]
        return vs[-1] if vs else None

    # -- partitions ----------------------------------------------------------
    def _subfolders(self, folder: str) -> list[str]:
        """The partition folders in ``folder``, itself relative to the store."""
        fs, p = self._fs_path(f"{self.root}/{folder}")
        names = [status.getPath().getName() for status in (fs.listStatus(p) if fs.exists(p) else []) if status.isDirectory()]
        return sorted(f"{folder}/{name}" for name in names if "=" in name)

    def _kept(self, name: str, version: int) -> list[str]:
        fs, p = self._fs_path(f"{self.version_dir(name, version)}/{KEPT}")
        if not fs.exists(p):
            return []
        file = fs.open(p)
        try:
            return self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8").splitlines()
        finally:
            file.close()

    def partitions(self, name: str, version: int) -> list[str]:
        """The partition folders of a version, relative to the store: its own and those that it keeps of earlier ones."""
        return self._kept(name, version) + self._subfolders(f"{name}/v={version}")

    def replace_partitions(self, name: str, kept: list[str], rows: DataFrame | None, partition_by: list, finished: bool = True) -> int:
        """A new version of the partition folders ``kept``, as they are, and, written anew, ``rows``.

        With ``finished=False`` readers see the version only after :meth:`mark_finished`.
        """
        version = self.current_version(name) + 1
        target = self.version_dir(name, version)
        fs, p = self._fs_path(f"{target}/{KEPT}")
        if rows is not None:
            (rows.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
             .partitionBy(*partition_by).parquet(target))
        out = fs.create(p, True)
        out.write(bytearray("".join(f"{folder}\n" for folder in kept).encode()))
        out.close()
        if finished:
            self.mark_finished(name, version)
        return version

    def scan(self, name: str, version: int, schema: StructType | None = None) -> DataFrame:
        """All rows of a version."""
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        if not self._exists(f"{self.version_dir(name, version)}/{KEPT}"):
            return reader.parquet(self.version_dir(name, version))
        folders = self.partitions(name, version)
        if not folders:  # all rows are gone; the folder itself has no data file to tell the columns
            return self.spark.createDataFrame([], schema) if schema is not None else reader.parquet(self.version_dir(name, version))
        rows = reader.option("basePath", self.table_dir(name)).parquet(*(f"{self.root}/{folder}" for folder in folders))
        return rows.select(*schema.fieldNames()) if schema is not None else rows.drop("v")

    # -- tables --------------------------------------------------------------
    def read(self, name: str, schema: StructType, below: int | None = None) -> DataFrame | None:
        """The newest finished version (optionally the newest below ``below``), or None."""
        v = self.current_version(name, below)
        return None if v is None else self.scan(name, v, schema)

    def read_or_empty(self, name: str, schema: StructType, below: int | None = None) -> DataFrame:
        df = self.read(name, schema, below)
        return df if df is not None else self.spark.createDataFrame([], schema)

    def write(self, name: str, df: DataFrame, version: int | None = None,
              partition_by: list | None = None, finished: bool = True) -> int:
        """Write ``df`` as a complete version; a given version number is overwritten.

        With ``finished=False`` readers see it only after :meth:`mark_finished`.
        """
        if version is None:
            current = self.current_version(name)
            version = 0 if current is None else current + 1
        writer = df.write.mode("overwrite")
        if not finished:
            writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.version_dir(name, version))
        return version

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def mark_finished(self, name: str, version: int) -> None:
        """Mark a version readable after writes that leave no ``_SUCCESS`` of their own
        (dynamic partition overwrites appending into it)."""
        fs, p = self._fs_path(f"{self.version_dir(name, version)}/_SUCCESS")
        if not fs.exists(p):
            fs.create(p, True).close()

    def drop_version(self, name: str, version: int) -> None:
        """Delete one version folder. Callers drop only versions they wrote themselves."""
        fs, p = self._fs_path(self.version_dir(name, version))
        if fs.exists(p) and not fs.delete(p, True):
            raise OSError(f"could not delete {self.version_dir(name, version)}")


def create_tables(store: TableStore, reset: bool = False, names: list | None = None) -> list[str]:
    """Create the empty tables of a deployment, or (with ``reset``) start them over.

    A reset writes a new empty version; earlier versions stay until vacuumed.
    Returns the names of the tables written.
    """
    from pyspark.sql import types as T

    from flightfold.config import DAILY_STATS_SCHEMA, HISTORY_SCHEMA, HOURLY_STATS_SCHEMA, STATE_SCHEMA

    history = T.StructType(HISTORY_SCHEMA.fields + [T.StructField("log_date", T.DateType())])
    layouts = {
        "flight_logs": (history, ["log_date"]),
        "active_flights": (STATE_SCHEMA, None),
        "daily_stats": (DAILY_STATS_SCHEMA, None),
        "hourly_flight_stats": (HOURLY_STATS_SCHEMA, None),
    }
    written = []
    for name, (schema, parts) in layouts.items():
        if names is not None and name not in names:
            continue
        if store.exists(name) and not reset:
            continue
        store.write(name, store.spark.createDataFrame([], schema), partition_by=parts)
        written.append(name)
    return written
