"""Session helpers: UTC time zone, the analysis time and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from flightfold.config import AS_OF_OPTION, DEFAULT_AS_OF, parse_time


def build_session(app_name: str = "flightfold", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session configured the way the library expects: UTC, AQE on, UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """All dates and hours in this library are UTC; pin the session time zone."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def analysis_time(spark: SparkSession, as_of=None) -> datetime:
    """The 'now' of a query: the argument, else the session option, else the default.

    The value ``"now"`` means the current wall-clock time, for live dashboards.
    """
    if as_of is None:
        as_of = spark.conf.get(AS_OF_OPTION, None) or DEFAULT_AS_OF
    if isinstance(as_of, str) and as_of.strip().lower() == "now":
        return datetime.now(timezone.utc)
    return parse_time(as_of)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session
    without one gets a fresh temporary folder, which is then registered as its
    checkpoint folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    folder = tempfile.mkdtemp(prefix="flightfold-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work folder for one run of a job."""
    base = work_dir(spark)
    path = f"{base}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Use session settings while a streaming query starts, which keeps its own copy of them."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def shuffle_partitions(n: int | None) -> dict[str, str]:
    """The setting for ``n`` shuffle partitions, if given.

    A stateful streaming query fixes its number of state partitions when its
    checkpoint is created, from the session's shuffle partitions, and runs
    that many tasks in every micro-batch. State bounded by the number of
    aircraft, hours or days needs few partitions, whatever the session uses
    for large batch shuffles.
    """
    return {"spark.sql.shuffle.partitions": str(n)} if n else {}
