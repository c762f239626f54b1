"""Latest-position state: keyed reductions, upsert and expiry.

"Latest per key" is an aggregate, not a window: ``max_by`` over a struct of
the whole row is computed partially on the map side, so a hot key (such as
the shared default transponder code) is reduced before the shuffle and never
lands whole in one task. Whole rows are kept together, so columns are never
mixed from different reports.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightfold.config import SHARED_COLUMNS, STATE_TTL
from flightfold.operators.history import time_range

STATE_COLUMNS = [*SHARED_COLUMNS, "updated_at"]
#: Where a report came from, in arrival order.
MESSAGE_COLUMNS = {"arrival": "timestamp", "topic": "string", "partition": "int", "offset": "long"}


def latest_per_key(df: DataFrame, key: str | list, order: list, columns: list | None = None) -> DataFrame:
    """For each key, the whole row that is largest by the ``order`` columns/expressions."""
    keys = [key] if isinstance(key, str) else list(key)
    cols = columns or [c for c in df.columns if c not in keys]
    rank = F.struct(*[(F.col(o) if isinstance(o, str) else o) for o in order])
    best = F.max_by(F.struct(*cols), rank).alias("_row")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("_row")[c].alias(c) for c in cols])


def nulls_lowest(c) -> list[Column]:
    """Order keys ranking a null below every value."""
    col = F.col(c) if isinstance(c, str) else c
    return [col.isNotNull(), col]


def latest_by_arrival(history: DataFrame) -> DataFrame:
    """Per non-null icao24, the whole history row with the largest id."""
    return latest_per_key(history.where(F.col("icao24").isNotNull()), "icao24", ["id"],
                          [c for c in history.columns if c != "icao24"]) \
        .select(*history.columns)


def latest_by_event_time(history: DataFrame) -> DataFrame:
    """Per non-null icao24, the row with the latest created_at (null lowest), ties to larger id."""
    order = [*nulls_lowest("created_at"), F.col("id")]
    return latest_per_key(history.where(F.col("icao24").isNotNull()), "icao24", order,
                          [c for c in history.columns if c != "icao24"]) \
        .select(*history.columns)


def expire_active(state: DataFrame, as_of: datetime, ttl=STATE_TTL, column: str = "updated_at") -> DataFrame:
    """Drop rows strictly older than ``as_of - ttl``; null times and future rows stay."""
    cutoff = F.lit(as_of - ttl)
    return state.where(F.col(column).isNull() | (F.col(column) >= cutoff))


def merge_reports(state: DataFrame, batch: DataFrame, order: str = "arrival") -> DataFrame:
    """The latest report of each aircraft in ``state`` or ``batch``, with the message it came from.

    An aircraft's row is its last report, whole (nulls included): by arrival order
    (broker time, topic, partition, offset) with ``order="arrival"``, or by report time
    with ``order="event_time"``. Batches may come in any order if ``state`` keeps the message
    columns; without them, its rows count as older than every message. Null ids never enter state.
    """
    known = set(state.columns)
    stored = state.select(*STATE_COLUMNS, *[
        (F.col(name) if name in known else F.lit(None)).cast(kind).alias(name) for name, kind in MESSAGE_COLUMNS.items()])
    stored = stored.withColumn("_from_message", F.col("topic").isNotNull())
    fresh = batch.where(F.col("icao24").isNotNull()).select(*STATE_COLUMNS, *MESSAGE_COLUMNS, F.lit(True).alias("_from_message"))
    rank = ["_from_message", *MESSAGE_COLUMNS]
    if order == "event_time":
        rank = [*nulls_lowest("updated_at"), *rank]
    elif order != "arrival":
        raise ValueError(f"unknown order {order!r}")
    columns = [*STATE_COLUMNS, *MESSAGE_COLUMNS]
    return latest_per_key(stored.unionByName(fresh), "icao24", rank, [c for c in columns if c != "icao24"]).select(*columns)


def upsert_active(state: DataFrame, batch: DataFrame, order: str = "arrival") -> DataFrame:
    """Merge enriched reports into the latest-position table, as :func:`merge_reports` ranks them."""
    return merge_reports(state, batch, order).select(*STATE_COLUMNS)


def state_from_history(history: DataFrame, at: datetime, ttl=STATE_TTL) -> DataFrame:
    """The latest-position table as it stood at ``at``: history in [at - ttl, at], latest by time."""
    window = time_range(history.where(F.col("icao24").isNotNull()), "created_at", at - ttl, at)
    latest = latest_per_key(window, "icao24", ["created_at", "id"],
                            [c for c in SHARED_COLUMNS if c != "icao24"] + ["created_at"])
    return latest.select(*SHARED_COLUMNS, F.col("created_at").alias("updated_at"))


def reconcile_state(state: DataFrame, history_latest: DataFrame) -> DataFrame:
    """Aircraft whose state row and latest history row disagree, or exist on one side only."""
    s = state.select(*[F.col(c).alias("s_" + c) for c in STATE_COLUMNS])
    h = history_latest.select(
        *[F.col(c).alias("h_" + c) for c in SHARED_COLUMNS], F.col("created_at").alias("h_updated_at")
    )
    joined = s.join(h, F.col("s_icao24") == F.col("h_icao24"), "full_outer")
    same = None
    for c in STATE_COLUMNS[1:]:
        eq = F.col("s_" + c).eqNullSafe(F.col("h_" + c))
        same = eq if same is None else same & eq
    status = (
        F.when(F.col("h_icao24").isNull(), F.lit("state_only"))
        .when(F.col("s_icao24").isNull(), F.lit("history_only"))
        .when(~same, F.lit("differs"))
    )
    return joined.select(F.coalesce("s_icao24", "h_icao24").alias("icao24"), status.alias("status")) \
        .where(F.col("status").isNotNull())
