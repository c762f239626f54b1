"""Per-aircraft streaming state with ``applyInPandasWithState``: latest reports and box entries.

The keys of the state functions are aircraft ids. Latest reports are reduced before the shuffle to
one row per aircraft and Arrow batch, so an id with very many reports sends few rows to its task.
For box entries every report counts; the work per key and batch is bounded by the
trigger size (``maxOffsetsPerTrigger`` / ``maxFilesPerTrigger``).
"""

from __future__ import annotations

import sys
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from flightfold.config import SHARED_COLUMNS, STATE_TTL
from flightfold.operators import ingest
from flightfold.operators.state import latest_per_key

# Ship this module's group functions by value, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Arrival order as sortable numbers: broker time (µs), topic, partition, offset.
_ORDER = ["_arrival_us", "topic", "partition", "offset"]
#: Stands for the report time of a report without one, which never expires.
NEVER = 1 << 62

ORDER_FIELDS = [
    T.StructField("_arrival_us", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
]
LATEST_SCHEMA = T.StructType([
    T.StructField("icao24", T.StringType()),
    T.StructField("callsign", T.StringType()),
    T.StructField("lat", T.FloatType()),
    T.StructField("lon", T.FloatType()),
    T.StructField("velocity", T.FloatType()),
    T.StructField("altitude", T.FloatType()),
    T.StructField("airline", T.StringType()),
    T.StructField("_updated_us", T.LongType()),
    *ORDER_FIELDS,
])
LATEST_STATE_SCHEMA = T.StructType([*ORDER_FIELDS, T.StructField("_updated_us", T.LongType())])


def last_of_each(frames):
    """The last report in arrival order of each aircraft in each Arrow batch."""
    for rows in frames:
        yield rows.sort_values(_ORDER, kind="mergesort").drop_duplicates("icao24", keep="last")


def latest_updates(ttl: timedelta):
    """A state function that emits an aircraft's report if none with a later arrival is known, and forgets it once it expires."""
    ttl_ms = int(ttl.total_seconds() * 1000)

    def run(key, chunks, state):
        if state.hasTimedOut:
            state.remove()
            return
        last = pd.concat([*chunks]).sort_values(_ORDER, kind="mergesort").tail(1)
        arrival, topic, partition, offset, updated = last[[*_ORDER, "_updated_us"]].iloc[0]
        newest = (int(arrival), topic, int(partition), int(offset), int(updated))
        if state.exists and state.get[:4] >= newest[:4]:
            newest = state.get
        else:
            yield last
        left_ms = newest[4] // 1000 + ttl_ms - state.getCurrentProcessingTimeMs()
        if left_ms > 0:
            state.update(newest)
            if newest[4] != NEVER:
                state.setTimeoutDuration(left_ms)
        elif state.exists:
            state.remove()
    return run


def active_state_stream(messages: DataFrame, ttl: timedelta = STATE_TTL) -> DataFrame:
    """Update-mode stream of each aircraft's latest report in arrival order, with its place in that order.

    The state holds one row per aircraft until the report is older than ``ttl`` by the clock; a
    report that is older on arrival is emitted and not kept. There is no watermark: no report is
    dropped for being late. After its aircraft was forgotten, a late report is emitted although a
    later arrival was; so readers take the row that is last in arrival order, not the last one
    emitted, and apply the expiry for their own analysis time.
    """
    enriched = ingest.enriched_from_messages(messages).where(F.col("icao24").isNotNull())
    rows = enriched.select(
        "icao24", "callsign", "lat", "lon", "velocity", "altitude", "airline",
        F.coalesce(F.unix_micros("updated_at"), F.lit(NEVER)).alias("_updated_us"),
        F.coalesce(F.unix_micros("arrival"), F.lit(-NEVER)).alias("_arrival_us"),
        F.coalesce("topic", F.lit("")).alias("topic"), F.coalesce("partition", F.lit(-1)).alias("partition"),
        F.coalesce("offset", F.lit(-1)).cast("long").alias("offset"))
    return rows.mapInPandas(last_of_each, LATEST_SCHEMA).groupBy("icao24").applyInPandasWithState(
        latest_updates(ttl), LATEST_SCHEMA, LATEST_STATE_SCHEMA, "update", GroupStateTimeout.ProcessingTimeTimeout)


def read_latest(changes: DataFrame) -> DataFrame:
    """Each aircraft's last report in arrival order from the rows that :func:`active_state_stream` emitted."""
    values = [c for c in SHARED_COLUMNS if c != "icao24"]
    updated = F.when(F.col("_updated_us") != NEVER, F.timestamp_micros("_updated_us")).alias("updated_at")
    return latest_per_key(changes.select("icao24", *values, updated, *_ORDER), "icao24", _ORDER, [*values, "updated_at"])


# ---------------------------------------------------------------- box entries

ENTRY_OUTPUT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("icao24", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("event", T.StringType()),
])
ENTRY_STATE_SCHEMA = T.StructType([
    T.StructField("inside", T.BooleanType()),
])


def box_entry_updates(key, chunks, state):
    """Emit 'enter'/'exit' when an aircraft's in-box flag flips, in arrival order."""
    frames = [pdf for pdf in chunks if not pdf.empty]
    if not frames:
        return
    rows = pd.concat(frames, ignore_index=True).sort_values(_ORDER, kind="mergesort")
    inside = rows["inside"].astype(bool).to_numpy()
    # prev_known/prev_inside: the flag of the previous report, none for the first ever.
    prev_inside = np.roll(inside, 1)
    prev_known = np.ones(len(inside), dtype=bool)
    if state.exists:
        prev_inside[0] = bool(state.get[0])
    else:
        prev_known[0] = False
    enter = prev_known & ~prev_inside & inside
    leave = prev_known & prev_inside & ~inside
    state.update((bool(inside[-1]),))
    hit = enter | leave
    events = rows.loc[hit, ["topic", "partition", "offset", "icao24", "timestamp"]].copy()
    events["event"] = np.where(enter[hit], "enter", "exit")
    yield events


def box_entry_stream(messages: DataFrame) -> DataFrame:
    """Append-mode stream of box entries and exits, judged in arrival order per aircraft."""
    reports = ingest.parse_reports(messages).where(
        F.col("icao24").isNotNull() & F.col("timestamp").isNotNull()
        & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & ~F.isnan("latitude") & ~F.isnan("longitude"))
    rows = reports.select(
        "icao24", F.unix_micros("arrival").alias("_arrival_us"), "topic", "partition", "offset",
        "timestamp", ingest.in_box("latitude", "longitude").alias("inside"))
    return rows.groupBy("icao24").applyInPandasWithState(
        box_entry_updates, ENTRY_OUTPUT_SCHEMA, ENTRY_STATE_SCHEMA, "append",
        GroupStateTimeout.NoTimeout)
