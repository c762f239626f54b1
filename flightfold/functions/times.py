"""Time helpers. The session time zone is pinned to UTC by the query plans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Epoch seconds of 0001-01-01 and 9999-12-31 23:59:59 UTC, the range of a timestamp.
_MIN_EPOCH, _MAX_EPOCH = -62135596800, 253402300799


def epoch_to_timestamp(c) -> Column:
    """Epoch seconds to a timestamp, with no detour through text; out of range gives null."""
    s = _col(c)
    return F.when(s.between(_MIN_EPOCH, _MAX_EPOCH), F.timestamp_seconds(s))


def hour_start(c) -> Column:
    return F.date_trunc("hour", _col(c))


def utc_date(c) -> Column:
    return F.to_date(_col(c))


def epoch_seconds(c) -> Column:
    return F.unix_seconds(_col(c))
