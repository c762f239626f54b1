"""Callsign cleaning and airline labelling as native column expressions.

Everything here compiles to JVM expressions (regexp_replace, map lookups), so
labelling stays inside whole-stage code generation with no Python UDF.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightfold.config import AIRLINES, UNKNOWN_AIRLINE, WHITESPACE_CLASS

_STRIP_PATTERN = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_callsign(c) -> Column:
    """Strip whitespace of every kind from both ends; inner text is unchanged."""
    return F.regexp_replace(_col(c), _STRIP_PATTERN, "")


def airline_code(c) -> Column:
    """First three characters, upper-cased, then stripped (in that order)."""
    return clean_callsign(F.upper(F.substring(_col(c), 1, 3)))


def _dictionary(airlines: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(sorted(airlines.items()))])


def is_known_code(code, airlines: dict | None = None) -> Column:
    """True when a code is in the airline dictionary."""
    return _col(code).isin(list((airlines or AIRLINES).keys()))


def airline_name(c, airlines: dict | None = None) -> Column:
    """Airline label of a callsign.

    Null or empty gives 'Unknown'; otherwise the dictionary name of the code,
    or the code itself when the dictionary lacks it.
    """
    callsign = _col(c)
    code = airline_code(callsign)
    name = F.coalesce(F.try_element_at(_dictionary(airlines or AIRLINES), code), code)
    return F.when(callsign.isNull() | (callsign == ""), F.lit(UNKNOWN_AIRLINE)).otherwise(name)


def label_with_dictionary(df, dictionary, callsign: str = "callsign", out: str = "airline"):
    """Airline labels from a dictionary DataFrame ``(code, name)`` with unique codes.

    The dictionary is a reference list of airline codes, a few thousand rows at
    most, so it is broadcast; the rule is the same as :func:`airline_name`.
    """
    code = airline_code(callsign)
    keyed = df.withColumn("_code", code)
    d = F.broadcast(dictionary.select(F.col("code").alias("_code"), F.col("name").alias("_name")))
    joined = keyed.join(d, "_code", "left")
    c = F.col(callsign)
    label = F.when(c.isNull() | (c == ""), F.lit(UNKNOWN_AIRLINE)).otherwise(
        F.coalesce(F.col("_name"), F.col("_code")))
    return joined.withColumn(out, label).drop("_code", "_name")
