"""Decoding of message payloads into position reports.

A value is decoded as UTF-8 (invalid bytes become U+FFFD) and parsed once with
``from_json``. All fields are read as VARIANT so that their JSON type can be
checked: the time keeps an integer, text fields keep strings (``icao24`` also
takes a number, as its decimal text), number fields keep JSON numbers (NaN
included) as 32-bit floats, and any other type, a quoted number among them,
gives null while the sibling fields survive.

Spark's reader stops after the first JSON value and ignores what follows. So the
text is read as the first element of an array that a known last element closes:
only text that is exactly one value leaves these two.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightfold.config import REPORT_FIELDS

NUMERIC_FIELDS = ("longitude", "latitude", "altitude", "velocity")
TEXT_FIELDS = ("icao24", "callsign", "country")

_FIELDS = ", ".join(f"`{name}`: variant" for name in REPORT_FIELDS)
_LAST = "_last"
VALUES_DDL = f"array<struct<{_FIELDS}, `{_LAST}`: int>>"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def message_text(c) -> Column:
    """Bytes to text, invalid UTF-8 sequences replaced by U+FFFD; null stays null."""
    return F.make_valid_utf8(_col(c).cast("string"))


def variant_type(c) -> Column:
    """JSON type name of a VARIANT field: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, ..."""
    return F.schema_of_variant(_col(c))


def is_json_number(type_name: Column) -> Column:
    return type_name.isin("BIGINT", "DOUBLE", "FLOAT") | type_name.startswith("DECIMAL")


def text_value(v: Column, allow_number: bool = False) -> Column:
    """The string held by a VARIANT field, or the decimal text of a number when allowed."""
    kind = variant_type(v)
    ok = kind == "STRING"
    if allow_number:
        ok = ok | is_json_number(kind)
    return F.when(ok, F.try_variant_get(v, "$", "string"))


# Strict JSON: no single-quoted strings (Spark's reader allows them by default).
JSON_OPTIONS = {"allowSingleQuotes": "false"}


def json_values(text: Column) -> Column:
    """The text as the first element of an array of objects, before a last one of this library."""
    return F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_LAST}":1}}]')), VALUES_DDL, JSON_OPTIONS)


def one_object(values: str = "_values") -> Column:
    """The fields of the only object in a column made by :func:`json_values`; null if the text was anything else."""
    v = F.col(values)
    return F.when((F.size(v) == 2) & (F.get(v, 1)[_LAST] == 1), F.get(v, 0))


def number_value(v: Column) -> Column:
    """A JSON number held by a VARIANT field as a 32-bit float; other types give null."""
    return F.when(is_json_number(variant_type(v)), F.try_variant_get(v, "$", "float"))


def report_columns(parsed: str = "_report") -> list[Column]:
    """Typed report columns from a struct column produced by :func:`one_object`."""
    p = F.col(parsed)
    return [
        F.when(variant_type(p["timestamp"]) == "BIGINT", F.try_variant_get(p["timestamp"], "$", "bigint")).alias("timestamp"),
        text_value(p["icao24"], allow_number=True).alias("icao24"),
        text_value(p["callsign"]).alias("callsign"),
        text_value(p["country"]).alias("country"),
        *[number_value(p[name]).alias(name) for name in NUMERIC_FIELDS],
    ]
