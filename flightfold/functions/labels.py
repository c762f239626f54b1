"""Live-map colouring rules as columns: speed bands and carrier classes."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightfold.config import CARRIER_CLASSES, SPEED_BAND_EDGES


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def speed_band(c, edges=SPEED_BAND_EDGES) -> Column:
    """Largest band edge at most the velocity; below the first edge gives it; null stays null."""
    v = _col(c)
    ordered = sorted(edges, reverse=True)
    expr = F.when(v.isNull(), F.lit(None).cast("int"))
    for edge in ordered[:-1]:
        expr = expr.when(v >= F.lit(edge), F.lit(edge))
    return expr.otherwise(F.lit(ordered[-1]))


def carrier_class(c, classes: dict | None = None) -> Column:
    """Carrier class of an airline name; other names pass through, null stays null."""
    name = _col(c)
    mapping = F.create_map(
        *[F.lit(x) for x in chain.from_iterable(sorted((classes or CARRIER_CLASSES).items()))]
    )
    return F.coalesce(F.try_element_at(mapping, name), name)
