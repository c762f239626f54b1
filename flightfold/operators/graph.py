"""Connected components of aircraft ids linked through shared callsigns.

Min-label propagation over the bipartite id-callsign graph: callsigns take the
smallest label of their ids, ids the smallest label of their callsigns, then
each id jumps to its label's label. Every step is a join plus a partially
aggregated ``min``, so a callsign or id with very many edges is reduced per
task before the shuffle. Lineage is cut with a reliable checkpoint each round,
and the loop stops when no label changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def id_callsign_edges(history: DataFrame) -> DataFrame:
    ok = (F.col("icao24").isNotNull() & (F.col("icao24") != "")
          & F.col("callsign").isNotNull() & (F.col("callsign") != ""))
    return history.where(ok).select("icao24", "callsign").distinct()


def bipartite_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """(icao24, group_id): group_id is the smallest id of the component in binary order."""
    edges = edges.checkpoint(eager=True)
    labels = edges.groupBy("icao24").agg(F.col("icao24").alias("label")) \
        .select("icao24", "label").checkpoint(eager=True)
    for _ in range(max_rounds):
        by_callsign = edges.join(labels, "icao24").groupBy("callsign").agg(F.min("label").alias("label"))
        by_id = edges.join(by_callsign, "callsign").groupBy("icao24").agg(F.min("label").alias("label"))
        hop = by_id.alias("a").join(by_id.alias("b"), F.col("a.label") == F.col("b.icao24"), "left") \
            .select(F.col("a.icao24").alias("icao24"),
                    F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label"))
        fresh = hop.checkpoint(eager=True)
        changed = fresh.alias("n").join(labels.alias("o"), "icao24") \
            .where(F.col("n.label") != F.col("o.label")).limit(1).count()
        labels = fresh
        if changed == 0:
            return labels.withColumnRenamed("label", "group_id")
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")


def callsign_aircraft_groups(history: DataFrame) -> DataFrame:
    groups = bipartite_components(id_callsign_edges(history))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("icao24", "group_id", "group_size")
