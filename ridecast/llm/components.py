"""Connected components of a graph of links, on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """From links ``a``, ``b`` to ``member``, ``root``: the smallest member of each component.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour first to its larger neighbours, then to its smaller ones.  Hubs
    are no trouble, as minima are aggregated before they are joined back.  Only
    counts reach the driver.  The smallest member itself is in the result.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = _state(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a != b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(lowest, "a").select(
            F.explode(F.array(F.struct(F.col("a"), F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e")
        )
        edges = stored(smaller.select("e.*").where("a != b").distinct(), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("b").alias("member"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("member"), F.col("b").alias("root")).union(roots)


def _state(edges: DataFrame) -> tuple:
    """Tells whether two sets of links are the same."""
    mixed = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.sum(mixed.bitwiseAND(F.lit(0xFFFFFFFF))), F.bit_xor(mixed)).first())
