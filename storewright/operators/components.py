"""Connected components of a graph given as edges, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewright.sources.files import stored


def connected_components(edges: DataFrame, source: str = "a", target: str = "b") -> DataFrame:
    """Every vertex that has an edge, with the smallest vertex of its component.

    Returns ``(node, component)``, the smallest vertex itself included. Each
    round links the larger neighbours of a vertex to its smallest neighbour,
    then the smaller ones, which turns every component into a star around its
    smallest vertex in a logarithmic number of rounds. Rounds are tables in the
    shared folder. A vertex with very many neighbours is only ever aggregated
    with a map-side minimum or joined, where Spark splits skewed partitions.
    Edges with a null end or between a vertex and itself count for nothing; no
    edges give an empty result.
    """
    links = edges.select(
        F.greatest(source, target).alias("u"), F.least(source, target).alias("v")
    ).where(F.col(source).isNotNull() & F.col(target).isNotNull() & (F.col("u") != F.col("v")))
    links = stored(links.distinct(), "links")
    state = _fingerprint(links)
    while True:
        links = stored(_link_smaller(_link_larger(links)), "links")
        previous, state = state, _fingerprint(links)
        if state == previous:
            break
    members = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    centres = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return members.unionByName(centres)


def _fingerprint(links: DataFrame) -> tuple[int, int]:
    """Row count and order-free hash: equal when a round changed nothing."""
    row = links.agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")
    ).first()
    return row["n"], row["h"]


def _link_larger(links: DataFrame) -> DataFrame:
    """Link each neighbour larger than a vertex to the smallest of the vertex and its neighbours."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _link_smaller(links: DataFrame) -> DataFrame:
    """Link each vertex and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("u").agg(F.min("v").alias("m"))
    smaller = links.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return smaller.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct()
