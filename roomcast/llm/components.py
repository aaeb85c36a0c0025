"""Distributed union-find: connected components from a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomcast.llm.tables import stored


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Tie the larger neighbours of every node to its smallest neighbour."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("least").alias("a"), "b")


def _below_to_smallest(edges: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of them (edges hold a < b)."""
    least = edges.groupBy("b").agg(F.min("a").alias("least"))
    others = edges.join(least, "b").where("a > least").select(F.col("least").alias("a"), F.col("a").alias("b"))
    return others.union(least.select(F.col("least").alias("a"), "b"))


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node.

    ``links`` has columns a and b of one orderable type; nulls and self-links
    are ignored. Returns (node, component), component being the smallest node
    that can be reached; nodes without a link do not appear. Alternates the two
    star steps until the links no longer change, which takes a number of rounds
    that grows with the logarithm of the component size. No group is ever held
    in one place: a node's links are only aggregated and joined.
    """
    edges = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    edges = stored(edges, "components")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        edges = stored(_below_to_smallest(_to_smallest(edges).distinct()).distinct(), "components")
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
