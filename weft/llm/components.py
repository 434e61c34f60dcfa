"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_root


def connected_components(links: DataFrame, name: str, member: str = "doc_id") -> DataFrame:
    """(``member``, ``name``): every linked id with the smallest id that links lead to.

    ``links`` has the columns a and b. In every turn each id joins its larger
    neighbours, then its smaller ones, to the smallest of them; a component
    becomes a star around its smallest id after about as many turns as its
    size has bits. Links stay a table; only their count and sum reach the
    caller.
    """
    shared_root(links.sparkSession)
    edges = links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = joined_to_smallest(both, larger=True)
        edges = joined_to_smallest(edges, larger=False).checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if now == state or not now[0]:
            break
        state = now
    return edges.select(F.col("a").alias(member), F.col("b").alias(name)).unionByName(
        edges.select(F.col("b").alias(member), F.col("b").alias(name)).distinct())


def joined_to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Replace each id's links by links to its smallest neighbour or itself.

    ``larger`` moves the neighbours above the id; otherwise all of them, and
    the id itself, when every link leads down from a to b.
    """
    smallest = edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    met = edges.join(smallest, "a")
    if larger:
        moved = met.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = met.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            smallest.select("a", F.col("low").alias("b")))
    return moved.where("a <> b").distinct()
