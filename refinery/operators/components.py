"""Connected components of a graph given as a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.sources.files import stored


def connected_components(edges: DataFrame, u: str = "u", v: str = "v") -> DataFrame:
    """The component of every node that has an edge: columns ``node`` and ``root``.

    ``root`` is the smallest node of the component. Rounds alternate between
    linking every node's larger neighbours to the node's smallest neighbour
    and linking every node's smaller neighbours to it, until each component
    is a star around its smallest node. Neighbourhoods are only ever reduced
    to their minimum, which is merged inside each task, so a node with very
    many neighbours needs no task of its own. Every round is written to the
    shared folder. NULL nodes and self-links are ignored; an empty edge list
    gives an empty result.
    """
    pairs = edges.select(F.greatest(u, v).alias("a"), F.least(u, v).alias("b"))
    pairs = stored(pairs.where("a > b").distinct(), "links")
    while not _all_stars(pairs):
        # Large star: link the larger neighbours of each node to its smallest neighbour.
        both = pairs.select("a", "b").union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        # Small star: link each node and its smaller neighbours to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        ends = F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))
        small = large.join(least, "a").select(F.explode(ends).alias("e")).select("e.a", "e.b")
        pairs = stored(small.where("a > b").distinct(), "links")
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def _all_stars(pairs: DataFrame) -> bool:
    """Whether every node ``a`` has one link and no ``b`` has a link of its own."""
    ends = pairs.select(F.col("a").alias("node"), F.lit(1).alias("links"), F.lit(0).alias("centre")).union(
        pairs.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("links").alias("links"), F.max("centre").alias("centre"))
    return nodes.where((F.col("links") > 1) | (F.col("links") > 0) & (F.col("centre") > 0)).isEmpty()
