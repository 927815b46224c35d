"""Connected components of an undirected graph held as DataFrames.

Every link is turned, in alternating steps, towards the least node its ends
know of: first each node hands that node to its greater neighbours, then to
its lesser ones.  Components keep their nodes throughout and shrink to stars
around their least node.  Each pair of steps at least halves the length of a
chain, so rounds grow with the logarithm of the longest path, and the number
of links never grows.  Links are checkpointed to shared storage after each
round to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callrecon.sources.lake import reliable_checkpoint


def connected_components(
    nodes: DataFrame,
    links: DataFrame,
    node: str = "node",
    src: str = "src",
    dst: str = "dst",
) -> DataFrame:
    """One row per node: ``node``, ``cluster`` (least node of its component), ``size``.

    ``links`` are undirected; nodes appearing only in links are included.
    Node values compare in their natural order.
    """
    ends = links.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    known = nodes.select(F.col(node).alias("v")).union(ends.select("a")).union(ends.select("b")).distinct()
    stars = least_node_stars(ends).withColumnRenamed("a", "__of")
    labels = known.join(stars, F.col("v") == F.col("__of"), "left").select("v", F.coalesce("b", "v").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    out = labels.join(sizes, "label")
    return out.select(F.col("v").alias(node), F.col("label").alias("cluster"), F.col("size").cast("bigint"))


def least_node_stars(links: DataFrame) -> DataFrame:
    """(a, b) for every node ``a`` that is not the least of its component ``b``."""
    downward = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = reliable_checkpoint(links.where("a <> b").select(*downward).distinct())
    before = None
    while (state := _state(links)) != before:
        before = state
        links = reliable_checkpoint(_to_lesser(_to_greater(links)))
    return links


def _to_greater(links: DataFrame) -> DataFrame:
    """Each node's greater neighbours linked to the least node it knows."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy(F.col("a").alias("at")).agg(F.min("b").alias("least"))
    # A link (a, b) has a > b: b hands on the least of its neighbours and itself.
    handed = links.join(least, links["b"] == least["at"])
    return handed.select("a", F.least("b", "least").alias("b")).distinct()


def _to_lesser(links: DataFrame) -> DataFrame:
    """Each node and its lesser neighbours linked to the least of them."""
    least = links.groupBy(F.col("a").alias("at")).agg(F.min("b").alias("least"))
    handed = links.join(least, links["a"] == least["at"])
    lesser = handed.where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return lesser.union(least.select("at", "least")).distinct()


def _state(links: DataFrame) -> tuple:
    """Count and checksum of the links; equal links have equal states."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
