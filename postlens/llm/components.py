"""Connected components of a table of links, by alternating star operations.

Every round rewires each node to the smallest node it knows, first among its
larger neighbours, then among its smaller ones. Components of any shape shrink
to stars in a number of rounds that grows with the logarithm of their size. All
steps are joins and partial aggregates, so a node with very many links is
spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.shared import stored


def _smallest(links: DataFrame) -> DataFrame:
    """Per node ``a``, the smallest of itself and its neighbours."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))


def _rewired(links: DataFrame) -> DataFrame:
    """Link every neighbour to the smallest node of the neighbourhood."""
    return links.join(_smallest(links), "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node; the component is its smallest node.

    ``links`` has columns ``a`` and ``b`` of one ordered type. Self-links and
    repeated links are allowed; links with a null end are ignored. No links give
    an empty result.
    """
    flipped = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    edges = stored(links.select("a", "b").where("a > b").union(flipped.where("a > b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _rewired(both).where("a > b").distinct()
        small = _rewired(large).union(_smallest(large).select("a", F.col("m").alias("b")))
        edges = stored(small.where("a > b").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
