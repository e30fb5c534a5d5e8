"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.session import checkpoint


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b): component is the smallest node that it is connected to.

    Alternating large-star and small-star steps: each links a node's neighbours to
    the smallest of them, until every component is a star. Each step moves at most
    as many links as there are, whatever the size of a component, and the number of
    steps grows with the logarithm of the longest path.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    links, before = checkpoint(links), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _to_smallest(both).where("a > b").distinct()
        links = checkpoint(_to_smallest(links, keep_centre=True).where("a > b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _to_smallest(links: DataFrame, keep_centre: bool = False) -> DataFrame:
    """Link each node's neighbours (only the larger ones without ``keep_centre``) to the smallest of the node and them."""
    centre = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    out = links.join(centre, "a")
    if keep_centre:
        return out.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(centre.select("a", F.col("least").alias("b")))
    return out.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
