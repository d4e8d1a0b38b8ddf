"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from courtside.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of the links (columns a, b) can reach: columns node, component.

    Alternates two steps until nothing changes: link each node's larger neighbours to
    its smallest one, then its smaller neighbours.  A node's links shrink to one, so a
    node with very many links only costs the first, pre-aggregated minimum.  A link of
    a node with itself or a NULL end is ignored; nodes without links are not listed.
    """
    both = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    links = stored(both.distinct())
    while True:
        before = _state(links)
        links = _to_smallest(links.union(links.select("b", "a")), larger=True)
        links = stored(_to_smallest(links, larger=False))
        if _state(links) == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Replaces links (a, b) by links of b to the smallest of a and its neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = links.join(least, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.union(least.where("least < a"))
    else:
        moved = moved.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
    return moved.where("a > b").distinct()


def _state(links: DataFrame) -> tuple:
    """Changes whenever the set of links does."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
