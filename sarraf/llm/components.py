"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sarraf.plans import tables


def _link_to_least(links: DataFrame, least: DataFrame, keep: F.Column) -> DataFrame:
    """Point the kept neighbours of every node at the least node next to it."""
    return links.join(least, "a").filter(keep).select(F.col("b").alias("a"), F.col("least").alias("b"))


def _round(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step (Kiveris et al., "Connected Components in MapReduce and Beyond")."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    large = _link_to_least(both, least, F.col("b") > F.col("a")).filter("a <> b").distinct()
    # large-star links every node to a smaller one, so `a` is the greater end here.
    least = large.groupBy("a").agg(F.min("b").alias("least"))
    small = _link_to_least(large, least, F.col("b") != F.col("least"))
    return small.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (a, b) to the least node it can reach: (node, component).

    The number of rounds grows with the logarithm of the graph's size.  Each
    round shuffles links, never whole components, and its table is written,
    so a lost executor repeats one round at most.  Null ends and links of a
    node to itself are ignored; a least node maps to itself.
    """
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        links = tables.stage(links, "component_links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before, links = now, _round(links)
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
