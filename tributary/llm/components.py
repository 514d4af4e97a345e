"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.corpus import written


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node with a link to another; root is the component's smallest node.

    ``links`` has the columns ``a`` and ``b``.  Each round first hangs a node's
    larger neighbours on its smallest one, then its smaller neighbours, until
    every component is a star; rounds grow with the logarithm of the longest
    path.  Each round is a pair of grouped minima and joins on the nodes, written
    to the shared folder, so no component is ever gathered in one place.
    """
    links = written(_ordered(links.select("a", "b")), "links")
    before = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _ordered(_hung_on_least(both, F.col("b") > F.col("a")))
        links = written(_ordered(_hung_on_least(links, F.lit(True))), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from its larger end ``a`` to its smaller end ``b``."""
    return (
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _hung_on_least(links: DataFrame, moved) -> DataFrame:
    """Link each neighbour ``b`` that ``moved`` picks, and ``a`` itself, to the least of ``a`` and its neighbours."""
    least = links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    hung = links.where(moved).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return hung.unionAll(least.select("a", F.col("least").alias("b")))
