"""Connected components of links between documents, for graphs of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is its smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours are linked to its
    smallest one, then every node's smaller neighbours are. Both are aggregations and joins, so a
    node with very many links is never gathered in one place; each round is cut off in the shared
    checkpoint folder. NULLs and links of a node to itself are ignored.
    """
    edges = links.filter("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    edges, before = edges.checkpoint(), None
    while True:
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(edges.select("low", "high"))
        least = both.groupBy("node").agg(F.least(F.min("other"), "node").alias("low"))
        large = both.filter("other > node").join(least, "node").select(F.col("other").alias("high"), "low").distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high")
        small = small.select(F.explode(F.array(F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("e"))
        edges = small.select("e.high", "e.low").filter("high != low").distinct().checkpoint()
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("low").alias("node")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots.select("node", F.col("node").alias("component")))
