"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crownlens.sources.sinks import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` holds pairs of comparable ids. Rounds alternate between hanging a
    node's larger neighbours on its smallest neighbour and hanging its smaller
    neighbours there, until every component is a star around its smallest
    node. The table of links never grows, and each round is written to the
    shared folder. Rows with a null end and links of a node to itself add
    nothing. Returns ``node, component``, one row for each linked node.
    """
    edges = stored(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
        .distinct(),
        "links",
    )
    before = None
    while True:
        # Each node's larger neighbours go to the smallest of its neighbourhood.
        both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.filter(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Each node's smaller neighbours, and itself, go to the smallest of them.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        edges = stored(small.distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
