"""Connected components of a link table, as repeated joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import materialize


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node of its component.

    ``links`` holds undirected links (a, b) of longs; nulls and loops are ignored.  Returns
    (node, component).  Each round points every neighbour of a node at the smallest node the
    node knows, first the larger neighbours, then the smaller ones, until only stars are left:
    a few rounds even for long chains.  Every round is written to shared storage, so a lost
    executor costs one round at most.
    """
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "links",
    )
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(smaller.union(lowest).distinct(), "links")
        rows, nodes = edges.agg(F.count("*"), F.countDistinct("u")).first()
        if rows == nodes and not edges.join(edges.select(F.col("u").alias("v")), "v", "left_semi").take(1):
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct()
    )
