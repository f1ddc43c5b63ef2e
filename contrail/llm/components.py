"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node but the smallest of its component,
    which names the component.

    ``links`` has two long columns. Every step links each node's neighbours to the
    smallest of them instead, first for the larger and then for the smaller
    neighbours, until each component is a star; the number of steps grows with the
    logarithm of its size. Each step is a checkpoint, so lost executors cost one step.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).where("node != to").distinct().checkpoint()
    state = None
    while True:
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, to))")).first()
        if now == state or not now[0]:
            return edges.withColumnRenamed("to", "component")
        state = now
        both = edges.union(edges.select("to", "node"))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.first("node")).alias("least"))
        edges = both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        least = edges.groupBy("node").agg(F.min("to").alias("least"))
        ends = F.explode(F.array("node", "to"))
        edges = (edges.join(least, "node").select(ends.alias("node"), F.col("least").alias("to"))
                 .where("node != to").distinct().checkpoint())
