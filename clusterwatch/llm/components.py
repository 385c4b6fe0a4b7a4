"""Connected components of a graph whose links lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterwatch.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``links`` (``a``, ``b``; longs), component being its smallest node.

    Each round, every cluster joins its smallest neighbour, chains of such
    joins are shortened by pointer jumping, and the links are rewritten between
    the clusters that remain.  Few rounds are needed, as each
    cluster with a smaller neighbour goes.
    Links may repeat, run either way or lead from a node to itself.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = stored(both.where("a <> b").distinct(), "links")
    nodes = stored(both.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct(), "nodes")
    while not edges.isEmpty():
        target = edges.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("to"))
        while True:  # a chain of n joins takes log n jumps
            target = stored(target, "targets")
            onward = target.select(F.col("a").alias("to"), F.col("to").alias("next"))
            jumped = target.join(onward, "to").select("a", "to", "next")
            if jumped.where("to <> next").isEmpty():
                break
            target = jumped.select("a", F.col("next").alias("to"))
        start, end = target.withColumnsRenamed({"to": "from"}), target.select(F.col("a").alias("b"), "to")
        edges = stored(edges.join(start, "a").join(end, "b").where("from <> to")
                       .select(F.col("from").alias("a"), F.col("to").alias("b")).distinct(), "links")
        nodes = stored(nodes.join(target.withColumnRenamed("a", "component"), "component", "left")
                       .select("node", F.coalesce("to", "component").alias("component")), "nodes")
    return nodes
