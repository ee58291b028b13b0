"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node it can reach: ``node``, ``component``.

    links has the columns ``a`` and ``b``; repeats, self-links and either direction
    are fine. Each pass points every node to its smallest neighbour and contracts
    the links to those neighbours, which at least halves the nodes that are left.
    The pointers are then followed back from the last pass to the first. A node
    with many links meets only in sums and in joins that Spark can split.
    """
    links = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    links = stored(links.distinct())
    passes: list[DataFrame] = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        to = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to"))
        to = stored(to.select("node", F.least("node", "to").alias("to")))
        passes.append(to)
        links = stored(
            links.join(to, F.col("a") == F.col("node")).select(F.col("to").alias("a"), "b")
            .join(to, F.col("b") == F.col("node")).select("a", F.col("to").alias("b"))
            .where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
        )
    if not passes:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = passes.pop().withColumnRenamed("to", "component")
    while passes:
        later = found.withColumnRenamed("node", "to")
        found = passes.pop().join(later, "to", "left").select("node", F.coalesce("component", "to").alias("component"))
    return found
