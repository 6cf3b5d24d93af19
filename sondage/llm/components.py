"""Connected components of a table of links, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondage.llm.working_tables import keep


def _hang(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Tie the neighbours of each node to the node's smallest neighbour.

    With ``both_ways`` the larger neighbours are moved, otherwise the smaller ones and the node.
    """
    near = edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
    if both_ways:
        near = near.unionByName(edges.select(F.col("low").alias("node"), F.col("high").alias("other")))
    least = near.groupBy("node").agg(F.min("other").alias("top"))
    if both_ways:
        moved = near.join(least.withColumn("top", F.least("node", "top")), "node").where("other > node")
    else:
        moved = near.join(least, "node").select("top", "other").unionByName(
            least.select("top", F.col("node").alias("other"))
        )
    return moved.where("top < other").select(F.col("top").alias("low"), F.col("other").alias("high")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every linked id, ``component`` being the smallest id it can reach.

    ``links`` has columns ``low`` and ``high`` with ``low < high``. Each pass moves every link
    towards the smallest id nearby until all ids hang on their component's smallest one; the number
    of passes grows with the logarithm of the longest chain. Minimums are aggregated before they
    are shuffled, so an id with very many links does not fill a task.
    """
    edges = links.select("low", "high").distinct()
    while True:
        edges = keep(_hang(_hang(edges, True), False), "components")
        ends = edges.select(F.col("low").alias("id"), F.lit(0).alias("above")).unionByName(
            edges.select(F.col("high").alias("id"), F.lit(1).alias("above"))
        )
        # done when every id either has others hanging on it or hangs on one itself
        unsettled = ends.groupBy("id").agg(F.sum("above").alias("above"), F.min("above").alias("least"))
        if unsettled.where("above > 1 or (above = 1 and least = 0)").isEmpty():
            return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).unionByName(
                edges.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
            )
