"""Connected components of a link table, without holding any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantline.operators import networks


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``, both long.

    ``component`` is the smallest node reachable. Links may repeat and point
    either way; links with a NULL side are ignored and a link of a node with
    itself yields that node alone. No links give no rows. Every round is
    written to the checkpoint folder, so a lost executor costs one round at
    most, and the links of a node with very many are joined where they are.
    """
    links = links.where("a IS NOT NULL AND b IS NOT NULL").select(F.col("a").cast("long"), F.col("b").cast("long"))
    alone = links.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    found = networks.connected_components(links).union(alone)
    return found.groupBy("node").agg(F.min("component").alias("component"))
