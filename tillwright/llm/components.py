"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillwright.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """From links ``(a, b)`` to ``(node, component)``, the smallest node reachable from each
    node; nodes without a link to another node are left out.

    Alternates two steps until nothing changes: every node points its larger neighbours at
    its smallest one, then its smaller neighbours. The graph turns into stars round the
    smallest nodes after about log(n) rounds, and never gets more links than it had. Minima
    are pre-aggregated before the shuffle, so a node with very many links costs no task
    more than others; each round is written to shared storage.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        moved = larger.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        after = Observation()
        edges = materialize(
            moved.unionByName(least.withColumnRenamed("m", "v"))
            .distinct()
            .observe(after, F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("sum")),
            "links",
        )
        if after.get == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        state = after.get
