"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.sources.tables import stage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots: root is the smallest node that it can reach.

    ``links`` has two columns of node numbers; direction, repeats and self-links do not matter.
    Alternates two steps until nothing changes: every link's larger end moves to the smallest
    neighbour of its smaller end, then every smaller neighbour of a node is linked to the smallest
    of them. Both keep components intact and shorten chains quickly. Each round is written to the
    shared folder, so a lost executor costs one round at most.
    """
    a, b = links.columns
    links = stage(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                  .where("node <> root").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return links
        before = state
        lowest = (links.union(links.select("root", "node")).groupBy(F.col("node").alias("root"))
                  .agg(F.min(F.least("node", "root")).alias("low")))
        moved = links.join(lowest, "root").select("node", F.col("low").alias("root")).distinct()
        lowest = moved.groupBy("node").agg(F.min("root").alias("low"))
        linked = moved.join(lowest, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        links = stage(linked.union(lowest).where("node <> root").distinct(), "links")
