"""Connected components of a distributed graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.llm.text import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node, where root is the smallest node it can reach.

    ``links`` has two columns of node numbers; direction, repeats and self-links do not matter.
    Alternates two steps until nothing changes: every link's larger end moves to the smallest
    neighbour of its smaller end, then every smaller neighbour of a node is linked to the smallest
    of them. Each step keeps components intact and flattens chains quickly. All state stays in
    Spark; checkpoints cut the lineage, so a lost executor costs one round.
    """
    a, b = links.columns
    links = checkpointed(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .filter("node <> root").distinct()
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return links
        before = state
        lowest = (
            links.union(links.select("root", "node"))
            .groupBy(F.col("node").alias("root"))
            .agg(F.min(F.least("node", "root")).alias("low"))
        )
        links = links.join(lowest, "root").select("node", F.col("low").alias("root")).distinct()
        lowest = links.groupBy("node").agg(F.min("root").alias("low"))
        links = checkpointed(
            links.join(lowest, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
            .union(lowest)
            .filter("node <> root").distinct()
        )
