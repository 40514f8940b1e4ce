"""Connected components of a link table, by repeated joins.

Each step points every node at the smallest node it knows of ("star contraction"): larger
neighbours of a node are linked to its smallest neighbour, then smaller neighbours likewise.
Chains shorten by more than half with every pair of steps, so the number of steps grows with
the logarithm of the longest chain, and the link table never grows. Only grouped minima and
equi-joins are used; a node with very many links is pre-aggregated and split like any other
skewed join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsmith.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is connected to) for every linked node.

    ``links`` has two columns of one orderable type; direction, repeats and self-links do not
    matter, and links with a null end are ignored. Each step is checkpointed to the shared
    folder, so lineage stays short and lost executors do not restart the job.
    """
    shared_dir(links.sparkSession)
    one, two = (F.col(c) for c in links.columns)
    high_low = [F.greatest(one, two).alias("high"), F.least(one, two).alias("low")]
    edges = links.where(one != two).select(*high_low).distinct().checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        lowest = both.groupBy("high").agg(F.min("low").alias("least")).select(
            F.col("high").alias("node"), F.least("high", "least").alias("least"))
        # Larger neighbours move to the smallest node around them.
        large = both.where("low > high").select(F.col("high").alias("node"), F.col("low").alias("other")).join(
            lowest, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        large = large.where("high != low").distinct().checkpoint()
        # Smaller neighbours, and the node itself, move to the smallest of them.
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(
            least.select("high", F.col("least").alias("low")))
        edges = small.where("high != low").distinct().checkpoint()
        # The links settle once every node points at the root of a star.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("low").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)
