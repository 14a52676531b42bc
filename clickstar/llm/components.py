"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.sources.store import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: (node, component).

    `edges` has two columns of longs; nodes without a link to another node are
    left out.  Each round first links a node's larger neighbours to its
    smallest one and then does the same for its smaller neighbours, which
    turns every component into a star around its smallest node in a number of
    rounds that grows with the logarithm of its size.  A node with very many
    neighbours costs one partial minimum in each task, and a join that Spark
    can split.
    """
    a, b = edges.columns
    pairs = (
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct()
    )
    pairs, before = materialize(pairs, "links"), None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                pairs.select("low", "low").distinct()
            )
        before = state
        near = pairs.select(F.col("high").alias("node"), F.col("low").alias("other")).union(pairs.select("low", "high"))
        least = near.groupBy("node").agg(F.min("other").alias("least"))
        large = (
            near.join(least, "node")
            .where("other > node")
            .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
            .distinct()
        )
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").where("low != least").select("low", "least").union(least).distinct()
        pairs = materialize(small.toDF("high", "low"), "links")
