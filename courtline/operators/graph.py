"""Connected components of an undirected graph given as an edge table.

Label propagation with pointer jumping, all as DataFrame joins and
aggregates: every node starts with the smallest id among itself and its
neighbours; each round a node takes the smallest label held around it, then
jumps to its label's label.  Rounds end when no node finds a smaller label
around it (whether one did is all that reaches the driver).
Each round's labels are written to the session's checkpoint folder,
which cuts the lineage so a lost executor recomputes one round, not the
whole loop; the labels of the round before are then deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.session import discard, stored


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component, size)``: component is the smallest node id reachable, size its node count.

    ``edges`` holds one row per edge (either direction); self loops only
    add their node.  Node ids compare in code-point order.
    """
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter(F.col("a").isNotNull() & F.col("b").isNotNull())
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    adjacency = stored(both.filter(F.col("a") != F.col("b")).distinct())
    alone = pairs.filter(F.col("a") == F.col("b"))
    labels = stored(adjacency.union(alone).groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("label")))

    while True:
        offered = adjacency.join(labels.withColumnRenamed("node", "a"), "a").select(F.col("b").alias("node"), "label", F.lit(None).alias("old"))
        spread_min = stored(
            labels.withColumn("old", F.col("label")).unionByName(offered).groupBy("node").agg(F.min("label").alias("label"), F.max("old").alias("old"))
        )
        if spread_min.filter(F.col("label") != F.col("old")).isEmpty():
            discard(spread_min, adjacency)
            break
        # Pointer jumping: take the label held by the node named by the current label.
        targets = spread_min.select(F.col("node").alias("_target"), F.col("label").alias("_target_label"))
        jumped = stored(
            spread_min.join(targets, F.col("label") == F.col("_target"), "left")
            .select("node", F.least(F.col("label"), F.coalesce(F.col("_target_label"), F.col("label"))).alias("label"))
        )
        discard(labels, spread_min)
        labels = jumped

    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("node", F.col("label").alias("component"), "size")
