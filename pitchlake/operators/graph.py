"""Connected components of an undirected graph held as DataFrames.

Min-label propagation with pointer jumping: each round every node takes the
smallest label among itself, its neighbours and its label's own label. A
round is two joins and one aggregation, all partitioned by node id, and
the number of rounds grows with the graph's diameter only logarithmically
thanks to the jump. Each round's labels are written as a Parquet table in the
session's shared folder: a lost executor never replays earlier rounds, the
plan stays small, and the next round reads small labels in a few tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.sources.lake import stored


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """(v, label): label is the smallest node id of v's component.

    ``nodes`` has a column ``v``; ``edges`` has ``src`` and ``dst`` (either
    direction). Isolated nodes form their own component. Rounds continue
    until no label changes; ``max_rounds`` only guards against a runaway
    job and raises rather than return unfinished labels.
    """
    e = stored(
        edges.select("src", "dst")
        .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )
    labels = stored(nodes.select("v", F.col("v").alias("label")).distinct())
    for _ in range(max_rounds):
        from_neighbours = e.join(labels, e["src"] == labels["v"]).select(
            e["dst"].alias("v"), labels["label"]
        )
        jumped = labels.alias("a").join(labels.alias("b"), F.col("a.label") == F.col("b.v")).select(
            F.col("a.v").alias("v"), F.col("b.label").alias("label")
        )
        new = stored(
            labels.withColumn("old", F.col("label"))
            .unionByName(from_neighbours.unionByName(jumped), allowMissingColumns=True)
            .groupBy("v").agg(F.min("label").alias("label"), F.max("old").alias("old"))
        )
        labels = new.select("v", "label")
        if new.where("label <> old").isEmpty():
            return labels
    raise RuntimeError(f"connected components did not settle in {max_rounds} rounds")
