"""Weight from every vertex to the labels of its neighbours, the step that label propagation
and Louvain repeat many times over the same edges.

The edges are partitioned once and kept, so a repetition moves labels only.  A hub's edges
are dealt to several partitions, and its label is sent to each of them.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_engine.session import store

EDGES_PER_PART = 200_000


class NeighborVotes:
    """Edges ready for voting; ``adjacency`` holds both directions of every edge as ``(a, b, w)``.

    Further columns of ``adjacency`` go along with the edges.
    """

    def __init__(self, adjacency: DataFrame, edges_per_part: int = EDGES_PER_PART):
        more = [c for c in adjacency.columns if c not in ("a", "b", "w")]
        self.hubs = store(adjacency.groupBy("a").agg(F.ceil(F.count("*") / edges_per_part).cast("int").alias("parts")).where("parts > 1"))
        # without hubs, the vertex alone tells the partition
        self.keys = ["a"] if self.hubs.isEmpty() else ["a", "part"]
        part = F.coalesce(F.pmod(F.xxhash64("b"), F.col("parts")), F.lit(0)).cast("int")
        partitions = int(adjacency.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        placed = adjacency.join(self.hubs, "a", "left").withColumn("part", part) if "part" in self.keys else adjacency
        # sorted once, so that a repetition sorts only the labels
        self.edges = (placed.select(*self.keys, "b", "w", *more).repartition(partitions, *self.keys)
                      .sortWithinPartitions(*self.keys).persist(StorageLevel.MEMORY_AND_DISK))

    def labelled(self, labels: DataFrame) -> DataFrame:
        """Every edge with the label of its vertex ``a``, for labels ``(vertex, label)``."""
        if "part" not in self.keys:
            return self.edges.join(labels.select(F.col("vertex").alias("a"), "label"), "a")
        parts = F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)
        sent = labels.join(self.hubs, labels["vertex"] == self.hubs["a"], "left").select(
            F.col("vertex").alias("a"), "label", F.explode(parts).alias("part"))
        return self.edges.join(sent, self.keys)

    def __call__(self, labels: DataFrame) -> DataFrame:
        """``(vertex, label, w)`` for labels ``(vertex, label)``; votes are added up before they are exchanged."""
        return self.labelled(labels).groupBy(F.col("b").alias("vertex"), "label").agg(F.sum("w").alias("w"))

    def close(self) -> None:
        self.edges.unpersist()
