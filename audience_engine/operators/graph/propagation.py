"""Weighted label propagation and its oscillation-cancelling vote.

A round is synchronous: every vertex with neighbours takes the label with the
largest total edge weight among its neighbours' current labels (its own label has
no vote; ties go to the largest label); an isolated vertex keeps its label.

Each round is one join of the static adjacency with the label state and two
aggregations with map-side partial sums, so a hub vertex receives at most one
partial row per (task, label) rather than one row per neighbour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_engine.operators.graph.core import undirected_pairs
from audience_engine.operators.graph.votes import EDGES_PER_PART, NeighborVotes
from audience_engine.session import materialize, store


def weighted_adjacency(edges: DataFrame, src: str = "src", dst: str = "dst",
                       weight: str = "weight") -> DataFrame:
    """Both directions of every edge with weights summed over parallel and reversed edges."""
    pairs = undirected_pairs(edges, src, dst, weight).where(F.col("a") != F.col("b"))
    return pairs.groupBy("a", "b").agg(F.sum("w").alias("w"))


def _round(votes: NeighborVotes, labels: DataFrame, isolated: DataFrame) -> DataFrame:
    best = votes(labels).groupBy("vertex").agg(F.max(F.struct("w", "label")).alias("top"))
    return best.select("vertex", F.col("top.label").alias("label")).unionByName(isolated)


def propagation_rounds(edges: DataFrame, rounds: int, keep_from: int | None = None,
                       src: str = "src", dst: str = "dst", weight: str = "weight", edges_per_part: int = EDGES_PER_PART) -> DataFrame:
    """Labels after each round from ``keep_from`` (default: the last) to ``rounds``.

    Returns ``(round, vertex, label)``; round 0 is the initial labelling by key.
    """
    keep_from = rounds if keep_from is None else keep_from
    adj = store(weighted_adjacency(edges, src, dst, weight))
    votes = NeighborVotes(adj, edges_per_part)
    vertices = (edges.select(F.col(src).alias("vertex")).union(edges.select(F.col(dst).alias("vertex")))
                .distinct())
    isolated = materialize(vertices.join(adj.select(F.col("a").alias("vertex")).distinct(), "vertex", "left_anti")
                           .select("vertex", F.col("vertex").alias("label")))
    labels = materialize(vertices.select("vertex", F.col("vertex").alias("label")))
    kept = [labels.select(F.lit(0).alias("round"), "vertex", "label")] if keep_from <= 0 else []
    for r in range(1, rounds + 1):
        labels = materialize(_round(votes, labels, isolated))
        if r >= keep_from:
            kept.append(labels.select(F.lit(r).alias("round"), "vertex", "label"))
    votes.close()
    out = kept[0]
    for part in kept[1:]:
        out = out.unionByName(part)
    return out


def label_propagation(edges: DataFrame, rounds: int, **cols) -> DataFrame:
    """Labels ``(vertex, label)`` after ``rounds`` synchronous rounds."""
    return propagation_rounds(edges, rounds, rounds, **cols).select("vertex", "label")


def stable_label_propagation(edges: DataFrame, steps: int = 20, window: int = 4, **cols) -> DataFrame:
    """Most frequent label over rounds ``steps`` .. ``steps + window - 1``; ties go to the largest label.

    Bipartite parts of a graph flip between two labels every round under the
    synchronous rule, so a vote over consecutive rounds gives a stable answer.
    """
    history = propagation_rounds(edges, steps + window - 1, steps, **cols)
    counts = history.groupBy("vertex", "label").agg(F.count("*").alias("n"))
    return counts.groupBy("vertex").agg(F.max(F.struct("n", "label")).alias("top")).select(
        "vertex", F.col("top.label").alias("label"))
