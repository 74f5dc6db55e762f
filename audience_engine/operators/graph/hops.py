"""Multi-hop neighbourhoods by breadth-first search over DataFrames.

The search keeps one frontier per distance: for every node, the sources that reach it
there.  In an undirected graph a neighbour of a node at distance d lies at distance d-1, d
or d+1, so the next frontier is the neighbours of the current one minus the previous
two frontiers: no ever-growing "visited" table is joined each round, and every
pair appears at its shortest distance only.

Sources are numbered in order of their keys, and 64 of them share one row as the bits of a
number.  Where many sources reach the same nodes, this takes a fraction of the rows that
pairs would take; where few do, it takes no more.

The adjacency is stored once before the first hop.  Spark then joins it from files, where
it can split the neighbours of a hub over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_engine.operators.relational import build_id_index
from audience_engine.session import store


def reached_from(adjacency: DataFrame, sources: DataFrame, max_hops: int) -> tuple[list[DataFrame], DataFrame]:
    """The search with its sources still packed: ``(frontiers, blocks)``.

    The frontier of each distance 1..max_hops is ``(node, block, members)``, where bit i of
    ``members`` stands for the i-th of the block's ``keys`` in ``blocks``, ``(block, keys)``.
    """
    adj = store(adjacency.select("a", "b").where(F.col("a") != F.col("b")).distinct())
    numbered = store(build_id_index(sources, "source", check_int=False)
                     .selectExpr("source AS node", "id div 64 AS block", "CAST(id % 64 AS INT) AS place"))
    blocks = store(numbered.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("place", "node"))).alias("keys"))
                   .select("block", F.col("keys.node").alias("keys")))
    previous, frontier = None, numbered.selectExpr("node", "block", "shiftleft(1L, place) AS members")
    frontiers = []
    for _ in range(max_hops):
        step = (frontier.join(adj, frontier["node"] == adj["a"]).groupBy(F.col("b").alias("node"), "block")
                .agg(F.bit_or("members").alias("members")))
        for seen in (frontier, previous):
            if seen is not None:
                step = (step.join(seen.withColumnRenamed("members", "seen"), ["node", "block"], "left")
                        .selectExpr("node", "block", "members & ~coalesce(seen, 0L) AS members").where("members <> 0"))
        previous, frontier = frontier, store(step)
        frontiers.append(frontier)
    return frontiers, blocks


def member_keys(frontier: DataFrame, blocks: DataFrame) -> DataFrame:
    """``(node, block, keys)``: the frontier with its sources' keys, in ascending order."""
    return frontier.join(blocks, "block").selectExpr("node", "block", "filter(keys, (k, i) -> getbit(members, i) = 1) AS keys")


def hop_distances(adjacency: DataFrame, sources: DataFrame, max_hops: int) -> DataFrame:
    """Shortest distances 1..max_hops from every source: ``(source, target, distance)``.

    ``adjacency`` holds both directions of every undirected edge as ``(a, b)``;
    ``sources`` has one column ``source`` with vertex keys.
    """
    frontiers, blocks = reached_from(adjacency, sources, max_hops)
    levels = [member_keys(frontier, blocks).select(F.explode("keys").alias("source"), F.col("node").alias("target"), F.lit(distance).alias("distance"))
              for distance, frontier in enumerate(frontiers, 1)]
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out


def hop_neighbors(adjacency: DataFrame, sources: DataFrame, min_hops: int, max_hops: int) -> DataFrame:
    """Pairs ``(source, target)`` whose shortest distance lies in [min_hops, max_hops]."""
    dist = hop_distances(adjacency, sources, max_hops)
    return dist.where(F.col("distance") >= min_hops).select("source", "target")


def exact_hop_neighbors(adjacency: DataFrame, vertices: DataFrame, n: int) -> DataFrame:
    """All ordered pairs of vertices exactly ``n`` hops apart; ``vertices`` has column ``source``."""
    dist = hop_distances(adjacency, vertices, n)
    return dist.where(F.col("distance") == n).select("source", "target")
