"""Connected components with the alternating large-star / small-star rounds of
Kiveris et al. (2014), "Connected Components in MapReduce and Beyond".

Each round is a handful of shuffles (group-by, join, distinct) and the number of
rounds grows with the logarithm of the component size rather than with its
diameter, as plain min-label propagation would.  Hub vertices are handled by
partial aggregation of the minimum and by adaptive skew-join splitting of the
join back to the edges, for which the minimum is stored first: a join that reads an
aggregation's own partitions cannot be split.  No vertex's neighbourhood is ever collected into one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_engine.session import store


def _canonical(pairs: DataFrame) -> DataFrame:
    """Undirected pairs as (a = larger, b = smaller), no self-loops, distinct."""
    return (pairs.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = store(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m")))
    return _canonical(
        both.where(F.col("b") > F.col("a")).join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    # edges are (a = larger, b = smaller): every vertex a sees its smaller neighbours
    smallest = store(edges.groupBy("a").agg(F.min("b").alias("m")))
    joined = edges.join(smallest, "a")
    to_min = joined.select(F.col("b").alias("a"), F.col("m").alias("b"))
    self_to_min = smallest.select("a", F.col("m").alias("b"))
    return _canonical(to_min.unionByName(self_to_min))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int = 64) -> DataFrame:
    """Label every vertex of an edge list with the smallest vertex key in its component.

    Direction, weights, repeats and self-loops do not matter; a vertex that only has
    a self-loop is its own component.  Returns ``(vertex, component)``.
    """
    vertices = edges.select(F.col(src).alias("v")).union(edges.select(F.col(dst).alias("v"))).distinct()
    current = store(_canonical(edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))))
    size = current.count()
    for _ in range(max_rounds):
        nxt = store(_small_star(_large_star(current)))
        nxt_size = nxt.count()
        if nxt_size == size and nxt.join(current, ["a", "b"], "left_anti").isEmpty():
            current = nxt
            break
        current, size = nxt, nxt_size
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # converged: every non-root vertex has exactly one edge, to the smallest key of its component
    roots = current.groupBy("a").agg(F.min("b").alias("component"))
    return (vertices.join(roots, vertices["v"] == roots["a"], "left")
            .select(F.col("v").alias("vertex"), F.coalesce("component", "v").alias("component")))
