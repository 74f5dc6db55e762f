"""Per-vertex graph statistics that need no iteration: degree, triangles and
neighbour aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience_engine.operators.graph.core import simple_adjacency
from audience_engine.session import store


def weighted_degree(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight") -> DataFrame:
    """Sum of incident weights per vertex: ``(vertex, degree)``.

    Each edge adds its weight to both endpoints, so a self-loop adds twice.
    """
    ends = edges.select(F.col(src).alias("vertex"), F.col(weight).alias("w")).unionByName(
        edges.select(F.col(dst).alias("vertex"), F.col(weight).alias("w")))
    return ends.groupBy("vertex").agg(F.sum("w").alias("degree"))


def triangle_counts(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Triangles through each vertex of the simple undirected graph, zeros included.

    Edges are oriented from lower to higher (degree, key) rank, which bounds every
    vertex's out-degree by about sqrt(2m).  Each triangle is then found exactly once,
    as two out-edges of its lowest-ranked vertex closed by a third oriented edge.
    """
    adj = store(simple_adjacency(edges, src, dst))
    degree = store(adj.groupBy("a").agg(F.count("*").alias("deg")))  # so that a hub's edges can be split in the joins
    ranked = (adj.join(degree.select(F.col("a"), F.col("deg").alias("da")), "a")
              .join(degree.select(F.col("a").alias("b"), F.col("deg").alias("db")), "b"))
    oriented = ranked.where(
        (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    ).select(F.col("a").alias("u"), F.col("b").alias("v"))
    o1 = oriented.select(F.col("u"), F.col("v").alias("x"))
    o2 = oriented.select(F.col("u"), F.col("v").alias("y"))
    wedges = o1.join(o2, "u").where(F.col("x") != F.col("y"))
    closing = oriented.select(F.col("u").alias("x"), F.col("v").alias("y"))
    triangles = wedges.join(closing, ["x", "y"])
    corners = (triangles.select(F.col("u").alias("vertex"))
               .unionByName(triangles.select(F.col("x").alias("vertex")))
               .unionByName(triangles.select(F.col("y").alias("vertex"))))
    counts = corners.groupBy("vertex").agg(F.count("*").alias("triangles"))
    vertices = edges.select(F.col(src).alias("vertex")).union(edges.select(F.col(dst).alias("vertex"))).distinct()
    return vertices.join(counts, "vertex", "left").select(
        "vertex", F.coalesce("triangles", F.lit(0).cast("bigint")).alias("triangles"))


def aggregate_in_neighbors(edges: DataFrame, attributes: DataFrame, predicate,
                           value: str = "attr", src: str = "src", dst: str = "dst",
                           mean_alias: str = "mean_attr") -> DataFrame:
    """Count and mean attribute of in-neighbours whose edge passes ``predicate``.

    ``attributes`` is ``(vertex, attr)``; ``predicate(src_attr, dst_attr)`` builds the
    condition from the two endpoint columns.  Every edge counts, so parallel edges
    count each time.  Vertices with no qualifying in-edge are absent.
    """
    s = attributes.select(F.col("vertex").alias("_s"), F.col(value).alias("src_attr"))
    d = attributes.select(F.col("vertex").alias("_d"), F.col(value).alias("dst_attr"))
    triplets = (edges.select(F.col(src).alias("_s"), F.col(dst).alias("_d"))
                .join(s, "_s").join(d, "_d"))
    cond: Column = predicate(F.col("src_attr"), F.col("dst_attr"))
    return (triplets.where(cond).groupBy(F.col("_d").alias("vertex"))
            .agg(F.count("*").alias("neighbors"), F.avg("src_attr").alias(mean_alias)))
