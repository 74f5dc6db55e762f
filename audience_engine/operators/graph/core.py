"""Graphs as DataFrames.

A graph is an edge DataFrame ``(src, dst[, relation][, weight])`` plus, when
needed, a vertex DataFrame ``(vertex, type, value)``.  Vertex keys of the link
graphs are ``'<type>:<value>'`` strings, so equal strings of different types stay
different vertices and the key itself carries the type.  Binary string order in
Spark equals code-point order, which is the order the "smallest key" rules use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def vertex_key(type_: str | Column, value: str | Column) -> Column:
    t = F.lit(type_) if isinstance(type_, str) else type_
    v = F.col(value) if isinstance(value, str) else value
    return F.concat(t, F.lit(":"), v)


def key_type(key: str | Column) -> Column:
    """The part of a vertex key before the first ':'."""
    k = F.col(key) if isinstance(key, str) else key
    return F.substring_index(k, ":", 1)


def key_value(key: str | Column) -> Column:
    """The part of a vertex key after the first ':'."""
    k = F.col(key) if isinstance(key, str) else key
    return F.substr(k, F.instr(k, ":") + 1)


def link_edges(links: DataFrame, kinds: Sequence[str] | None = None, account_col: str = "uid",
               kind_col: str = "kind", value_col: str = "value", count_col: str | None = "cnt",
               min_count: int | None = None, account_type: str = "uid") -> DataFrame:
    """Typed, weighted account-identifier edges from a link table.

    Rows with a null or empty account or value are ignored.  Each distinct
    ``(account, kind, value)`` becomes one edge ``uid:<account> -> <kind>:<value>``
    whose weight sums the link counts (a null count counts 1, unless ``min_count``
    is given, in which case rows with a null count or a count below it are ignored).
    """
    rows = links.where(
        F.col(account_col).isNotNull() & (F.col(account_col) != "")
        & F.col(value_col).isNotNull() & (F.col(value_col) != "")
    )
    if kinds is not None:
        rows = rows.where(F.col(kind_col).isin(list(kinds)))
    if count_col is None:
        weight = F.lit(1).cast("bigint")
    elif min_count is not None:
        rows = rows.where(F.col(count_col).isNotNull() & (F.col(count_col) >= min_count))
        weight = F.col(count_col).cast("bigint")
    else:
        weight = F.coalesce(F.col(count_col).cast("bigint"), F.lit(1).cast("bigint"))
    return (
        rows.select(
            vertex_key(account_type, account_col).alias("src"),
            F.col(kind_col).alias("relation"),
            vertex_key(F.col(kind_col), value_col).alias("dst"),
            weight.alias("weight"),
        )
        .groupBy("src", "relation", "dst")
        .agg(F.sum("weight").alias("weight"))
    )


def edge_vertices(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct vertex keys of an edge list, with type and raw value split out."""
    keys = edges.select(F.col(src).alias("key")).union(edges.select(F.col(dst).alias("key"))).distinct()
    return keys.select("key", key_type("key").alias("type"), key_value("key").alias("value"))


def undirected_pairs(edges: DataFrame, src: str = "src", dst: str = "dst",
                     weight: str | None = None) -> DataFrame:
    """Both directions of every edge: ``(a, b[, w])``; self-loops appear once per direction."""
    cols_fwd = [F.col(src).alias("a"), F.col(dst).alias("b")]
    cols_rev = [F.col(dst).alias("a"), F.col(src).alias("b")]
    if weight is not None:
        cols_fwd.append(F.col(weight).alias("w"))
        cols_rev.append(F.col(weight).alias("w"))
    return edges.select(*cols_fwd).unionByName(edges.select(*cols_rev))


def simple_adjacency(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct neighbour pairs ``(a, b)`` of the undirected simple graph (no self-loops)."""
    return undirected_pairs(edges, src, dst).where(F.col("a") != F.col("b")).distinct()


def merge_parallel_edges(edges: DataFrame, src: str = "src", dst: str = "dst",
                         weight: str = "weight") -> DataFrame:
    """Sum the weights of edges with the same (src, dst); direction is kept."""
    return edges.groupBy(F.col(src).alias("src"), F.col(dst).alias("dst")).agg(
        F.sum(weight).alias("weight"))


def undirected_weights(edges: DataFrame, src: str = "src", dst: str = "dst",
                       weight: str = "weight") -> DataFrame:
    """Weights summed over parallel and reversed edges, as ``(src = low, dst = high, weight)``."""
    return edges.groupBy(
        F.least(src, dst).alias("src"), F.greatest(src, dst).alias("dst")
    ).agg(F.sum(weight).alias("weight"))
