"""Louvain community detection (Blondel et al., 2008) on weighted undirected graphs.

State per vertex: ``community``, ``k`` (weighted degree plus internal weight) and
``internal`` (twice the weight of edges folded into the vertex, self-loops
included).  ``M`` is the sum of all ``k``.

A *pass* finds, for every vertex at once, the neighbouring community with the best
modularity gain ``w(v, c) - k(v) * tot'(c) / M``, where ``tot'`` leaves the vertex
itself out of its own community.  Gains are compared exactly as whole numbers
``gain * M``, in 64 bits where they fit and as ``DECIMAL(38, 0)`` where they may not.  Ties
go to the larger community id.

Moves made together can undo each other, so a pass lets each community either give or
take vertices.  Two moves that share a community then cost at most ``k(u) * k(v) / M``
beside their own gains.  The moves are put in a random order, and each is made if it gains
more than it could lose to those before it.  So modularity rises with every pass, and
a large community takes many vertices at a time.  A level ends when no vertex can gain
by a move.  Its communities are then contracted into vertices and the next level starts,
as long as modularity still rises by more than ``min_gain``.

Every pass is a few joins and partially aggregated group-bys.  The edges of a level are
partitioned and sorted once, and the vertex state is stored each pass.  The graph of every level
can be stored as the level ends, so that an interrupted run goes on from there.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from audience_engine.operators.graph.core import undirected_weights
from audience_engine.operators.graph.votes import NeighborVotes
from audience_engine.session import materialize, store
from audience_engine.sources.sinks import overwrite_partition, path_exists

_D = "decimal(38,0)"


def _adjacency(edges: DataFrame) -> DataFrame:
    """Both directions of the non-loop edges: ``(a, b, w)``."""
    merged = undirected_weights(edges).where(F.col("src") != F.col("dst"))
    return merged.select(F.col("src").alias("a"), F.col("dst").alias("b"), "weight").unionByName(
        merged.select(F.col("dst").alias("a"), F.col("src").alias("b"), "weight")).withColumnRenamed("weight", "w")


def initial_state(edges: DataFrame) -> DataFrame:
    """Every vertex alone in its community; self-loops become internal weight (twice their weight)."""
    merged = undirected_weights(edges)
    loops = merged.where(F.col("src") == F.col("dst")).select(
        F.col("src").alias("vertex"), (F.col("weight") * 2).alias("internal"))
    ends = merged.where(F.col("src") != F.col("dst"))
    degree = (ends.select(F.col("src").alias("vertex"), "weight")
              .unionByName(ends.select(F.col("dst").alias("vertex"), "weight"))
              .groupBy("vertex").agg(F.sum("weight").alias("degree")))
    vertices = merged.select(F.col("src").alias("vertex")).union(merged.select(F.col("dst").alias("vertex"))).distinct()
    return (vertices.join(degree, "vertex", "left").join(loops, "vertex", "left")
            .select("vertex", F.col("vertex").alias("community"),
                    (F.coalesce("degree", F.lit(0)) + F.coalesce("internal", F.lit(0))).cast("bigint").alias("k"),
                    F.coalesce("internal", F.lit(0)).cast("bigint").alias("internal")))


def _community_weights(adj: DataFrame, state: DataFrame) -> DataFrame:
    """``(vertex, community, w)``: edge weight from each vertex to each neighbouring community."""
    other = state.select(F.col("vertex").alias("b"), F.col("community").alias("c"))
    return adj.join(other, "b").groupBy(F.col("a").alias("vertex"), "c").agg(F.sum("w").alias("w"))


def modularity(adj: DataFrame, state: DataFrame) -> tuple[float, float]:
    """(standard, clamped) modularity of the state's communities.

    Per vertex the term is ``(internal + w(v, own)) / M - tot(own) * k / M^2``; the
    standard value sums the terms, the clamped one sums ``max(0, term)``.
    """
    row = modularity_frame(adj, state).first()
    return float(row["standard"]), float(row["clamped"])


def modularity_frame(adj: DataFrame, state: DataFrame) -> DataFrame:
    total = float(state.agg(F.sum("k")).first()[0] or 0)
    weights = _community_weights(adj, state).withColumnRenamed("c", "community")
    tot = state.groupBy("community").agg(F.sum("k").alias("tot"))
    own = state.join(weights, ["vertex", "community"], "left").join(tot, "community")
    if total == 0:
        return own.agg(F.lit(0.0).alias("standard"), F.lit(0.0).alias("clamped"))
    term = ((F.col("internal") + F.coalesce("w", F.lit(0))) / F.lit(total)
            - F.col("tot").cast("double") * F.col("k") / F.lit(total * total))
    return own.agg(F.coalesce(F.sum(term), F.lit(0.0)).alias("standard"),
                   F.coalesce(F.sum(F.greatest(term, F.lit(0.0))), F.lit(0.0)).alias("clamped"))


def _wanted_moves(votes: NeighborVotes, state: DataFrame, total: int, number: str) -> DataFrame:
    """The state with each vertex's best ``target`` and what it ``gains`` there (times M), both null if nothing.

    The edges carry the ``k`` of the vertex they vote for, and a vertex votes for itself with
    weight 0.  So the votes alone tell a vertex its own community and all that it can gain.
    """
    labels = (state.join(state.groupBy("community").agg(F.expr("sum(k) AS tot")), "community")
              .selectExpr("vertex", "struct(community, tot) AS label"))
    linked = (votes.labelled(labels).selectExpr("b AS vertex", "k", "label.community AS c", "label.tot AS tot", "w", "a = b AS own")
              .groupBy("vertex", "k", "c", "tot").agg(F.expr("sum(w) AS w"), F.expr("max(own) AS own")))
    gain = f"CAST(w AS {number}) * CAST({total} AS {number}) - CAST(k AS {number}) * CAST(if(own, tot - k, tot) AS {number})"
    best = (linked.selectExpr("*", f"{gain} AS g").groupBy("vertex", "k")
            .agg(F.expr("max(struct(g, c)) AS best"), F.expr("max(if(own, c, NULL)) AS community"), F.expr("max(if(own, g, NULL)) AS g_own")))
    return (best.selectExpr("*", "best.g - g_own AS more")
            .selectExpr("vertex", "community", "k", "if(more > 0, best.c, NULL) AS target", "if(more > 0, more, NULL) AS gains"))


def _joint_moves(wanted: DataFrame, turn: int, alone: bool) -> DataFrame:
    """Moves ``(vertex, moved_to)`` that raise modularity when made together.

    The order is random.  Its sums of k are kept by the length of the order number in
    bits, so a community has a few dozen of them, however many vertices it attracts.
    The first move in both of its communities is always made; with ``alone``, no other is.
    """
    number = wanted.schema["gains"].dataType.simpleString()
    moves = (wanted.where("target IS NOT NULL")
             .selectExpr("vertex", "community", "target", "k", "gains", f"shiftrightunsigned(xxhash64(vertex, {turn}), 1) AS place")
             .selectExpr("*", "length(bin(place)) AS bits"))
    ends = moves.selectExpr("vertex", "k", "place", "bits", "inline(array(struct(community AS c, true AS gives), struct(target AS c, false AS gives)))")
    communities = (ends.groupBy("c", "gives", "bits").agg(F.expr("sum(k) AS k"), F.expr("min(struct(place, vertex, gives)) AS first"))
                   .groupBy("c").agg(F.expr("min(first) AS first"), F.expr("collect_list(struct(gives, bits, k)) AS sums")))
    giving = communities.where("first.gives").selectExpr("c AS community", "first.vertex AS first_out", "filter(sums, s -> s.gives) AS sums_out")
    taking = communities.where("NOT first.gives").selectExpr("c AS target", "first.vertex AS first_in", "filter(sums, s -> NOT s.gives) AS sums_in")
    before = "if(first_{0} = vertex, 0, aggregate(sums_{0}, -k, (total, s) -> total + if(s.bits <= bits, s.k, 0)))"
    allowed = ("first_out = vertex AND first_in = vertex" if alone else
               f"gains > CAST(k AS {number}) * CAST({before.format('out')} + {before.format('in')} AS {number})")
    return moves.join(giving, "community").join(taking, "target").where(allowed).selectExpr("vertex", "target AS moved_to")


@dataclass
class LevelResult:
    state: DataFrame
    passes: int
    moves: int


def local_moves(adj: DataFrame, state: DataFrame, max_passes: int = 100000) -> LevelResult:
    """Run pass after pass of local moves until no vertex can gain by one."""
    total, least_k = state.agg(F.sum("k"), F.min("k")).first()
    if not total:
        return LevelResult(state, 0, 0)
    # with negative weights, moves that share a community can cost more than the bound
    alone = least_k < 0 or not adj.where("w < 0").isEmpty()
    # no gain exceeds 2 * M^2 without negative weights
    number = "bigint" if total < 2**31 and not alone else _D
    own = state.selectExpr("vertex AS a", "vertex AS b", "0L AS w", "k")
    votes = NeighborVotes(adj.join(state.selectExpr("vertex AS b", "k"), "b").select("a", "b", "w", "k").union(own))
    inner, state = state.select("vertex", "internal"), state.select("vertex", "community", "k")
    all_moves = 0
    for turn in range(max_passes):
        wanted = _wanted_moves(votes, state, total, number).persist(StorageLevel.MEMORY_AND_DISK)
        made = Observation()
        state = store(wanted.join(_joint_moves(wanted, turn, alone), "vertex", "left")
                      .observe(made, F.count("moved_to").alias("moves"))
                      .selectExpr("vertex", "coalesce(moved_to, community) AS community", "k"))
        wanted.unpersist()
        all_moves += made.get["moves"]
        if not made.get["moves"]:  # of all wanted moves, at least the first is made
            votes.close()
            return LevelResult(store(state.join(inner, "vertex")), turn + 1, all_moves)
    raise RuntimeError(f"vertices could still gain after {max_passes} passes")


def contract(adj: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One vertex per community: returns the contracted ``(adjacency, state)``.

    Edges inside a community add twice their weight to its internal weight; edges
    between communities are merged per pair.
    """
    comm = state.select(F.col("vertex").alias("b"), F.col("community").alias("cb"))
    labelled = (adj.join(comm, "b")
                .join(state.select(F.col("vertex").alias("a"), F.col("community").alias("ca")), "a"))
    inside = labelled.where(F.col("ca") == F.col("cb")).groupBy(F.col("ca").alias("vertex")).agg(
        F.sum("w").alias("intra"))
    between = (labelled.where(F.col("ca") != F.col("cb"))
               .groupBy(F.col("ca").alias("a"), F.col("cb").alias("b")).agg(F.sum("w").alias("w")))
    grouped = state.groupBy(F.col("community").alias("vertex")).agg(
        F.sum("k").alias("k"), F.sum("internal").alias("internal0"))
    new_state = (grouped.join(inside, "vertex", "left")
                 .select("vertex", F.col("vertex").alias("community"), "k",
                         (F.col("internal0") + F.coalesce("intra", F.lit(0))).cast("bigint").alias("internal")))
    return materialize(between), materialize(new_state)


STATS = "passes int, moves long, modularity double, clamped_modularity double"


def _save_level(folder: str, level: int, adj: DataFrame, state: DataFrame, stats: DataFrame) -> None:
    for name, table in (("edges", adj.where("a < b")), ("vertices", state), ("stats", stats)):  # the last marks a complete level
        overwrite_partition(table, f"{folder}/{name}", {"level": str(level)})


def _stored_level(edges: DataFrame, folder: str, level: int) -> tuple[DataFrame, DataFrame, tuple] | None:
    spark = edges.sparkSession
    if not path_exists(spark, f"{folder}/stats/level={level}/_SUCCESS"):
        return None
    half, state, stats = (spark.read.parquet(f"{folder}/{name}/level={level}") for name in ("edges", "vertices", "stats"))
    return half.union(half.select("b", "a", "w")), state, tuple(stats.first())


def louvain(edges: DataFrame, min_gain: float = 0.001, max_levels: int = 32, first_level_only: bool = False,
            folder: str | None = None, resume: bool = False) -> tuple[DataFrame, DataFrame]:
    """Multi-level Louvain.

    With a ``folder``, each level is stored there as it ends: its ``edges`` ``(a, b, w)``
    with a < b and its ``vertices`` with their communities, both by level.  To ``resume`` a
    run over the same edges takes the levels found there as they are and goes on after them.

    Returns ``(assignments, levels)``: ``assignments`` is ``(level, vertex, community)``
    for every original vertex and level, ``levels`` is
    ``(level, passes, moves, modularity, clamped_modularity)``.
    """
    spark = edges.sparkSession
    edges = store(undirected_weights(edges))
    adj = materialize(_adjacency(edges))
    state = materialize(initial_state(edges))
    membership = state.select(F.col("vertex").alias("original"), F.col("vertex").alias("node"))
    _, previous_q = modularity(adj, state)
    assignments, stats = [], []
    for level in range(1, max_levels + 1):
        stored = _stored_level(edges, folder, level) if folder and resume else None
        if stored:
            adj, state, (passes, moves, standard, clamped) = stored
        else:
            resume = False  # levels stored after a missing one belong to another run
            result = local_moves(adj, state)
            state, passes, moves = result.state, result.passes, result.moves
            standard, clamped = modularity(adj, state)
            if folder:
                _save_level(folder, level, adj, state, spark.createDataFrame([(passes, moves, standard, clamped)], STATS))
        node_comm = state.select(F.col("vertex").alias("node"), "community")
        membership = materialize(membership.join(node_comm, "node").select(
            "original", F.col("community").alias("node")))
        assignments.append(membership.select(F.lit(level).alias("level"), F.col("original").alias("vertex"),
                                             F.col("node").alias("community")))
        stats.append((level, passes, moves, standard, clamped))
        if first_level_only or moves == 0 or clamped - previous_q <= min_gain:
            break
        previous_q = clamped
        adj, state = contract(adj, state)
    else:
        raise RuntimeError(f"modularity still rose after {max_levels} levels")
    out = assignments[0]
    for a in assignments[1:]:
        out = out.unionByName(a)
    levels = spark.createDataFrame(stats, f"level int, {STATS}")
    return out, levels
