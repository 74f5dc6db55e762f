"""Graph operators on small hand-made graphs whose answers are known, and on random graphs
checked against plain-Python breadth-first search and union-find."""

from __future__ import annotations

import random
from collections import deque
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from audience_engine.operators.graph.components import connected_components
from audience_engine.operators.graph.core import undirected_pairs
from audience_engine.operators.graph.hops import exact_hop_neighbors, hop_distances, reached_from
from audience_engine.operators.graph.local import triangle_counts, weighted_degree
from audience_engine.operators.graph.louvain import _joint_moves, louvain
from audience_engine.operators.graph.propagation import propagation_rounds, stable_label_propagation, weighted_adjacency
from audience_engine.operators.graph.votes import NeighborVotes
from audience_engine.plans.account_graph import contract_partition, partition_modularity
from audience_engine.sources.edges import parse_edge_lines

CASE_A = [(3, 7), (5, 3), (2, 5), (5, 7), (4, 10), (5, 0), (0, 2)]
CASE_D = [(1, 2), (2, 3), (2, 4), (2, 5), (5, 6), (5, 8), (7, 8), (6, 7)]
CASE_E = [(1, 2), (1, 3), (2, 3), (4, 5), (4, 6), (5, 6), (3, 4)]


def edges(spark, pairs, weight=None):
    rows = [(a, b, 1 if weight is None else weight) for a, b in pairs]
    return spark.createDataFrame(rows, "src long, dst long, weight long")


def test_components_case_a(spark):
    got = {r["vertex"]: r["component"] for r in connected_components(edges(spark, CASE_A)).collect()}
    assert got == {0: 0, 2: 0, 3: 0, 5: 0, 7: 0, 4: 4, 10: 4}


def test_triangles_case_a(spark):
    got = {r["vertex"]: r["triangles"] for r in triangle_counts(edges(spark, CASE_A)).collect()}
    assert got == {5: 2, 0: 1, 2: 1, 3: 1, 7: 1, 4: 0, 10: 0}


def test_exact_three_hops_case_b(spark):
    e = edges(spark, CASE_A + [(7, 16)])
    vertices = e.select(F.col("src").alias("source")).union(e.select(F.col("dst").alias("source"))).distinct()
    got = {(r["source"], r["target"]) for r in exact_hop_neighbors(undirected_pairs(e), vertices, 3).collect()}
    assert got == {(0, 16), (2, 16), (16, 0), (16, 2)}


def test_typed_hops_case_c(spark):
    e = edges(spark, CASE_A + [(7, 16)])
    accounts = {3, 4, 7}
    sources = spark.createDataFrame([(a,) for a in accounts], "source long")
    dist = hop_distances(undirected_pairs(e), sources, 4).where("distance >= 2").collect()
    got = {(r["source"], r["target"]) for r in dist if r["target"] not in accounts}
    assert got == {(3, 0), (3, 2), (3, 16), (7, 0), (7, 2)}


def test_sources_that_reach_the_same_vertices_share_rows(spark):
    e = edges(spark, [(account, 1000) for account in range(100)])
    frontiers, _ = reached_from(undirected_pairs(e), spark.range(100).toDF("source"), 2)
    assert [f.count() for f in frontiers] == [2, 200]
    assert frontiers[1].selectExpr("sum(bit_count(members))").first()[0] == 100 * 99


def test_label_propagation_case_d(spark):
    e = edges(spark, CASE_D)
    hist = propagation_rounds(e, 2, 1).collect()
    by_round = {}
    for r in hist:
        by_round.setdefault(r["round"], {})[r["vertex"]] = r["label"]
    assert [by_round[1][v] for v in range(1, 9)] == [2, 5, 2, 2, 8, 7, 8, 7]
    assert [by_round[2][v] for v in range(1, 9)] == [5, 2, 5, 5, 7, 8, 7, 8]
    stable = {r["vertex"]: r["label"] for r in stable_label_propagation(e, 5).collect()}
    assert stable == {1: 5, 2: 5, 3: 5, 4: 5, 5: 8, 6: 8, 7: 8, 8: 8}


def test_label_propagation_splits_a_hub(spark):
    e = edges(spark, [(1000, i % 90) for i in range(300)] + [(i, i + 1) for i in range(89)] + [(i, i + 2) for i in range(0, 80, 3)])
    whole, split = (sorted(map(tuple, propagation_rounds(e, 4, 1, edges_per_part=size).collect())) for size in (10**9, 10))
    assert whole == split
    votes = NeighborVotes(weighted_adjacency(e), 10)
    assert [tuple(r) for r in votes.hubs.collect()] == [(1000, 9)]
    parts = [r["count"] for r in votes.edges.where("a = 1000").groupBy("part").count().collect()]
    votes.close()
    assert sum(parts) == 90 and max(parts) < 30


def test_a_vote_sorts_labels_only(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        votes = NeighborVotes(weighted_adjacency(edges(spark, CASE_E)))
        counted = votes(spark.range(1, 7).selectExpr("id AS vertex", "id AS label"))
        assert len(counted.collect()) == 14
        votes.close()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    plan = counted._jdf.queryExecution().executedPlan().toString().splitlines()
    join = next(i for i, line in enumerate(plan) if "SortMergeJoin" in line)
    assert "Sort" not in plan[join + 1] and "Exchange" not in plan[join + 1]  # the side of the edges


def test_modularity_and_contraction_case_e(spark):
    e = edges(spark, CASE_E)
    two = spark.createDataFrame([(v, 0 if v <= 3 else 1) for v in range(1, 7)], "vertex long, community long")
    row = partition_modularity(e, two).first()
    assert row["standard"] == pytest.approx(float(Fraction(5, 14)))
    assert row["clamped"] == pytest.approx(float(Fraction(5, 14)))
    singletons = spark.createDataFrame([(v, v) for v in range(1, 7)], "vertex long, community long")
    row = partition_modularity(e, singletons).first()
    assert row["standard"] == pytest.approx(-34 / 196)
    assert row["clamped"] == pytest.approx(0.0)
    got = {(r["kind"], r["a"], r["b"], r["weight"]) for r in contract_partition(e, two).collect()}
    assert got == {("vertex", 0, 0, 6), ("vertex", 1, 1, 6), ("edge", 0, 1, 1)}


def test_louvain_recovers_planted_cliques(spark):
    pairs = []
    for base in (0, 10, 20):
        members = range(base, base + 6)
        pairs += [(a, b) for a in members for b in members if a < b]
    pairs += [(5, 10), (15, 20)]
    assignments, levels = louvain(edges(spark, pairs))
    last = assignments.agg(F.max("level")).first()[0]
    comm = {r["vertex"]: r["community"] for r in assignments.where(F.col("level") == last).collect()}
    for base in (0, 10, 20):
        assert len({comm[v] for v in range(base, base + 6)}) == 1
    assert len(set(comm.values())) == 3
    assert levels.agg(F.max("modularity")).first()[0] > 0.5


def test_louvain_goes_on_from_a_stored_level(spark, tmp_path):
    rng = random.Random(3)
    pairs = [(10 * c + rng.randrange(10), 10 * c + rng.randrange(10)) for c in range(30) for _ in range(40)]
    pairs += [(10 * c + rng.randrange(10), 10 * (c + 1) % 300 + rng.randrange(10)) for c in range(30) for _ in range(3 if c % 3 else 1)]
    run = lambda **options: [sorted(tuple(round(x, 9) for x in row) for row in table.collect()) for table in louvain(edges(spark, pairs), **options)]
    whole = run(folder=str(tmp_path / "all"))
    assert len(whole[1]) > 1
    run(folder=str(tmp_path / "part"), first_level_only=True)
    assert run(folder=str(tmp_path / "part"), resume=True) == whole


def test_no_vertex_can_gain_after_a_louvain_level(spark):
    rng = random.Random(8)
    weights = {}
    for _ in range(150):
        a, b = sorted(rng.sample(range(50), 2))
        weights[a, b] = weights.get((a, b), 0) + 1
    found, _ = louvain(edges(spark, list(weights) + [p for p, w in weights.items() for _ in range(w - 1)]), first_level_only=True)
    community = {r["vertex"]: r["community"] for r in found.collect()}
    degree, total = dict.fromkeys(community, 0), 2 * sum(weights.values())
    for (a, b), w in weights.items():
        degree[a] += w
        degree[b] += w
    for v, own in community.items():
        linked = {own: 0}
        for (a, b), w in weights.items():
            if v in (a, b):
                c = community[a + b - v]
                linked[c] = linked.get(c, 0) + w
        gain = {c: w * total - degree[v] * sum(degree[u] for u in community if community[u] == c and u != v) for c, w in linked.items()}
        assert gain[own] == max(gain.values())


def test_a_community_takes_many_vertices_in_one_louvain_pass(spark):
    wanted = spark.range(1, 201).selectExpr("id AS vertex", "id AS community", "0L AS target", "2L AS k", "CAST(5000 AS DECIMAL(38,0)) AS gains")
    assert _joint_moves(wanted, 0, alone=False).count() == 200
    assert _joint_moves(wanted, 0, alone=True).count() == 1
    # gains too small to bear the cost of the moves made before
    assert _joint_moves(wanted.withColumn("gains", F.expr("CAST(1 AS DECIMAL(38,0))")), 0, alone=False).count() == 1


def test_louvain_finds_the_same_communities_at_any_scale_of_weights(spark):
    rng = random.Random(5)
    rows = [(rng.randrange(60), rng.randrange(60), rng.randrange(1, 9)) for _ in range(150)]
    small, large = (sorted(map(tuple, louvain(spark.createDataFrame([(a, b, w * scale) for a, b, w in rows], "src long, dst long, weight long"),
                                              first_level_only=True)[0].collect())) for scale in (1, 10**9))
    assert small == large


def test_louvain_ends_on_negative_weights(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(40), rng.randrange(40), rng.choice([-2, 1, 3, 5])) for _ in range(120)]
    _, levels = louvain(spark.createDataFrame(rows, "src long, dst long, weight long"))
    assert levels.agg(F.max("modularity")).first()[0] > 0


def test_weighted_degree_self_loop_counts_twice(spark):
    e = spark.createDataFrame([(1, 1, 3), (1, 2, 5)], "src long, dst long, weight long")
    got = {r["vertex"]: r["degree"] for r in weighted_degree(e).collect()}
    assert got == {1: 11, 2: 5}


def test_edge_line_parsing_quarantines_malformed_lines(spark):
    # made-up lines covering every malformed shape the parser must quarantine
    lines = [" 1 , 2 ", "3,4,5", "", "7", "1,2,3,4", "x1,2", "1,2,", "+6,-7", "99999999999999999999,1", "8,9,1.5"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    good, bad = parse_edge_lines(df)
    assert sorted(tuple(r) for r in good.collect()) == [(1, 2, 1), (3, 4, 5), (6, -7, 1)]
    assert sorted(r["line"] for r in bad.collect()) == sorted(
        ["", "7", "1,2,3,4", "x1,2", "1,2,", "99999999999999999999,1", "8,9,1.5"])


def _bfs(adj, s, limit):
    dist = {s: 0}
    q = deque([s])
    while q:
        u = q.popleft()
        if dist[u] == limit:
            continue
        for v in adj.get(u, ()):
            if v not in dist:
                dist[v] = dist[u] + 1
                q.append(v)
    return dist


@pytest.mark.parametrize("seed", [1, 2])
def test_random_graphs_match_plain_python(spark, seed):
    rng = random.Random(seed)
    n = 60
    pairs = [(rng.randrange(n), rng.randrange(n)) for _ in range(70)]
    adj = {}
    for a, b in pairs:
        if a != b:
            adj.setdefault(a, set()).add(b)
            adj.setdefault(b, set()).add(a)
    e = edges(spark, pairs).repartition(5)
    vertices = {v for p in pairs for v in p}
    comp_expected = {}
    for v in vertices:
        comp_expected[v] = min(_bfs(adj, v, n))
    got = {r["vertex"]: r["component"] for r in connected_components(e).collect()}
    assert got == comp_expected
    sources = spark.createDataFrame([(v,) for v in sorted(vertices)], "source long")
    got_d = {(r["source"], r["target"]): r["distance"] for r in hop_distances(undirected_pairs(e), sources, 4).collect()}
    want_d = {(s, t): d for s in vertices for t, d in _bfs(adj, s, 4).items() if t != s}
    assert got_d == want_d


def test_blocks_of_large_and_negative_ids(spark):
    from audience_engine.plans.account_graph import block_of
    ids = [0, 29, 30, -1, -30, -31, 2 ** 53 + 1, 2 ** 63 - 1, -2 ** 63]
    rows = spark.createDataFrame([(i,) for i in ids], "vertex long").select("vertex", block_of().alias("block")).collect()
    assert {r.vertex: r.block for r in rows} == {i: i // 30 for i in ids}
