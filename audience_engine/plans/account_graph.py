"""Jobs over the raw weighted account edge list.

The edge list is text, one ``src,dst[,weight]`` line per edge.  Lines are parsed
once into typed edges (malformed lines go to a quarantine), and the graph jobs then
compute components, triangles, weighted degrees, merged edges, the modularity and
contraction of a block partition, neighbour payment summaries and Louvain
communities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.operators.graph.components import connected_components
from audience_engine.operators.graph.core import merge_parallel_edges, undirected_pairs, undirected_weights
from audience_engine.operators.graph.local import aggregate_in_neighbors, triangle_counts, weighted_degree
from audience_engine.operators.graph.louvain import louvain
from audience_engine.session import output_path
from audience_engine.sources.edges import classify_edge_lines
from audience_engine.sources.sinks import write_report, write_table
from audience_engine.sources.tables import read_table

BLOCK_SIZE = 30


# ---------------------------------------------------------------- operators on DataFrames

def block_of(vertex_col: str = "vertex", size: int = BLOCK_SIZE):
    """Stand-in partition: vertex v belongs to block floor(v / size)."""
    # In whole numbers: doubles cannot tell large ids apart.
    quotient = F.expr(f"`{vertex_col}` div {size}")
    return quotient - F.when(F.col(vertex_col) % size < 0, 1).otherwise(0)


def partition_modularity(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    """Standard and clamped modularity of a fixed partition ``assignment(vertex, community)``.

    Weights are summed over parallel and reversed edges.  k(v) is the weighted degree
    (self-loops twice), M the sum of k, tot(c) the sum of k in c and in(v) the weight
    of v's edges into its own community (self-loops twice).  Per vertex the term is
    ``in(v) / M - tot(c) * k(v) / M^2``.
    """
    merged = undirected_weights(edges)
    ends = undirected_pairs(merged, "src", "dst", "weight")  # self-loops appear twice
    comm_a = assignment.select(F.col("vertex").alias("a"), F.col("community").alias("ca"))
    comm_b = assignment.select(F.col("vertex").alias("b"), F.col("community").alias("cb"))
    per_vertex = (ends.join(comm_a, "a").join(comm_b, "b")
                  .groupBy("a", "ca").agg(F.sum("w").alias("k"),
                                          F.sum(F.when(F.col("ca") == F.col("cb"), F.col("w")).otherwise(0))
                                          .alias("inside")))
    tot = per_vertex.groupBy("ca").agg(F.sum("k").alias("tot"))
    total = per_vertex.agg(F.sum("k").cast("double").alias("M"))
    scored = per_vertex.join(tot, "ca")
    m_value = total.first()["M"] or 0.0
    if m_value == 0:
        return scored.agg(F.lit(0.0).alias("standard"), F.lit(0.0).alias("clamped"))
    term = F.col("inside") / F.lit(m_value) - F.col("tot").cast("double") * F.col("k") / F.lit(m_value * m_value)
    return scored.agg(F.sum(term).alias("standard"), F.sum(F.greatest(term, F.lit(0.0))).alias("clamped"))


def contract_partition(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    """One vertex per community: ``(kind, a, b, weight)`` rows.

    ``vertex`` rows ``(c, c, internal)`` carry twice the weight of the edges inside c
    (self-loops included), 0 when none; ``edge`` rows ``(low, high, weight)`` merge
    the edges between two communities.
    """
    merged = undirected_weights(edges)
    labelled = (merged.join(assignment.select(F.col("vertex").alias("src"), F.col("community").alias("cs")), "src")
                .join(assignment.select(F.col("vertex").alias("dst"), F.col("community").alias("cd")), "dst"))
    inside = (labelled.where(F.col("cs") == F.col("cd")).groupBy(F.col("cs").alias("c"))
              .agg((F.sum("weight") * 2).alias("internal")))
    communities = assignment.select(F.col("community").alias("c")).distinct()
    vertex_rows = communities.join(inside, "c", "left").select(
        F.lit("vertex").alias("kind"), F.col("c").alias("a"), F.col("c").alias("b"),
        F.coalesce("internal", F.lit(0)).cast("bigint").alias("weight"))
    edge_rows = (labelled.where(F.col("cs") != F.col("cd"))
                 .groupBy(F.least("cs", "cd").alias("a"), F.greatest("cs", "cd").alias("b"))
                 .agg(F.sum("weight").cast("bigint").alias("weight"))
                 .select(F.lit("edge").alias("kind"), "a", "b", "weight"))
    return vertex_rows.unionByName(edge_rows)


def block_assignment(edges: DataFrame, size: int = BLOCK_SIZE) -> DataFrame:
    vertices = edges.select(F.col("src").alias("vertex")).union(edges.select(F.col("dst").alias("vertex"))).distinct()
    return vertices.select("vertex", block_of("vertex", size).alias("community"))


def paid_totals(orders: DataFrame) -> DataFrame:
    """Paid amount per account id text, the id trimmed of white space: ``(account, amount)``."""
    return (orders.where(F.col("status") == "paid")
            .select(F.regexp_replace("userid", r"^\s+|\s+$", "").alias("account"), "amount")
            .where(F.col("account").isNotNull())
            .groupBy("account").agg(F.sum("amount").alias("amount")))


def neighbor_payment_summary(edges: DataFrame, orders: DataFrame) -> DataFrame:
    """For each account, in-linking accounts with a strictly larger paid total: count and mean total."""
    vertices = edges.select(F.col("src").alias("vertex")).union(edges.select(F.col("dst").alias("vertex"))).distinct()
    totals = paid_totals(orders)
    attrs = (vertices.join(totals, vertices["vertex"].cast("string") == totals["account"], "left")
             .select("vertex", F.coalesce("amount", F.lit(0.0)).alias("attr")))
    return aggregate_in_neighbors(edges, attrs, lambda s, d: s > d, mean_alias="mean_amount")


# ---------------------------------------------------------------- jobs over an input folder

def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify_edge_lines(read_table(spark, tables_dir, "edge_lines"), "line")


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _classified(spark, tables_dir).where("valid").select("src", "dst", "weight")


def run_edge_list_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the edge lines, write the edges and the quarantine, report both counts."""
    classified = _classified(spark, tables_dir)
    edge_path = output_path(spark, tables_dir, "account_edges", "edges")
    write_table(classified.where("valid").select("src", "dst", "weight"), edge_path)
    quarantine_path = output_path(spark, tables_dir, "account_edges", "quarantine")
    write_table(classified.where(~F.col("valid")).select("line"), quarantine_path)
    edges = spark.read.parquet(edge_path)
    counts = {"valid_lines": edges.count(), "malformed_lines": spark.read.parquet(quarantine_path).count()}
    write_report(spark, output_path(spark, tables_dir, "account_edges", "parse_report"), counts)
    return edges


def run_edge_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return connected_components(_edges(spark, tables_dir))


def run_edge_triangle_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return triangle_counts(_edges(spark, tables_dir))


def run_edge_weighted_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weighted_degree(_edges(spark, tables_dir))


def run_edge_merge_parallel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_parallel_edges(_edges(spark, tables_dir))


def run_block_modularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    edges = _edges(spark, tables_dir)
    return partition_modularity(edges, block_assignment(edges))


def run_block_contraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    edges = _edges(spark, tables_dir)
    return contract_partition(edges, block_assignment(edges))


def run_neighbor_payment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = read_table(spark, tables_dir, "pay_orders").select("userid", "amount", "status")
    return neighbor_payment_summary(_edges(spark, tables_dir), orders)


def run_louvain_first_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertex communities after the first Louvain level: ``(vertex, community)``."""
    assignments, _ = louvain(_edges(spark, tables_dir), first_level_only=True)
    return assignments.select("vertex", "community")


def run_louvain_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Louvain level: ``(level, vertex, community, modularity)``; writes levels and history."""
    assignments, levels = louvain(_edges(spark, tables_dir))
    base = output_path(spark, tables_dir, "louvain")
    write_table(assignments, f"{base}/assignments", partition_by=["level"])
    write_table(levels, f"{base}/levels")
    levels = spark.read.parquet(f"{base}/levels")
    result = spark.read.parquet(f"{base}/assignments").join(levels.select("level", "modularity"), "level")
    return result.select("level", "vertex", "community", "modularity")


def run_louvain_level_graphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The graph that each Louvain level works on: ``(level, kind, a, b, weight)``, the first level being 0.

    A vertex has its community as ``b`` and the weight inside it, from earlier levels, as
    weight.  Self-loops of the account list are edges of level 0.
    """
    folder = output_path(spark, tables_dir, "louvain_graphs")
    _, levels = louvain(_edges(spark, tables_dir), folder=folder)
    last = levels.agg(F.max("level")).first()[0]  # an earlier run may have left more
    edges, vertices = (spark.read.parquet(f"{folder}/{name}").where(F.col("level") <= last).withColumn("level", F.col("level") - 1)
                       for name in ("edges", "vertices"))
    row = lambda kind, a, b, weight: [F.col("level").cast("int").alias("level"), F.lit(kind).alias("kind"), F.col(a).alias("a"), F.col(b).alias("b"),
                                      weight.cast("bigint").alias("weight")]
    inside = F.when(F.col("level") == 0, 0).otherwise(F.col("internal"))
    loops = vertices.where("level = 0 AND internal <> 0").select(row("edge", "vertex", "vertex", F.col("internal") / 2))
    return vertices.select(row("vertex", "vertex", "community", inside)).union(edges.select(row("edge", "a", "b", F.col("w")))).union(loops)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_PARSED_SQL = """
parts AS (SELECT line, string_split(line, ',') AS f FROM edge_lines),
fields AS (
  SELECT line, len(f) AS n,
         regexp_replace(f[1], '^\\s+|\\s+$', '', 'g') AS f1,
         regexp_replace(f[2], '^\\s+|\\s+$', '', 'g') AS f2,
         regexp_replace(f[3], '^\\s+|\\s+$', '', 'g') AS f3
  FROM parts
),
typed AS (
  SELECT line, n,
         CASE WHEN n IN (2, 3) AND regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS src,
         CASE WHEN n IN (2, 3) AND regexp_full_match(f2, '[+-]?[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS dst,
         CASE WHEN n = 2 THEN CAST(1 AS BIGINT)
              WHEN n = 3 AND regexp_full_match(f3, '[+-]?[0-9]+') THEN TRY_CAST(f3 AS BIGINT) END AS weight
  FROM fields
),
edges AS (SELECT src, dst, weight FROM typed WHERE src IS NOT NULL AND dst IS NOT NULL AND weight IS NOT NULL)"""

EDGE_LIST_PARSE_SQL = "WITH" + _PARSED_SQL + "\nSELECT src, dst, weight FROM edges"

EDGE_GRAPH_COMPONENTS_SQL = "WITH RECURSIVE" + _PARSED_SQL + """,
adj AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges),
reach(v, c) AS (SELECT a, a FROM adj UNION SELECT adj.b, reach.c FROM reach JOIN adj ON adj.a = reach.v)
SELECT v AS vertex, min(c) AS component FROM reach GROUP BY v
"""

EDGE_TRIANGLE_COUNTS_SQL = "WITH" + _PARSED_SQL + """,
adj AS (SELECT DISTINCT a, b FROM (SELECT src AS a, dst AS b FROM edges UNION ALL SELECT dst, src FROM edges) WHERE a <> b),
tri AS (
  SELECT x.a AS u, x.b AS v, y.b AS w FROM adj x JOIN adj y ON x.a = y.a AND x.b < y.b
  JOIN adj z ON z.a = x.b AND z.b = y.b WHERE x.a < x.b
),
corners AS (SELECT u AS vertex FROM tri UNION ALL SELECT v FROM tri UNION ALL SELECT w FROM tri),
vertices AS (SELECT src AS vertex FROM edges UNION SELECT dst FROM edges)
SELECT vertex, CAST(count(corners.vertex) AS BIGINT) AS triangles
FROM vertices LEFT JOIN corners USING (vertex) GROUP BY vertex
"""

EDGE_WEIGHTED_DEGREE_SQL = "WITH" + _PARSED_SQL + """
SELECT vertex, CAST(sum(w) AS BIGINT) AS degree
FROM (SELECT src AS vertex, weight AS w FROM edges UNION ALL SELECT dst, weight FROM edges) GROUP BY vertex
"""

EDGE_MERGE_PARALLEL_SQL = "WITH" + _PARSED_SQL + """
SELECT src, dst, CAST(sum(weight) AS BIGINT) AS weight FROM edges GROUP BY src, dst
"""

_BLOCK_SQL = """,
merged AS (SELECT least(src, dst) AS s, greatest(src, dst) AS d, sum(weight) AS w FROM edges GROUP BY ALL),
ends AS (SELECT s AS a, d AS b, w FROM merged UNION ALL SELECT d, s, w FROM merged),
blk AS (SELECT a, b, w, CAST(floor(a / 30) AS BIGINT) AS ca, CAST(floor(b / 30) AS BIGINT) AS cb FROM ends)"""

BLOCK_MODULARITY_SQL = "WITH" + _PARSED_SQL + _BLOCK_SQL + """,
pv AS (SELECT a, ca, sum(w) AS k, sum(CASE WHEN ca = cb THEN w ELSE 0 END) AS inside FROM blk GROUP BY ALL),
tot AS (SELECT ca, sum(k) AS tot FROM pv GROUP BY ca),
m AS (SELECT CAST(sum(k) AS DOUBLE) AS m FROM pv),
terms AS (SELECT inside / m - tot * k / (m * m) AS t FROM pv JOIN tot USING (ca), m)
SELECT sum(t) AS standard, sum(greatest(t, 0)) AS clamped FROM terms
"""

BLOCK_CONTRACTION_SQL = "WITH" + _PARSED_SQL + """,
merged AS (SELECT least(src, dst) AS s, greatest(src, dst) AS d, sum(weight) AS w FROM edges GROUP BY ALL),
lab AS (SELECT CAST(floor(s / 30) AS BIGINT) AS cs, CAST(floor(d / 30) AS BIGINT) AS cd, w FROM merged),
blocks AS (SELECT DISTINCT CAST(floor(v / 30) AS BIGINT) AS c FROM (SELECT src AS v FROM edges UNION SELECT dst FROM edges))
SELECT 'vertex' AS kind, c AS a, c AS b,
       CAST(coalesce((SELECT sum(w) * 2 FROM lab WHERE cs = c AND cd = c), 0) AS BIGINT) AS weight
FROM blocks
UNION ALL
SELECT 'edge', least(cs, cd), greatest(cs, cd), CAST(sum(w) AS BIGINT) FROM lab WHERE cs <> cd GROUP BY ALL
"""

NEIGHBOR_PAYMENT_SUMMARY_SQL = "WITH" + _PARSED_SQL + """,
paid AS (
  SELECT regexp_replace(userid, '^\\s+|\\s+$', '', 'g') AS account, sum(amount) AS amount
  FROM pay_orders WHERE status = 'paid' AND userid IS NOT NULL GROUP BY ALL
),
vertices AS (SELECT src AS v FROM edges UNION SELECT dst FROM edges),
attr AS (SELECT v, coalesce(p.amount, 0) AS a FROM vertices LEFT JOIN paid p ON CAST(v AS VARCHAR) = p.account)
SELECT e.dst AS vertex, count(*) AS neighbors, avg(s.a) AS mean_amount
FROM edges e JOIN attr s ON s.v = e.src JOIN attr d ON d.v = e.dst
WHERE s.a > d.a GROUP BY e.dst
"""
