"""Identity-graph jobs over the account-identifier link table.

The link table holds one row per (account, identifier kind, identifier value, day)
with a co-use count.  These jobs turn it into a typed graph whose vertex keys are
``'<type>:<value>'`` (accounts are ``uid:<id>``) and answer:

* which accounts form risk groups through shared phones and ID numbers
  (connected components),
* which accounts, phones and ID numbers lie 2 to 4 hops from an account
  (breadth-first search),
* which accounts share nicknames, directly or through others,
* which accounts and devices belong to one person (label propagation with a
  vote that cancels oscillation).
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.operators.graph.components import connected_components
from audience_engine.operators.graph.core import (edge_vertices, key_type, key_value, link_edges,
                                                  undirected_pairs)
from audience_engine.operators.graph.hops import exact_hop_neighbors, hop_distances, member_keys, reached_from
from audience_engine.operators.graph.propagation import label_propagation, stable_label_propagation
from audience_engine.session import output_path, store
from audience_engine.sources.sinks import overwrite_partition, write_table
from audience_engine.sources.tables import read_table

RISK_KINDS = ("mobile", "idnum")
ALL_KINDS = ("mobile", "idnum", "nick", "hdid")
DEFAULT_RUN_DAY = "2024-04-29"


# ---------------------------------------------------------------- operators on DataFrames

def identifier_graph(links: DataFrame, kinds=RISK_KINDS) -> DataFrame:
    """Edges ``(src, relation, dst, weight)`` between accounts and identifiers of the given kinds."""
    return link_edges(links, kinds)


def device_graph(links: DataFrame, min_count: int = 2) -> DataFrame:
    """Account-device edges weighted by co-use count, keeping links used at least ``min_count`` times.

    A (account, device) pair seen on several rows adds up its counts.
    """
    return link_edges(links, ["hdid"], min_count=min_count)


def risk_groups(edges: DataFrame) -> DataFrame:
    """``(vertex, type, group_id)``: every vertex with the smallest key of its component."""
    comp = connected_components(edges)
    return comp.select(key_value("vertex").alias("vertex"), key_type("vertex").alias("type"),
                       F.col("component").alias("group_id"))


def risk_group_report(groups: DataFrame, flags: DataFrame, orders: DataFrame) -> DataFrame:
    """Per group its accounts, how many of them were punished (status S02), and their paid orders.

    Flags and orders are reduced to one row per account before they meet the groups.
    """
    def trimmed(column: str) -> Column:
        return F.regexp_replace(column, r"^\s+|\s+$", "").alias("account")

    # a group without accounts keeps its row, with a null account that counts nowhere
    accounts = groups.select("group_id", F.when(F.col("type") == "uid", trimmed("vertex")).alias("account")).distinct()
    punished = flags.where("audit_status = 'S02'").select(F.col("uid").cast("string").alias("account"),
                                                          F.lit(1).alias("punished")).distinct()
    paid = (orders.where("status = 'paid'").groupBy(trimmed("userid"))
            .agg(F.count("*").alias("orders"), F.sum(F.col("amount").cast("decimal(28,6)")).alias("paid")))
    return (accounts.join(punished, "account", "left").join(paid, "account", "left").groupBy("group_id")
            .agg(F.count("account").alias("accounts"), F.count("punished").alias("punished"),
                 F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
                 F.coalesce(F.sum("paid").cast("double"), F.lit(0.0)).alias("paid")))


def group_growth(links: DataFrame, earlier_day: str, later_day: str, kinds=RISK_KINDS) -> DataFrame:
    """How the groups of linked accounts changed between two days.

    The later groups are found from the earlier ones and the links seen since, so links
    from before are not searched again.  Groups are matched by their vertices.

    Returns per later group ``(group_id, accounts, new_accounts, earlier_groups)``.
    """
    earlier = store(connected_components(identifier_graph(links.where(F.col("dt") <= earlier_day), kinds)))
    since = identifier_graph(links.where((F.col("dt") > earlier_day) & (F.col("dt") <= later_day)), kinds)
    later = connected_components(earlier.select(F.col("vertex").alias("src"), F.col("component").alias("dst")).union(since.select("src", "dst")))
    shared = (later.join(earlier.withColumnRenamed("component", "earlier"), "vertex", "left").groupBy("component", "earlier")
              .agg(F.count_if(key_type("vertex") == "uid").alias("accounts")))
    return shared.groupBy(F.col("component").alias("group_id")).agg(
        F.sum("accounts").alias("accounts"), F.coalesce(F.sum(F.when(F.col("earlier").isNull(), F.col("accounts"))), F.lit(0)).alias("new_accounts"),
        F.count("earlier").alias("earlier_groups"))


def related_accounts(edges: DataFrame, min_hops: int = 2, max_hops: int = 4,
                     account_type: str = "uid") -> DataFrame:
    """``(uid, related)``: other accounts whose shortest distance is in [min_hops, max_hops].

    They are sorted in code-point order and comma-joined.  Distances are the same in both
    directions, so the accounts that reach an account are the ones it is related to.
    """
    adj = undirected_pairs(edges)
    accounts = adj.select(F.col("a").alias("source")).where(key_type("source") == account_type).distinct()
    frontiers, blocks = reached_from(adj, accounts, max_hops)
    near = functools.reduce(DataFrame.unionByName, frontiers[min_hops - 1:]).where(key_type("node") == account_type)
    lists = member_keys(near.groupBy("node", "block").agg(F.bit_or("members").alias("members")), blocks).select(
        "node", F.struct("block", F.array_join(F.transform("keys", key_value), ",").alias("names")).alias("part"))
    return lists.groupBy(key_value("node").alias("uid")).agg(
        F.array_join(F.sort_array(F.collect_list("part"))["names"], ",").alias("related"))


def identifier_hops(edges: DataFrame, min_hops: int = 2, max_hops: int = 4,
                    account_type: str = "uid") -> DataFrame:
    """``(uid, target)``: non-account vertices (identifier keys) whose shortest distance is in range."""
    adj = undirected_pairs(edges)
    sources = edges.select(F.col("src").alias("source")).where(key_type("source") == account_type).distinct()
    dist = hop_distances(adj, sources, max_hops)
    return dist.where((F.col("distance") >= min_hops) & (key_type("target") != account_type)).select(
        key_value("source").alias("uid"), "target")


def exact_hops(edges: DataFrame, n: int = 3) -> DataFrame:
    """Ordered pairs of vertex keys exactly ``n`` hops apart."""
    adj = undirected_pairs(edges)
    vertices = edge_vertices(edges).select(F.col("key").alias("source"))
    return exact_hop_neighbors(adj, vertices, n)


def identity_groups(edges: DataFrame, steps: int = 20) -> DataFrame:
    """``(vertex, type, group_id)`` from the stable label-propagation vote."""
    labels = stable_label_propagation(edges, steps)
    return labels.select(key_value("vertex").alias("vertex"), key_type("vertex").alias("type"),
                         F.col("label").alias("group_id"))


# ---------------------------------------------------------------- jobs over an input folder

def _links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "id_links").select("uid", "kind", "value", "cnt")


def run_link_graph_build(spark: SparkSession, tables_dir: str, kinds=ALL_KINDS) -> DataFrame:
    """Write the vertex and edge tables of the account-identifier graph; return the edges."""
    edges = identifier_graph(_links(spark, tables_dir), kinds)
    edge_path = output_path(spark, tables_dir, "link_graph", "edges")
    write_table(edges, edge_path)
    edges = spark.read.parquet(edge_path)
    write_table(edge_vertices(edges).select(F.col("key").alias("vertex"), "type", "value"),
                output_path(spark, tables_dir, "link_graph", "vertices"))
    return edges


def run_risk_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the vertex index, the risk groups and the related accounts of the phone/ID graph."""
    edges = identifier_graph(_links(spark, tables_dir), RISK_KINDS)
    graph_path = output_path(spark, tables_dir, "risk_graph", "edges")
    write_table(edges, graph_path)
    edges = spark.read.parquet(graph_path)
    write_table(edge_vertices(edges), output_path(spark, tables_dir, "risk_graph", "vertex_index"))
    groups_path = output_path(spark, tables_dir, "risk_graph", "groups")
    write_table(risk_groups(edges), groups_path)
    write_table(related_accounts(edges), output_path(spark, tables_dir, "risk_graph", "related_accounts"))
    return spark.read.parquet(groups_path)


def run_risk_group_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    groups = risk_groups(identifier_graph(_links(spark, tables_dir), RISK_KINDS))
    return risk_group_report(groups, read_table(spark, tables_dir, "audit_flags"), read_table(spark, tables_dir, "pay_orders"))


def run_risk_group_growth(spark: SparkSession, tables_dir: str, earlier_day: str = "2024-02-29",
                          later_day: str = DEFAULT_RUN_DAY) -> DataFrame:
    """Which groups of linked accounts appeared, grew or merged between two days."""
    return group_growth(read_table(spark, tables_dir, "id_links"), earlier_day, later_day)


def run_risk_related_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return related_accounts(identifier_graph(_links(spark, tables_dir), RISK_KINDS))


def run_account_identifier_hops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identifier_hops(identifier_graph(_links(spark, tables_dir), RISK_KINDS))


def run_account_exact_hops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exact_hops(identifier_graph(_links(spark, tables_dir), RISK_KINDS), 3)


def run_nickname_relations(spark: SparkSession, tables_dir: str, dt: str = DEFAULT_RUN_DAY) -> DataFrame:
    """Accounts 2 to 4 hops apart through identical nicknames; overwrites the day's relations."""
    edges = identifier_graph(_links(spark, tables_dir), ["nick"])
    table = output_path(spark, tables_dir, "nickname_relations")
    target = overwrite_partition(related_accounts(edges), table, {"dt": dt})
    return spark.read.parquet(target)


def run_resolve_identities(spark: SparkSession, tables_dir: str, dt: str = DEFAULT_RUN_DAY,
                           steps: int = 20) -> DataFrame:
    """One group label per account and device; overwrites the day's identity table."""
    edges = device_graph(_links(spark, tables_dir))
    table = output_path(spark, tables_dir, "identity_groups")
    target = overwrite_partition(identity_groups(edges, steps), table, {"dt": dt})
    return spark.read.parquet(target)


def run_device_label_propagation(spark: SparkSession, tables_dir: str, rounds: int = 5) -> DataFrame:
    return label_propagation(device_graph(_links(spark, tables_dir)), rounds)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_RISK_EDGES_SQL = """
e AS (
  SELECT DISTINCT 'uid:' || uid AS s, kind || ':' || value AS d FROM id_links
  WHERE kind IN ({kinds}) AND uid IS NOT NULL AND uid <> '' AND value IS NOT NULL AND value <> ''
),
adj AS (SELECT s AS a, d AS b FROM e UNION SELECT d, s FROM e)"""

LINK_GRAPH_EDGES_SQL = """
SELECT 'uid:' || uid AS src, kind AS relation, kind || ':' || value AS dst,
       CAST(sum(coalesce(cnt, 1)) AS BIGINT) AS weight
FROM id_links
WHERE uid IS NOT NULL AND uid <> '' AND value IS NOT NULL AND value <> ''
  AND kind IN ('mobile', 'idnum', 'nick', 'hdid')
GROUP BY ALL
"""

RISK_GROUPS_SQL = "WITH RECURSIVE" + _RISK_EDGES_SQL.format(kinds="'mobile', 'idnum'") + """,
reach(v, c) AS (SELECT a, a FROM adj UNION SELECT adj.b, reach.c FROM reach JOIN adj ON adj.a = reach.v),
comp AS (SELECT v, min(c) AS c FROM reach GROUP BY v)
SELECT substr(v, strpos(v, ':') + 1) AS vertex, split_part(v, ':', 1) AS type, c AS group_id FROM comp
"""

RISK_GROUP_REPORT_SQL = "WITH g AS (" + RISK_GROUPS_SQL + """),
members AS (SELECT DISTINCT group_id, regexp_replace(vertex, '^\\s+|\\s+$', '', 'g') AS account FROM g WHERE type = 'uid'),
bad AS (SELECT DISTINCT CAST(uid AS VARCHAR) AS account FROM audit_flags WHERE audit_status = 'S02')
SELECT group_id, count(DISTINCT m.account) AS accounts,
       count(DISTINCT m.account) FILTER (m.account IN (SELECT account FROM bad)) AS punished,
       count(o.order_id) AS orders, coalesce(sum(o.amount), 0.0) AS paid
FROM members m LEFT JOIN pay_orders o ON o.status = 'paid' AND regexp_replace(o.userid, '^\\s+|\\s+$', '', 'g') = m.account
GROUP BY group_id
"""

RISK_GROUP_GROWTH_SQL = "WITH earlier AS (" + RISK_GROUPS_SQL.replace("id_links", "(FROM id_links WHERE dt <= '2024-02-29')") + """
), later AS (""" + RISK_GROUPS_SQL.replace("id_links", "(FROM id_links WHERE dt <= '2024-04-29')") + """)
SELECT l.group_id, count_if(l.type = 'uid') AS accounts, count_if(l.type = 'uid' AND e.vertex IS NULL) AS new_accounts,
       count(DISTINCT e.group_id) AS earlier_groups
FROM later l LEFT JOIN earlier e ON e.vertex = l.vertex AND e.type = l.type GROUP BY l.group_id
"""

_WALK_SQL = """,
walk(source, node, dist) AS (
  SELECT DISTINCT a, a, 0 FROM adj {source_filter}
  UNION
  SELECT w.source, adj.b, w.dist + 1 FROM walk w JOIN adj ON adj.a = w.node WHERE w.dist < {max_hops}
),
best AS (SELECT source, node, min(dist) AS dist FROM walk GROUP BY ALL)
"""

RISK_RELATED_ACCOUNTS_SQL = ("WITH RECURSIVE" + _RISK_EDGES_SQL.format(kinds="'mobile', 'idnum'")
                             + _WALK_SQL.format(source_filter="WHERE a LIKE 'uid:%'", max_hops=4) + """
SELECT substr(source, 5) AS uid, string_agg(substr(node, 5), ',' ORDER BY substr(node, 5)) AS related
FROM best WHERE dist BETWEEN 2 AND 4 AND node LIKE 'uid:%' GROUP BY source
""")

ACCOUNT_IDENTIFIER_HOPS_SQL = ("WITH RECURSIVE" + _RISK_EDGES_SQL.format(kinds="'mobile', 'idnum'")
                               + _WALK_SQL.format(source_filter="WHERE a LIKE 'uid:%'", max_hops=4) + """
SELECT substr(source, 5) AS uid, node AS target
FROM best WHERE dist BETWEEN 2 AND 4 AND node NOT LIKE 'uid:%'
""")

ACCOUNT_EXACT_HOPS_SQL = ("WITH RECURSIVE" + _RISK_EDGES_SQL.format(kinds="'mobile', 'idnum'")
                          + _WALK_SQL.format(source_filter="", max_hops=3) + """
SELECT source, node AS target FROM best WHERE dist = 3
""")

NICKNAME_RELATIONS_SQL = ("WITH RECURSIVE" + _RISK_EDGES_SQL.format(kinds="'nick'")
                          + _WALK_SQL.format(source_filter="WHERE a LIKE 'uid:%'", max_hops=4) + """
SELECT substr(source, 5) AS uid, string_agg(substr(node, 5), ',' ORDER BY substr(node, 5)) AS related
FROM best WHERE dist BETWEEN 2 AND 4 AND node LIKE 'uid:%' GROUP BY source
""")

_DEVICE_STATES_SQL = """WITH RECURSIVE
e AS (
  SELECT 'uid:' || uid AS s, 'hdid:' || value AS d, sum(cnt) AS w FROM id_links
  WHERE kind = 'hdid' AND uid IS NOT NULL AND uid <> '' AND value IS NOT NULL AND value <> ''
    AND cnt IS NOT NULL AND cnt >= 2
  GROUP BY ALL
),
adj AS (SELECT a, b, sum(w) AS w FROM (SELECT s AS a, d AS b, w FROM e UNION ALL SELECT d, s, w FROM e) GROUP BY ALL),
state(v, label, r) AS (
  SELECT DISTINCT a, a, 0 FROM adj
  UNION ALL
  SELECT v, label, r FROM (
    SELECT v, label, r, row_number() OVER (PARTITION BY v ORDER BY w DESC, label DESC) AS rn FROM (
      SELECT adj.b AS v, s.label, s.r + 1 AS r, sum(adj.w) AS w
      FROM state s JOIN adj ON adj.a = s.v WHERE s.r < {last_round}
      GROUP BY ALL
    )
  ) WHERE rn = 1
)
"""

DEVICE_LABEL_PROPAGATION_SQL = _DEVICE_STATES_SQL.format(last_round=5) + """
SELECT v AS vertex, label FROM state WHERE r = 5
"""

RESOLVE_IDENTITIES_SQL = _DEVICE_STATES_SQL.format(last_round=23) + """,
votes AS (SELECT v, label, count(*) AS n FROM state WHERE r BETWEEN 20 AND 23 GROUP BY ALL),
best AS (SELECT v, label, row_number() OVER (PARTITION BY v ORDER BY n DESC, label DESC) AS rn FROM votes)
SELECT substr(v, strpos(v, ':') + 1) AS vertex, split_part(v, ':', 1) AS type, label AS group_id
FROM best WHERE rn = 1
"""
