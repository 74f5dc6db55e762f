"""Graphs as two folders of CSV files: typed vertices, and labelled edges between them.

Every text comes back exactly as it was written.  All fields are quoted, and a quote is
doubled; so commas, backslashes, line breaks and white space at either end need no other
care.  A file whose fields hold line breaks cannot be split, so the writer keeps files small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.session import store

DIALECT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
ROWS_PER_FILE = 1_000_000
VERTICES, EDGES = "vertices string, types string", "src string, dst string, conn string"


def write_graph_csv(vertices: DataFrame, edges: DataFrame, vertex_path: str, edge_path: str) -> None:
    """Replace the files of a graph; ``vertices`` is ``(vertices, types)`` and ``edges`` is ``(src, dst, conn)``."""
    for table, path, columns in ((vertices, vertex_path, ("vertices", "types")), (edges, edge_path, ("src", "dst", "conn"))):
        table.select(*columns).write.mode("overwrite").options(**DIALECT, quoteAll=True, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_graph_csv(spark: SparkSession, vertex_path: str, edge_path: str) -> DataFrame:
    """The edges whose ends are both in the vertex files: ``(src, src_type, conn, dst, dst_type)``.

    A vertex listed more than once has the first of its types in alphabetical order.
    """
    # An empty text would count as null by default; U+FFFF is no character, so no text is null.
    read = lambda schema, path: spark.read.schema(schema).options(**DIALECT, multiLine=True, nullValue="\uffff").csv(path)
    # Stored, so that the edges of a hub can be split in the joins.
    types = store(read(VERTICES, vertex_path).groupBy("vertices").agg(F.min("types").alias("types")))
    of = lambda end: types.select(F.col("vertices").alias(end), F.col("types").alias(f"{end}_type"))
    return read(EDGES, edge_path).join(of("src"), "src").join(of("dst"), "dst").select("src", "src_type", "conn", "dst", "dst_type")
