"""Raw weighted edge lists: one ``src,dst[,weight]`` text line per edge.

Malformed lines do not abort the job.  They are routed to a quarantine that keeps
the line text, so a bad line can be inspected and never reaches the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_INTEGER = r"^[+-]?[0-9]+$"


def classify_edge_lines(lines: DataFrame, col: str = "line", delimiter: str = ",") -> DataFrame:
    """Parse every line once: ``line, src, dst, weight, valid``.

    A field is valid when, trimmed of white space, it is an optionally signed decimal
    integer that fits in 64 bits.  Two fields give weight 1, three give the weight;
    every other field count is malformed.
    """
    fields = F.split(F.col(col), delimiter, -1)
    parsed = lines.select(F.col(col).alias("line"), fields.alias("_f"), F.size(fields).alias("_n"))

    def num(i):
        t = F.regexp_replace(F.element_at(F.col("_f"), i), r"^\s+|\s+$", "")
        return F.when(t.rlike(_INTEGER), t.try_cast("bigint"))

    parsed = parsed.select(
        "line", "_n",
        F.when(F.col("_n").isin(2, 3), num(1)).alias("src"),
        F.when(F.col("_n").isin(2, 3), num(2)).alias("dst"),
        F.when(F.col("_n") == 2, F.lit(1).cast("bigint"))
        .when(F.col("_n") == 3, num(3)).alias("weight"),
    )
    valid = F.col("src").isNotNull() & F.col("dst").isNotNull() & F.col("weight").isNotNull()
    return parsed.select("line", "src", "dst", "weight", F.coalesce(valid, F.lit(False)).alias("valid"))


def parse_edge_lines(lines: DataFrame, col: str = "line", delimiter: str = ","
                     ) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into typed edges ``(src, dst, weight)`` and a quarantine ``(line)``."""
    classified = classify_edge_lines(lines, col, delimiter)
    edges = classified.where("valid").select("src", "dst", "weight")
    quarantine = classified.where(~F.col("valid")).select("line")
    return edges, quarantine


def read_edge_list(spark: SparkSession, path: str, delimiter: str = ",") -> tuple[DataFrame, DataFrame]:
    """Read a text edge list from files and parse it."""
    return parse_edge_lines(spark.read.text(path).withColumnRenamed("value", "line"), "line", delimiter)
