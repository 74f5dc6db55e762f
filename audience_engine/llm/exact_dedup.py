"""Exact duplicates by merging runs of text digests in the rounds of a tree.

Every input partition makes one run: its distinct digests, each with the best document
seen.  In a round, ``fan_in`` neighbouring runs are exchanged and merged into one, until
a single run remains; the winners then travel back down the same tree to the documents.
A group of copies of any size therefore contributes at most one row per run to an
exchange, and no join ever meets more than ``fan_in`` rows per digest and run.
A 64-bit digest leads the sort order, and the full SHA-256 verifies every match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.session import materialize
from audience_engine.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"
KEY = ["digest", "sha"]


def _merge(runs: DataFrame) -> DataFrame:
    return runs.groupBy("run", *KEY).agg(F.min("best").alias("best"), F.sum("copies").alias("copies"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fan_in: int = 16) -> DataFrame:
    """Group documents whose texts are equal after deleting ASCII white space.

    Of each group the longest original text stays, then the smallest id; a null id comes
    last.  Exactly one row of a group is ``kept``, also when rows share an id.  A null text
    counts as empty, and all empty texts form one group.  Other columns are ignored, so
    their names cannot clash.  An empty input gives an empty result.

    Returns one row per input row: ``(doc_id, keep_id, group_size, kept, text_sha256)``.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    digests = texts.select(
        "doc_id", (-F.length("text")).alias("shortness"), F.spark_partition_id().cast("long").alias("run"),
        F.monotonically_increasing_id().alias("row"),
        F.unhex(F.sha2(F.translate("text", WHITE_SPACE, ""), 256)).alias("sha"),
    ).withColumn("digest", F.xxhash64("sha"))
    digests = materialize(digests)

    best = F.struct("shortness", F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    runs = [_merge(digests.select("run", *KEY, best.alias("best"), F.lit(1).alias("copies")))]
    count = (digests.agg(F.max("run")).first()[0] or 0) + 1
    while count > 1:
        runs.append(_merge(runs[-1].withColumn("run", F.floor(F.col("run") / fan_in))))
        count = -(-count // fan_in)

    winners = runs[-1]
    for lower in reversed(runs[:-1]):
        above = winners.withColumnRenamed("run", "parent")
        winners = (lower.select("run", *KEY, F.floor(F.col("run") / fan_in).alias("parent"))
                   .join(above, ["parent", *KEY]).drop("parent"))
    return digests.join(winners, ["run", *KEY]).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), F.col("copies").alias("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"), F.lower(F.hex("sha")).alias("text_sha256"))


def run_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the exact copies among all documents."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
), ranked AS (
    SELECT *, first_value(doc_id) OVER best_first AS keep_id, row_number() OVER best_first = 1 AS kept,
           count(*) OVER (PARTITION BY text_sha256) AS group_size
    FROM texts
    WINDOW best_first AS (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id NULLS LAST)
)
SELECT doc_id, keep_id, group_size, kept, text_sha256 FROM ranked
"""
