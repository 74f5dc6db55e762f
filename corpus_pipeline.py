"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage before it
kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.llm.exact_dedup import exact_duplicates
from audience_engine.llm.language_id import UNDETERMINED, identify_languages
from audience_engine.llm.ngram_join import near_duplicates
from audience_engine.llm.packing import pack_documents
from audience_engine.session import checkpoint_root, store
from audience_engine.sources.tables import read_table


def _with_row_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a column that tells rows apart whose ``doc_id`` is repeated or null, and return its name.

    It is the row's place in its file, the same each time the files are read, and sorts by
    ``doc_id`` first, null last.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:  # not read from Parquet files
        return _with_row_keys(store(docs))
    name = "row_key"
    while name in docs.columns:
        name += "_"
    file = F.xxhash64("_metadata.file_path")  # paths are long, and few enough for 64 bits
    return docs.withColumn(name, F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", file.alias("file"), "_metadata.row_index")), name


def _keep(docs: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """The documents with these row keys; only the keys are held in memory, the texts are not sorted."""
    kept = rows.select(F.col("doc_id").alias(key)).hint("shuffle_hash")
    return docs.join(kept, key, "left_semi").drop(key)


def keep_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter; the others stay even if no label tells their language."""
    # Numbered names cannot clash with those that the operator adds.
    name = dict(zip(docs.columns, [f"column{i}" for i in range(len(docs.columns))]))
    found = identify_languages(docs.toDF(*name.values()), name["doc_id"], name["text"], name["lang"], carried=list(name.values()))
    has_language = (F.col("lang_pred") != UNDETERMINED) | F.col(name["text"]).rlike(r"\p{L}")
    return found.where(has_language).select(*name.values()).toDF(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the fullest of all documents that differ in white space only."""
    docs, key = _with_row_keys(docs)
    return _keep(docs, exact_duplicates(docs, key).where("kept"), key)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group linked by similar word 5-grams."""
    docs, key = _with_row_keys(docs)
    return _keep(docs, near_duplicates(docs, key).where("doc_id = component_id"), key)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("languages", keep_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; what each keeps is written to the shared folder and read again."""
    folder = os.path.join(checkpoint_root(spark), f"corpus-{uuid.uuid4().hex}")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
