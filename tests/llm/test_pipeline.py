"""The whole pipeline over a small made-up table."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_copies_go_and_clean_documents_stay(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(8)
    texts = [" ".join(rng.choices([f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)], k=80)) for _ in range(6)]
    near = texts[0].rsplit(" ", 1)[0] + " changed"
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate([*texts, texts[1] + "\n", near, None, "", "123"])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()}
    # Of equal texts the longest stays; of near copies the smallest id.
    assert kept == {0, 2, 3, 4, 5, 6}


def test_documents_without_labels_stay(spark, tmp_path):
    rows = [(1, "some words"), (2, "\u0e20\u0e32\u0e29\u0e32"), (3, None), (4, ""), (5, "12 + 3\n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "CAST(NULL AS string) AS lang")
    kept = corpus_pipeline.keep_languages(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 2}


def test_copies_with_repeated_or_null_ids_go(spark, tmp_path):
    words = [f"word{i}" for i in range(60)]
    text, other, third = " ".join(words[:30]), " ".join(words[30:]), " ".join(reversed(words))
    rows = [(1, text), (1, text), (None, text), (1, other), (None, third), (None, third), (None, third + " more"), (2, other + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for name in ("row_key", "lang_pred", "score"):  # names that the stages use themselves
        assert corpus_pipeline.drop_exact_copies(spark, docs.withColumn(name, F.lit(7)), "").first()[name] == 7
        labelled = docs.withColumn("lang", F.lit("en")).withColumn(name, F.lit(7))
        assert corpus_pipeline.keep_languages(spark, labelled, "").first()[name] == 7
    docs.write.parquet(str(tmp_path / "docs"))
    for source in (docs, spark.read.parquet(str(tmp_path / "docs"))):
        distinct = corpus_pipeline.drop_exact_copies(spark, source, str(tmp_path))
        assert distinct.columns == docs.columns
        assert sorted(map(tuple, distinct.collect()), key=str) == sorted(
            [(1, text), (1, other), (None, third), (None, third + " more"), (2, other + " more")], key=str)
    distinct.write.parquet(str(tmp_path / "distinct"))
    left = corpus_pipeline.drop_near_copies(spark, spark.read.parquet(str(tmp_path / "distinct")), str(tmp_path))
    kept = sorted(map(tuple, left.collect()), key=str)
    assert len(kept) == 3 and {(1, text), (1, other)} < set(kept) and {i for i, _ in kept} == {1, None}
