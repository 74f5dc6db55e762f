"""Benchmark passages in texts against a plain search over made-up rows."""

from __future__ import annotations

import random
import re

import pytest

from audience_engine.llm.contamination import find_benchmark_passages, run_find_contamination
from audience_engine.llm.shingles import CHUNK_BYTES


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_search(text, items, span=10):
    """Hit words and item ids by comparing every window with every place."""
    words, hit, named = words_of(text), set(), set()
    places = {}
    for item, item_text in items:
        of_item = words_of(item_text)
        size = min(span, len(of_item))
        for i in range(len(of_item) - size + 1 if size else 0):
            places.setdefault(tuple(of_item[i:i + size]), set()).add(item)
    for size in {len(window) for window in places}:
        for i in range(len(words) - size + 1):
            found = places.get(tuple(words[i:i + size]))
            if found:
                hit.update(range(i, i + size))
                named |= found
    return len(words), len(hit), sorted(str(item) for item in named if item is not None)


@pytest.mark.parametrize("seed", [1, 2])
def test_every_shared_window_is_found(spark, seed):
    rng = random.Random(seed)
    few, many = [f"w{i}" for i in range(4)], [f"v{i}é" for i in range(500)]
    make = lambda words, size: [rng.choice(words) for _ in range(size)]
    common = make(many, 12)  # a passage that most items and many texts share
    items = [make(many, 30) for _ in range(15)] + [common + make(many, 8) for _ in range(10)] + [make(few, 14) for _ in range(5)]
    items += [make(many, size) for size in (1, 2, 5, 7, 9, 10, 11)] + [few[:1] * 3, [], common]
    items = [(i * 7 % 50, " ".join(item)) for i, item in enumerate(items)] + [(None, None), (3, "!?"), (None, " ".join(common))]
    texts = [None, "", " -- ", "Ünï code"]
    for _ in range(150):
        text = make(many if rng.random() < 0.7 else few, rng.randrange(60))
        for _ in range(rng.randrange(3)):
            quoted = words_of(rng.choice(items)[1])
            start = rng.randrange(len(quoted) + 1)
            at = rng.randrange(len(text) + 1)
            text[at:at] = quoted[start:start + rng.choice([8, 9, 10, 11, 40])]
        texts.append(rng.choice([" ", ", ", "\n-"]).join(text).upper() if rng.random() < 0.3 else " ".join(text))
    texts += [" ".join(make(many, 400_000)) + " " + " ".join(common), "x" * (CHUNK_BYTES + 9) + " " + " ".join(common)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr(
        "*", "1 AS row", "2 AS items", "3 AS hits", "4 AS windows", "5 AS n_words")
    benchmark = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 AS item", "2 AS span")
    found = find_benchmark_passages(docs.repartition(5), benchmark).collect()
    assert len(found) == len(texts)
    for row in found:
        assert (row.n_words, row.n_hit, row["items"]) == plain_search(texts[row.doc_id], items)
        assert len({w for hit in row.hits for w in range(hit.start, hit.end)}) == row.n_hit


def test_rows_with_equal_ids_stay_apart(spark):
    quoted = "a b c d e f g h i j"
    docs = spark.createDataFrame([(1, quoted), (1, "a b"), (None, quoted), (None, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([("x", quoted)], "item_id string, text string")
    assert sorted((r.n_hit, r["items"]) for r in find_benchmark_passages(docs, benchmark).collect()) == [(0, []), (0, []), (10, ["x"]), (10, ["x"])]
    assert [r.n_hit for r in find_benchmark_passages(docs, benchmark.limit(0)).collect()] == [0] * 4
    assert find_benchmark_passages(docs.limit(0), benchmark).count() == 0


def test_documents_of_the_tables(spark, small_dir):
    items = [tuple(r) for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").select("item_id", "text").collect()]
    texts = dict(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect())
    found = run_find_contamination(spark, small_dir).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in found} == {
        i: (n, hit, len(named)) for i, text in texts.items() for n, hit, named in [plain_search(text, items)]}
    assert any(r.contaminated for r in found)
