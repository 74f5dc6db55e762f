"""Exact copies, near copies and near embeddings against brute force over made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from audience_engine.llm import ngram_join
from audience_engine.llm.embedding_neighbors import embedding_duplicates
from audience_engine.llm.exact_dedup import exact_duplicates
from audience_engine.llm.ngram_join import near_duplicates
from audience_engine.llm.shingles import CHUNK_BYTES, shingle_sets
from audience_engine.session import store


def smallest_reachable(ids, links):
    """Each id's smallest reachable id, links given as pairs."""
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def with_clashing_columns(df):
    """Columns that an input may bring along and that the operators use themselves."""
    return df.selectExpr("*", "1 AS node", "'x' AS size", "2 AS component_id", "3 AS kept", "4 AS digest", "5 AS gram")


def test_exact_copies(spark):
    texts = ["a b", "ab", " a\tb\n", "a\u00a0b", None, "", " \x0b\x0c\r", "a b", "é" * 5, "x" * 200_000, "x " * 200_000]
    rows = [(i, t) for i, t in enumerate(texts)]
    plain = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in rows}
    expected = set()
    for i, _ in rows:
        group = [j for j, _ in rows if plain[j] == plain[i]]
        keep = min(group, key=lambda j: (-len(texts[j] or ""), j))
        expected.add((i, keep, len(group), i == keep, hashlib.sha256(plain[i].encode()).hexdigest()))
    docs = with_clashing_columns(spark.createDataFrame(rows, "doc_id long, text string"))
    for fan_in in (2, 16):
        found = exact_duplicates(docs.repartition(7), fan_in=fan_in).collect()
        assert len(found) == len(rows) and {tuple(r) for r in found} == expected
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_one_exact_copy_stays_of_rows_with_repeated_or_null_ids(spark):
    rows = [(1, "a b"), (1, "a b"), (None, "a b"), (None, "c"), (None, "c"), (3, "d"), (None, "d  "), (1, "e")]
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), fan_in=2).collect()
    assert len(found) == len(rows)
    groups = {}
    for r in found:
        groups.setdefault((r.text_sha256, r.keep_id, r.group_size), []).append((r.doc_id, r.kept))
    assert sorted((size, keep, [i for i, kept in members if kept]) for (_, keep, size), members in groups.items() if keep) == [
        (1, 1, [1]), (3, 1, [1])]
    assert sorted((size, [i for i, kept in members if kept]) for (_, keep, size), members in groups.items() if not keep) == [
        (2, [None]), (2, [None])]


def word_sets(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def edited_texts(seed):
    """A text copied many times with edits of its own each, chains of growing edits, and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    hot = [rng.choice(words) for _ in range(90)]
    texts = [None, "", " \n ", "one two", "ONE two", "one two three four five", "É a b c d e", "é a b c d e"]
    for _ in range(120):
        copy = list(hot)
        for _ in range(rng.randrange(3)):
            copy[rng.randrange(len(copy))] = f"new{rng.random()}"
        texts.append(" ".join(copy))
    for _ in range(15):
        chain = [rng.choice(words) for _ in range(rng.randrange(20, 80))]
        for _ in range(5):
            texts.append(" ".join(chain))
            chain[rng.randrange(len(chain))] = rng.choice(words)
            chain = chain[rng.randrange(3):]
    texts += [" ".join(hot[:10] * 500), " ".join(hot[:10] * 501)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("seed", [1, 2])
def test_near_copies_lose_no_link(spark, seed):
    texts = edited_texts(seed)
    sets = [word_sets(t) for t in texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    component = smallest_reachable(range(len(texts)), links)
    docs = with_clashing_columns(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = near_duplicates(docs.repartition(5)).collect()
    assert len(found) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), component[i]) for i in component}


def test_nodes_across_a_hubs_limit_share_differences():
    rng = np.random.default_rng(4)
    near = lambda a, b: 100 * len(a & b) >= 80 * len(a | b)
    seen = 0
    for _ in range(60_000):
        hub = set(range(size := int(rng.integers(8, 40))))
        edit = lambda s: {int(e) for e in s if rng.random() > 0.09} | {int(e) for e in rng.integers(size, size + 12, rng.integers(3))}
        y = edit(hub)
        x = edit(y)
        if x and y and near(y, hub) and near(x, y) and not near(x, hub) and y != hub:
            seen += 1
            common = len((x ^ hub) & (y ^ hub))
            assert common >= ngram_join._least_common(len(y ^ hub), len(y), size, True, 80) > 0
            assert common >= ngram_join._least_common(len(x ^ hub), len(x), size, False, 80) > 0
    assert seen > 500


@pytest.mark.parametrize("end", ["", " ", " last", "\n" * 9])
def test_sets_of_texts_longer_than_a_chunk(end):
    unbroken = "x" * (CHUNK_BYTES + 10) + end
    straddling = "a b c d e f " + unbroken
    many = "one two three four five six " * (CHUNK_BYTES // 20) + end
    texts = [unbroken, "short text", straddling, many]
    assert [len(s) for s in shingle_sets(pa.array(texts), 5)] == [len(word_sets(t)) for t in texts]


def test_near_copies_sort_no_list_in_one_task(spark, monkeypatch):
    plans = []

    def noting(df):
        plans.append(df._jdf.queryExecution().toString())
        return store(df)

    monkeypatch.setattr(ngram_join, "store", noting)
    docs = spark.createDataFrame(list(enumerate(edited_texts(3)[:60])), "doc_id long, text string")
    assert near_duplicates(docs).count() == 60
    assert plans and not any("Window" in plan for plan in plans)


def test_near_copies_of_nothing(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert sorted(map(tuple, near_duplicates(docs).collect())) == [(1, 0, 1), (2, 0, 2)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_near_embeddings(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((60, 64))
    near = np.repeat(base[:20], 4, axis=0) + rng.standard_normal((80, 64)) * rng.uniform(0.02, 0.25, (80, 1))
    vectors = np.concatenate([base, near, base[:3], base[3:6] * 50]).astype("f4")
    unit = vectors.astype("f8") / np.linalg.norm(vectors.astype("f8"), axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    np.fill_diagonal(close, False)
    assert close.any()
    odd = [None, [], [0.0] * 64, [None] + [1.0] * 63, [float("nan")] * 64, [float("inf")] * 64, [1.0, 2.0]]
    rows = list(enumerate([*vectors.tolist(), *odd]))
    df = with_clashing_columns(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = {r.vec_id: r for r in embedding_duplicates(df).collect()}
    assert found.keys() == dict(rows).keys()
    links = sum(found[i].n_links for i in range(len(vectors)))
    assert 0.9 * close.sum() <= links <= close.sum()
    assert all(found[i].n_links <= close[i].sum() for i in range(len(vectors)))
    component = smallest_reachable(range(len(vectors)), np.argwhere(close).tolist())
    assert np.mean([found[i].component_id == component[i] for i in component]) > 0.95
    for i in range(len(vectors), len(rows)):
        assert tuple(found[i]) == (i, 0, i, True)
    assert embedding_duplicates(df.limit(0)).count() == 0


def test_large_groups_of_equal_and_near_vectors(spark):
    rng = np.random.default_rng(8)
    base, other = rng.standard_normal((2, 32))
    near = other + rng.standard_normal((1300, 32)) * 0.002  # more than one block
    rows = [(i, v) for i, v in enumerate([base.tolist()] * 3000 + near.tolist())]
    found = {r.vec_id: r for r in embedding_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert len(found) == 4300 and all(tuple(found[i]) == (i, 2999, 0, i == 0) for i in range(3000))
    assert {found[i].component_id for i in range(3000, 4300)} == {3000}
    assert np.mean([found[i].n_links for i in range(3000, 4300)]) > 0.999 * 1299
