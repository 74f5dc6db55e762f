"""Vector codes and whitening against plain calculations over made-up vectors."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from audience_engine.llm.real_roots import RealRoots
from audience_engine.llm.vector_codes import encode_vectors, learn_codebooks, run_compress_vectors
from audience_engine.llm.vectors import exact_products
from audience_engine.llm.whitening import fit_whitening, identity_error, run_whiten_vectors, whiten

ODD = [None, [], [0.5] * 7, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [3e38] * 8]


def table(spark, vectors, odd=ODD):
    rows = [(i, i % 3 or None, v) for i, v in enumerate([*vectors, *odd])]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").repartition(5)
    return df.selectExpr("*", "1 AS code", "2 AS error", "3 AS id", "4 AS deviation", "5 AS vector")


def test_products_are_exact():
    rng = np.random.default_rng(5)
    for high in (2**10, 2**29, 2**44):
        a, b = rng.integers(-high, high, (20, 30)), rng.integers(-high, high, (30, 10))
        assert (exact_products(a, b, wide=True) == a.astype(object) @ b.astype(object)).all()
        if high < 2**29:
            assert (exact_products(a, b) == a @ b).all()


def plain_codes(numbers, parts, entries, rounds):
    width = numbers.shape[1] // parts
    books = [numbers[:entries, p * width:(p + 1) * width].copy() for p in range(parts)]
    nearest = lambda p: ((numbers[:, None, p * width:(p + 1) * width] - books[p]) ** 2).sum(2)
    for _ in range(rounds):
        for p in range(parts):
            best = nearest(p).argmin(1)
            for entry in set(best.tolist()):
                books[p][entry] = numbers[best == entry, p * width:(p + 1) * width].sum(0) // (best == entry).sum()
    return books, np.stack([nearest(p).argmin(1) for p in range(parts)], 1), sum(nearest(p).min(1) for p in range(parts))


def test_vector_codes(spark):
    rng = np.random.default_rng(6)
    vectors = np.concatenate([rng.integers(-3, 3, (300, 8)) / 4, rng.standard_normal((80, 8)), rng.standard_normal((5, 8)) * 3000])
    vectors = np.concatenate([vectors, vectors[:40]]).astype("f4")  # repeated rows and many ties
    df = table(spark, vectors.tolist())
    books, codes, errors = plain_codes(np.floor(vectors.astype("f8") * 1024).astype("i8"), 4, 20, 4)
    learned = learn_codebooks(df, entries=20)
    assert (learned == np.array(books)).all()
    found = {r.vec_id: (r.code, r.error) for r in encode_vectors(df, learned, ["vec_id"]).collect()}
    assert found == {i: (bytes(c.tolist()).hex(), e) for i, (c, e) in enumerate(zip(codes, errors))}


def test_vector_codes_of_few_or_no_vectors(spark):
    few = table(spark, [[0.25] * 8, [0.5] * 8])
    assert sorted(map(tuple, encode_vectors(few, learn_codebooks(few), ["vec_id"]).collect())) == [(0, "00000000", 0), (1, "01010101", 0)]
    for none in (table(spark, []), few.limit(0)):
        assert encode_vectors(none, learn_codebooks(none), ["vec_id"]).count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        learn_codebooks(few, parts=3)


def test_codes_of_the_tables(spark, small_dir):
    rows = sorted(spark.read.parquet(f"{small_dir}/embeddings.parquet").collect(), key=lambda r: r.vec_id)
    books, codes, errors = plain_codes(np.floor(np.array([r.embedding for r in rows]) * 1024).astype("i8"), 4, 256, 4)
    of_label = defaultdict(int)
    for r, e in zip(rows, errors.tolist()):
        of_label[r.label] += e
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()
    assert sorted(map(tuple, run_compress_vectors(spark, small_dir).collect())) == [
        (r.vec_id, bytes(c.tolist()).hex(), e, of_label[r.label], digest) for r, c, e in zip(rows, codes, errors.tolist())]


def test_roots_are_found_with_their_multiplicity():
    eigenvalues = [10**30, 7, 5, 5, 5, 2, 2, 0, 0]
    e = [1]
    for value in eigenvalues:
        e = [a + value * b for a, b in zip([*e, 0], [0, *e])]
    roots = RealRoots(e)
    for wanted in (4, 32):
        assert [r + 1 >> roots.shift for r in roots.largest(wanted)] == eigenvalues[:min(wanted, 7)]


def check_whitening(df, vectors, components):
    numbers = np.floor(np.asarray(vectors, "f4").astype("f8") * 64).astype("i8")
    n, sums = len(numbers), numbers.sum(0)
    variances, axes = np.linalg.eigh(np.cov(numbers.T, bias=True))
    fit = fit_whitening(df)
    assert fit.n == n and len(fit.components) == components
    assert np.allclose(fit.variances, variances[::-1][:components], rtol=1e-9)
    assert np.allclose(fit.explained, variances[::-1][:components] / variances.sum())
    assert np.allclose(fit.components @ fit.components.T, np.eye(components), atol=1e-14)
    found = {r.vec_id: r for r in whiten(df, fit, ["vec_id"]).collect()}
    assert found.keys() == set(range(n))
    assert [int(found[i].deviation) for i in range(n)] == ((n * numbers - sums) ** 2).sum(1).tolist()
    white = np.array([found[i].whitened for i in range(n)])
    assert np.allclose(white, (numbers - sums / n) @ fit.components.T / np.sqrt(fit.variances))
    assert np.abs(np.cov(white.T, bias=True) - np.eye(components)).max() < 1e-9 and identity_error(df, fit) < 1e-9


def test_whitening(spark):
    rng = np.random.default_rng(7)
    vectors = rng.standard_normal((200, 8)) * [9, 5, 5, 1, 1, 0.2, 0.1, 1]
    check_whitening(table(spark, vectors.tolist()), vectors, 8)
    vectors[:, 3], vectors[:, 7] = vectors[:, 2], 0.5  # a repeated and a constant component
    check_whitening(table(spark, vectors.tolist()), vectors, 6)


def test_whitening_with_equal_variances(spark):
    corners = [[float(x >> i & 1) for i in range(5)] for x in range(32)]
    df = table(spark, corners, odd=[])
    fit = fit_whitening(df)
    assert np.allclose(fit.variances, 1024) and np.allclose(fit.components @ fit.components.T, np.eye(5), atol=1e-14)
    assert identity_error(df, fit) < 1e-12


def test_whitening_of_one_or_no_vector(spark):
    for df, n in ((table(spark, [[1.0] * 8] * 3), 3), (table(spark, []), 0), (table(spark, []).limit(0), 0)):
        fit = fit_whitening(df)
        assert (fit.n, len(fit.components), identity_error(df, fit)) == (n, 0, 0.0)
        assert [(int(r.deviation), r.whitened) for r in whiten(df, fit, ["vec_id"]).collect()] == [(0, [])] * n


def test_whitening_the_tables(spark, small_dir):
    rows = run_whiten_vectors(spark, small_dir).collect()
    n = spark.read.parquet(f"{small_dir}/embeddings.parquet").count()
    assert len(rows) == 32 * n and {r.n for r in rows} == {n}
    assert {r.component for r in rows} == set(range(1, 33)) and max(r.identity_error for r in rows) < 1e-4
