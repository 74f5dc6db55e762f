"""Whitening vectors with principal components from an exact characteristic polynomial.

Components become whole numbers, so the scatter matrix of all vectors is an exact sum,
whatever the order it is added in.  Its characteristic polynomial is found modulo one prime
a task and put together, its roots are enclosed with certainty, and each root's null space
gives a component by inverse iteration with 80 digits.  Close or repeated eigenvalues thus
cost no accuracy, and every run gives the same components.

Only matrices of the vectors' length pass through the driver, whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.llm.batches import map_batches
from audience_engine.llm.real_roots import RealRoots, combine_residues, polynomial_modulo, primes_below
from audience_engine.llm.vectors import common_length, exact_products, scaled_blocks
from audience_engine.sources.tables import read_table

SCALE = 64
COMPONENTS = 32
#: Vectors with larger components, after scaling, are left out, so that sums fit 38 digits.
LIMIT = 1 << 40
DIGITS = 80


@dataclass(frozen=True)
class Whitening:
    """What was learned from ``n`` vectors with these ``sums``; one row of ``components`` for each variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: list[float]


def _moment_task(batches: Iterator[pa.RecordBatch], length: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Sums of products of all pairs of components; a constant 1 before them gives their number and sums."""
    total = np.zeros((length + 1, length + 1), object)
    for _, numbers in scaled_blocks(batches, length, SCALE, LIMIT):
        rows = np.concatenate([np.ones((len(numbers), 1), "i8"), numbers], 1)
        total += exact_products(rows.T, rows, wide=True)
    if total[0, 0]:
        a, b = np.triu_indices(length + 1)
        yield pa.RecordBatch.from_arrays([pa.array(a, "i4"), pa.array(b, "i4"), pa.array(map(Decimal, total[a, b]), schema.field(2).type)],
                                         schema=schema)


def _polynomial_task(batches: Iterator[pa.RecordBatch], matrix, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        primes = batch.column(0)
        residues = [polynomial_modulo(matrix.value, p) for p in primes.to_pylist()]
        yield pa.RecordBatch.from_arrays([primes, pa.array(residues, schema.field(1).type)], schema=schema)


def null_space(matrix: np.ndarray, root: int, shift: int, count: int) -> list[np.ndarray]:
    """``count`` orthogonal unit vectors for the eigenvalue ``root / 2**shift`` of a whole-number matrix."""
    size = len(matrix)
    with localcontext(prec=DIGITS):
        value = Decimal(root) / (1 << shift)
        rows = np.array([[Decimal(int(x)) for x in row] for row in matrix], object)
        rows[np.arange(size), np.arange(size)] -= value
        random = np.random.Generator(np.random.PCG64(size))
        vectors = np.array([[Decimal(int(x)) for x in row] for row in random.integers(1, 1000, (size, count))], object)
        tiny = value * Decimal(10) ** (10 - DIGITS)  # stands for a pivot that vanished
        order, factors = [], []
        for k in range(size):
            pivot = k + int(np.argmax(np.abs(rows[k:, k])))
            rows[[k, pivot]] = rows[[pivot, k]]
            rows[k, k] = rows[k, k] or tiny
            order.append(pivot)
            factors.append(rows[k + 1:, k] / rows[k, k])
            rows[k + 1:, k + 1:] -= factors[k][:, None] * rows[k, k + 1:]
        for _ in range(3):
            for k in range(size):
                vectors[[k, order[k]]] = vectors[[order[k], k]]
                vectors[k + 1:] -= factors[k][:, None] * vectors[k]
            for k in reversed(range(size)):
                vectors[k] = (vectors[k] - (rows[k, k + 1:, None] * vectors[k + 1:]).sum(0)) / rows[k, k]
            for j in range(count):
                for i in range(j):
                    vectors[:, j] -= vectors[:, i] * (vectors[:, i] * vectors[:, j]).sum()
                vectors[:, j] /= (vectors[:, j] * vectors[:, j]).sum().sqrt()
        return list(vectors.T.astype("f8"))


def _component_task(batches: Iterator[pa.RecordBatch], matrix, shift: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for place, root, count in zip(*[c.to_pylist() for c in batch.columns]):
            found = null_space(matrix.value, int(root), shift, count)
            yield pa.RecordBatch.from_arrays([pa.array(range(place, place + count), "i4"), pa.array(found, schema.field(1).type)], schema=schema)


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Learn the principal components of all usable vectors, by falling variance.

    Components without any variance are left out, so there may be fewer than asked for, and
    none for a single vector or an empty table.  See ``whiten`` for what is usable.
    """
    spark = vectors.sparkSession
    source = vectors.select(F.col(vector_col).alias("vector"))
    length = common_length(source, "vector")
    # as many sums as the matrix has numbers, whatever the number of vectors
    sums = map_batches(source, _moment_task, [], "a int, b int, total decimal(38,0)", length=length).groupBy("a", "b").agg(F.sum("total"))
    products = np.zeros((length + 1, length + 1), object)
    for a, b, total in sums.collect():
        products[a, b] = products[b, a] = int(total)
    n, totals = products[0, 0], products[0, 1:]
    scatter = n * products[1:, 1:] - totals[:, None] * totals
    trace = sum(scatter.diagonal().tolist())
    if not trace:
        return Whitening(n, totals, np.zeros((0, length)), np.zeros(0), [])

    shared = spark.sparkContext.broadcast(scatter)
    # no coefficient exceeds the product of (1 + eigenvalue), which is largest if all are equal
    primes = primes_below(2**31, (2 + trace // length) ** length)
    rows = map_batches(spark.createDataFrame([(p,) for p in primes], "prime long"), _polynomial_task, ["prime"],
                       "residues array<long>", matrix=shared).collect()
    signs = [(-1) ** k for k in range(length + 1)]
    coefficients = combine_residues([[r * s for r, s in zip(row["residues"], signs)] for row in rows], [row["prime"] for row in rows])

    polynomial = RealRoots(coefficients)
    roots = polynomial.largest(components)
    groups = [(roots.index(root), str(root), roots.count(root)) for root in dict.fromkeys(roots)]
    found = map_batches(spark.createDataFrame(groups, "place int, root string, count int"), _component_task, [],
                        "place int, component array<double>", matrix=shared, shift=polynomial.shift).collect()
    unit = 1 << polynomial.shift
    return Whitening(n, totals, np.array([row["component"] for row in sorted(found)]),
                     np.array([root / (unit * n * n) for root in roots]), [root / (unit * trace) for root in roots])


def _whitened(batches: Iterator[pa.RecordBatch], fit: Whitening) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Usable rows, their vectors as ``n x - S`` in whole numbers, and whitened."""
    across = fit.components.T / np.sqrt(fit.variances)
    largest_sum = max(map(abs, fit.sums), default=0)
    for rows, numbers in scaled_blocks(batches, len(fit.sums), SCALE, LIMIT):
        # the plain way if squares of the deviations fit 64 bits, else Python's numbers
        fits = len(fit.sums) * (int(np.abs(numbers).max()) * fit.n + largest_sum) ** 2 < 2**63
        kind = "i8" if fits else object
        deviations = numbers.astype(kind) * fit.n - fit.sums.astype(kind)
        yield rows, deviations, (deviations / fit.n).astype("f8") @ across


def _whiten_task(batches: Iterator[pa.RecordBatch], fit, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    kinds = [field.type for field in schema][-2:]
    for rows, deviations, white in _whitened(batches, fit.value):
        squares = (deviations * deviations).sum(1)
        if squares.dtype == object:
            squares = [Decimal(s) if s < 10**38 else None for s in squares]
        ends = np.arange(len(white) + 1, dtype="i4") * white.shape[1]
        yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(squares).cast(kinds[0]),
                                          pa.ListArray.from_arrays(ends, white.ravel()).cast(kinds[1])], schema=schema)


def _covariance_task(batches: Iterator[pa.RecordBatch], fit, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    total = np.zeros((len(fit.value.components) + 1,) * 2)
    for _, _, white in _whitened(batches, fit.value):
        rows = np.concatenate([np.ones((len(white), 1)), white], 1)
        total += rows.T @ rows
    a, b = np.indices(total.shape)
    yield pa.RecordBatch.from_arrays([pa.array(a.ravel(), "i4"), pa.array(b.ravel(), "i4"), pa.array(total.ravel())], schema=schema)


def whiten(vectors: DataFrame, fit: Whitening, carried: list[str], vector_col: str = "embedding") -> DataFrame:
    """Project vectors on the components, each scaled to variance 1.

    Vectors are left out that are null, empty, of another length than most, or hold a
    component that is null, not finite or beyond 10**10.

    Returns the ``carried`` columns, ``deviation`` (the exact squared length of ``n x - S``,
    for whole-number vectors x with sums S; null beyond 38 digits) and the array ``whitened``.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(fit)
    return map_batches(vectors.select(*carried, vector_col), _whiten_task, carried, "deviation decimal(38,0), whitened array<double>", fit=shared)


def identity_error(vectors: DataFrame, fit: Whitening, vector_col: str = "embedding") -> float:
    """How far the covariance of all whitened vectors is from the identity, in its worst entry."""
    size = len(fit.components)
    if not size:
        return 0.0
    shared = vectors.sparkSession.sparkContext.broadcast(fit)
    sums = map_batches(vectors.select(vector_col), _covariance_task, [], "a int, b int, total double", fit=shared)
    products = np.zeros((size + 1, size + 1))
    for a, b, total in sums.groupBy("a", "b").agg(F.sum("total")).collect():
        products[a, b] = total
    means = products[0, 1:] / fit.n
    return float(np.abs(products[1:, 1:] / fit.n - np.outer(means, means) - np.eye(size)).max())


def run_whiten_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whiten all embeddings: one row for each vector and component.

    ``deviation`` is null where it exceeds 64 bits, as it does for over 40 million unit vectors.
    """
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    fit = fit_whitening(vectors)
    explained = F.array(*map(F.lit, fit.explained)).cast("array<double>")
    return (whiten(vectors, fit, ["vec_id"])
            .select("vec_id", F.expr("try_cast(deviation AS bigint)").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("place")).alias("explained"), F.lit(identity_error(vectors, fit)).alias("identity_error")))
