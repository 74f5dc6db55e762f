"""Principal components of wide, sparse features.

The covariance matrix of 50,000 one-hot columns has 2.5 billion entries, too many for one
machine.  It is never built here: each pass over the rows multiplies it with a few dozen
directions, and the components are taken from the space that the products span (a
randomized block Krylov method).  Memory grows with the width, not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Estimator
from pyspark.ml.common import _py2java
from pyspark.ml.feature import PCAModel
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Directions taken beyond the components asked for; they speed up convergence.
SPARE = 10
#: Entries of a dense block of rows.
BLOCK_ENTRIES = 1 << 22


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Dense blocks of rows, each cut to the columns that are in use there."""
    for batch in batches:
        vectors = batch.column(0)
        sparse = pc.equal(pc.struct_field(vectors, "type"), 0)
        for kind in (True, False):
            some = vectors.filter(sparse if kind else pc.invert(sparse))
            for start in range(0, len(some), step := max(1, BLOCK_ENTRIES // width)):
                part = some.slice(start, step)
                values = pc.struct_field(part, "values")
                numbers = values.flatten().to_numpy()
                if kind:
                    used, columns = np.unique(pc.struct_field(part, "indices").flatten().to_numpy(), return_inverse=True)
                    block = np.zeros((len(part), len(used)))
                    block[np.repeat(np.arange(len(part)), pc.list_value_length(values).to_numpy()), columns] = numbers
                    yield used, block
                else:
                    yield np.arange(width), numbers.reshape(-1, width)


def _product_task(batches: Iterator[pa.RecordBatch], directions, offset: np.ndarray) -> Iterator[pa.RecordBatch]:
    """This task's share of ``X' (X D - offset)``, for the columns that its rows use."""
    d = directions.value
    total, seen = np.zeros(d.shape), np.zeros(len(d), bool)
    for used, block in _blocks(batches, len(d)):
        total[used] += block.T @ (block @ d[used] - offset)
        seen[used] = True
    at = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(at), *map(pa.array, total[at].T)], ["at", *[f"p{i}" for i in range(d.shape[1])]])


def _covariance_times(rows: DataFrame, directions: np.ndarray, mean: np.ndarray, n: int) -> np.ndarray:
    names = [f"p{i}" for i in range(directions.shape[1])]
    shared = rows.sparkSession.sparkContext.broadcast(directions)  # width times a few dozen numbers
    offset = mean @ directions
    parts = rows.mapInArrow(lambda batches: _product_task(batches, shared, offset), "at long, " + ", ".join(f"{p} double" for p in names))
    sums = parts.groupBy("at").agg(*[F.sum(p).alias(p) for p in names]).toArrow()  # one row for each column of the features
    product = np.zeros(directions.shape)
    product[sums.column("at").to_numpy()] = np.stack([sums.column(p).to_numpy() for p in names], 1)
    shared.destroy()
    return product / n


def principal_components(features: DataFrame, column: str, k: int, seed: int = 7, tolerance: float = 1e-6,
                         passes: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """The first ``k`` components of a vector column, as columns, and their shares of the variance.

    Passes end when every component is an eigenvector of the covariance up to ``tolerance``,
    at the latest after ``passes``.  Features with no more than a few times ``k`` columns are solved exactly.
    """
    stats = features.select(Summarizer.metrics("count", "mean", "variance").summary(F.col(column)).alias("s")).select("s.*").first()
    n, mean = stats["count"], stats["mean"].toArray()
    width = len(mean)
    if not 0 < k <= width:
        raise ValueError(f"cannot take {k} components of {width} columns")
    rows = features.select(F.unwrap_udt(column).alias("features")).persist()
    basis = images = np.zeros((width, 0))
    block = np.random.default_rng(seed).standard_normal((width, min(width, k + SPARE)))
    for _ in range(passes):
        for _ in range(2):  # once more, as the first time leaves rounding errors
            block = np.linalg.qr(block - basis @ (basis.T @ block))[0]
        image = _covariance_times(rows, block, mean, n)
        basis, images = np.hstack([basis, block]), np.hstack([images, image])
        small = basis.T @ images
        variances, turns = np.linalg.eigh((small + small.T) / 2)
        variances, turns = np.maximum(variances[:-k - 1:-1], 0), turns[:, :-k - 1:-1]
        components = basis @ turns
        errors = np.linalg.norm(images @ turns - components * variances, axis=0)
        if basis.shape[1] == width or (errors <= tolerance * variances + 1e-13 * variances[0]).all():
            break
        block = image[:, :width - basis.shape[1]]
    rows.unpersist()
    total = stats["variance"].toArray().sum() * (n - 1) / n
    return components, variances / total if total else variances


class WidePCA(Estimator):
    """Fits MLlib's ``PCAModel`` on features of any width; a stage of a pipeline."""

    def __init__(self, k: int, inputCol: str, outputCol: str):
        super().__init__()
        self.k, self.input_col, self.output_col = k, inputCol, outputCol

    def _fit(self, dataset: DataFrame) -> PCAModel:
        components, explained = principal_components(dataset, self.input_col, self.k)
        context = dataset.sparkSession.sparkContext
        matrix = DenseMatrix(*components.shape, components.ravel(order="F"))
        model = PCAModel(context._jvm.org.apache.spark.ml.feature.PCAModel(self.uid, _py2java(context, matrix),
                                                                           _py2java(context, DenseVector(explained))))
        return model._set(k=self.k, inputCol=self.input_col, outputCol=self.output_col)
