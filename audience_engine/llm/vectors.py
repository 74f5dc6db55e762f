"""Exact whole-number arithmetic on columns of vectors, in blocks of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 4096


def common_length(vectors: DataFrame, vector_col: str) -> int:
    """The length that most vectors have, the smaller one of a tie; 0 without any vector."""
    lengths = vectors.where(F.size(vector_col) > 0).groupBy(F.size(vector_col).alias("length")).count()
    first = lengths.orderBy(F.desc("count"), "length").first()
    return first["length"] if first else 0


def scaled_blocks(batches: Iterator[pa.RecordBatch], length: int, scale: int, limit: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The usable rows of each batch, with their vectors as ``floor(scale * x)`` in int64.

    The last column of a batch holds the vectors.  Rows are left out whose vector is null,
    of another length, or has a null or non-finite component or one of ``limit`` or more
    after scaling.  There are none of length 0.
    """
    for batch in batches if length else ():
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            rows = batch.slice(start, BLOCK_ROWS)
            column = rows.column(rows.num_columns - 1)
            fits = pc.fill_null(pc.equal(pc.list_value_length(column), length), False)
            rows = rows.filter(fits)
            if not rows.num_rows:
                continue
            values = rows.column(rows.num_columns - 1).flatten().cast(pa.float64())
            scaled = np.floor(values.to_numpy(zero_copy_only=False).reshape(-1, length) * scale)  # nulls become NaN
            usable = (np.abs(scaled) < limit).all(1)
            if usable.any():
                yield rows.filter(pa.array(usable)), scaled[usable].astype("i8")


def _limbs(numbers: np.ndarray, bits: int) -> list[np.ndarray]:
    """Signed digits to the base ``2**bits``, lowest first, as float64; at least one."""
    half, limbs = 1 << (bits - 1), []
    while True:
        low = ((numbers + half) & ((1 << bits) - 1)) - half
        limbs.append(low.astype("f8"))
        numbers = (numbers - low) >> bits
        if not numbers.any():
            return limbs


def exact_products(a: np.ndarray, b: np.ndarray, wide: bool = False) -> np.ndarray:
    """``a @ b`` for int64 matrices without rounding, at the speed of float64 products.

    Both are split into limbs so short that no sum of products exceeds 2**53; the partial
    results are put together in int64, or in Python's unbounded numbers if ``wide``.
    """
    bits = (53 - max(a.shape[1] - 1, 1).bit_length()) // 2 + 1  # a signed limb is below 2**(bits - 1)
    total = 0
    for i, x in enumerate(_limbs(a, bits)):
        for j, y in enumerate(_limbs(b, bits)):
            part = (x @ y).astype("i8")
            total = total + ((part.astype(object) if wide else part) << (bits * (i + j)))
    return total
