"""Compressing vectors to a few bytes by product quantisation in whole numbers.

Components become whole numbers, and a vector is cut into equal parts.  Every part position
has a codebook of up to 256 entries; a vector's code names the nearest entry for each part.
Distances come from matrix products of limbs that float64 holds exactly, so a tie is a true
tie and any cluster layout gives the same codes.

A round of learning reads all vectors once.  Each task adds up the parts of its own rows by
entry, so at most one row per entry and task is exchanged, whatever the number of vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.llm.batches import map_batches
from audience_engine.llm.vectors import common_length, exact_products, scaled_blocks
from audience_engine.session import store
from audience_engine.sources.tables import read_table

SCALE = 1024
PARTS, ENTRIES, ROUNDS = 4, 256, 4


def _limit(length: int) -> int:
    """Components below this have squared distances whose sum fits 64 bits."""
    return 1 << ((62 - length.bit_length()) // 2 - 1)


def _nearest(part: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first nearest entry of each row, and its squared distance."""
    # a row's own square is the same for all entries
    scores = (entries * entries).sum(1) - 2 * exact_products(part, entries.T)
    best = scores.argmin(1)
    return best, scores[np.arange(len(part)), best] + (part * part).sum(1)


def _seed_task(batches: Iterator[pa.RecordBatch], length: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for rows, numbers in scaled_blocks(batches, length, SCALE, _limit(length)):
        yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(list(numbers), schema.field(1).type)], schema=schema)


def _sum_task(batches: Iterator[pa.RecordBatch], length: int, codebooks, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The sum of the parts nearest to each entry, with their number in the last place."""
    books = codebooks.value
    width = length // len(books)
    sums = np.zeros((len(books), len(books[0]), width + 1), "i8")
    for _, numbers in scaled_blocks(batches, length, SCALE, _limit(length)):
        for p, entries in enumerate(books):
            part = numbers[:, p * width:(p + 1) * width]
            best, _ = _nearest(part, entries)
            order = np.argsort(best, kind="stable")
            used, starts = np.unique(best[order], return_index=True)
            sums[p, used, :width] += np.add.reduceat(part[order], starts)
            sums[p, used, width] += np.diff(np.append(starts, len(part)))
    part, entry = np.nonzero(sums[:, :, width])
    found = sums[part, entry]
    place = np.tile(np.arange(width + 1), len(part))
    yield pa.RecordBatch.from_arrays([pa.array(np.repeat(part, width + 1), "i4"), pa.array(np.repeat(entry, width + 1), "i4"),
                                      pa.array(place, "i4"), pa.array(found.ravel())], schema=schema)


def _code_task(batches: Iterator[pa.RecordBatch], length: int, codebooks, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    books = codebooks.value
    width = length // len(books)
    for rows, numbers in scaled_blocks(batches, length, SCALE, _limit(length)):
        found = [_nearest(numbers[:, p * width:(p + 1) * width], entries) for p, entries in enumerate(books)]
        codes = np.stack([best for best, _ in found], 1).astype("u1")
        text = codes.tobytes().hex()
        each = 2 * len(books)
        yield pa.RecordBatch.from_arrays(
            [*rows.columns[:-1], pa.array([text[i:i + each] for i in range(0, len(text), each)], pa.string()),
             pa.array(sum(distance for _, distance in found), "i8")], schema=schema)


def learn_codebooks(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks as whole numbers, ``[part, entry, place]``, learned from all vectors.

    They start as the vectors with the smallest ids.  In each round every part goes to its
    nearest entry, the first of a tie, and an entry becomes the mean of its parts, rounded
    down; an entry without parts stays.  Unusable vectors (see ``encode_vectors``) are left
    out.  Fewer vectors than entries make smaller codebooks; without any they are empty.
    """
    source = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    length = common_length(source, "vector")
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    width = length // parts
    seeds = (map_batches(source, _seed_task, ["id"], "numbers array<long>", length=length)
             .orderBy(F.col("id").asc_nulls_last(), "numbers").limit(entries).collect())
    books = np.array([row["numbers"] for row in seeds], "i8").reshape(len(seeds), parts, width).swapaxes(0, 1).copy()
    for _ in range(rounds if seeds else 0):
        shared = vectors.sparkSession.sparkContext.broadcast(books)
        sums = map_batches(source.select("vector"), _sum_task, [], "part int, entry int, place int, total long",
                           length=length, codebooks=shared)
        # one row for each number of the codebooks, so the result has a fixed size
        totals = np.zeros((parts, len(seeds), width + 1), object)
        for part, entry, place, total in sums.groupBy("part", "entry", "place").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect():
            totals[part, entry, place] = int(total)
        used = totals[:, :, width] > 0
        books = books.copy()
        books[used] = (totals[used][:, :width] // totals[used][:, width:]).astype("i8")
    return books


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, carried: list[str], vector_col: str = "embedding") -> DataFrame:
    """Name the nearest codebook entry for every part of a vector.

    Vectors are left out that are null, empty, of another length than the codebooks', or
    hold a component that is null, not finite or so large (65,536 or more for vectors of 64)
    that squared distances do not fit 64 bits.

    Returns the ``carried`` columns, ``code`` (two hex digits a part) and ``error``, the
    squared distance to the named entries in units of 1/1024.
    """
    parts, _, width = codebooks.shape
    shared = vectors.sparkSession.sparkContext.broadcast(codebooks)
    return map_batches(vectors.select(*carried, vector_col), _code_task, carried, "code string, error long",
                       length=parts * width, codebooks=shared)


def run_compress_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings, with the error of each vector and of its label, and a digest of the codebooks."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "label", "embedding")
    codebooks = learn_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    codes = store(encode_vectors(vectors, codebooks, ["vec_id", "label"]))
    labels = store(codes.groupBy("label").agg(F.sum("error").alias("label_error"))).withColumnRenamed("label", "of_label")
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
