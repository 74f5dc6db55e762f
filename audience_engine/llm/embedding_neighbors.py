"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Vectors close to each other are close on any line they are projected to.  Each of several
tables sorts the vectors by the cells they fall in on a few lines, so that likely neighbours
stand together.  Within such a run the vectors are sorted on many further lines.  A window
is centred on every vector on each of them, and the vectors found in enough of its windows,
as nearly all true neighbours are, are verified by their cosine.  No other cosine is computed.

Equal vectors are merged first.  A large run is cut into blocks that are compared two by two
in tasks of their own.  Pairs stay inside the task: it returns how many links a vector has
and one vector it can be reached from, so a large group of near copies makes no more rows
than it has vectors.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.llm.batches import map_batches
from audience_engine.operators.graph.components import connected_components
from audience_engine.session import materialize, store
from audience_engine.sources.tables import read_table

TABLES, LINES_PER_TABLE, CELL = 6, 8, 2.5
COUNTED_LINES, WINDOW = 24, 0.6
#: Of true neighbours, the share that the collision count may lose.
LOST = 1e-3
BLOCK = 1000


@lru_cache
def _lines(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Directions for vectors of one length, scaled so that projections have unit spread, and cell offsets."""
    random = np.random.Generator(np.random.PCG64(size))
    lines = random.standard_normal((size, TABLES * LINES_PER_TABLE + COUNTED_LINES))
    return lines * math.sqrt(size) / np.linalg.norm(lines, axis=0), random.uniform(0, CELL, TABLES * LINES_PER_TABLE)


def least_collisions(cosine: float) -> int:
    """Windows that two vectors with this cosine share, in all but ``LOST`` of cases."""
    distance = math.sqrt(2 - 2 * cosine)
    hit = math.erf(WINDOW / distance / math.sqrt(2)) if distance else 1.0
    below = 0.0
    for count in range(COUNTED_LINES + 1):
        below += math.comb(COUNTED_LINES, count) * hit**count * (1 - hit) ** (COUNTED_LINES - count)
        if below > LOST:
            return count
    return COUNTED_LINES


def _units(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _matrices(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length but 0, the places of its vectors and the vectors as rows; null components become NaN."""
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]):
        at = np.flatnonzero(lengths == length)
        yield at, vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _digest_task(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """A digest that only equal vectors share; null for those without a direction."""
    for batch in batches:
        digests: list[bytes | None] = [None] * batch.num_rows
        for at, rows in _matrices(batch.column(1)):
            for i in np.flatnonzero(np.isfinite(rows).all(1) & rows.any(1)):
                digests[at[i]] = hashlib.blake2b(rows[i].tobytes(), digest_size=16).digest()
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(digests, pa.binary())], schema=schema)


def _cell_task(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = np.zeros((batch.num_rows, TABLES), "i8")
        for rows, vectors in _matrices(batch.column(batch.num_columns - 1)):
            lines, offsets = _lines(vectors.shape[1])
            at = np.floor((_units(vectors.astype("f8")) @ lines[:, :len(offsets)] + offsets) / CELL).astype("i8")
            # cells are small whole numbers, so 7 bits hold each and the key is exact
            cells[rows] = ((at.reshape(-1, TABLES, LINES_PER_TABLE) & 127) << (7 * np.arange(LINES_PER_TABLE))).sum(2)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(cells), schema.field(schema.names[-1]).type)], schema=schema)


def _colliding(units: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray]]:
    """Every vector with the later ones that share at least so many of its windows."""
    sorted_lines = []
    for places in (units @ _lines(units.shape[1])[0][:, -COUNTED_LINES:]).T:
        order = np.argsort(places)
        ascending = places[order]
        sorted_lines.append((order, np.searchsorted(ascending, places - WINDOW), np.searchsorted(ascending, places + WINDOW, "right")))
    for query in range(len(units) - 1):
        windows = np.concatenate([order[first[query]:last[query]] for order, first, last in sorted_lines])
        yield query, query + 1 + np.flatnonzero(np.bincount(windows, minlength=len(units))[query + 1:] >= least)


def _link_block(table: int, cross: bool, sides: np.ndarray, units: np.ndarray, cells: np.ndarray, copies: np.ndarray,
                cosine: float, least: int) -> tuple[np.ndarray, np.ndarray]:
    """For each vector of a block pair, its links found here and the first vector it can be reached from."""
    linked = np.zeros((len(units), len(units)), bool)
    for query, others in _colliding(units, least):
        if cross:
            others = others[sides[others] != sides[query]]
        # a pair counts in the first table where it meets
        others = others[(cells[others, :table] != cells[query, :table]).all(1)]
        others = others[units[others] @ units[query] >= cosine]
        linked[query, others] = linked[others, query] = True
    root = np.arange(len(units))
    waiting = linked.any(1)
    while waiting.any():
        first = int(np.argmax(waiting))
        reached = np.zeros(len(units), bool)
        edge = np.array([first])
        while len(edge):
            reached[edge] = True
            edge = np.flatnonzero(linked[edge].any(0) & ~reached)
        root[reached] = first
        waiting &= ~reached
    return linked @ copies, root


def _runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """The rows of sorted batches that agree in the first ``keys`` columns, together."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        key = np.stack([batch.column(i).to_numpy() for i in range(keys)], 1)
        cuts = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(1)) + 1), len(key)]
        for start, end in zip(cuts, cuts[1:]):
            if held and tuple(key[start]) != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = tuple(key[start])
    if held:
        yield pa.Table.from_batches(held)


def _link_task(batches: Iterator[pa.RecordBatch], cosine: float, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    least = least_collisions(cosine)
    found: list[pa.Table] = []
    for run in _runs(batches, 5):
        if run.num_rows < 2:
            continue
        table, size, _, low, high = (run.column(i)[0].as_py() for i in range(5))
        units = _units(run.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, size).astype("f8"))
        cells = run.column("cells").combine_chunks().flatten().to_numpy().reshape(-1, TABLES)
        links, root = _link_block(table, low != high, run.column("own").to_numpy(), units, cells,
                                  run.column("copies").to_numpy(), cosine, least)
        linked = np.flatnonzero(links)
        if len(linked):
            ids = run.column("vec_id").combine_chunks()
            found.append(pa.Table.from_arrays([ids.take(pa.array(linked)), ids.take(pa.array(root[linked])),
                                               pa.array(links[linked].astype("i8"))], schema=schema))
        if len(found) > 1000:
            yield from pa.concat_tables(found).combine_chunks().to_batches()
            found = []
    if found:
        yield from pa.concat_tables(found).combine_chunks().to_batches()


def embedding_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine`` and group what is linked.

    No pair below the limit is linked; about 96 of 100 pairs right at the limit are found,
    and more of the closer ones.  A vector that is null, empty, zero or holds a null or
    non-finite component is linked with nothing, nor are vectors of different lengths.
    Ids are taken as unique; other columns are ignored.

    Returns ``(vec_id, n_links, component_id, kept)``: the smallest id that can be reached
    over links, and whether that is the vector's own.
    """
    exact = vectors.schema[vector_col].dataType.simpleString() == "array<float>"
    source = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<float>" if exact else "array<double>").alias("vector"))
    digests = map_batches(source, _digest_task, ["vec_id", "vector"], "digest binary")
    merged = store(digests.where("digest IS NOT NULL").groupBy("digest")
                   .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")))
    spread = (map_batches(merged.select("vec_id", "copies", "vector"), _cell_task, ["vec_id", "copies", "vector"], "cells array<long>")
              .select("*", F.size("vector").alias("size"), F.posexplode("cells").alias("table", "cell")))
    run = ["table", "size", "cell"]
    counts = spread.groupBy(*run).count().where("count > 1").withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int"))
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    blocks = (spread.join(store(counts), run).withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select(*run, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "vec_id", "copies",
                      "cells", "vector"))
    pair = [*run, "low", "high"]
    links = materialize(map_batches(blocks.repartition(*pair).sortWithinPartitions(*pair).withColumn("root", F.col("vec_id")),
                                    _link_task, ["vec_id", "root"], "links long", cosine=cosine))
    components = connected_components(links.select("vec_id", "root").distinct(), "vec_id", "root")
    groups = (merged.select("digest", "vec_id", "copies")
              .join(links.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left")
              .join(components.withColumnRenamed("vertex", "vec_id"), "vec_id", "left")
              .select("digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "vec_id").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return (digests.select("vec_id", "digest").join(groups, "digest", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    (F.col("vec_id") == component).alias("kept")))


def run_embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find near-duplicate embeddings, whatever their labels."""
    return embedding_duplicates(read_table(spark, tables_dir, "embeddings"))
