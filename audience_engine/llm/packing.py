"""Packing tokenized documents into training sequences of several lengths.

Context sizes are powers of two (2048, 1024, 512, 256).  A document, or what is left of
it after whole long windows, is routed to the smallest size that holds it.  Each window
is opened by a document of its own size, and its gap is filled from the shorter ones, the
last of which is cut to fit.  So windows come out exactly full, and only the few that
a task has left at its end need padding.

Everything happens within a task, a slice of documents at a time: nothing is shuffled,
and a rerun of a lost task makes the same sequences.
"""

from __future__ import annotations

import os
from bisect import bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.llm.batches import map_batches
from audience_engine.llm.byte_bpe import ByteBpeEncoder
from audience_engine.llm.files import read_shared_bytes
from audience_engine.sources.tables import read_table

CONTEXT_SIZES = (2048, 1024, 512, 256)
ID_BYTES = 4
SLICE_TOKENS = 2_000_000
COLUMNS = ("doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset", "context", "step_group")

#: A piece of a document: (length, document's number in the slice, start).
Piece = tuple[int, int, int]


def fill_windows(pool: list[Piece], sizes: tuple[int, ...] = CONTEXT_SIZES) -> Iterator[tuple[int, list[Piece]]]:
    """Deal pieces out to windows ``(context size, pieces)``; each token lands in exactly one.

    Every window but the last few is exactly full.  A window that is not is as long as
    the longest context allows, since it is padded to that.
    """
    longest = sizes[0]
    waiting: list[Piece] = []
    for length, doc, start in pool:
        whole = length - length % longest
        for at in range(0, whole, longest):
            yield longest, [(longest, doc, start + at)]
        if length > whole:
            waiting.append((length - whole, doc, start + whole))
    waiting.sort()

    left_over: list[Piece] = []
    while waiting:
        piece = waiting.pop()
        size = next(s for s in reversed(sizes) if s >= piece[0])
        window, gap = [piece], size - piece[0]
        while gap and waiting:
            at = bisect_right(waiting, (gap, float("inf"), 0)) - 1  # the longest that still fits
            if at >= 0:
                chosen = waiting.pop(at)
            else:  # all are longer than the gap: cut the shortest
                length, doc, start = waiting.pop(0)
                chosen = (gap, doc, start)
                insort(waiting, (length - gap, doc, start + gap))
            window.append(chosen)
            gap -= chosen[0]
        if gap:
            left_over += window
        else:
            yield size, window

    window, gap = [], longest
    for length, doc, start in left_over:
        while length:
            taken = min(length, gap)
            window.append((taken, doc, start))
            length, start, gap = length - taken, start + taken, gap - taken
            if not gap:
                yield longest, window
                window, gap = [], longest
    if window:
        yield longest, window


def _pack_slice(ids: list, tokens: list[bytes], first_sequence: int, groups: dict, step_tokens: int, sizes) -> dict[str, list]:
    out: dict[str, list] = {name: [] for name in COLUMNS}
    pool = [(len(t) // ID_BYTES, i, 0) for i, t in enumerate(tokens)]
    for sequence, (size, window) in enumerate(fill_windows(pool, sizes), first_sequence):
        # A step holds windows of one size and always about the same number of tokens.
        group, room = groups.get(size, (0, 0))
        if room < size:
            groups["next"] = group = groups.get("next", first_sequence) + 1
            room = step_tokens
        groups[size] = (group, room - size)
        offset = 0
        for length, doc, start in window:
            piece = tokens[doc][start * ID_BYTES:(start + length) * ID_BYTES]
            for name, value in zip(COLUMNS, (ids[doc], start, length, piece, len(tokens[doc]) // ID_BYTES, sequence,
                                             offset, size, group)):
                out[name].append(value)
            offset += length
    return out


def _pack_task(batches: Iterator[pa.RecordBatch], tokenizer, end_id: int, step_tokens: int, sizes, schema: pa.Schema):
    encoder = ByteBpeEncoder(tokenizer.value)
    end = end_id.to_bytes(ID_BYTES, "little")
    sequence = TaskContext.get().partitionId() << 40
    groups: dict = {"next": sequence}
    ids, tokens, held = [], [], 0

    def flush():
        nonlocal ids, tokens, held, sequence
        packed = _pack_slice(ids, tokens, sequence, groups, step_tokens, sizes)
        ids, tokens, held = [], [], 0
        if packed["sequence_id"]:
            sequence = packed["sequence_id"][-1] + 1
            yield pa.RecordBatch.from_arrays([pa.array(packed[f.name], f.type) for f in schema], schema=schema)

    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(key)
            tokens.append(encoder.encode(text.as_py() or "") + end)
            held += len(tokens[-1]) // ID_BYTES
            if held >= SLICE_TOKENS:
                yield from flush()
    yield from flush()


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 1,
                   sizes: tuple[int, ...] = CONTEXT_SIZES, step_tokens: int = 65_536) -> DataFrame:
    """Tokenize documents, end each with ``end_id`` and pack them into sequences.

    A null text counts as empty and still gives its end token.  Repeated rows are packed
    each on its own; other columns are ignored.

    Returns one row per piece: ``doc_id``, its ``start`` in the document and ``length``, its
    ``tokens`` (little-endian unsigned 32-bit ids), the document's ``doc_tokens``,
    ``sequence_id`` and ``offset`` there, the sequence's ``context`` size, and
    ``step_group``, the training step whose sequences have one size and an equal share of tokens.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    tokenizer = spark.sparkContext.broadcast(read_shared_bytes(spark, tokenizer_file))  # a vocabulary file of a few MB
    added = ", ".join(f"`{name}` {'binary' if name == 'tokens' else 'long'}" for name in COLUMNS[1:])
    return map_batches(source, _pack_task, ["doc_id"], added, tokenizer=tokenizer, end_id=end_id, step_tokens=step_tokens,
                       sizes=sizes)


def run_pack_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents, reporting each piece's tokens as a checksum."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    packed = pack_documents(read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "context", "step_group")
