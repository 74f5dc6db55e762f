"""Encoding texts into SentencePiece ids and back.

An Aho-Corasick automaton over all pieces reads each word once.  Whenever pieces end at a
position, found by following the automaton's output links, they relax the best score of
that position, so the best segmentation falls out of the same single pass.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.llm.batches import map_batches
from audience_engine.llm.files import read_shared_bytes
from audience_engine.llm.unigram import SPACE, WORD, UnigramModel, split_words
from audience_engine.sources.tables import read_table

#: Characters of words remembered at most; then the memory starts afresh.
MEMORY_CHARS = 4_000_000
#: From this length on, a word's scores are kept in compact arrays: text without spaces is one word.
LONG_WORD = 10_000
SLICE_IDS = 4_000_000
DECODED_IDS = 1_000_000


class PieceCodec:
    def __init__(self, model: UnigramModel):
        self._model = model
        self._known: dict[str, bytes] = {}
        self._known_chars = 0
        self._lengths = {model.ids[piece]: len(piece) for piece in model.scores}
        self._own_mark = np.array([model.byte_ids[b] for b in SPACE.encode()], "<i4").tobytes()
        self._automaton = ahocorasick.Automaton()
        for piece, score in model.scores.items():
            self._automaton.add_word(piece, (len(piece), score, model.ids[piece]))
        self._automaton.make_automaton()

    def _word(self, word: str) -> bytes:
        """Ids of the segmentation with the highest total score."""
        lowest, unknown = float("-inf"), self._model.unknown_score
        best, back = [lowest], [-1]  # the id of the last piece before each position; -1 for a character spelled in bytes
        if len(word) >= LONG_WORD:
            best, back = array("d", best), array("i", back)
        best, back = best * (len(word) + 1), back * (len(word) + 1)
        best[0] = 0.0
        done = 0  # positions up to here are settled
        single = False

        def settle(end: int) -> None:
            """A character that is no piece itself can be spelled in bytes."""
            nonlocal done, single
            while done < end:
                done += 1
                if not single and best[done - 1] + unknown > best[done]:
                    best[done], back[done] = best[done - 1] + unknown, -1
                single = False

        for last, (length, score, piece_id) in self._automaton.iter(word):
            end = last + 1
            settle(last)
            total = best[end - length] + score
            single |= length == 1
            if total > best[end]:
                best[end], back[end] = total, piece_id
        settle(len(word))

        ids, end = array("i"), len(word)
        while end:
            piece_id = back[end]
            if piece_id >= 0:
                ids.append(piece_id)
                end -= self._lengths[piece_id]
            else:
                ids.extend([self._model.byte_ids[b] for b in reversed(word[end - 1].encode())])
                end -= 1
        ids.reverse()
        return np.asarray(ids).astype("<i4").tobytes()

    def encode(self, text: str) -> bytes:
        """Little-endian 32-bit ids; a ``▁`` of the text's own is spelled in bytes, as the pieces' mark is a space."""
        if SPACE in text:
            first, *others = text.split(SPACE)
            return self._own_mark.join([self._words([SPACE] if not first else split_words(first)),
                                        *[self._words(WORD.findall(part.replace(" ", SPACE))) for part in others]])
        return self._words(split_words(text))

    def _words(self, words: list[str]) -> bytes:
        if self._known_chars > MEMORY_CHARS:
            self._known.clear()
            self._known_chars = 0
        for word in set(words).difference(self._known):
            self._known[word] = self._word(word)
            self._known_chars += len(word)
        return b"".join(map(self._known.__getitem__, words))

    def decode(self, ids: bytes) -> str:
        """The text that was encoded."""
        pieces = self._model.pieces
        numbers = np.frombuffer(ids, "<i4")
        parts = [b"".join([pieces[i] for i in numbers[start:start + DECODED_IDS].tolist()]) for start in range(0, len(numbers), DECODED_IDS)]
        return b"".join(parts).decode()[1:]

    def count(self, word: str) -> int:
        """The number of ids of a word, which is not remembered."""
        return len(self._word(word)) // 4


def _encode_task(batches: Iterator[pa.RecordBatch], model, by_rank: bool, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    codec = PieceCodec(UnigramModel.load(model.value, by_rank))

    def rows(keys: list, ids: list[bytes], same: list[bool]) -> pa.RecordBatch:
        ends = np.cumsum([0] + [len(i) // 4 for i in ids], dtype="i4")
        return pa.RecordBatch.from_arrays([
            pa.array(keys, schema.field(0).type), pa.array(np.diff(ends).astype("i8")),
            pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4"))).cast(schema.field(2).type),
            pa.array(same, pa.bool_())], schema=schema)

    for batch in batches:
        keys, ids, same, held = [], [], [], 0
        for key, value in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = value.as_py() or ""
            encoded = codec.encode(text)
            keys.append(key)
            ids.append(encoded)
            same.append(codec.decode(encoded) == text)
            held += len(encoded) // 4
            if held > SLICE_IDS:
                yield rows(keys, ids, same)
                keys, ids, same, held = [], [], [], 0
        if keys:
            yield rows(keys, ids, same)


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                  by_rank: bool = True) -> DataFrame:
    """Encode every text and decode it again.

    A null or empty text has no pieces.  Repeated rows are encoded each on its own; other
    columns are ignored.  ``by_rank`` suits models that store merge ranks as scores.

    Returns ``(doc_id, n_pieces, piece_ids, restored)``; ``restored`` says whether decoding
    gave the text back.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    model = spark.sparkContext.broadcast(read_shared_bytes(spark, model_file))  # a vocabulary file of a few MB
    return map_batches(source, _encode_task, ["doc_id"], "n_pieces long, piece_ids array<int>, restored boolean",
                       model=model, by_rank=by_rank)


def run_encode_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents into SentencePiece ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_pieces(read_table(spark, tables_dir, "documents"), os.path.join(folder, "piece_bpe_32k.model"))
