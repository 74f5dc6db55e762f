"""Counting a text's tokens under a unigram piece model without encoding it.

The best score of a word's first n characters does not depend on what follows.  So the
distinct words of a slice of texts are put in a trie, each node's score is computed once
for all words that pass through it, and the nodes where words end hold their token counts.

Text without spaces is one long word that shares its start with no other.  Such words would
only fill the trie, so they are segmented each on its own.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.llm.batches import map_batches
from audience_engine.llm.files import read_shared_bytes
from audience_engine.llm.piece_codec import PieceCodec
from audience_engine.llm.unigram import UnigramModel, split_words
from audience_engine.sources.tables import read_table

#: Characters of words whose counts are remembered at most; then the memory starts afresh.
MEMORY_CHARS = 8_000_000
#: Longer words are not put in a trie.
LONGEST_SHARED = 200
#: Characters of the words in one trie; a character takes up to 400 bytes there.
TRIE_CHARS = 1_000_000
#: Characters of text whose new words share one trie.
SLICE_CHARS = 4_000_000


def count_word_tokens(words: Iterable[str], model: UnigramModel) -> dict[str, int]:
    """The number of tokens in the best segmentation of each word."""
    scores, unknown = model.scores, model.unknown_score
    longest = max(map(len, scores))
    children: list[dict[str, int]] = [{}]
    best, tokens = [0.0], [0]
    counts = {}
    for word in words:
        path, node = [0], 0
        for end, char in enumerate(word, 1):
            following = children[node].get(char)
            if following is None:
                following = children[node][char] = len(children)
                children.append({})
                score, count = float("-inf"), 0
                for start in range(max(0, end - longest), end):
                    piece = scores.get(word[start:end])
                    if piece is not None and best[path[start]] + piece > score:
                        score, count = best[path[start]] + piece, tokens[path[start]] + 1
                if char not in scores and best[node] + unknown > score:  # spelled in bytes
                    score, count = best[node] + unknown, tokens[node] + len(char.encode())
                best.append(score)
                tokens.append(count)
            node = following
            path.append(node)
        counts[word] = tokens[node]
    return counts


def _tries(words: Iterable[str]) -> Iterator[list[str]]:
    """The words in groups that fit a trie."""
    group, chars = [], 0
    for word in words:
        group.append(word)
        chars += len(word)
        if chars > TRIE_CHARS:
            yield group
            group, chars = [], 0
    yield group


def _count_task(batches: Iterator[pa.RecordBatch], model, by_rank: bool, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    unigrams = UnigramModel.load(model.value, by_rank)
    codec = PieceCodec(unigrams)
    known: dict[str, int] = {}
    known_chars = 0

    def count(keys: list, texts: list[str]) -> pa.RecordBatch:
        nonlocal known_chars
        if known_chars > MEMORY_CHARS:
            known.clear()
            known_chars = 0
        words = [split_words(t) for t in texts]
        new = set().union(*words).difference(known)
        known_chars += sum(map(len, new))
        for group in _tries(w for w in new if len(w) <= LONGEST_SHARED):
            known.update(count_word_tokens(group, unigrams))
        known.update((w, codec.count(w)) for w in new if len(w) > LONGEST_SHARED)
        return pa.RecordBatch.from_arrays([
            pa.array(keys, schema.field(0).type), pa.array([len(w) for w in words], pa.int64()),
            pa.array([sum(map(known.__getitem__, w)) for w in words], pa.int64())], schema=schema)

    for batch in batches:
        keys, texts, held = [], [], 0
        for key, value in zip(batch.column(0).to_pylist(), batch.column(1)):
            keys.append(key)
            texts.append(value.as_py() or "")
            held += len(texts[-1])
            if held > SLICE_CHARS:
                yield count(keys, texts)
                keys, texts, held = [], [], 0
        if keys:
            yield count(keys, texts)


def count_tokens(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                 by_rank: bool = True) -> DataFrame:
    """Count the words and tokens of every text.

    A null or empty text has none.  Repeated rows are counted each on its own; other
    columns are ignored.  A ``▁`` of the text's own counts as a space.  ``by_rank`` suits models that store merge ranks as scores.

    Returns ``(doc_id, n_words, n_tokens)``; words are what stands between spaces.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    model = spark.sparkContext.broadcast(read_shared_bytes(spark, model_file))  # a vocabulary file of a few MB
    return map_batches(source, _count_task, ["doc_id"], "n_words long, n_tokens long", model=model, by_rank=by_rank)


def run_count_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Count the tokens of all documents."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, tables_dir, "documents"), os.path.join(folder, "piece_bpe_32k.model"))
