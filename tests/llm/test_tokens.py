"""Packing, SentencePiece codec and token counts over made-up texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from audience_engine.llm.packing import pack_documents
from audience_engine.llm.piece_codec import PieceCodec, encode_pieces
from audience_engine.llm.token_counts import count_tokens, count_word_tokens
from audience_engine.llm.unigram import UnigramModel, split_words

TEXTS = [None, "", " ", "a", "Hello,  world!\n\n", "▁ under", "naïve café 東京 🙂", "tab\tand\r\nlines ", "<s> </s> <unk>", "1234 5,6",
         "a" * 3000, "the cat sat on the mat " * 2000]


def tokenizer_file(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(6)
    words = "alpha beta gamma delta don't it's 12 x-y Zürich".split()
    texts = TEXTS + [" ".join(rng.choices(words, k=rng.randrange(300))) for _ in range(150)]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS start", "2 AS tokens")


def test_packed_pieces_restore_every_document(docs):
    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = pack_documents(docs.repartition(3), path).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for row in docs.collect():
        own = sorted(by_doc.pop(row.doc_id), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.tokens for p in own), "<u4").tolist()
        assert ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids + [1], row.doc_id
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {len(ids)}
    assert not by_doc
    for sequence in by_sequence.values():
        sequence.sort(key=lambda p: p.offset)
        assert [p.offset for p in sequence] == np.cumsum([0] + [p.length for p in sequence])[:-1].tolist()
        assert sum(p.length for p in sequence) <= sequence[0].context <= 2048
    assert pack_documents(docs.limit(0), path).count() == 0


def plain_best_score(word, model):
    """The best score of any segmentation, position by position."""
    best = [0.0] + [-np.inf] * len(word)
    for end in range(1, len(word) + 1):
        best[end] = best[end - 1] + model.scores.get(word[end - 1], model.unknown_score)
        for start in range(max(0, end - 64), end):
            if word[start:end] in model.scores:
                best[end] = max(best[end], best[start] + model.scores[word[start:end]])
    return best[-1]


def test_piece_ids_restore_texts_and_score_best(docs):
    path = tokenizer_file("piece_bpe_32k.model")
    with open(path, "rb") as f:
        model = UnigramModel.load(f.read(), True)
    names = {i: name for name, i in model.ids.items()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = encode_pieces(docs, path).collect()
    assert len(found) == len(texts) and all(r.restored for r in found)
    for r in found:
        text = texts[r.doc_id] or ""
        assert r.n_pieces == len(r.piece_ids) and (r.n_pieces > 0) == (text != "")
        if text.isascii() and "\n" not in text and "\t" not in text and len(text) < 3000:
            score = sum(model.scores[names[i]] for i in r.piece_ids)
            assert score == pytest.approx(sum(plain_best_score(w, model) for w in split_words(text)))
    assert encode_pieces(docs.limit(0), path).count() == 0


def test_the_mark_of_spaces_in_a_text_is_restored():
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        codec = PieceCodec(UnigramModel.load(f.read(), True))
    for text in ("▁", "▁ under", "a▁b", " ▁▁ a ▁", "a b▁ c  d▁"):
        assert codec.decode(codec.encode(text)) == text
    assert codec.encode("a▁b") != codec.encode("a b")


def test_token_counts(docs):
    path = tokenizer_file("piece_bpe_32k.model")
    counted = {r.doc_id: (r.n_words, r.n_tokens) for r in count_tokens(docs.repartition(4), path).collect()}
    with open(path, "rb") as f:
        model = UnigramModel.load(f.read(), True)
    for r in docs.collect():
        words = split_words(r.text or "")
        alone = {w: count_word_tokens([w], model)[w] for w in set(words)}
        assert counted[r.doc_id] == (len(words), sum(alone[w] for w in words))
    assert count_tokens(docs.limit(0), path).count() == 0


def test_counts_match_the_encoding_of_plain_words(docs):
    path = tokenizer_file("piece_bpe_32k.model")
    plain = docs.where("text RLIKE '^[a-z ]+$'")
    encoded = {r.doc_id: r.n_pieces for r in encode_pieces(plain, path).collect()}
    assert encoded and encoded == {r.doc_id: r.n_tokens for r in count_tokens(plain, path).collect()}


def test_long_words_count_alike_in_a_trie_and_alone():
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        model = UnigramModel.load(f.read(), by_rank=True)
    rng = random.Random(2)
    # made-up texts without spaces: Chinese characters, encoded bytes, one letter
    texts = ["".join(rng.choices([chr(c) for c in range(0x4E00, 0x5200)], k=12_000)),
             "".join(rng.choices("ABCDabcdefxyz0189+/", k=15_000)), "a" * 11_000, "né" * 90]
    codec = PieceCodec(model)
    for text in texts:
        word = "▁" + text
        assert count_word_tokens([word], model)[word] == codec.count(word) == len(codec.encode(text)) // 4
        assert codec.decode(codec.encode(text)) == text
