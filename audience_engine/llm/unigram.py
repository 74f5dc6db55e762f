"""A unigram piece model read from a SentencePiece model file.

A text is written with ``▁`` for each space and one more in front.  No piece has a ``▁``
after another character, so the text can be cut before each run of ``▁`` and the best
segmentation of the whole is that of its words.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import sentencepiece

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: How much worse than the worst piece a character is that no piece covers.
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramModel:
    scores: dict[str, float]  # of every piece that may be used
    ids: dict[str, int]
    byte_ids: list[int]  # pieces that stand for single bytes
    unknown_score: float
    pieces: list[bytes]  # what each id decodes to

    @classmethod
    def load(cls, model: bytes, by_rank: bool) -> UnigramModel:
        """Read a model file; ``by_rank`` gives pieces the log probability of their rank under Zipf's law.

        Models made by pair merging store merge ranks instead of log probabilities, so
        they need ``by_rank``.
        """
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        count = sp.get_piece_size()
        names = [sp.id_to_piece(i) for i in range(count)]
        ordinary = [i for i in range(count) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
        log_total = math.log(sum(1 / r for r in range(1, len(ordinary) + 1)))
        scores = {names[i]: -math.log(rank) - log_total if by_rank else sp.get_score(i) for rank, i in enumerate(ordinary, 1)}
        by_byte = {int(names[i][3:5], 16): i for i in range(count) if sp.is_byte(i)}
        if len(by_byte) < 256:
            raise ValueError("the model has no byte pieces, so some texts could not be restored")
        pieces = [b"" if sp.is_control(i) or sp.is_unknown(i) else names[i].replace(SPACE, " ").encode() for i in range(count)]
        for value, i in by_byte.items():
            pieces[i] = bytes([value])
        return cls(scores, {names[i]: i for i in ordinary}, [by_byte[b] for b in range(256)],
                   min(scores.values()) - UNKNOWN_PENALTY, pieces)


def split_words(text: str) -> list[str]:
    """The words of a text, each with the spaces before it; an empty text has none."""
    if not text:
        return []
    if "  " in text or SPACE in text or text[0] == " " or text[-1] == " ":
        return WORD.findall(SPACE + text.replace(" ", SPACE))
    return [SPACE + word for word in text.split(" ")]
