"""Byte-level BPE encoding of many texts, remembering the ids of words met before.

A space before a printing character always begins a new token, so a text can be cut
there and each piece encoded on its own.  Most pieces repeat, and are then looked up.
"""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
UNSAFE_SPACE = re.compile(r" (?=\s|$)")
#: Pieces remembered at most; then the memory starts afresh.
MEMORY = 400_000


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBpeEncoder:
    """Encodes as the ``tokenizers`` library does with the same byte-level BPE file."""

    def __init__(self, tokenizer_json: bytes):
        spec = json.loads(tokenizer_json)
        symbols = _byte_symbols()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(symbols[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in self.special}
        self._encode = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.special)
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._known: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self._encode.encode_ordinary(text), "<u4").tobytes()

    def _plain(self, text: str) -> bytes:
        if not text:
            return b""
        if UNSAFE_SPACE.search(text):
            return self._ids(text)
        first, *pieces = text.split(" ")
        known = self._known
        if len(known) > MEMORY:
            known.clear()
        for piece in set(pieces).difference(known):
            known[piece] = self._ids(" " + piece)
        return self._ids(first) + b"".join(map(known.__getitem__, pieces))

    def encode(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids; special tokens written in a text become their ids."""
        if self._special is None or not self._special.search(text):
            return self._plain(text)
        return b"".join(int(self.special[part]).to_bytes(4, "little") if part in self.special else self._plain(part)
                        for part in self._special.split(text))
