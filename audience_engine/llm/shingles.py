"""64-bit hashes of the word n-grams (shingles) of many texts at once.

All arithmetic is modulo 2**64 on whole arrays of bytes or words.  A word is a run of bytes
whose value is not 0 in a table of 256; by default these are all but ASCII white space, and
A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in blocks of this size, whose working arrays take about 50 times as much.
CHUNK_BYTES = 500_000
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], "u1")
_RANDOM = np.random.Generator(np.random.PCG64(20_240_101))
BYTE_VALUES = np.where(SPACES, 0, _RANDOM.integers(1, 2**63, 256, "u8"))[LOWER]
BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over all others, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    powers = np.full(n, BASE, "u8")
    powers[0] = 1
    return np.cumprod(powers, dtype="u8")


def _word_hashes(data: np.ndarray, text_starts: np.ndarray, byte_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word of texts that lie one behind the other."""
    letter = (byte_values > 0)[data]
    begins = letter.copy()
    begins[1:] &= ~letter[:-1]
    begins[text_starts] = letter[text_starts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, "u8"), starts
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    values = byte_values[data[starts[0]:]] * powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(values, starts - starts[0])), starts


def _chunks(data: np.ndarray, breaks: np.ndarray) -> Iterator[np.ndarray]:
    """A long text in parts that end between words."""
    at = 0
    while len(data) - at > CHUNK_BYTES:
        spaces = np.flatnonzero(breaks[data[at + CHUNK_BYTES:]])
        end = at + CHUNK_BYTES + int(spaces[0]) if len(spaces) else len(data)
        yield data[at:end]
        at = end
    if at < len(data):
        yield data[at:]


def _sets(words: np.ndarray, counts: np.ndarray, n: int) -> Iterator[np.ndarray]:
    grams = np.zeros(max(len(words) - n + 1, 0), "u8")
    for i, power in enumerate(powers(n)):
        grams += words[i:len(words) - n + 1 + i] * power
    grams = mix(grams)
    end = 0
    for count in counts.tolist():
        start, end = end, end + count
        if count >= n:
            yield np.unique(grams[start:end - n + 1])
        elif count:  # too short for an n-gram: all words together
            yield mix((words[start:end] * powers(count)).sum(keepdims=True, dtype="u8") + np.uint64(count))
        else:
            yield np.zeros(0, "u8")


def word_blocks(texts: pa.Array, byte_values: np.ndarray = BYTE_VALUES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The hashes of all words of a few texts at a time, and how many each text has; none for a null text."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], "i8", len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", "u1")
    valid = texts.is_valid().to_numpy(zero_copy_only=False)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        block = data[offsets[row]:offsets[last]]
        if last == row + 1 and len(block) > CHUNK_BYTES:
            words = np.concatenate([_word_hashes(part, np.zeros(1, int), byte_values)[0] for part in _chunks(block, byte_values == 0)])
            counts = np.array([len(words)])
        elif len(block):
            begin = offsets[row:last] - offsets[row]
            words, starts = _word_hashes(block, begin[begin < len(block)], byte_values)
            counts = np.diff(np.searchsorted(starts, np.append(begin, len(block))))
        else:
            words, counts = np.zeros(0, "u8"), np.zeros(last - row, int)
        if not valid[row:last].all():  # a null takes no room in the data, so it has no words
            counts = np.where(valid[row:last], counts, 0)
        yield words, counts
        row = last


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; none for a null text or one without words."""
    for words, counts in word_blocks(texts):
        yield from _sets(words, counts, n)
