"""Words of many texts at once: NumPy over the UTF-8 bytes of an Arrow column.

Each word gets a 64-bit code, the same wherever the word stands, so that later
steps compare numbers and never build a Python string per word. A code is a
polynomial in the word's bytes, read off running sums over the whole chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20  # so much text is worked on together; a longer text is a chunk of its own

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _bytes_outside(*ranges: tuple[int, int]) -> np.ndarray:
    inside = np.ones(256, dtype=bool)
    for first, last in ranges:
        inside[first:last + 1] = False
    return inside


#: Words are runs of anything but white space.
SPACED = _bytes_outside((0x20, 0x20), (0x09, 0x0D))
#: Words are runs of digits, letters a-z and characters beyond ASCII.
ALPHANUMERIC = _bytes_outside((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))


class Words(NamedTuple):
    """Words of the texts ``first`` to ``first + texts - 1``; ``bounds[i]`` is where text i's words begin."""

    first: int
    texts: int
    text: np.ndarray    # lower-cased bytes of the chunk
    offsets: np.ndarray  # where each text begins in them
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    bounds: np.ndarray
    sums: np.ndarray

    def prefix_code(self, length: int) -> np.ndarray:
        """Codes of the words' first ``length`` bytes (of the whole word, if it is shorter)."""
        return _codes(self.sums, self.start, np.minimum(self.start + length, self.end))


def mix(code: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit numbers over all their bits."""
    code = (code ^ (code >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    code = (code ^ (code >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return code ^ (code >> np.uint64(32))


_powers = [np.ones(0, dtype=np.uint64)] * 2


def _power_tables(size: int) -> list[np.ndarray]:
    if len(_powers[0]) < size:
        for i, base in enumerate((_BASE, _INVERSE)):
            table = np.full(max(size, CHUNK_BYTES + 1), base, dtype=np.uint64)
            table[0] = 1
            _powers[i] = np.cumprod(table, dtype=np.uint64)
    return _powers


def _codes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((sums[end] - sums[start]) * _power_tables(len(sums))[1][start])


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text begins and ends in them; null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8), offsets


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut texts into runs of about ``size`` bytes without cutting a text."""
    first, count = 0, len(offsets) - 1
    while first < count:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield first, last
        first = last


def words_of(texts: pa.Array, kind: np.ndarray) -> Iterator[Words]:
    """The words of every text, chunk by chunk, A-Z lower-cased; ``kind``: SPACED or ALPHANUMERIC."""
    data, offsets = utf8(texts)
    for first, last in chunks(offsets):
        own = offsets[first:last + 1] - offsets[first]
        text = _LOWER[data[offsets[first]:offsets[last]]]
        inside = kind[text]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = own[(own > 0) & (own < len(text))]
        begins[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        sums = np.zeros(len(text) + 1, dtype=np.uint64)
        np.cumsum((text.astype(np.uint64) + np.uint64(1)) * _power_tables(len(text) + 1)[0][:len(text)], out=sums[1:])
        yield Words(first, last - first, text, own, start, end, _codes(sums, start, end),
                    np.searchsorted(start, own), sums)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all runs of ``width`` words, and where each text's runs begin among them.

    A text of fewer words has its whole word sequence as one run; one without words has none.
    """
    counts = np.diff(words.bounds)
    numbers = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(numbers)])
    at = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - words.bounds[:-1], numbers)
    length = np.repeat(np.minimum(counts, width), numbers)
    code = length.astype(np.uint64)
    padded = np.concatenate([words.code, np.zeros(width, dtype=np.uint64)])
    for step in range(width):
        more = mix(code * np.uint64(_BASE) + padded[at + step])
        code = np.where(step < length, more, code)
    return code, bounds
