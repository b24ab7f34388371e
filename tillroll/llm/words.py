"""Words of whole texts as 64-bit hashes, computed on Arrow buffers.

The operators on shared passages need the words of every text and the hashes
of all runs of k words. These helpers work on the UTF-8 bytes of an Arrow
string column, many texts at a time, so that a task does no work per word in
the interpreter. Texts are taken in slices of about a megabyte, which keeps
the memory of a task small however many rows Spark puts in a batch; one longer
text makes a slice of its own.

Two different words share a hash with a chance of about 1 in 2^64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _byte_class(excluded: list[tuple[int, int]]) -> np.ndarray:
    inside = np.ones(256, dtype=bool)
    for first, last in excluded:
        inside[first:last + 1] = False
    return inside


# Bytes that belong to a word: everything but ASCII white space, or letters,
# digits and everything beyond ASCII.
BETWEEN_SPACES = _byte_class([(0x20, 0x20), (0x09, 0x0D)])
LETTERS_AND_DIGITS = _byte_class([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so it adds no collisions)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of whole texts: the number of the first, where each one starts
    and ends in the slice's UTF-8 bytes, and those bytes. Nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + slice_bytes, side="right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield first, offsets[first:end + 1] - offsets[first], data[offsets[first]:offsets[end]]
        first = end


@dataclass
class Words:
    """The words of the texts ``first`` to ``first + len(counts) - 1``.

    ``hashes`` holds the word hashes of all these texts one after the other,
    ``counts`` the number of words of each text and ``starts`` where its words
    begin in ``hashes``. Word i is ``data[begin[i]:end[i]]``, the slice's bytes
    with A-Z lower-cased.
    """
    first: int
    hashes: np.ndarray
    counts: np.ndarray
    starts: np.ndarray
    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray

    def runs(self, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of all runs of ``k`` words that lie within one text, the
        text of each (counted from ``first``) and the word it starts at."""
        n = len(self.hashes) - k + 1
        if n <= 0:
            empty = np.zeros(0, dtype=np.int64)
            return np.zeros(0, dtype=np.uint64), empty, empty
        text = np.repeat(np.arange(len(self.counts)), self.counts)
        inside = np.flatnonzero(text[:n] == text[k - 1:])
        h = np.full(n, k, dtype=np.uint64)
        for j in range(k):
            h *= _STEP
            h += self.hashes[j:n + j]
        text = text[inside]
        return mix(h[inside]), text, inside - self.starts[text]

    def shingles(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``k`` words and the text of each, in text
        order; a text of fewer words gives its whole sequence as one."""
        h, text, _ = self.runs(k)
        short = [(h, text)]
        for size in np.unique(self.counts[(self.counts > 0) & (self.counts < k)]):
            own, where, _ = self.runs(int(size))
            whole = self.counts[where] == size
            short.append((own[whole], where[whole]))
        if len(short) == 1:
            return h, text
        h, text = (np.concatenate(x) for x in zip(*short, strict=True))
        order = np.argsort(text, kind="stable")
        return h[order], text[order]


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordReader:
    """Cuts Arrow string columns into hashed words (null texts have none).

    ``cuts`` may name further places to end a word at: it gets the bytes and
    returns the positions where a new word begins.
    """

    def __init__(self, word_bytes: np.ndarray, cuts=None, slice_bytes: int = SLICE_BYTES):
        self.word_bytes = word_bytes
        self.cuts = cuts
        self.slice_bytes = slice_bytes
        self._up = self._down = np.zeros(0, dtype=np.uint64)

    def _grow(self, n: int) -> None:
        if len(self._up) < n:
            self._up, self._down = _powers(_BASE, n), _powers(_BASE_INVERSE, n)

    def read(self, texts: pa.Array) -> Iterator[Words]:
        """The words of all texts, in slices of whole texts."""
        for first, offsets, data in text_slices(texts, self.slice_bytes):
            yield self._slice(first, offsets, data)

    def _slice(self, first: int, offsets: np.ndarray, data: np.ndarray) -> Words:
        data = _LOWER[data]
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = self.word_bytes[data]
        begins = inside[1:] & ~inside[:-1]
        ends = inside[:-1] & ~inside[1:]
        # A word also ends where a text ends, though the next text goes on.
        border = offsets[1:-1]
        if self.cuts is not None:
            border = np.concatenate([border, self.cuts(data)])
        border = border[inside[border] & inside[border + 1]]
        begins[border] = ends[border] = True
        start, end = np.flatnonzero(begins), np.flatnonzero(ends)
        self._grow(len(data) + 1)
        total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self._up[:len(data)], out=total[1:])
        hashes = mix((total[end] - total[start]) * self._down[start])
        starts = np.searchsorted(start, offsets)
        return Words(first, hashes, np.diff(starts), starts[:-1], data, start, end)
