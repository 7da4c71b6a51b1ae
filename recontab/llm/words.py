"""Hashes of all words of many texts at once, on the texts' UTF-8 bytes.

A word is a longest run of bytes of one class.  Both classes used here treat
the bytes of non-ASCII characters as parts of words, so bytes give the same
words as characters.  A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18


def byte_class(separators: str) -> np.ndarray:
    """Which bytes belong to words, if the given ASCII characters don't."""
    inside = np.ones(256, bool)
    inside[list(separators.encode())] = False
    return inside


SPACED = byte_class(" \t\n\v\f\r")  # words between white space
ALPHANUMERIC = byte_class("".join(map(chr, (*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)))))

_LETTERS = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_LETTERS[ord("A"):ord("Z") + 1] = _LETTERS[ord("a"):ord("z") + 1]
_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_BACK = pow(_STEP, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_steps, _backs = _powers(_STEP, CHUNK_BYTES), _powers(_BACK, CHUNK_BYTES)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit integers over all bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of texts ``first_text`` and on: text k has bytes edges[k] to
    edges[k + 1] of ``data`` and words bounds[k] to bounds[k + 1], which begin at
    ``starts`` and end with ``stops``.  ``sums`` are running sums for their hashes."""
    first_text: int
    data: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    sums: np.ndarray

    def prefixes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(which words have more than ``size`` bytes, hashes of their first ``size`` bytes)."""
        long = np.flatnonzero(self.stops - self.starts >= size)
        return long, _between(self.sums, self.starts[long], self.starts[long] + size - 1)


def _between(sums: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    return mix((sums[stops] - before) * _backs[starts])


def _hash_words(data: np.ndarray, edges: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, ...]:
    global _steps, _backs
    if len(data) > len(_steps):
        _steps, _backs = _powers(_STEP, len(data)), _powers(_BACK, len(data))
    word = inside[data]
    text_starts = edges[:-1][edges[:-1] < edges[1:]]
    begins = np.empty(len(data), bool)
    begins[1:] = word[1:] & ~word[:-1]
    begins[text_starts] = word[text_starts]
    ends = np.empty(len(data), bool)
    ends[:-1] = word[:-1] & ~word[1:]
    ends[edges[1:][edges[:-1] < edges[1:]] - 1] = word[edges[1:][edges[:-1] < edges[1:]] - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends)
    sums = np.cumsum(_LETTERS[data] * _steps[:len(data)])
    return np.searchsorted(starts, edges), _between(sums, starts, stops), starts, stops, sums


def text_bytes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first, data, edges) of chunks of whole texts: text first + k has bytes
    edges[k] to edges[k + 1] of ``data``.  Null texts have none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(edges, edges[first] + CHUNK_BYTES, "right")) - 1)
        yield first, data[edges[first]:edges[last]], edges[first:last + 1] - edges[first]
        first = last


def text_words(texts: pa.Array, inside: np.ndarray) -> Iterator[Words]:
    """All words of ``texts`` in chunks of whole texts."""
    for first, data, edges in text_bytes(texts):
        none, no_hash = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        empty = np.zeros(len(edges), np.int64), no_hash, none, none, no_hash
        yield Words(first, data, edges, *(_hash_words(data, edges, inside) if len(data) else empty))


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of ``n`` words (none if there are fewer)."""
    count = max(0, len(hashes) - n + 1)
    out = np.full(count, n, np.uint64)
    for k in range(n):
        out = out * np.uint64(_STEP) + hashes[k:k + count]
    return mix(out)
