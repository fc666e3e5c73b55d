"""Vectorised word splitting and hashing over Arrow text columns.

A word is a maximal run of bytes other than space and U+0009 to U+000D.
Everything works on whole texts: a batch is cut between documents, never
inside one.  Hashes are 64 bits wide, the same on every machine, and depend
only on the bytes hashed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CODE_POINT_START = (np.arange(256) & 0xC0) != 0x80


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_TABLES: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of them."""
    if not _TABLES or len(_TABLES["up"]) < n:
        size = max(n, CHUNK_BYTES + 1)
        _TABLES["up"] = _powers(_BASE, size)
        _TABLES["down"] = _powers(pow(_BASE, -1, 1 << 64), size)
    return _TABLES["up"], _TABLES["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def per_document(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``flags`` between consecutive ``offsets``."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


@dataclass
class Texts:
    """The UTF-8 bytes of some documents: document i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray
    first: int = 0

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> Texts:
        """The same texts with A-Z in lower case."""
        return Texts(_LOWER[self.data], self.offsets, self.first)

    @cached_property
    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        inside = ~_SPACE[self.data]
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        filled = self.offsets[:-1] < self.offsets[1:]
        first, last = self.offsets[:-1][filled], self.offsets[1:][filled] - 1
        starts[first], ends[last] = inside[first], inside[last]
        return np.flatnonzero(starts), np.flatnonzero(ends) + 1

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """Words of document i are numbers ``word_offsets[i]`` to ``word_offsets[i + 1]``."""
        return np.searchsorted(self.word_spans[0], self.offsets)

    @cached_property
    def _prefix(self) -> np.ndarray:
        up, _ = _power_tables(len(self.data) + 1)
        out = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * up[: len(self.data)], out=out[1:])
        return out

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of each byte range."""
        _, down = _power_tables(len(self.data) + 1)
        return mix((self._prefix[ends] - self._prefix[starts]) * down[starts])

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.span_hashes(*self.word_spans)

    @cached_property
    def document_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.word_offsets))

    @cached_property
    def salts(self) -> np.ndarray:
        """A number for each document which, added to hashes, keeps equal words of different documents apart.

        They come from the largest numbers, since a one-byte word's hash is the mix of a small one: salts from
        small numbers would let a word and its document change places with another pair.
        """
        return mix(~np.arange(len(self), dtype=np.uint64))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all ``size``-word windows, and the number of each one's first word."""
        words = self.word_hashes
        n = len(words) - size + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        out = np.zeros(n, np.uint64)
        for k, factor in enumerate(_powers(0xD6E8FEB86659FD93, size + 1)[1:]):
            out += words[k : k + n] * factor
        doc = self.document_of_word
        at = np.flatnonzero(doc[:n] == doc[size - 1 :])
        return mix(out[at]), at

    def code_points(self) -> np.ndarray:
        return _CODE_POINT_START[self.data]


def texts_of(column: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The documents of a text column in order, in pieces of about ``limit`` bytes.

    A null text counts as empty.  ``first`` is the row number of a piece's first document.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        end = min(end, len(column))
        yield Texts(data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at], at)
        at = end
