"""Suffix arrays over many short byte strings, by two-stage sorting.

Suffixes smaller than their successor are sorted directly.  Every other
suffix is one symbol in front of a smaller suffix, so its place follows from
the place of that one: a single scan over the buckets of first symbols, from
small to large, puts all of them in order without comparing them.
"""

from __future__ import annotations

import numpy as np

PACKED = 7  # symbols of 9 bits in one 64-bit key


class Strings:
    """Byte strings laid end to end, each closed by a symbol smaller than any byte."""

    def __init__(self, data: np.ndarray, lengths: np.ndarray) -> None:
        self.starts = np.cumsum(lengths + 1) - (lengths + 1)
        closing = self.starts + lengths
        self.symbols = np.zeros(len(data) + len(lengths) + 128, np.int64)
        inside = np.ones(len(data) + len(lengths), bool)
        inside[closing] = False
        self.symbols[: len(inside)][inside] = data.astype(np.int64) + 1
        self.size = len(inside)
        n = len(self.symbols) - PACKED
        self.keys = np.zeros(n, np.int64)
        for k in range(PACKED):
            self.keys |= self.symbols[k : k + n] << (9 * (PACKED - 1 - k))

    def smaller_than_next(self) -> np.ndarray:
        """Whether the suffix at each position is smaller than the one after it."""
        x = self.symbols[: self.size + 1]
        change = np.flatnonzero(x[1:] != x[:-1])
        rises = x[change + 1] > x[change]
        runs = np.diff(np.concatenate([[-1], change, [self.size - 1]]))
        return np.repeat(np.append(rises, True), runs)  # the last closing symbol counts as smaller

    def sort_directly(self, at: np.ndarray, depth: int) -> np.ndarray:
        """``at`` in the order of the suffixes there, by their first ``depth`` symbols or more."""
        at = at[np.argsort(self.keys[at], kind="stable")]
        key = self.keys[at]
        group = np.cumsum(np.concatenate([[0], key[1:] != key[:-1]]))
        for skip in range(PACKED, depth, PACKED):
            tied = np.concatenate([[False], group[1:] == group[:-1]])
            tied[:-1] |= tied[1:]
            tied = np.flatnonzero(tied)
            if not len(tied):
                break
            key = self.keys[np.minimum(at[tied] + skip, len(self.keys) - 1)]
            order = np.lexsort((key, group[tied]))
            at[tied], key = at[tied][order], key[order]
            same = (group[tied][1:] == group[tied][:-1]) & (key[1:] == key[:-1])
            split = np.zeros(len(at), np.int64)
            split[tied[1:]] = ~same
            first = np.concatenate([[0], group[1:] != group[:-1]])
            group = np.cumsum(np.maximum(first, split))
        return at

    def suffix_array(self, wanted: np.ndarray, depth: int) -> np.ndarray:
        """The ``wanted`` positions (a mask) in the order of their suffixes' first ``depth`` symbols."""
        smaller = self.smaller_than_next()
        # Inducing a suffix takes all that follow it up to the next directly sorted one.
        direct = np.flatnonzero(smaller)
        needed = np.zeros(self.size + 1, np.int64)
        chosen = np.flatnonzero(wanted)
        until = direct[np.minimum(np.searchsorted(direct, chosen), len(direct) - 1)]
        np.add.at(needed, chosen, 1)
        np.add.at(needed, np.maximum(until, chosen) + 1, -1)
        needed = np.cumsum(needed)[: self.size] > 0
        induced = needed & ~smaller
        direct = self.sort_directly(np.flatnonzero(needed & smaller), depth)
        first = self.symbols[direct]
        begin = np.searchsorted(first, np.arange(258))
        waiting: list[list[np.ndarray]] = [[] for _ in range(257)]
        out = []
        for symbol in range(257):
            placed = waiting[symbol]
            fresh = np.concatenate(placed) if placed else np.zeros(0, np.int64)
            bucket = [fresh]
            while len(fresh):  # runs of one symbol induce within their own bucket
                fresh = fresh[fresh > 0] - 1
                fresh = fresh[induced[fresh] & (self.symbols[fresh] == symbol)]
                bucket.append(fresh)
            bucket = np.concatenate([*bucket, direct[begin[symbol] : begin[symbol + 1]]])
            if not len(bucket):
                continue
            out.append(bucket)
            before = bucket[bucket > 0] - 1
            before = before[induced[before] & (self.symbols[before] > symbol)]
            heads = self.symbols[before]
            order = np.argsort(heads, kind="stable")
            found, cuts = np.unique(heads[order], return_index=True)
            for head, part in zip(found.tolist(), np.split(before[order], cuts[1:]), strict=False):
                waiting[head].append(part)
        order = np.concatenate(out) if out else np.zeros(0, np.int64)
        return order[wanted[order]]

    def common_prefix_reaches(self, order: np.ndarray, depth: int) -> np.ndarray:
        """Whether each suffix of ``order`` shares its first ``depth`` symbols with the one before it."""
        same = np.ones(len(order), bool)
        same[:1] = False
        for skip in [*range(0, depth - PACKED, PACKED), depth - PACKED]:
            at = np.flatnonzero(same)
            same[at] = self.keys[order[at] + skip] == self.keys[order[at - 1] + skip]
        return same
