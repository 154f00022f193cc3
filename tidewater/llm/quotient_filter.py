"""Counting quotient filters: exact counts of n-grams in little space.

An n-gram of word ids, packed into bits, is scrambled by an invertible
permutation.  The top bits of the result, the quotient, say where it stands in
the filter; all bits below are kept as its remainder.  Since the permutation
can be undone, quotient and remainder give back the n-gram: counts are exact and
no dictionary of n-grams is needed.

Entries are sorted.  The quotients are stored in unary, about two bits for each
entry; remainders take as many bytes as they need, and counts below 255 one byte.
Filters of the same n-grams merge like sorted lists, whatever their sizes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tidewater.llm.arrow_text import binaries, mix

SCHEMA = "part int, n int, quotients binary, upper binary, lower binary, counts binary, large binary"
_NAMES = [x.split()[0] for x in SCHEMA.split(", ")]
_LARGE = 255


class NgramFilter:
    """The layout of filters for n-grams of ``n`` word ids (2 to 4) below 2^``word_bits``.

    The first words form the left half of the packed n-gram, the last ones the
    right half.  The top ``part_bits`` of the left half deal n-grams to parts, which
    are merged independently.
    """

    def __init__(self, n: int, word_bits: int, part_bits: int):
        self.n, self.word_bits, self.part_bits = n, word_bits, min(part_bits, word_bits)
        self.left_words, self.right_words = (n + 1) // 2, n // 2
        self.left_bits, self.right_bits = self.left_words * word_bits, self.right_words * word_bits

    def _pack(self, words: list[np.ndarray]) -> np.ndarray:
        packed = np.zeros(len(words[0]), np.uint64)
        for word in words:
            packed = packed << np.uint64(self.word_bits) | word.astype(np.uint64)
        return packed

    def _unpack(self, packed: np.ndarray, n: int) -> list[np.ndarray]:
        mask = np.uint64((1 << self.word_bits) - 1)
        return [packed >> np.uint64(self.word_bits * i) & mask for i in reversed(range(n))]

    def _scramble(self, left, right, rounds):
        """Each half is changed by the other in turn, so the same steps backwards undo it."""
        for i in rounds:
            if i % 2:
                left = left ^ mix(right + np.uint64(i)) & np.uint64((1 << self.left_bits) - 1)
            else:
                right = right ^ mix(left + np.uint64(i)) & np.uint64((1 << self.right_bits) - 1)
        return left, right

    def permute(self, words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return self._scramble(self._pack(words[:self.left_words]), self._pack(words[self.left_words:]), range(4))

    def restore(self, left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
        """The word ids of permuted n-grams."""
        left, right = self._scramble(left, right, reversed(range(4)))
        return self._unpack(left, self.left_words) + self._unpack(right, self.right_words)

    def count(self, left: np.ndarray, right: np.ndarray, counts: np.ndarray | None = None):
        """Sort permuted n-grams and add up the counts of equal ones."""
        if self.left_bits + self.right_bits <= 64:
            key = left << np.uint64(self.right_bits) | right
            order = np.argsort(key)
        else:
            order = np.lexsort((right, left))
        left, right = left[order], right[order]
        new = np.ones(len(left), bool)
        new[1:] = (left[1:] != left[:-1]) | (right[1:] != right[:-1])
        at = np.flatnonzero(new)
        if counts is None:
            counts = np.diff(np.append(at, len(left)))
        else:
            counts = np.add.reduceat(counts[order], at) if len(at) else counts
        return left[at], right[at], counts.astype(np.int64)

    def encode(self, left: np.ndarray, right: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        """A filter for each part, from sorted permuted n-grams and their counts."""
        below = self.left_bits - self.part_bits
        found, cuts = np.unique(left >> np.uint64(below), return_index=True)
        rows = []
        for a, b in zip(cuts, [*cuts[1:], len(left)]):
            n = b - a
            rest = left[a:b] & np.uint64((1 << below) - 1)
            quotient_bits = self._quotient_bits(n)
            quotients = (rest >> np.uint64(below - quotient_bits)).astype(np.int64)
            unary = np.zeros(n + (1 << quotient_bits), bool)
            unary[quotients + np.arange(n)] = True
            many = counts[a:b] >= _LARGE
            rows.append((np.packbits(unary), _cut(rest, below - quotient_bits), _cut(right[a:b], self.right_bits),
                         np.minimum(counts[a:b], _LARGE).astype(np.uint8), counts[a:b][many]))
        lengths = np.diff(np.append(cuts, len(left))).astype(np.int32)
        return pa.record_batch([pa.array(found.astype(np.int32)), pa.array(lengths), *map(binaries, zip(*rows))], _NAMES)

    def _quotient_bits(self, n: int) -> int:
        return min(int(n).bit_length(), self.left_bits - self.part_bits)

    def decode(self, part: int, n: int, quotients: bytes, upper: bytes, lower: bytes, counts: bytes, large: bytes):
        """The sorted permuted n-grams of one filter, and their counts."""
        below = self.left_bits - self.part_bits
        unary = np.unpackbits(np.frombuffer(quotients, np.uint8))
        at = (np.flatnonzero(unary) - np.arange(n)).astype(np.uint64)
        rest_bits = below - self._quotient_bits(n)
        left = np.uint64(part << below) | at << np.uint64(rest_bits) | _widen(upper, n, rest_bits)
        total = np.frombuffer(counts, np.uint8).astype(np.int64)
        total[total == _LARGE] = np.frombuffer(large, np.int64)
        return left, _widen(lower, n, self.right_bits), total


def _cut(values: np.ndarray, bits: int) -> np.ndarray:
    """The low bytes of each value that hold its ``bits``."""
    kept = values & np.uint64((1 << bits) - 1)
    return np.ascontiguousarray(kept.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :(bits + 7) // 8])


def _widen(data: bytes, n: int, bits: int) -> np.ndarray:
    full = np.zeros((n, 8), np.uint8)
    if width := (bits + 7) // 8:
        full[:, :width] = np.frombuffer(data, np.uint8).reshape(n, width)
    return full.view("<u8").ravel()
