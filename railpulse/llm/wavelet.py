"""A wavelet matrix that stores tokens as bit planes and supports access, count and locate queries.

Tokens are first assigned codes by descending frequency. This minimizes the number of planes and
leaves the upper ones sparse, so they compress well. Each plane holds one bit of every code, in the
order given by a stable partition of the previous plane, with zeros before ones.
"""

from __future__ import annotations

import numpy as np

# The rank directory stores an absolute count per superblock and a one-byte relative count per
# 64-bit word.
SUPERBLOCK_WORDS = 4


class BitPlane:
    """A packed bit vector with constant-time rank, and select by binary search over rank."""

    def __init__(self, words: np.ndarray, length: int):
        self._words, self._length = words, length
        popcounts = np.bitwise_count(words).astype(np.int64)
        ranks = np.cumsum(popcounts) - popcounts
        self._before_superblock = ranks[::SUPERBLOCK_WORDS].astype(np.uint32)
        relative_ranks = (
            ranks - np.repeat(self._before_superblock, SUPERBLOCK_WORDS)[: len(words)]
        )
        self._before_word = relative_ranks.astype(np.uint8)
        self.zeros = length - int(popcounts.sum())

    def bits(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(np.int64)

    def rank(self, bit: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of `bit` before each position."""
        word_index = positions >> 6
        mask = (1 << (positions & 63).astype(np.uint64)) - 1
        ones = self._before_superblock[word_index // SUPERBLOCK_WORDS].astype(np.int64)
        ones = (
            ones
            + self._before_word[word_index]
            + np.bitwise_count(self._words[word_index] & mask)
        )
        return np.where(bit, ones, positions - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of `bit` at each zero-based rank."""
        positions = np.zeros_like(ranks)
        for shift in reversed(range(self._length.bit_length())):
            candidates = np.minimum(positions + (1 << shift), self._length)
            positions = np.where(
                self.rank(bit, candidates) <= ranks, candidates, positions
            )
        return positions

    def down(self, bit: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map the positions of elements with the given bit to their positions in the next plane."""
        return self.rank(bit, positions) + bit * self.zeros

    def up(self, bit: int, positions: np.ndarray) -> np.ndarray:
        return self.select(bit, positions - bit * self.zeros)


class WaveletMatrix:
    """Stores `length` tokens as an `alphabet` (by descending frequency) and packed bit `planes`."""

    def __init__(self, length: int, alphabet: np.ndarray, planes: bytes):
        self.length = length
        self.alphabet = alphabet
        self.planes = planes
        self._words = np.frombuffer(planes, "<u8").reshape(-1, length // 64 + 1)

    @classmethod
    def build(cls, tokens: np.ndarray) -> WaveletMatrix:
        counts = np.bincount(tokens)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        token_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        token_to_code[alphabet] = np.arange(len(alphabet))
        codes = token_to_code[tokens]
        depth = max(len(alphabet) - 1, 1).bit_length()
        planes = np.zeros((depth, (len(tokens) // 64 + 1) * 8), np.uint8)
        for plane, shift in zip(planes, reversed(range(depth))):
            bits = codes & (1 << shift) != 0
            packed = np.packbits(bits, bitorder="little")
            plane[: len(packed)] = packed
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(len(tokens), alphabet.astype(np.int32), planes.tobytes())

    def tokens(self) -> np.ndarray:
        """Decode the full sequence by undoing the reordering from the last plane to the first."""
        codes = np.zeros(self.length, np.min_scalar_type(len(self.alphabet)))
        for shift, words in enumerate(self._words[::-1]):
            bits = np.unpackbits(
                words.view(np.uint8), count=self.length, bitorder="little"
            )
            zeros = np.flatnonzero(bits == 0)
            ones = np.flatnonzero(bits.view(bool))
            restored = np.empty_like(codes)
            restored[zeros], restored[ones] = codes[: len(zeros)], codes[
                len(zeros) :
            ] | (1 << shift)
            codes = restored
        return self.alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at the given positions."""
        codes = np.zeros_like(positions)
        for plane in self._bit_planes():
            bits = plane.bits(positions)
            codes = codes << 1 | bits
            positions = plane.down(bits, positions)
        return self.alphabet[codes]

    def count(self, token: int) -> int:
        return len(self._descend(token)[1])

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of a token in ascending order."""
        path, leaf_range = self._descend(token)
        positions = np.arange(leaf_range.start, leaf_range.stop)
        for plane, bit in reversed(path):
            positions = plane.up(bit, positions)
        return positions

    def _bit_planes(self) -> list[BitPlane]:
        return [BitPlane(words, self.length) for words in self._words]

    def _descend(self, token: int) -> tuple[list[tuple[BitPlane, int]], range]:
        """Return a token's (plane, bit) path and the range of its occurrences at the leaf level."""
        codes = np.flatnonzero(self.alphabet == token)
        if not len(codes):
            return [], range(0)
        bits = map(int, np.binary_repr(codes[0], len(self._words)))
        path = list(zip(self._bit_planes(), bits))
        bounds = np.array([0, self.length])
        for plane, bit in path:
            bounds = plane.down(bit, bounds)
        return path, range(*bounds)
