"""A wavelet matrix (Claude, Navarro and Ordóñez, 2015) with vectorised rank and select queries.

Each level stores one bit of every symbol, most significant first, and stably partitions the symbols
by that bit, zeros first, for the next level. Equal symbols in a range therefore map to a single
range on every level, so counting them takes one bit-vector rank per level.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np


class WaveletMatrix:
    """A sequence of ``num_levels``-bit symbols, stored in two bits per symbol per level."""

    def __init__(self, symbols: np.ndarray, num_levels: int):
        self._levels: dict[int, _BitVector] = {}
        for level in reversed(range(num_levels)):
            is_set = (symbols >> level & 1).astype(bool)
            self._levels[level] = _BitVector(is_set)
            if level:
                symbols = np.concatenate([symbols[~is_set], symbols[is_set]])

    def rank(self, symbol: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbol`` in each half-open range ``[start, end)``."""
        bounds = np.array([starts, ends], np.int64)
        for level, bits in self._levels.items():
            ones = bits.ones_before(bounds)
            bounds = bits.zeros + ones if symbol >> level & 1 else bounds - ones
        return bounds[1] - bounds[0]

    def count(
        self, symbols: Iterable[int], starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Sum the ranks of all ``symbols`` in each range."""
        return sum(self.rank(symbol, starts, ends) for symbol in symbols)

    def select(
        self,
        symbols: Sequence[int],
        starts: np.ndarray,
        ends: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Return the position where each range first reaches its count of ``symbols``, else its end."""
        low = starts.astype(np.int64)
        high = ends.astype(np.int64)
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            reached = self.count(symbols, starts[active], mid) >= counts[active]
            high[active[reached]] = mid[reached]
            low[active[~reached]] = mid[~reached] + 1
        return low


class _BitVector:
    """Bits packed into 64-bit words, with the cumulative popcount before each word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 16 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._before = popcounts.cumsum() - popcounts
        self.zeros = len(bits) - int(self._before[-1])

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_idx, bit_offset = np.divmod(positions, 64)
        low_mask = (np.uint64(1) << bit_offset.astype(np.uint64)) - np.uint64(1)
        return self._before[word_idx] + np.bitwise_count(
            self._words[word_idx] & low_mask
        )
