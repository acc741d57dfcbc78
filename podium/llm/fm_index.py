"""An FM-index over the tokens of one corpus shard. All query methods are vectorised.

See Ferragina and Manzini, "Opportunistic data structures with applications" (2000), and Claude,
Navarro and Ordonez, "The wavelet matrix" (2015).
"""

import numpy as np

from podium.llm.suffixes import sort_suffixes


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (self._words[positions >> 6] & self._bit(positions)) != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        low_mask = self._bit(positions) - np.uint64(1)
        return self._before[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next wavelet level, where zeros are ordered before ones."""
        ranks = self.rank(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)

    @staticmethod
    def _bit(positions: np.ndarray) -> np.ndarray:
        return np.uint64(1) << (positions & 63).astype(np.uint64)


class FmIndex:
    """A phrase search index over a symbol stream that ends in a unique terminator.

    The Burrows-Wheeler transform is stored as a wavelet tree with one bit vector per level. Levels
    partition on the least significant bit first, so symbols are sorted at the bottom. Descending
    with a symbol therefore gives the count of smaller symbols plus its rank: one LF-mapping step.
    """

    def __init__(self, symbols: np.ndarray, sample_step: int = 16):
        suffix_array, _ = sort_suffixes(symbols)
        is_sampled = suffix_array % sample_step == 0
        self._size = len(suffix_array)
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]
        self._levels = []
        bwt = symbols[suffix_array - 1]
        for bit in range(int(symbols.max()).bit_length()):
            is_set = (bwt & (1 << bit)) != 0
            self._levels.append(RankBitVector(is_set))
            bwt = np.concatenate([bwt.compress(~is_set), bwt.compress(is_set)])

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first index row and the occurrence count for each phrase.

        Phrase `i` is the `lengths[i]` symbols before `ends[i]`. Negative symbols represent
        out-of-vocabulary tokens and never match.
        """
        bounds = np.repeat([[0], [self._size]], len(ends), axis=1)
        matched_length = 0
        active = np.flatnonzero(lengths)
        while len(active):
            symbol = symbols[ends[active] - matched_length - 1]
            rows = bounds[:, active]
            for bit, level in enumerate(self._levels):
                rows = level.descend(rows, (symbol >> bit) & 1)
            rows[:, symbol < 0] = 0
            bounds[:, active] = rows
            matched_length += 1
            active = active[(rows[0] < rows[1]) & (lengths[active] > matched_length)]
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each index row's stream position by following the LF mapping to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = rows[~is_sampled]
            for level in self._levels:
                rows = level.descend(rows, level.at(rows))
            steps += 1
        return positions
