"""Multi-pattern search, based on Wu and Manber (1994).

Texts and patterns are arrays of integer symbols. A window slides over the text, and its trailing
*block* of symbols determines how far it can shift without missing a match. When the shift is zero,
the block selects a bucket of candidate patterns ending in it, which are compared with the window.
"""

import numpy as np

from subtrail.llm import arrays

_BLOCK_SYMBOLS = 2

# The scan is vectorized: the text is split into lanes of this length, each with its own window.
_LANE_SYMBOLS = 128

# Shift table slots per pattern block. On a hash collision, the smaller shift is used.
_SLOTS_PER_BLOCK = 4


class PatternTable:
    """Shift table and buckets for distinct, equal-length patterns, one per row of ``patterns``."""

    def __init__(self, patterns: np.ndarray):
        self._patterns = patterns
        self.width = patterns.shape[1]
        self._block = min(_BLOCK_SYMBOLS, self.width)
        self._slot_bits = (_SLOTS_PER_BLOCK * patterns.size).bit_length()
        max_shift = min(self.width - self._block + 1, 255)
        self._shifts = np.full(1 << self._slot_bits, max_shift, np.uint8)
        symbols = patterns.ravel()
        ends = np.arange(1, len(patterns) + 1) * self.width
        for shift in reversed(range(max_shift)):
            self._shifts[self._slots(symbols, ends - shift)] = shift
        keys = self._bucket_keys(symbols, ends)
        self._by_bucket = np.argsort(keys)
        self._sorted_keys = keys[self._by_bucket]

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, including overlapping ones."""
        ends = self._stops(text)
        keys = self._bucket_keys(text, ends)
        cursors = np.searchsorted(self._sorted_keys, keys, "left")
        bucket_ends = np.searchsorted(self._sorted_keys, keys, "right")
        matched_ids = np.full(len(ends), -1)
        active = np.flatnonzero(cursors < bucket_ends)
        while len(active):
            pattern_ids = self._by_bucket[cursors[active]]
            windows = text[ends[active, None] + np.arange(-self.width, 0)]
            is_match = (windows == self._patterns[pattern_ids]).all(axis=1)
            matched_ids[active[is_match]] = pattern_ids[is_match]
            cursors[active] += 1
            active = active[~is_match & (cursors[active] < bucket_ends[active])]
        return ends[matched_ids >= 0] - self.width, matched_ids[matched_ids >= 0]

    def _stops(self, text: np.ndarray) -> np.ndarray:
        """Return the end offsets of candidate windows, where the shift is zero."""
        ends = np.arange(self.width, len(text) + 1, _LANE_SYMBOLS)
        lane_limits = np.minimum(ends + _LANE_SYMBOLS, len(text) + 1)
        candidate_ends = [ends[:0]]
        while len(ends):
            shifts = self._shifts[self._slots(text, ends)]
            candidate_ends.append(ends[shifts == 0])
            ends = ends + np.maximum(shifts, 1)
            ends, lane_limits = (
                ends[ends < lane_limits],
                lane_limits[ends < lane_limits],
            )
        return np.concatenate(candidate_ends)

    def _slots(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the blocks ending at ``ends`` (exclusive) to shift table slots."""
        hashes = np.zeros(len(ends), np.uint64)
        for offset in range(1, self._block + 1):
            hashes = (
                hashes + symbols[ends - offset].astype(np.uint64)
            ) * arrays.GOLDEN_RATIO_64
        return (hashes >> 64 - self._slot_bits).view(np.int64)

    def _bucket_keys(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Build keys from the last block's hash (high bits) and the first block's (low bits)."""
        prefix_hashes = self._slots(symbols, ends - self.width + self._block)
        return self._slots(symbols, ends) << self._slot_bits | prefix_hashes
