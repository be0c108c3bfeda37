"""Multi-pattern matching over a sequence of word ids (Wu and Manber, 1994)."""

import numpy as np

from platetrace.llm.words import hash_ngrams

_BLOCK_SIZE = 3
_LANE_SIZE = 256
_SLOTS_PER_BLOCK = 16
_MAX_TABLE_BITS = 25


class PatternSet:
    """Distinct, equal-length patterns, stored as start offsets into a symbol sequence.

    Patterns may overlap in that sequence, so a text's n-grams use little more memory than the text.

    The search inspects only the last block of symbols in its window. The shift table gives how far
    the window can advance before that block could align with any pattern. When the shift is zero,
    candidate patterns are looked up by suffix hash, filtered by prefix hash, and compared with the
    window symbol by symbol.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, length: int) -> None:
        self.length = length
        self._symbols = symbols
        self._starts = starts.astype(np.int32)
        self._block = min(_BLOCK_SIZE, length)
        max_blocks = min(len(starts) * length, len(symbols))
        self._table_bits = min(
            (_SLOTS_PER_BLOCK * max_blocks).bit_length(), _MAX_TABLE_BITS
        )

        max_shift = min(length - self._block + 1, np.iinfo(np.uint8).max)
        self._shifts = np.full(1 << self._table_bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self._shifts[self._suffix_hash(symbols, starts - shift)] = shift

        buckets = self._bucket(symbols, starts)
        self._members = np.argsort(buckets).astype(np.int32)
        self._buckets = buckets[self._members]

    def search(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, including overlapping ones."""
        starts = self.stops(symbols)
        buckets = self._bucket(symbols, starts)
        cursor, end = (
            np.searchsorted(self._buckets, buckets, side) for side in ("left", "right")
        )
        matched_ids = np.full(len(starts), -1)
        pending = np.flatnonzero(cursor < end)
        while len(pending):
            pattern_ids = self._members[cursor[pending]]
            text_starts = starts[pending]
            pattern_starts = self._starts[pattern_ids]
            is_match = np.ones(len(pending), bool)
            for offset in range(self.length):
                is_match &= (
                    symbols[text_starts + offset]
                    == self._symbols[pattern_starts + offset]
                )
            matched_ids[pending[is_match]] = pattern_ids[is_match]
            cursor[pending] += 1
            pending = pending[~is_match & (cursor[pending] < end[pending])]
        return starts[matched_ids >= 0], matched_ids[matched_ids >= 0]

    def stops(self, symbols: np.ndarray) -> np.ndarray:
        """Return the candidate window starts, which the shift table cannot skip.

        The sequence is split into lanes whose windows all advance in one vectorized operation.
        """
        n_windows = len(symbols) - self.length + 1
        cursors = np.arange(0, n_windows, _LANE_SIZE)
        lane_ends = np.minimum(cursors + _LANE_SIZE, n_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._suffix_hash(symbols, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)

    def _suffix_hash(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        block_hash = hash_ngrams(
            symbols, starts + self.length - self._block, self._block
        )
        return block_hash >> np.uint64(64 - self._table_bits)

    def _bucket(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        prefix_hash = hash_ngrams(symbols, starts, self._block) >> np.uint64(32)
        return self._suffix_hash(symbols, starts) << np.uint64(32) | prefix_hash
