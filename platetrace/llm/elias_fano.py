"""Elias-Fano coding: random access to n sorted integers up to u, ~``2 + log2(u / n)`` bits each.

The low bits of each value are bit-packed. Value ``i`` with high part ``h`` sets bit ``h + i`` of a
bit vector, so a select query (finding the ``i``-th set bit) recovers the high part.
"""

import struct

import numpy as np

_HEADER = "<IIB"
_HEADER_BYTES = struct.calcsize(_HEADER)
_BLOCK_BITS = 256


def pack_sorted(values: np.ndarray) -> bytes:
    """Encode fewer than 2 ** 32 unsigned integers in ascending order; duplicates are allowed."""
    values = values.astype(np.uint64)
    if (values[1:] < values[:-1]).any():
        raise ValueError("the values are not sorted")
    count = len(values)
    mean_gap = int(values[-1]) // count if count else 0
    num_low_bits = max(mean_gap.bit_length() - 1, 0)
    lows = np.empty((count, num_low_bits), np.uint8)
    for bit in range(num_low_bits):
        lows[:, bit] = values >> np.uint64(bit) & np.uint64(1)

    set_positions = (values >> np.uint64(num_low_bits)).astype(np.int64) + np.arange(
        count
    )
    num_blocks = int(set_positions[-1]) // _BLOCK_BITS + 1 if count else 0
    highs = np.zeros(num_blocks * _BLOCK_BITS, np.uint8)
    highs[set_positions] = 1
    block_ranks = np.searchsorted(
        set_positions, np.arange(num_blocks) * _BLOCK_BITS
    ).astype("<u4")
    sections = (
        block_ranks,
        np.packbits(highs),
        np.packbits(lows.ravel(), bitorder="little"),
    )
    return struct.pack(_HEADER, count, num_blocks, num_low_bits) + b"".join(
        map(bytes, sections)
    )


class SortedSequence:
    """Random-access view of the output of :func:`pack_sorted` that avoids decoding it in full."""

    def __init__(self, packed: bytes) -> None:
        self._count, num_blocks, self._low_bits = struct.unpack_from(_HEADER, packed)
        self._ones_before = np.frombuffer(packed, "<u4", num_blocks, _HEADER_BYTES)
        payload = np.frombuffer(packed, np.uint8)[
            _HEADER_BYTES + self._ones_before.nbytes :
        ]
        highs, self._lows = np.split(payload, [num_blocks * _BLOCK_BITS // 8])
        self._highs = highs.reshape(num_blocks, _BLOCK_BITS // 8)

    def __len__(self) -> int:
        return self._count

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices``, locating each 256-bit block via a 32-bit rank index."""
        if ((indices < 0) | (indices >= self._count)).any():
            raise IndexError(f"the sequence has {self._count} numbers")
        block_indices = (
            np.searchsorted(self._ones_before, indices.astype(np.uint32), side="right")
            - 1
        )
        local_ranks = np.unpackbits(self._highs[block_indices], axis=1).cumsum(
            axis=1, dtype=np.int16
        )
        bit_offsets = (
            local_ranks <= (indices - self._ones_before[block_indices])[:, None]
        ).sum(axis=1)
        highs = block_indices * _BLOCK_BITS + bit_offsets - indices
        values = highs.astype(np.uint64) << np.uint64(self._low_bits)
        for bit in range(self._low_bits):
            bit_positions = indices * self._low_bits + bit
            bit_values = self._lows[bit_positions >> 3] >> (bit_positions & 7) & 1
            values |= bit_values.astype(np.uint64) << np.uint64(bit)
        return values
