"""Encode pre-tokens as token ids by applying byte pair encoding (BPE) merges in rank order."""

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from platetrace.llm.batches import as_lists
from platetrace.llm.piece_cache import ID_LISTS

# Vectorized merging is quadratic in the piece length, so longer pieces use a heap.
_MATRIX_BYTES = 32
_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """Lookup table from token pairs to merged tokens. Every single byte must have a rank."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._ranks = ranks
        self._tokens = pa.array(list(ranks), pa.large_binary())
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = pd.Index(list(pair_ranks), np.int64)
        self._merged = np.array([*pair_ranks.values(), _NO_MERGE], np.int32)

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Encode a batch of non-empty pieces; the vectorized equivalent of :func:`merge_bytes`.

        Pieces with the same token count form the rows of a matrix. Each row either applies its
        lowest-rank merge and moves to the next narrower matrix, or has no merge left and is done.
        """
        pieces = pieces.cast(pa.large_binary())
        sizes = pc.binary_length(pieces).to_numpy()
        offsets = np.cumsum(sizes) - sizes
        data = np.frombuffer(pa.concat_arrays([pieces]).buffers()[2] or b"", np.uint8)
        is_token = pc.is_in(pieces, self._tokens).to_numpy(zero_copy_only=False)
        use_scalar = is_token | (sizes > _MATRIX_BYTES)
        scalar_ids = [
            merge_bytes(piece, self._ranks)
            for piece in pieces.filter(use_scalar).to_pylist()
        ]
        finished_rows = [np.flatnonzero(use_scalar)]
        id_lists = [pa.array(scalar_ids, ID_LISTS)]

        rows = np.empty(0, np.intp)
        ids = np.empty((0, _MATRIX_BYTES), np.int32)
        for width in range(_MATRIX_BYTES, 0, -1):
            new_rows = np.flatnonzero(~use_scalar & (sizes == width))
            rows = np.append(rows, new_rows)
            ids = np.vstack(
                [ids, self._byte_ids[data[offsets[new_rows, None] + np.arange(width)]]]
            )
            has_merge, merged_ids = self._merge_once(ids)
            finished_rows.append(rows[~has_merge])
            id_lists.append(
                as_lists(
                    ids[~has_merge].ravel(), np.full(len(finished_rows[-1]), width)
                )
            )
            rows, ids = rows[has_merge], merged_ids
        return pa.concat_arrays(id_lists).take(
            np.argsort(np.concatenate(finished_rows))
        )

    def _merge_once(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of mergeable rows and those rows after their leftmost lowest-rank merge."""
        pairs = ids[:, :-1].astype(np.int64) << 32 | ids[:, 1:]
        ranks = np.full_like(ids, _NO_MERGE)
        ranks[:, :-1] = self._merged[self._pairs.get_indexer(pairs.ravel())].reshape(
            pairs.shape
        )
        positions = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(ids)), positions]
        has_merge = min_ranks != _NO_MERGE
        ids = ids[has_merge]
        positions = positions[has_merge]
        merged_ids = np.where(
            np.arange(pairs.shape[1]) < positions[:, None], ids[:, :-1], ids[:, 1:]
        )
        merged_ids[np.arange(len(ids)), positions] = min_ranks[has_merge]
        return has_merge, merged_ids


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode one pre-token by repeatedly merging the lowest-rank adjacent pair, leftmost first.

    A heap of candidate merges keeps this fast for a piece of any length.
    """
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    pairs = ((ranks.get(piece[i : i + 2]), i, i + 1, i + 2) for i in range(size - 1))
    heap = sorted(pair for pair in pairs if pair[0] is not None)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := ranks.get(piece[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], start, end))
        if end < size and (rank := ranks.get(piece[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, end, ends[end]))
    return [ranks[piece[start : ends[start]]] for start in range(size) if ends[start]]
