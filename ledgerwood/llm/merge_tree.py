"""Byte-level BPE as a monoid: the encodings of two halves combine into the encoding of the whole.

BPE repeatedly merges the lowest-ranked adjacent pair, leftmost first on ties, until none remains.
The first merge across a boundary between two tokens would also occur if they were encoded in
isolation. A token sequence is therefore a valid encoding if and only if every adjacent pair is.

To join two halves, a window around the split point is re-encoded. If its first and last tokens are
unchanged, every adjacent pair comes from a valid encoding, so nothing outside the window can
change. Otherwise the window size is doubled.

An encoding is an array with one entry per byte: the id of the token that starts there, or
``INSIDE``. Splitting and joining are vectorized across all strings in a batch.
"""

from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd

from ledgerwood.llm.blocks import sizes_to_offsets, ranges

INSIDE = -1
LEAF_BYTES = 8

_NO_MERGE = np.iinfo(np.int32).max
# Vectorized merging scans the window once per merge, so longer windows use a heap instead.
_LOCKSTEP_BYTES = 128


class MergeTree:
    """BPE encoder that splits input down to ``leaf_bytes``, encodes the leaves and joins them."""

    def __init__(self, ranks: dict[bytes, int], leaf_bytes: int = LEAF_BYTES):
        self._ranks, self._leaf_bytes = ranks, leaf_bytes
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int64
        )
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(pair_ranks), np.int64)
        self._pair_ranks = np.array([*pair_ranks.values(), _NO_MERGE], np.int64)

    def encode(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        """Encode the concatenated strings in ``data``, delimited by ``offsets``."""
        tokens = np.zeros(len(data), np.int32)
        self._reduce(np.frombuffer(data, np.uint8), tokens, offsets[:-1], offsets[1:])
        return tokens

    def _reduce(
        self, data: np.ndarray, tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> None:
        sizes = ends - starts
        is_leaf = sizes <= self._leaf_bytes
        positions = ranges(starts[is_leaf], sizes[is_leaf])
        tokens[positions] = self._merge(data[positions], sizes[is_leaf])
        if not is_leaf.all():
            starts, ends = starts[~is_leaf], ends[~is_leaf]
            # Split at a power of two to keep tokens aligned in long runs of the same byte.
            split_points = starts + (1 << np.log2(ends - starts - 1).astype(np.int64))
            self._reduce(
                data, tokens, np.r_[starts, split_points], np.r_[split_points, ends]
            )
            self._join(data, tokens, starts, split_points, ends)

    def _join(
        self,
        data: np.ndarray,
        tokens: np.ndarray,
        starts: np.ndarray,
        split_points: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        boundaries = np.r_[np.flatnonzero(tokens != INSIDE), len(tokens)]
        start_idx, split_idx, end_idx = (
            np.searchsorted(boundaries, offsets)
            for offsets in (starts, split_points, ends)
        )
        radius = 1
        while len(split_idx):
            low = np.maximum(split_idx - radius, start_idx)
            high = np.minimum(split_idx + radius, end_idx)
            sizes = boundaries[high] - boundaries[low]
            positions = ranges(boundaries[low], sizes)
            reencoded = self._merge(data[positions], sizes)
            is_unchanged = reencoded == tokens[positions]
            window_starts = sizes_to_offsets(sizes)[:-1]
            left_stable = (low == start_idx) | is_unchanged[window_starts]
            right_stable = (high == end_idx) | is_unchanged[
                window_starts + boundaries[high - 1] - boundaries[low]
            ]
            is_stable = left_stable & right_stable
            update_mask = np.repeat(is_stable, sizes)
            tokens[positions[update_mask]] = reencoded[update_mask]
            start_idx = start_idx[~is_stable]
            split_idx = split_idx[~is_stable]
            end_idx = end_idx[~is_stable]
            radius = 2 * radius

    def _merge(self, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Encode each of the concatenated leaves or windows by merging one pair at a time."""
        tokens = np.full(len(data), INSIDE, np.int32)
        starts = sizes_to_offsets(sizes)[:-1]
        is_long = sizes > _LOCKSTEP_BYTES
        for start, end in zip(starts[is_long], (starts + sizes)[is_long]):
            tokens[start:end] = self._merge_by_heap(data[start:end].tobytes())
        positions = ranges(starts[~is_long], sizes[~is_long])
        ids = self._byte_ids[data[positions]]
        sizes = sizes[~is_long & (sizes > 0)]
        while len(sizes):
            offsets = sizes_to_offsets(sizes)
            ranks = self._pair_ranks[
                self._pairs.get_indexer(ids << 32 | np.roll(ids, -1))
            ]
            ranks[offsets[1:] - 1] = _NO_MERGE
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), offsets[:-1]
            )
            can_merge = best_pairs >> 32 != _NO_MERGE
            is_active = np.repeat(can_merge, sizes)
            tokens[positions[~is_active]] = ids[~is_active]
            merge_indices = best_pairs[can_merge] & 0xFFFFFFFF
            ids[merge_indices], is_active[merge_indices + 1] = (
                ranks[merge_indices],
                False,
            )
            ids = ids[is_active]
            positions = positions[is_active]
            sizes = sizes[can_merge] - 1
        return tokens

    def _merge_by_heap(self, data: bytes) -> list[int]:
        get_rank, size = self._ranks.get, len(data)
        # Tokens are indexed by start offset. An end of 0 marks one merged into its left neighbour.
        ends = list(range(1, size + 2))
        previous_starts = list(range(-1, size))
        heap = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(data[start : start + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = ends[start]
            if not middle or ends[middle] != end:
                continue
            ends[start], ends[middle], previous_starts[end] = end, 0, start
            if (
                start
                and (rank := get_rank(data[previous_starts[start] : end])) is not None
            ):
                heappush(heap, (rank, previous_starts[start], end))
            if end < size and (rank := get_rank(data[start : ends[end]])) is not None:
                heappush(heap, (rank, start, ends[end]))
        return [
            get_rank(data[offset:end]) if end else INSIDE
            for offset, end in zip(range(size), ends)
        ]
