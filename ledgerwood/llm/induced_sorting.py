"""Build a shard's suffix array and permuted longest common prefix (PLCP) array.

Uses SA-IS induced sorting (Nong, Zhang and Chan, 2009) and the irreducible LCP algorithm
(Kärkkäinen, Manzini and Puglisi, 2009). A text is an integer array that ends with a unique zero
sentinel. A suffix is S-type if it is smaller than the next suffix, and L-type otherwise. A leftmost
S-type (LMS) suffix is an S-type suffix that directly follows an L-type one.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ledgerwood.llm.blocks import sizes_to_offsets, ranges

_PENDING = -1
_MAX_CHUNK_SIZE = 1 << 15
_COMPARISON_BATCH_SIZE = 1 << 21


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    is_s_type = _classify_suffixes(text)
    is_lms = np.concatenate([[False], is_s_type[1:] & ~is_s_type[:-1]])
    lms_positions = np.flatnonzero(is_lms)
    buckets = _Buckets(text, is_s_type)

    initial_order = buckets.induce(
        lms_positions[_stable_sort_with_indices(text[lms_positions])[1]]
    )
    lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        initial_order[is_lms[initial_order]]
    ]
    lms_names = np.empty(len(lms_positions), np.int32)
    lms_names[lms_order] = _name_lms_substrings(text, lms_positions, lms_order)
    all_unique = lms_names.max() == len(lms_names) - 1
    return buckets.induce(
        lms_positions[lms_order if all_unique else build_suffix_array(lms_names)]
    )


def compute_permuted_lcp(
    text: np.ndarray, suffix_array: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each position's predecessor in the suffix array and their common prefix length.

    When both suffixes are preceded by the same symbol, the LCP is one less than at the previous
    position, so only the remaining (irreducible) positions are compared.
    """
    predecessors = np.empty_like(suffix_array)
    predecessors[suffix_array] = np.roll(suffix_array, 1)
    prev_symbols = np.roll(text, 1)
    pending = np.flatnonzero(prev_symbols != prev_symbols[predecessors])
    match_ends = np.arange(len(text))
    padded = np.concatenate([text, np.zeros_like(text)])
    left = pending
    right = predecessors[pending]
    width = 4
    while len(pending):
        width = min(
            2 * width, max(8, _COMPARISON_BATCH_SIZE // len(pending)), len(text)
        )
        windows = sliding_window_view(padded, width)
        mismatches = windows[left] != windows[right]
        match_lengths = mismatches.argmax(axis=1)
        match_ends[pending] = left + match_lengths
        tied = np.flatnonzero((match_lengths == 0) & ~mismatches[:, 0])
        pending = pending[tied]
        left = left[tied] + width
        right = right[tied] + width
    return predecessors, np.maximum.accumulate(match_ends) - np.arange(len(text))


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. Positions in a run of equal symbols share a type."""
    run_ends = np.flatnonzero(text[1:] != text[:-1])
    run_is_s_type = (text[:-1] < text[1:])[run_ends]
    return np.append(np.repeat(run_is_s_type, np.diff(run_ends, prepend=-1)), True)


def _stable_sort_with_indices(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stably sorted symbols and their original indices."""
    packed = symbols.astype(np.int64) << 32 | np.arange(len(symbols))
    packed.sort()
    return packed >> 32, packed & 0xFFFFFFFF


def _name_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Assign dense ranks to the sorted LMS substrings, so equal substrings share a rank."""
    starts = lms_positions[order]
    sizes = np.diff(lms_positions, append=lms_positions[-1])[order] + 1
    same_size = np.flatnonzero(sizes[1:] == sizes[:-1])
    differs = np.ones(len(order) - 1, np.bool_)
    if len(same_size):
        sizes = sizes[same_size]
        left = ranges(starts[same_size], sizes)
        right = left + np.repeat(starts[same_size + 1] - starts[same_size], sizes)
        cumulative_mismatches = sizes_to_offsets(text[left] != text[right])
        differs[same_size] = np.diff(cumulative_mismatches[sizes_to_offsets(sizes)]) > 0
    return sizes_to_offsets(differs)


class _Buckets:
    """Suffix array buckets, one per first symbol, with L-type suffixes before S-type ones."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        symbols = text.astype(np.int32)
        type_counts = np.bincount(
            2 * symbols + is_s_type, minlength=2 * int(symbols.max()) + 2
        )
        self.text = text
        self.bounds = sizes_to_offsets(type_counts)[::2]
        self.holds_smaller = np.repeat(
            np.arange(len(type_counts)) % 2 == 1, type_counts
        )
        # Symbols are 1-based here so that zero can mark a predecessor of the other suffix type.
        self.larger_before = np.append(np.int32(0), ((symbols + 1) * ~is_s_type)[:-1])
        self.smaller_before = np.append(np.int32(0), ((symbols + 1) * is_s_type)[:-1])

    def induce(self, sorted_lms: np.ndarray) -> np.ndarray:
        """Induce the order of the L-type, then the S-type suffixes from sorted LMS suffixes."""
        size = len(self.text)
        symbols = self.text[sorted_lms]
        offsets = self.bounds[1:] - np.cumsum(
            np.bincount(symbols, minlength=len(self.bounds) - 1)
        )
        # Suffix 0 has no predecessor, so it is also a placeholder for slots the first scan skips.
        slots = np.where(self.holds_smaller, 0, _PENDING)
        slots[offsets[symbols] + np.arange(len(sorted_lms))] = sorted_lms
        _scan(slots, np.roll(self.bounds, 1), self.larger_before)

        slots[1:][self.holds_smaller[1:]] = _PENDING
        reversed_slots = slots[::-1].copy()
        _scan(reversed_slots, size - self.bounds, self.smaller_before)
        return reversed_slots[::-1]


def _scan(
    slots: np.ndarray, heads: np.ndarray, predecessor_buckets: np.ndarray
) -> None:
    """Scan the slots once, inserting each suffix's predecessor at the head of its bucket.

    All slots before the next pending one are final, so they are processed as one vectorized chunk.
    """
    index_range = np.arange(_MAX_CHUNK_SIZE)
    cursor, lookahead = 0, _MAX_CHUNK_SIZE
    while cursor < len(slots):
        window = slots[cursor : cursor + lookahead]
        min_index = window.argmin()
        chunk = window[:min_index] if window[min_index] == _PENDING else window
        cursor += len(chunk)
        lookahead = min(2 * len(chunk) + 2048, _MAX_CHUNK_SIZE)

        buckets = predecessor_buckets[chunk]
        sources = (buckets > 0).nonzero()[0]
        buckets, order = _stable_sort_with_indices(buckets[sources])
        indices = index_range[: len(order)]
        group_starts = indices.copy()
        group_starts[1:] *= buckets[1:] != buckets[:-1]
        targets = heads[buckets] + indices - np.maximum.accumulate(group_starts)
        slots[targets] = chunk[sources[order]] - 1
        heads[buckets] = targets + 1
