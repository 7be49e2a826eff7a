"""FM-index (Ferragina and Manzini, 2000) over a single shard, with batched phrase queries."""

from io import BytesIO

import numpy as np

from ledgerwood.llm.blocks import sizes_to_offsets


class BitVector:
    """A packed bit vector with constant-time rank (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self.ones_before = sizes_to_offsets(np.bitwise_count(self.words))
        self.zeros = len(bits) - self.ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self.words[positions >> 6] & self._bit(positions) != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        lower_bits = self.words[positions >> 6] & (self._bit(positions) - np.uint64(1))
        return self.ones_before[positions >> 6] + np.bitwise_count(lower_bits)

    @staticmethod
    def _bit(positions: np.ndarray) -> np.ndarray:
        return np.uint64(1) << (positions & 63).astype(np.uint64)


class WaveletTree:
    """A sequence stored as one bit vector per level, with left children before right children."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in reversed(range(int(symbols.max()).bit_length())):
            is_right = symbols & (1 << bit) != 0
            self.levels.append((bit, BitVector(is_right)))
            symbols = np.concatenate(
                [symbols.compress(~is_right), symbols.compress(is_right)]
            )
        leaf_offsets = np.flatnonzero(np.diff(symbols, prepend=-1))
        self.leaf_starts = np.zeros(symbols.max() + 1, np.int64)
        self.leaf_starts[symbols[leaf_offsets]] = leaf_offsets

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must be in the sequence."""
        for bit, level in self.levels:
            positions = self._descend(level, positions, symbols >> bit & 1)
        return positions - self.leaf_starts[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros_like(positions)
        for _, level in self.levels:
            is_right = level.at(positions)
            symbols = symbols << 1 | is_right
            positions = self._descend(level, positions, is_right)
        return symbols, positions - self.leaf_starts[symbols]

    @staticmethod
    def _descend(
        level: BitVector, positions: np.ndarray, is_right: np.ndarray
    ) -> np.ndarray:
        ones = level.rank(positions)
        return np.where(is_right, level.zeros + ones, positions - ones)


class FMIndex:
    """An FM-index over an integer sequence that ends with a unique zero sentinel.

    Neither the original sequence nor its full suffix array is stored.
    """

    def __init__(self, text: np.ndarray, sample_every: int = 8):
        suffix_array = _sort_suffixes(text)
        is_sampled = suffix_array % sample_every == 0
        self.transform = WaveletTree(text[suffix_array - 1])
        self.first_rows = sizes_to_offsets(np.bincount(text))
        self.sampled = BitVector(is_sampled)
        self.samples = suffix_array[is_sampled]

    def to_bytes(self) -> bytes:
        """Serialize the index so that ``from_bytes`` can load it without re-sorting."""
        vectors = [self.sampled, *(level for _, level in self.transform.levels)]
        np.savez(
            buffer := BytesIO(),
            bits=np.stack([vector.words for vector in vectors]).view(np.uint8),
            leaf_starts=self.transform.leaf_starts,
            first_rows=self.first_rows,
            samples=self.samples,
        )
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "FMIndex":
        arrays = np.load(BytesIO(data))
        index = cls.__new__(cls)
        tree = WaveletTree.__new__(WaveletTree)
        index.first_rows, index.samples = arrays["first_rows"], arrays["samples"]
        bits = np.unpackbits(
            arrays["bits"], axis=1, count=index.first_rows[-1], bitorder="little"
        )
        index.sampled, *levels = map(BitVector, bits)
        tree.levels = list(zip(reversed(range(len(levels))), levels))
        tree.leaf_starts, index.transform = arrays["leaf_starts"], tree
        return index

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's first suffix array row and match count, using backward search.

        Phrases are slices of ``symbols``. A symbol absent from the text must be passed as a
        negative number.
        """
        bounds = np.tile([[0], [self.first_rows[-1]]], len(starts))
        active, match_length = np.arange(len(starts)), 0
        while len(active):
            match_length += 1
            symbol = symbols[starts[active] + lengths[active] - match_length]
            bounds[:, active[symbol < 0]] = 0
            active = active[symbol >= 0]
            symbol = symbol[symbol >= 0]
            low, high = self.first_rows[symbol] + self.transform.rank(
                symbol, bounds[:, active]
            )
            bounds[:, active] = low, high
            active = active[(low < high) & (lengths[active] > match_length)]
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping to a sampled row."""
        positions = np.empty_like(rows)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            is_sampled = self.sampled.at(rows)
            positions[pending[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self.transform.symbol_and_rank(rows[~is_sampled])
            pending = pending[~is_sampled]
            rows = self.first_rows[symbols] + ranks
            steps = steps + 1
        return positions


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes still tied.

    Most suffixes differ within a few words, so most ties resolve early.
    """
    suffix_array = np.arange(len(text))
    tied = np.arange(len(text))
    ranks, prefix_length = text.astype(np.int64), 1
    while len(tied):
        suffixes = suffix_array[tied]
        keys = ranks[suffixes] << 32 | ranks.take(suffixes + prefix_length, mode="clip")
        order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffixes[order]
        is_boundary = np.diff(keys[order], prepend=-1, append=-1) != 0
        ranks[suffixes] = np.maximum.accumulate(tied * is_boundary[:-1])
        tied = tied.compress(~(is_boundary[:-1] & is_boundary[1:]))
        prefix_length = 2 * prefix_length
    return suffix_array
