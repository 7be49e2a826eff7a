"""Blocking keys for fuzzy matching of 64-bit fingerprints, based on the binary Golay code.

The code is perfect: each 23-bit word is within Hamming distance 3 of exactly one of its 4,096
codewords, and within distance 4 of either one or six. Two words at most 2 bits apart are both
within 1 bit of an intermediate word, so that word's nearest codeword is within 4 bits of both.
"""

import json
from functools import cache, reduce
from itertools import combinations, product

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    from_json,
    get,
    lit,
    pmod,
    shiftleft,
    shiftright,
    transform,
)

from ledgerwood.llm.columns import bind_once

# The code's generator polynomial: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_LENGTH, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
_MAX_NEARBY_CODEWORDS = 6
# The bit offset and width of each fingerprint segment. Segments are zero-padded to 23 bits.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _compute_syndrome(word: int) -> int:
    for bit in reversed(range(_CHECK_BITS, _LENGTH)):
        if word >> bit & 1:
            word ^= _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
    return word


@cache
def _build_correction_table() -> list[list[int]]:
    """Map each syndrome to the XOR masks that give the nearby codeword indices, nearest first."""
    table = [[] for _ in range(1 << _CHECK_BITS)]
    for weight in range(5):
        for bits in combinations(range(_LENGTH), weight):
            error = sum(1 << bit for bit in bits)
            table[_compute_syndrome(error)].append(error % (1 << _INDEX_BITS))
    return table


def nearby_codewords(word: Column) -> Column:
    """Return the indices (low 12 bits) of the codewords within Hamming distance 4 of ``word``."""
    high_syndromes = [
        _compute_syndrome(high << _CHECK_BITS) for high in range(1 << _INDEX_BITS)
    ]
    syndrome_lookup = from_json(lit(json.dumps(high_syndromes)), "array<int>")
    corrections = from_json(
        lit(json.dumps(_build_correction_table())), "array<array<int>>"
    )
    high = shiftright(word, _CHECK_BITS).cast("int")
    syndrome = syndrome_lookup[high].bitwiseXOR((word % (1 << _CHECK_BITS)).cast("int"))
    index = word % (1 << _INDEX_BITS)
    return transform(
        corrections[syndrome], lambda mask: index.bitwiseXOR(mask.cast("long"))
    )


def build_blocking_keys(fingerprint: Column, max_distance: int) -> Column:
    """Build keys such that any two fingerprints within ``max_distance`` bits share at least one.

    By the pigeonhole principle, at most ``max_distance // 3`` segments differ in more than two
    bits, so a key concatenates one codeword index from each remaining segment. Each fingerprint
    only has to cover half the distance, which limits how many segments must probe beyond the
    nearest codeword. For ``max_distance <= 2``, this yields at most 16 keys of 36 bits.
    """
    segment_ids = range(len(_SEGMENTS))
    segments_per_key = len(_SEGMENTS) - max_distance // 3
    probes = [
        probe
        for probe in product(range(_MAX_NEARBY_CODEWORDS), repeat=segments_per_key)
        if sum(rank > 0 for rank in probe) <= (max_distance + 1) // 2
    ]

    def build_keys(codewords: Column) -> Column:
        def pack_key(
            tag: int, segments: tuple[int, ...], probe: tuple[int, ...]
        ) -> Column:
            indices = [
                get(codewords[segment], rank) for segment, rank in zip(segments, probe)
            ]
            parts = [*indices, lit(tag).cast("long")]
            shifted = (shiftleft(part, _INDEX_BITS * n) for n, part in enumerate(parts))
            return reduce(lambda acc, x: acc.bitwiseOR(x), shifted)

        tagged_subsets = enumerate(combinations(segment_ids, segments_per_key))
        return array_compact(
            array(*(pack_key(*subset, p) for subset in tagged_subsets for p in probes))
        )

    words = (
        pmod(shiftright(fingerprint, offset), lit(1 << width))
        for offset, width in _SEGMENTS
    )
    return bind_once(array(*map(nearby_codewords, words)), build_keys)
