"""Encode texts to byte-level BPE token ids and decode them back.

No shuffle is required. Each task splits a block of texts into pre-tokens, encodes each distinct
pre-token with the tree reduction in ``merge_tree``, and concatenates the ids. Decoding is a monoid
homomorphism from id sequences to bytes, so halves can be decoded separately and concatenated.
"""

from base64 import b64decode
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from ledgerwood.llm import blocks
from ledgerwood.llm.columns import pack_columns, text_or_empty, unpack_columns
from ledgerwood.llm.merge_tree import INSIDE, LEAF_BYTES, MergeTree

# The split pattern that the 50k byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BLOCK_BYTES = 4 << 20
_LEAF_IDS = 2048
# Possible first bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = list(blocks.WHITESPACE_BYTES + b"\xc2\xe1\xe2\xe3")
_REPLACEMENT_CHAR_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a file with one base64 token and its rank per line. All 256 bytes must be tokens."""
    lines = (
        line.rpartition(b" ") for line in Path(path).read_bytes().splitlines() if line
    )
    ranks = {b64decode(token): int(rank) for token, _, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single byte")
    return ranks


def _build_id_to_token(ranks: dict[bytes, int]) -> pa.Array:
    """Build a lookup array from token id to bytes. Unused ids and the final entry are null."""
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(map(id_to_token.get, range(max(id_to_token) + 2)), pa.binary())


def _concat_list_groups(
    lists: pa.ListArray, group_offsets: np.ndarray | pa.Array
) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``group_offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


class Encoder:
    """Encodes texts to token ids in blocks, processing each distinct pre-token once per block."""

    def __init__(
        self,
        ranks: dict[bytes, int],
        pattern: str = SPLIT_PATTERN,
        leaf_bytes: int = LEAF_BYTES,
    ):
        self._tree = MergeTree(ranks, leaf_bytes)
        self._tokens = _build_id_to_token(ranks)
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("the pattern must have no capturing groups")

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        batches = blocks.split_batches_by_size(
            [pa.record_batch({"text": texts})], "text", _BLOCK_BYTES
        )
        return pa.concat_arrays(
            [self._encode_block(batch["text"]) for batch in batches]
        )

    def _encode_block(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = blocks.flatten(texts)
        boundaries = self._sure_cuts(data, offsets)
        chunks = blocks.binary_array(data, boundaries).dictionary_encode()
        distinct_chunks = chunks.dictionary.cast(pa.string()).to_numpy(
            zero_copy_only=False
        )
        matches = pa.array(
            map(self._pattern.findall, distinct_chunks), pa.list_(pa.binary())
        )
        pre_tokens = matches.values.dictionary_encode()
        ids = self._ids(pre_tokens.dictionary).take(pre_tokens.indices)
        ids = _concat_list_groups(ids, matches.offsets).take(chunks.indices)
        return _concat_list_groups(ids, np.searchsorted(boundaries, offsets))

    def _sure_cuts(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        """Return offsets that are guaranteed to be pre-token boundaries.

        These are the text boundaries and, with ``SPLIT_PATTERN``, the space before a word.
        """
        is_boundary = np.zeros(len(data) + 1, np.bool_)
        if self._pattern.pattern == SPLIT_PATTERN:
            byte_values = np.frombuffer(data, np.uint8)
            space_offsets = np.flatnonzero(byte_values[:-1] == ord(" "))
            is_boundary[space_offsets] = ~np.isin(
                byte_values[space_offsets + 1], _WHITESPACE_LEAD_BYTES
            )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids(self, pre_tokens: pa.Array) -> pa.ListArray:
        data, offsets = blocks.flatten(pre_tokens)
        tokens = self._tree.encode(data, offsets)
        # A pre-token found in the vocabulary maps directly to its id, even if no merges produce it.
        vocab_ids = pc.index_in(pre_tokens, self._tokens).fill_null(INSIDE).to_numpy()
        starts, sizes = offsets[:-1], np.diff(offsets)
        in_vocab = (vocab_ids != INSIDE) & (sizes > 0)
        tokens[blocks.ranges(starts[in_vocab], sizes[in_vocab])] = INSIDE
        tokens[starts[in_vocab]] = vocab_ids[in_vocab]
        token_starts = np.flatnonzero(tokens != INSIDE)
        list_offsets = pa.array(np.searchsorted(token_starts, offsets), pa.int32())
        return pa.ListArray.from_arrays(list_offsets, tokens[token_starts])


class Decoder:
    """Decodes lists of token ids to bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self._spellings = (
            _build_id_to_token(ranks)
            .fill_null(_REPLACEMENT_CHAR_BYTES)
            .cast(pa.large_binary())
        )

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        return pa.array(
            [self._spell(id_list.values) for id_list in id_lists], pa.binary()
        )

    def _spell(self, ids: pa.Array | None) -> bytes:
        if ids is None:
            return b""
        signed_ids = (ids.fill_null(-1) if ids.null_count else ids).to_numpy()
        # Reinterpret as unsigned so negative ids are also clamped to the out-of-vocabulary entry.
        unsigned_ids = signed_ids.view(f"u{signed_ids.itemsize}")
        return self._concatenate(np.minimum(unsigned_ids, len(self._spellings) - 1))

    def _concatenate(self, ids: np.ndarray) -> bytes:
        if len(ids) <= _LEAF_IDS:
            return blocks.flatten(self._spellings.take(ids))[0]
        mid = len(ids) // 2
        return self._concatenate(ids[:mid]) + self._concatenate(ids[mid:])


def encode(
    docs: DataFrame, rank_file: str | Path, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add a ``token_ids`` column, encoding each match of ``pattern`` independently.

    The ids match tiktoken's without special tokens; letters and digits are as defined by the
    ``regex`` package. The rank file is read on the driver. All rows are kept, including duplicates,
    and empty input produces empty output. Null or empty text yields no ids. Very long texts get
    their own block and are not truncated. Invalid UTF-8 is replaced with U+FFFD.
    """
    encoder = Encoder(read_ranks(rank_file), pattern)
    encode_udf = arrow_udf(lambda texts: encoder(texts), "array<int>")
    return docs.withColumn("token_ids", encode_udf(make_valid_utf8(text_or_empty())))


def decode(encoded: DataFrame, rank_file: str | Path) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column. This is the exact inverse of ``encode``.

    The column is binary because a slice of ids may end mid-character. All rows are kept, regardless
    of list length. Null or empty lists decode to empty bytes, and null or unknown ids to U+FFFD.
    """
    decoder = Decoder(read_ranks(rank_file))
    decode_udf = arrow_udf(lambda id_lists: decoder(id_lists), "binary")
    return encoded.withColumn("decoded", decode_udf("token_ids"))


def round_trip(
    docs: DataFrame, rank_file: str | Path, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode and decode in a single UDF, using one Python process per task instead of two."""
    ranks = read_ranks(rank_file)
    encoder = Encoder(ranks, pattern)
    decoder = Decoder(ranks)

    @arrow_udf("ids array<int>, decoded binary")
    def round_trip_udf(texts: pa.Array) -> pa.Array:
        ids = encoder(texts)
        return pa.StructArray.from_arrays([ids, decoder(ids)], ["ids", "decoded"])

    packed = pack_columns(docs, trip=round_trip_udf(make_valid_utf8(text_or_empty())))
    return unpack_columns(
        packed, token_ids=col("trip.ids"), decoded=col("trip.decoded")
    )
