"""Executor-side helpers to split Arrow batches by size and turn texts into byte and word arrays."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE_BYTES = b" \t\n\x0b\x0c\r"
_LOWER_CASE = bytes(range(256)).lower()


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``max_bytes`` in a binary column. Larger rows are yielded alone."""
    for batch in batches:
        offsets = sizes_to_offsets(pc.binary_length(batch[column]).to_numpy())
        start = 0
        while start < len(batch):
            stop_within_limit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
            )
            stop = max(int(stop_within_limit), start + 1)
            yield batch.slice(start, stop - start)
            start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative offsets for ``sizes``, starting at 0 and ending with the total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def flatten(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and offsets of a binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of ``flatten``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(
    values: pa.Array, row_indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group values into one list per row. The values must be sorted by row index."""
    offsets = np.searchsorted(row_indices, np.arange(num_rows + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class TokenizedWords(NamedTuple):
    """The words of a batch of texts in order, with each word's source text index and byte range."""

    values: pa.Array
    per_text: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE_BYTES
) -> TokenizedWords:
    """Split binary texts into ASCII-lowercased words. ``separators`` must include the space."""
    data, offsets = flatten(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    )
    word_byte_table = bytes(byte not in separators for byte in range(256))
    in_word = np.frombuffer(b"\0" + data.translate(word_byte_table), np.bool_)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    word_counts = np.diff(np.searchsorted(starts, offsets))
    text_starts = np.repeat(offsets[:-1], word_counts)
    return TokenizedWords(
        binary_array(
            data.translate(_LOWER_CASE, separators), sizes_to_offsets(ends - starts)
        ),
        word_counts,
        np.repeat(np.arange(len(texts)), word_counts),
        starts - text_starts,
        ends - text_starts,
    )
