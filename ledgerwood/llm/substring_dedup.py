"""Exact substring deduplication across a corpus, using suffix arrays over small shards.

A window is a string of ``min_bytes`` bytes. Its anchor (minimizer) is the lowest hash among its
substrings of a fixed, shorter length. Identical windows have the same anchor, so partitioning by
anchor co-locates all duplicates and avoids cross-shard comparisons. Adjacent windows usually share
an anchor and are shuffled together as one segment.

1. Split texts into segments. Drop those whose anchor occurs only once in the corpus, as they
   cannot contain a duplicate.
2. Count and deduplicate identical segments. If an anchor has only one distinct segment, there is
   no other to compare it with.
3. Recursively split the segments of hot anchors, using longer anchors, until no hot anchors remain.
4. Find duplicate windows in each shard with a suffix array and a longest common prefix (LCP) array.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    first,
    get,
    inline,
    length,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    substr,
    transform,
)

from ledgerwood.llm import blocks
from ledgerwood.llm.columns import (
    SPANS_SCHEMA,
    document_key,
    bind_once,
    pack_columns,
    text_bytes,
    unpack_columns,
    remove_spans,
)
from ledgerwood.llm.induced_sorting import compute_permuted_lcp, build_suffix_array
from ledgerwood.llm.staging import stage, stage_result
from ledgerwood.operators.joins import skew_join

_HASH_BATCH_SIZE = 1 << 15
_BLOCK_BYTES = 1 << 20
_MAX_SEGMENT_WINDOWS = 1024
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SEGMENT_SCHEMA = (
    "copies long, start long, size long, anchor long, periodic boolean, digest binary"
)


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 400, shard_segments: int = 2048
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    Adds ``removed_spans`` (maximal half-open ranges of UTF-8 bytes), ``kept_bytes`` and
    ``kept_text``, in which partially removed characters become U+FFFD. All occurrences are removed,
    including overlapping ones and those within a single text; a match never crosses a document
    boundary. Nothing is removed from null or short texts. All rows are returned, and identical rows
    count as duplicates of each other. Long texts are compared in full, and empty input gives empty
    output. ``shard_segments`` sets the shard size and does not affect the result.
    """
    if min_bytes < 1 or shard_segments < 1:
        raise ValueError("min_bytes and shard_segments must be positive")
    texts = docs.select(
        document_key().alias("key"), text_bytes().alias("bytes"), expr("1L AS copies")
    )

    def collect_document_spans() -> DataFrame:
        duplicate_spans = _find_duplicate_spans(
            texts, min_bytes, min_bytes - 3 * min_bytes // 8, shard_segments
        )
        sorted_spans = sort_array(collect_set(struct("start", "end")))
        return duplicate_spans.groupBy("key").agg(
            bind_once(sorted_spans, _merge_spans).alias("spans")
        )

    # Spans are much smaller than the texts, so use a shuffle hash join to avoid sorting the corpus.
    spans = stage_result(collect_document_spans).hint("shuffle_hash")
    rows = pack_columns(docs, key=document_key()).join(spans, "key", "left")
    docs_with_spans = unpack_columns(
        rows, removed_spans=coalesce("spans", array().cast(SPANS_SCHEMA))
    )
    deduplicated = docs_with_spans.withColumn(
        "kept_bytes", remove_spans(text_bytes(), col("removed_spans"))
    )
    return deduplicated.withColumn(
        "kept_text", make_valid_utf8(col("kept_bytes").cast("string"))
    )


def _merge_spans(spans: Column) -> Column:
    """Merge sorted spans that overlap or touch. As runs of windows, their ends are sorted too."""
    opening_spans = F.filter(
        spans, lambda span, i: (i == 0) | (span.start > get(spans, i - 1).end)
    )
    closing_spans = F.filter(
        spans, lambda span, i: coalesce(span.end < get(spans, i + 1).start, lit(True))
    )
    return arrays_zip(opening_spans["start"], closing_spans["end"]).cast(SPANS_SCHEMA)


def _find_duplicate_spans(
    texts: DataFrame, window: int, choices: int, shard_segments: int
) -> DataFrame:
    """Return the text ``key``, ``start`` and ``end`` of each run of duplicate windows.

    Each input row represents ``copies`` identical texts. ``choices`` is the number of candidate
    substrings from which a window's anchor is selected.
    """
    segments = stage_result(
        lambda: _segments_with_shared_anchor(texts, window, choices)
    )
    distinct_segments = stage_result(lambda: _deduplicate_segments(texts, segments))
    # With one candidate the anchor covers the whole window, so its segments differ only in length.
    is_hot_anchor = (col("variants") > shard_segments) & lit(choices > 1)
    only_exact_duplicates = (col("variants") == 1) & (col("copies") > 1)
    search = partial(_search_shards, window=window, shard_segments=shard_segments)
    matches = (
        distinct_segments.filter(~is_hot_anchor & ~only_exact_duplicates)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(search, "key binary, start long, end long")
        .union(
            distinct_segments.filter(only_exact_duplicates).select(
                "key", lit(0), length("bytes")
            )
        )
    )
    if not distinct_segments.filter(is_hot_anchor).isEmpty():
        hot_segments = distinct_segments.filter(is_hot_anchor).select(
            "key", "bytes", "copies"
        )
        matches = matches.unionByName(
            _find_duplicate_spans(
                hot_segments, window, max(1, choices // 8), shard_segments
            )
        )
    relative_spans = matches.selectExpr(
        "key AS digest", "start AS first", "end AS last"
    )
    return skew_join(segments, relative_spans, "digest").selectExpr(
        "key", "start + first AS start", "start + last AS end"
    )


def _segments_with_shared_anchor(
    texts: DataFrame, window: int, choices: int
) -> DataFrame:
    schema = f"key {texts.schema['key'].dataType.simpleString()}, {_SEGMENT_SCHEMA}"
    segments = stage(
        texts.mapInArrow(
            partial(_split_into_segments, window=window, choices=choices), schema
        )
    )
    shared_anchors = (
        segments.groupBy("anchor")
        .agg(((F.sum("copies") > 1) | bool_or("periodic")).alias("shared"))
        .filter("shared")
    )
    return skew_join(
        segments.drop("periodic"),
        shared_anchors.select("anchor"),
        "anchor",
        "left_semi",
    )


def _deduplicate_segments(texts: DataFrame, segments: DataFrame) -> DataFrame:
    """Return distinct segments with their bytes and the number per anchor (``variants``)."""
    distinct_segments = stage(
        segments.groupBy("anchor", "digest", "size").agg(
            F.sum("copies").alias("copies"),
            F.min(struct("key", "start")).alias("place"),
        )
    )
    anchor_counts = distinct_segments.groupBy("anchor").agg(
        count("*").alias("variants")
    )
    segment_metadata = struct(
        "place.start", "size", "digest", "anchor", "copies", "variants"
    )
    segments_by_text = (
        skew_join(distinct_segments, anchor_counts, "anchor")
        .groupBy(col("place.key").alias("key"))
        .agg(sort_array(collect_list(segment_metadata)).alias("wanted"))
    )
    source_texts = texts.groupBy("key").agg(first("bytes").alias("whole"))
    segments_with_bytes = transform(
        "wanted",
        lambda segment: segment.withField(
            "bytes", substr("whole", segment.start + 1, segment.size)
        ),
    )
    return (
        source_texts.join(segments_by_text, "key")
        .select(inline(segments_with_bytes))
        .selectExpr("digest AS key", "bytes", "anchor", "copies", "variants")
    )


def _reduce_sliding_windows(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at every step."""
    covered_width = 1
    while covered_width < width:
        step = min(covered_width, width - covered_width)
        values = combine(values[:-step], values[step:])
        covered_width += step
    return values


def _compute_anchors(
    data: np.ndarray, window: int, choices: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor of the window at each byte offset, and whether it starts the window."""
    padded = np.concatenate([data, np.zeros(window, np.uint8)])
    anchors = np.empty(len(data), np.uint64)
    starts_with_anchor = np.empty(len(data), np.bool_)
    for start in range(0, len(data), _HASH_BATCH_SIZE):
        stop = min(start + _HASH_BATCH_SIZE, len(data))
        hashes = _reduce_sliding_windows(
            padded[start : stop + window - 1] * _HASH_MULTIPLIER,
            window - choices + 1,
            lambda left, right: (left ^ left >> np.uint64(29)) * _HASH_MULTIPLIER
            + right,
        )
        anchors[start:stop] = _reduce_sliding_windows(hashes, choices, np.minimum)
        starts_with_anchor[start:stop] = hashes[: stop - start] == anchors[start:stop]
    return anchors.view(np.int64), starts_with_anchor


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], window: int, choices: int
) -> Iterator[pa.RecordBatch]:
    """Yield segment metadata for each text. Every window belongs to exactly one segment."""
    for block in blocks.split_batches_by_size(batches, "bytes", _BLOCK_BYTES):
        data, offsets = blocks.flatten(block["bytes"])
        anchors, starts_with_anchor = _compute_anchors(
            np.frombuffer(data, np.uint8), window, choices
        )
        anchor_changes = anchors[1:] != anchors[:-1]
        window_ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
        boundaries = np.unique(
            np.concatenate([np.flatnonzero(anchor_changes) + 1, offsets, window_ends])
        )
        segment_counts = -(-np.diff(boundaries) // _MAX_SEGMENT_WINDOWS)
        starts = (
            np.repeat(boundaries[:-1], segment_counts)
            + blocks.ranges(0, segment_counts) * _MAX_SEGMENT_WINDOWS
        )
        stops = np.append(starts[1:], len(data))
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        valid_indices = np.flatnonzero(starts < window_ends[text_indices])
        starts = starts[valid_indices]
        stops = stops[valid_indices]
        text_indices = text_indices[valid_indices]

        # An anchor that is unchanged after sliding out of the window occurs twice in its segment.
        repeat_positions = np.flatnonzero(starts_with_anchor[:-1] & ~anchor_changes)
        ends = stops + window - 1
        byte_ranges = map(slice, starts.tolist(), ends.tolist())
        digests = [
            blake2b(data[byte_range], digest_size=16).digest()
            for byte_range in byte_ranges
        ]
        yield pa.record_batch(
            {
                "key": block["key"].take(text_indices),
                "copies": block["copies"].take(text_indices),
                "start": starts - offsets[text_indices],
                "size": ends - starts,
                "anchor": anchors[starts],
                "periodic": np.searchsorted(repeat_positions, starts)
                < np.searchsorted(repeat_positions, stops),
                "digest": pa.array(digests, pa.binary()),
            }
        )


def _search_shards(
    batches: Iterator[pa.RecordBatch], window: int, shard_segments: int
) -> Iterator[pa.RecordBatch]:
    """Split anchor-sorted segments into shards at anchor boundaries, and search each shard."""
    pending_batches = []
    for batch in batches:
        segments = pa.Table.from_batches([*pending_batches, batch])
        anchors, start = segments["anchor"].to_numpy(), 0
        for boundary in np.flatnonzero(anchors[1:] != anchors[:-1]) + 1:
            if boundary - start >= shard_segments:
                yield from _search_shard(segments[start:boundary], window).to_batches()
                start = boundary
        pending_batches = segments[start:].to_batches()
    if pending_batches:
        yield from _search_shard(
            pa.Table.from_batches(pending_batches), window
        ).to_batches()


def _search_shard(segments: pa.Table, window: int) -> pa.Table:
    """Find runs of duplicate windows by comparing adjacent entries in the suffix array."""
    data, offsets = blocks.flatten(segments["bytes"].combine_chunks())
    # Offset byte values by 2 to reserve sentinels: 1 terminates a segment and 0 the shard.
    symbols = np.frombuffer(data, np.uint8).astype(np.int16) + 2
    text = np.append(np.insert(symbols, offsets[1:], 1), np.int16(0))
    previous_suffix, lcp = compute_permuted_lcp(text, build_suffix_array(text))

    sizes = np.diff(offsets)
    is_duplicate = np.append(
        np.repeat(segments["copies"].to_numpy() > 1, sizes + 1), False
    )
    match_positions = np.flatnonzero(lcp >= window)
    is_duplicate[match_positions] = is_duplicate[previous_suffix[match_positions]] = (
        True
    )
    segment_starts = blocks.sizes_to_offsets(sizes + 1)[:-1]
    is_duplicate[
        blocks.ranges(segment_starts + sizes - window + 1, np.full(len(sizes), window))
    ] = False

    run_boundaries = np.flatnonzero(np.diff(is_duplicate, prepend=False))
    segment_indices = np.searchsorted(segment_starts, run_boundaries[::2], "right") - 1
    return pa.table(
        {
            "key": segments["key"].take(segment_indices),
            "start": run_boundaries[::2] - segment_starts[segment_indices],
            "end": run_boundaries[1::2] - segment_starts[segment_indices] + window - 1,
        }
    )
