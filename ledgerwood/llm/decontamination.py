"""Detect benchmark contamination in training text with a word-level FM-index per shard.

A shard holds a few megabytes of whole documents and is indexed once, in the partition that reads
it. The benchmark is sent to the shards in blocks of bounded size. A single block is searched as
each index is built. With multiple blocks, the indexes are staged, and each block's pass reads only
the indexes and writes only its matches.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    flatten,
    floor,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ledgerwood.llm import blocks
from ledgerwood.llm.columns import (
    ROW_COLUMN,
    pack_columns,
    text_bytes,
    unpack_columns,
    remove_spans,
)
from ledgerwood.llm.fm_index import FMIndex
from ledgerwood.llm.staging import stage, stage_result
from ledgerwood.operators.joins import union_all
from ledgerwood.operators.running import with_running_aggregates, total

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_HITS_SCHEMA = (
    "struct<n_words: long, items: array<string>,"
    " spans: array<struct<first_word: long, n_words: long, start: long, end: long>>>"
)
_STORED_SHARD_SCHEMA = (
    "places array<long>, per_text array<long>, vocabulary array<binary>, index binary"
)
_MATCHES_SCHEMA = "struct<items: array<string>, spans: array<struct<first_word: long, n_words: long>>>"


@dataclass(frozen=True)
class _BenchmarkNgrams:
    """The n-grams of benchmark items, stored as slices of ``words``."""

    words: pa.DictionaryArray
    starts: np.ndarray
    lengths: np.ndarray
    items: pa.DictionaryArray


@dataclass(frozen=True)
class _Shard:
    """Indexed texts. Word symbols start at 2; 1 terminates a text and 0 terminates the shard."""

    per_text: np.ndarray
    vocabulary: pa.Array
    index: FMIndex

    @classmethod
    def of(cls, words: blocks.TokenizedWords) -> "_Shard":
        encoded = words.values.dictionary_encode()
        terminated = np.insert(
            encoded.indices.to_numpy() + 2, np.cumsum(words.per_text), 1
        )
        return cls(
            words.per_text,
            encoded.dictionary,
            FMIndex(np.append(terminated, np.int32(0))),
        )


@dataclass(frozen=True)
class _Occurrences:
    """Matched spans, as shard-relative word offsets, and the items matched in each text."""

    firsts: np.ndarray
    lengths: np.ndarray
    item_owners: np.ndarray
    items: pa.Array


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    percent: int = 5,
    shard_bytes: int = 2 << 20,
    benchmark_block_bytes: int = 8 << 20,
) -> DataFrame:
    """Annotate each document with the word spans that match a benchmark n-gram.

    An n-gram is ``window`` consecutive words of an item, or the whole item if it is shorter.
    Matching ignores ASCII case and punctuation. Adds ``n_words``, ``n_hit``, ``item_ids`` (sorted
    strings), ``hit_spans`` (merged, in word and UTF-8 byte offsets) and ``contaminated``, which is
    true if at least one word and at least ``percent`` percent of the words match.

    All input rows are returned. A null text has no words. Benchmark rows that share an ``item_id``
    count as one item, and a null id is treated as the empty string. A text larger than
    ``shard_bytes`` is indexed whole, in its own shard.
    """
    if window < 1:
        raise ValueError("window must be positive")
    block_dfs = _split_benchmark(benchmark, benchmark_block_bytes)
    if len(block_dfs) == 1:
        hits_df = _search_transient_indexes(
            docs, _extract_ngrams(block_dfs[0], window), shard_bytes
        )
    else:
        hits_df = _search_stored_indexes(
            docs, (_extract_ngrams(df, window) for df in block_dfs), shard_bytes
        )
    n_hit = aggregate("hits.spans.n_words", lit(0).cast("long"), lambda acc, n: acc + n)
    return unpack_columns(
        hits_df,
        n_words=col("hits.n_words"),
        n_hit=n_hit,
        item_ids=sort_array("hits.items"),
        hit_spans=col("hits.spans"),
        contaminated=(n_hit > 0) & (100 * n_hit >= percent * col("hits.n_words")),
    )


def remove_contaminated_spans(annotated_df: DataFrame) -> DataFrame:
    """Remove the ``hit_spans`` from each text, as an alternative to dropping the document."""
    trimmed = remove_spans(text_bytes(), col("hit_spans")).cast("string")
    return annotated_df.withColumn("text", when(col("text").isNotNull(), trimmed))


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split the benchmark into one or more blocks, each at most ``block_bytes`` plus one item."""
    item_id = coalesce(col("item_id").cast("string"), lit(""))
    items_df = benchmark.select(item_id.alias("item_id"), text_bytes().alias("bytes"))
    items_df = items_df.withColumn("turn", xxhash64("item_id", "bytes"))
    size = length("bytes").cast("long") + octet_length("item_id") + 1
    offsets_df = with_running_aggregates(items_df, [], ["turn"], {"end": total(size)})
    offsets_df = stage(offsets_df.withColumn("block", floor(col("end") / block_bytes)))
    block_ids = sorted(
        row.block for row in offsets_df.select("block").distinct().collect()
    )
    return [
        offsets_df.filter(col("block") == block_id) for block_id in block_ids or [0]
    ]


def _extract_ngrams(block_df: DataFrame, window: int) -> _BenchmarkNgrams:
    block = block_df.select("item_id", "bytes").toArrow()
    words = blocks.split_words(block["bytes"].combine_chunks(), _SEPARATORS)
    lengths = np.minimum(words.per_text, window)
    ngram_counts = np.where(lengths > 0, words.per_text - lengths + 1, 0)
    item_indices = np.repeat(np.arange(len(block)), ngram_counts)
    return _BenchmarkNgrams(
        words.values.dictionary_encode(),
        blocks.ranges(blocks.sizes_to_offsets(words.per_text)[:-1], ngram_counts),
        lengths[item_indices],
        block["item_id"].combine_chunks().dictionary_encode().take(item_indices),
    )


def _search_transient_indexes(
    docs: DataFrame, ngrams: _BenchmarkNgrams, shard_bytes: int
) -> DataFrame:
    """Return the packed rows with their ``hits``, discarding each index after use."""

    def search(words: blocks.TokenizedWords, _: pa.Array) -> _Occurrences:
        return _find_occurrences(_Shard.of(words), ngrams)

    return pack_columns(
        docs,
        hits=_hits(search, shard_bytes)(text_bytes(), lit(None).cast(_MATCHES_SCHEMA)),
    )


def _search_stored_indexes(
    docs: DataFrame, ngram_blocks: Iterator[_BenchmarkNgrams], shard_bytes: int
) -> DataFrame:
    """Return the packed rows with their ``hits``, reusing staged indexes across blocks.

    The rows are also staged so that their generated ids stay stable.
    """
    packed_df = stage(pack_columns(docs, place=monotonically_increasing_id()))
    packed_df = packed_df.withColumn("text", col(ROW_COLUMN)["text"])

    def search_all_blocks() -> DataFrame:
        shards_df = stage(_index_shards(packed_df, shard_bytes))
        matches_df = union_all(
            stage(_search_shards(shards_df, ngrams)) for ngrams in ngram_blocks
        )
        aggregates = (
            flatten(collect_list(name)).alias(name) for name in ("items", "spans")
        )
        return matches_df.groupBy("place").agg(struct(*aggregates).alias("found"))

    def decode_matches(words: blocks.TokenizedWords, matches: pa.Array) -> _Occurrences:
        text_indices, spans = _flatten_list_field(matches, "spans")
        starts = (
            blocks.sizes_to_offsets(words.per_text)[text_indices]
            + spans.field("first_word").to_numpy()
        )
        return _Occurrences(
            starts,
            spans.field("n_words").to_numpy(),
            *_flatten_list_field(matches, "items"),
        )

    joined_df = packed_df.join(stage_result(search_all_blocks), "place", "left")
    return joined_df.select(
        ROW_COLUMN,
        _hits(decode_matches, shard_bytes)(text_bytes(), "found").alias("hits"),
    )


def _index_shards(df: DataFrame, shard_bytes: int) -> DataFrame:
    def build_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in blocks.split_batches_by_size(batches, "bytes", shard_bytes):
            shard = _Shard.of(blocks.split_words(texts["bytes"], _SEPARATORS))
            list_columns = {
                "places": texts["place"],
                "per_text": pa.array(shard.per_text),
                "vocabulary": shard.vocabulary,
            }
            row = {
                name: pa.ListArray.from_arrays([0, len(x)], x)
                for name, x in list_columns.items()
            }
            yield pa.record_batch({**row, "index": [shard.index.to_bytes()]})

    return df.select("place", text_bytes().alias("bytes")).mapInArrow(
        build_indexes, _STORED_SHARD_SCHEMA
    )


def _search_shards(shards_df: DataFrame, ngrams: _BenchmarkNgrams) -> DataFrame:
    """Return the ``items`` and merged ``spans`` for each row id (``place``) with a match."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_ids, per_text, vocabulary, index in zip(*batch.columns):
                word_counts = per_text.values.to_numpy()
                shard = _Shard(
                    word_counts, vocabulary.values, FMIndex.from_bytes(index.as_py())
                )
                occurrences = _find_occurrences(shard, ngrams)
                text_indices, starts, ends = _merge_spans(word_counts, occurrences)
                spans = _build_span_lists(word_counts, text_indices, starts, ends)
                items = _build_item_lists(occurrences, len(word_counts))
                hits = pa.record_batch(
                    {"place": row_ids.values, "items": items, "spans": spans}
                )
                yield hits.take(np.unique(text_indices))

    spans_schema = "array<struct<first_word: long, n_words: long>>"
    return shards_df.mapInArrow(
        search, f"place long, items array<string>, spans {spans_schema}"
    )


def _hits(
    search_fn: Callable[[blocks.TokenizedWords, pa.Array], _Occurrences],
    shard_bytes: int,
) -> Callable[..., Column]:
    """Build a UDF that maps texts and prior matches to hits, calling ``search_fn`` per shard."""

    def process_shard(texts: pa.Array, prior_matches: pa.Array) -> pa.Array:
        words = blocks.split_words(texts, _SEPARATORS)
        occurrences = search_fn(words, prior_matches)
        text_indices, starts, ends = _merge_spans(words.per_text, occurrences)
        byte_offsets = {"start": words.starts[starts], "end": words.ends[ends - 1]}
        spans = _build_span_lists(
            words.per_text, text_indices, starts, ends, **byte_offsets
        )
        hits = {
            "n_words": words.per_text,
            "items": _build_item_lists(occurrences, len(texts)),
            "spans": spans,
        }
        return pa.record_batch(hits).to_struct_array()

    def process_batch(texts: pa.Array, prior_matches: pa.Array) -> pa.Array:
        batch = pa.record_batch({"bytes": texts, "earlier": prior_matches})
        shards = blocks.split_batches_by_size([batch], "bytes", shard_bytes)
        return pa.concat_arrays([process_shard(*shard.columns) for shard in shards])

    # Mark as nondeterministic, or Spark inlines it into a later filter and builds each index twice.
    return arrow_udf(process_batch, _HITS_SCHEMA).asNondeterministic()


def _flatten_list_field(hits: pa.Array, field: str) -> tuple[np.ndarray, pa.Array]:
    lists = pc.struct_field(hits, field)
    return pc.list_parent_indices(lists).to_numpy(), lists.flatten()


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique(left << 32 | right)
    return pairs >> 32, pairs & 0xFFFFFFFF


def _find_occurrences(shard: _Shard, ngrams: _BenchmarkNgrams) -> _Occurrences:
    symbols = pc.add(
        pc.index_in(ngrams.words.dictionary, shard.vocabulary), 2
    ).fill_null(-1)
    symbols = symbols.to_numpy()[ngrams.words.indices.to_numpy()]
    rows, counts = shard.index.search(symbols, ngrams.starts, ngrams.lengths)

    # Identical n-grams share their index rows and length; deduplicate to locate each only once.
    matched = np.flatnonzero(counts)
    _, unique_indices, ngram_ids = np.unique(
        rows[matched] << 32 | ngrams.lengths[matched],
        return_index=True,
        return_inverse=True,
    )
    rows, counts, lengths = (
        array[matched[unique_indices]] for array in (rows, counts, ngrams.lengths)
    )
    positions = shard.index.locate(blocks.ranges(rows, counts))
    text_indices = np.searchsorted(np.cumsum(shard.per_text + 1), positions, "right")
    hit_ngrams = np.repeat(np.arange(len(unique_indices)), counts)

    item_ngrams, items = _distinct_pairs(
        ngram_ids, ngrams.items.indices.to_numpy()[matched]
    )
    text_ngrams, matched_texts = _distinct_pairs(hit_ngrams, text_indices)
    first_item = np.searchsorted(item_ngrams, text_ngrams)
    n_items = np.bincount(item_ngrams)[text_ngrams]
    item_ids = ngrams.items.dictionary.take(items[blocks.ranges(first_item, n_items)])
    return _Occurrences(
        positions - text_indices,
        lengths[hit_ngrams],
        np.repeat(matched_texts, n_items),
        item_ids,
    )


def _build_item_lists(occurrences: _Occurrences, n_texts: int) -> pa.Array:
    """Return the distinct item ids matched in each text."""
    pairs = pa.table(
        {"owner": occurrences.item_owners, "item": occurrences.items.cast(pa.string())}
    )
    pairs = (
        pairs.group_by(["owner", "item"], use_threads=False)
        .aggregate([])
        .sort_by("owner")
    )
    return blocks.list_array(
        pairs["item"].combine_chunks(), pairs["owner"].to_numpy(), n_texts
    )


def _merge_spans(
    per_text: np.ndarray, occurrences: _Occurrences
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within a text; return text indices, starts and ends."""
    order = np.argsort(occurrences.firsts)
    starts = occurrences.firsts[order]
    ends = np.maximum.accumulate((occurrences.firsts + occurrences.lengths)[order])
    text_indices = np.searchsorted(np.cumsum(per_text), starts, "right")
    is_boundary = np.ones(len(starts) + 1, np.bool_)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    return (
        text_indices[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        ends[is_boundary[1:]],
    )


def _build_span_lists(
    per_text: np.ndarray,
    text_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    **extra_fields,
) -> pa.Array:
    """Return each text's spans, with text-relative word offsets and any ``extra_fields``."""
    spans = {
        "first_word": starts - blocks.sizes_to_offsets(per_text)[text_indices],
        "n_words": ends - starts,
    }
    return blocks.list_array(
        pa.record_batch(spans | extra_fields).to_struct_array(),
        text_indices,
        len(per_text),
    )
