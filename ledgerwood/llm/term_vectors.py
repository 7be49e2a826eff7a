"""Per-term vectors for a corpus, stored in a Spark table and joined to groups of texts.

Terms are hash-partitioned into shards and indexed once: a term's slot is its index in its shard.
After that, only slots and vectors are shuffled. A row packs many terms of one ``shard``: ``terms``
is space-delimited (terms must not contain spaces), ``slots`` holds uint32 values and ``vectors``
holds contiguous doubles. The shard count scales with the vocabulary, and each task streams its
shard's rows, so no process holds the vectors of more than one shard or one group.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    explode,
    length,
    lit,
    posexplode,
    shiftright,
)
from xxhash import xxh3_64_intdigest

from ledgerwood.llm import blocks
from ledgerwood.llm.columns import text_bytes
from ledgerwood.llm.lexicon import BLOCK_BYTES, Splitter
from ledgerwood.llm.staging import (
    stage,
    stage_with_metrics,
    stage_bucketed,
    stages_for_result,
)
from ledgerwood.operators.joins import union_all

VECTORS = "shard long, terms binary, vectors binary"
# ``totals`` holds values not tied to any term. They can be attached to any row and are also summed.
ADDENDS = "shard long, slots binary, vectors binary, totals array<double>"

_GROUPED = (
    "group long, doc_id long, n_terms long, symbols binary,"
    " terms binary, vectors binary, probes array<long>, n_bytes long"
)
_NUMBERED = f"group long, slots binary, {VECTORS}"
_FOUND = "group long, shard long, slots binary, vectors binary"
_TYPES = {
    "long": pa.int64(),
    "binary": pa.binary(),
    "array<long>": pa.list_(pa.int64()),
    "array<double>": pa.list_(pa.float64()),
}
_GROUP_BYTES = 32 << 20
_SHARD_TERMS = 1 << 15
_WAVE_BYTES = 3 * _GROUP_BYTES
_MAX_WAVES = 4
# Sample one in this many hashes to estimate how many shards the vocabulary needs.
_PROBE_ODDS = 64


def unpack_terms(rows: pa.Table) -> pa.Array:
    return pc.split_pattern(rows["terms"].combine_chunks(), b" ").flatten()


def unpack_vectors(rows: pa.Table, width: int) -> np.ndarray:
    buffers = (packed.as_buffer() for packed in rows["vectors"])
    return np.frombuffer(b"".join(buffers)).reshape(-1, width)


def build_dense_shard_row(
    shard: int, vectors: np.ndarray, totals: np.ndarray | None = None
) -> pa.Table:
    """Build an ``ADDENDS`` row with a vector for every slot of a shard."""
    return _build_shard_row(shard, np.arange(len(vectors)), vectors, totals)


def to_addends(
    vocabulary: pa.Table, vectors: np.ndarray, totals: np.ndarray
) -> pa.Table:
    """Pair a group's vocabulary with new vectors. Totals are spread across shards by group hash."""
    sizes = pc.binary_length(vocabulary["slots"]).to_numpy() // 4
    totals_index = xxh3_64_intdigest(b"%d" % vocabulary["group"][0].as_py()) % len(
        vocabulary
    )
    return _build_table(
        ADDENDS,
        shard=vocabulary["shard"],
        slots=vocabulary["slots"],
        vectors=_pack_values(vectors, sizes),
        totals=blocks.list_array(
            pa.array(totals), np.full(len(totals), totals_index), len(sizes)
        ),
    )


def sum_by_slot(addends: DataFrame, width: int) -> DataFrame:
    """Sum vectors by slot, returning one row per shard with its slots sorted."""

    def sum_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((0, width))
        is_used = np.zeros(0, bool)
        totals = None
        for batch in batches:
            for slots, vectors in zip(batch["slots"], batch["vectors"]):
                slots = _decode_slots(slots)
                if (n_missing := slots.max() + 1 - len(sums)) > 0:
                    padding = (0, max(n_missing, len(sums)))
                    sums = np.pad(sums, (padding, (0, 0)))
                    is_used = np.pad(is_used, padding)
                sums[slots] = sums.take(slots, axis=0) + _decode_vectors(vectors, width)
                is_used[slots] = True
            for row_totals in filter(None, batch["totals"].to_pylist()):
                totals = np.array(row_totals) if totals is None else totals + row_totals
        row = _build_shard_row(
            batch["shard"][0].as_py(), np.flatnonzero(is_used), sums[is_used], totals
        )
        yield from row.to_batches()

    return addends.groupBy("shard").applyInArrow(sum_shard, ADDENDS)


def sum_totals(df: DataFrame, size: int) -> np.ndarray:
    """Sum ``totals`` element-wise into an array of length ``size``; zeros if there are none."""
    sums = np.zeros(size)
    for index, value in (
        df.select(posexplode("totals")).groupBy("pos").sum("col").collect()
    ):
        sums[index] = value
    return sums


@dataclass(frozen=True)
class GroupedTexts:
    """Texts encoded as uint32 ``symbols``, which index into the vocabulary of their ``group``.

    The groups are split across a few DataFrames, ``waves``. ``slots`` holds each group's
    vocabulary, and ``terms`` holds each shard's terms in slot order, with their counts as vectors.
    """

    waves: list[DataFrame]
    slots: DataFrame
    terms: DataFrame
    shards: int
    n_groups: int
    n_terms: int
    n_distinct: int

    @classmethod
    def of(
        cls, docs: DataFrame, split: Splitter, known_terms: int = 0
    ) -> "GroupedTexts":
        """Encode and stage all rows, with enough shards for them and a table of ``known_terms``."""

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_group_id = TaskContext.get().partitionId() << 32
            for group, text_blocks in enumerate(
                _group_batches(batches), first_group_id
            ):
                for rows in _encode_group(group, text_blocks, split):
                    yield from rows.to_batches()

        texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("bytes"))
        metrics = count("terms"), F.sum("n_terms"), F.sum("n_bytes")
        encoded, metrics = stage_with_metrics(
            texts.mapInArrow(encode_partition, _GROUPED), *metrics
        )
        n_groups, n_terms, n_bytes = (metric or 0 for metric in metrics)
        n_sampled = (
            encoded.select(explode("probes"))
            .agg(approx_count_distinct("col"))
            .first()[0]
        )
        cores = docs.sparkSession.sparkContext.defaultParallelism
        shards = max(cores, max(known_terms, _PROBE_ODDS * n_sampled) // _SHARD_TERMS)

        vocabularies = _partition_by_shard(
            encoded.filter("terms IS NOT NULL"), 1, shards
        )
        indexed = vocabularies.groupBy("shard").applyInArrow(
            _assign_term_slots, _NUMBERED
        )
        indexed, (count_bytes,) = stage_with_metrics(indexed, F.sum(length("vectors")))
        texts = encoded.filter("symbols IS NOT NULL").select(
            "group", "doc_id", "n_terms", "symbols"
        )
        n_waves = min(_MAX_WAVES, n_bytes // _WAVE_BYTES + 1)
        return cls(
            [texts.filter(_wave_id(n_waves) == wave_id) for wave_id in range(n_waves)],
            indexed.filter("group IS NOT NULL").select("group", "shard", "slots"),
            indexed.filter("group IS NULL").select("shard", "terms", "vectors"),
            shards,
            n_groups,
            n_terms,
            (count_bytes or 0) // 8,
        )

    @classmethod
    def for_many_passes(cls, docs: DataFrame, split: Splitter) -> "GroupedTexts":
        """Like ``of``, but bucket the texts by group so that later passes do not shuffle them."""
        with stages_for_result() as retain:
            corpus = cls.of(docs, split)
            # Extra buckets make it unlikely that two groups share a task.
            n_buckets = 2 * ceil(corpus.n_groups / len(corpus.waves))
            return replace(
                corpus,
                waves=[
                    retain(stage_bucketed, texts, "group", n_buckets)
                    for texts in corpus.waves
                ],
                slots=retain(stage, corpus.slots),
                terms=retain(stage, corpus.terms),
            )

    def by_slot(self, term_vectors: DataFrame, width: int) -> DataFrame:
        """Align a ``VECTORS`` table to this corpus as dense shards; missing terms get zeros."""

        def align_shard(corpus_rows: pa.Table, lookup_rows: pa.Table) -> pa.Table:
            if not len(corpus_rows):
                return _build_table(ADDENDS, shard=[])
            vectors = np.vstack([unpack_vectors(lookup_rows, width), np.zeros(width)])
            indices = (
                pc.index_in(unpack_terms(corpus_rows), unpack_terms(lookup_rows))
                .fill_null(-1)
                .to_numpy()
            )
            return build_dense_shard_row(
                corpus_rows["shard"][0].as_py(), vectors.take(indices, axis=0)
            )

        lookup_shards = _partition_by_shard(
            term_vectors.withColumn("group", lit(0)), width, self.shards
        ).groupBy("shard")
        corpus_shards = self.terms.drop("vectors").groupBy("shard")
        return corpus_shards.cogroup(lookup_shards).applyInArrow(align_shard, ADDENDS)

    def by_term(self, shard_vectors: DataFrame) -> DataFrame:
        """Convert dense shards to the corpus-independent ``VECTORS`` format."""
        return self.terms.drop("vectors").join(
            shard_vectors.select("shard", "vectors"), "shard"
        )

    def apply(
        self,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
        shard_vectors: DataFrame,
        width: int,
    ) -> list[DataFrame]:
        """Apply ``func`` to each group's texts and vocabulary, with vectors from dense shards.

        Returns one DataFrame per wave. Staging them sequentially keeps only part of the shuffled
        vectors on disk at a time.
        """

        def look_up_vectors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index, (slots, vectors) in enumerate(
                    zip(batch["slots"], batch["vectors"])
                ):
                    if vectors.is_valid:
                        shard = _decode_vectors(vectors, width)
                        continue
                    matched = shard.take(_decode_slots(slots), axis=0)
                    request = batch.slice(index, 1).drop_columns("vectors")
                    yield request.append_column(
                        "vectors", _pack_values(matched, [len(matched)])
                    )

        def apply_to_group(texts: pa.Table, vocabulary: pa.Table) -> pa.Table:
            shard_order = np.argsort(vocabulary["shard"].to_numpy())
            return func(
                texts,
                pa.concat_tables(vocabulary.slice(index, 1) for index in shard_order),
            )

        def apply_to_wave(wave_id: int, texts: DataFrame) -> DataFrame:
            requests = self.slots.filter(_wave_id(len(self.waves)) == wave_id)
            rows = union_all([requests, shard_vectors.select("shard", "vectors")])
            # A shard's vector row has a null group, so it sorts before that shard's lookup requests.
            rows = rows.repartition("shard").sortWithinPartitions("shard", "group")
            vocabularies = rows.mapInArrow(look_up_vectors, _FOUND).groupBy("group")
            return (
                texts.groupBy("group")
                .cogroup(vocabularies)
                .applyInArrow(apply_to_group, schema)
            )

        return [
            apply_to_wave(wave_id, texts) for wave_id, texts in enumerate(self.waves)
        ]


def _wave_id(n_waves: int) -> Column:
    return (col("group") + shiftright("group", 32)) % n_waves


def _build_table(schema: str, **data) -> pa.Table:
    """Build a table from the columns in ``data``, filling the rest of ``schema`` with nulls."""
    n_rows = len(next(iter(data.values())))
    types = {
        name: _TYPES[type_name] for name, type_name in map(str.split, schema.split(","))
    }
    columns = [data.get(name, pa.nulls(n_rows, dtype)) for name, dtype in types.items()]
    return pa.table(columns, schema=pa.schema(types))


def _pack_values(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split scalars or vectors into chunks of the given ``sizes``, each packed as a binary value."""
    values = np.ascontiguousarray(values)
    return blocks.binary_array(
        values.data, values[:1].nbytes * blocks.sizes_to_offsets(sizes)
    )


def _join_terms(terms: pa.Array, sizes: np.ndarray) -> pa.Array:
    offsets = pa.array(blocks.sizes_to_offsets(sizes), pa.int32())
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, terms.cast(pa.binary())), b" "
    )


def _decode_slots(packed: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), "<u4").astype(np.intp)


def _decode_vectors(packed: pa.BinaryScalar, width: int) -> np.ndarray:
    return np.frombuffer(packed.as_buffer()).reshape(-1, width)


def _build_shard_row(
    shard: int, slots: np.ndarray, vectors: np.ndarray, totals: np.ndarray | None
) -> pa.Table:
    slots, vectors = (
        _pack_values(array, [len(array)]) for array in (slots.astype("<u4"), vectors)
    )
    return _build_table(
        ADDENDS, shard=[shard], slots=slots, vectors=vectors, totals=[totals]
    )


def _hash_terms(terms: pa.Array) -> np.ndarray:
    hashes = map(xxh3_64_intdigest, terms.to_numpy(zero_copy_only=False))
    return np.fromiter(hashes, np.uint64, len(terms))


def _partition_by_shard(rows: DataFrame, width: int, shards: int) -> DataFrame:
    """Split each row of terms into one row per shard. Terms sorted by hash keep their order."""

    def split_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in map(pa.table, pa.table(batch).to_batches(1)):
                terms = unpack_terms(row)
                shard_ids = ((_hash_terms(terms) >> 32) * shards >> 32).astype(np.int64)
                order = np.argsort(shard_ids, kind="stable")
                distinct_shards, sizes = np.unique(shard_ids, return_counts=True)
                yield from _build_table(
                    _NUMBERED,
                    shard=distinct_shards,
                    group=np.full(len(distinct_shards), row["group"][0].as_py()),
                    terms=_join_terms(terms.take(order), sizes),
                    vectors=_pack_values(
                        unpack_vectors(row, width).take(order, axis=0), sizes
                    ),
                ).to_batches()

    return rows.select("group", "terms", "vectors").mapInArrow(split_rows, _NUMBERED)


def _assign_term_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each group's slots in one shard, followed by the shard's terms and their counts."""
    shard_terms = pa.array([], pa.binary())
    counts = np.zeros(0)
    for rows in map(pa.table, batches):
        group_terms = pc.split_pattern(rows["terms"].combine_chunks(), b" ")
        merged = pa.concat_arrays(
            [shard_terms, group_terms.flatten()]
        ).dictionary_encode()
        codes = merged.indices.to_numpy()
        slots = _pack_values(
            codes[len(shard_terms) :].astype("<u4"),
            group_terms.value_lengths().to_numpy(),
        )
        shard_terms = merged.dictionary
        counts = np.bincount(codes, np.append(counts, unpack_vectors(rows, 1)))
        indexed = _build_table(
            _NUMBERED, group=rows["group"], shard=rows["shard"], slots=slots
        )
        yield from indexed.to_batches()
    terms = _join_terms(shard_terms, [len(shard_terms)])
    counts = _pack_values(counts, [len(shard_terms)])
    yield from _build_table(
        _NUMBERED, shard=rows["shard"][:1], terms=terms, vectors=counts
    ).to_batches()


def _group_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    text_blocks, n_bytes = [], 0
    for block in blocks.split_batches_by_size(batches, "bytes", BLOCK_BYTES):
        text_blocks.append(block)
        n_bytes += block.nbytes
        if n_bytes >= _GROUP_BYTES:
            yield text_blocks
            text_blocks, n_bytes = [], 0
    if text_blocks:
        yield text_blocks


def _encode_group(
    group: int, text_blocks: list[pa.RecordBatch], split: Splitter
) -> Iterator[pa.Table]:
    """Yield one group's encoded texts, followed by its vocabulary sorted by hash."""
    encodings = [split(block["bytes"]) for block in text_blocks]
    merged = pa.concat_arrays(
        [encoding.distinct for encoding in encodings]
    ).dictionary_encode()
    hashes = _hash_terms(merged.dictionary)
    order = np.argsort(hashes)
    vocab_indices = np.argsort(order).astype("<u4")[merged.indices.to_numpy()]
    end_offsets = np.cumsum([len(encoding.distinct) for encoding in encodings])
    counts = np.zeros(len(order))
    for block, encoding, indices in zip(
        text_blocks, encodings, np.split(vocab_indices, end_offsets)
    ):
        counts[indices] += np.bincount(encoding.codes)
        yield _build_table(
            _GROUPED,
            group=np.full(len(block), group),
            doc_id=block["doc_id"],
            n_terms=encoding.per_text,
            symbols=_pack_values(indices[encoding.codes], encoding.per_text),
        )
    yield _build_table(
        _GROUPED,
        group=[group],
        terms=_join_terms(merged.dictionary.take(order), [len(order)]),
        vectors=_pack_values(counts, [len(order)]),
        probes=[hashes[hashes % _PROBE_ODDS == 0].view(np.int64)],
        n_bytes=[sum(block.nbytes for block in text_blocks)],
    )
