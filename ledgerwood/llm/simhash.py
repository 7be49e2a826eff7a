"""Near-duplicate detection using SimHash fingerprints and Golay-code blocking keys.

Only distinct fingerprints are matched, so exact duplicates add no matching cost. Fingerprints that
share a blocking key are self-joined and filtered by Hamming distance. Hot keys skip the self-join:
their fingerprints are grouped by shared midpoints in Hamming space instead. The resulting edges are
reduced to star graphs and clustered into connected components.
"""

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    explode,
    expr,
    from_json,
    isnull,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from ledgerwood.llm import blocks
from ledgerwood.llm.columns import (
    ROW_COLUMN,
    document_key,
    pack_columns,
    text_bytes,
    unpack_columns,
)
from ledgerwood.llm.golay import build_blocking_keys
from ledgerwood.llm.staging import stage, stage_with_metrics, stage_result
from ledgerwood.operators.hierarchy import connected_components
from ledgerwood.operators.joins import skew_join

_HASH_SEED = 42
_BLOCK_BYTES = 1 << 19
_LINKS_PER_TASK = 1 << 20


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of UTF-8 bytes as a long: the bits set in over half the shingle hashes.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is a single
    shingle, and a text with no words hashes to zero.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        batches = blocks.split_batches_by_size(
            [pa.record_batch({"bytes": texts})], "bytes", _BLOCK_BYTES
        )
        return pa.concat_arrays(
            [_compute_fingerprints(batch["bytes"], shingle_words) for batch in batches]
        )

    return simhash(text)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` per row, ignoring other columns.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    lowest id in the connected component. Null and blank texts have fingerprint zero and are matched
    as usual. ``component_id`` is null only if all ids in the component are null. All shingles are
    used, even for very long texts.
    """
    grouped = _with_group_representative(docs, shingle_words, max_distance)
    return grouped.selectExpr(
        "key.doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per group: the one with the lowest id, breaking ties by row content.

    Only non-representative or repeated keys are joined back to the rows, and only rows with
    repeated keys are ranked. Texts are not shuffled as long as those keys fit within Spark's
    broadcast threshold.
    """
    grouped = _with_group_representative(docs, shingle_words, max_distance)
    key_counts = grouped.groupBy("key", expr("key = first AS leads")).count()
    duplicate_keys = key_counts.filter("NOT leads OR count > 1").drop("count")
    duplicate_keys, (n_repeated,) = stage_with_metrics(
        duplicate_keys, count_if("leads")
    )
    rows = pack_columns(docs, key=document_key())
    deduplicated = rows.join(duplicate_keys, "key", "left_anti").select(ROW_COLUMN)
    if n_repeated:
        repeated = skew_join(rows, duplicate_keys.filter("leads"), "key", "left_semi")
        metadata_hash = xxhash64(to_json(col(ROW_COLUMN).dropFields("text")))
        row_number = F.row_number().over(
            Window.partitionBy("key").orderBy(metadata_hash)
        )
        deduplicated = deduplicated.union(
            repeated.withColumn("copy", row_number)
            .filter("copy = 1")
            .select(ROW_COLUMN)
        )
    return unpack_columns(deduplicated)


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, hot_key_threshold: int = 16
) -> DataFrame:
    """Return edges ``(a, b)`` that connect any two ``fingerprint`` values within ``max_distance``.

    Expects distinct fingerprints. Each edge is itself within ``max_distance``. Blocking keys with
    more than ``hot_key_threshold`` fingerprints use midpoint matching, which changes the edges but
    not the connected components.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be between 0 and 4")
    blocking_keys = build_blocking_keys(col("fingerprint"), max_distance)
    keyed = fingerprints.select(
        "fingerprint", explode(blocking_keys).alias("fuzzy_key")
    )
    key_counts = (
        keyed.groupBy("fuzzy_key")
        .agg(count("*").alias("members"))
        .filter("members > 1")
    )
    candidates = stage(skew_join(keyed, key_counts, "fuzzy_key"))

    cold_key_rows = candidates.filter(col("members") <= hot_key_threshold)
    verified_pairs = (
        cold_key_rows.selectExpr("fuzzy_key", "fingerprint AS a")
        .join(cold_key_rows.selectExpr("fuzzy_key", "fingerprint AS b"), "fuzzy_key")
        .filter(f"a < b AND bit_count(a ^ b) <= {max_distance}")
    )
    hot_key_rows = (
        candidates.filter(col("members") > hot_key_threshold)
        .select("fingerprint")
        .distinct()
    )
    return (
        verified_pairs.select("a", "b")
        .union(_link_at_midpoints(hot_key_rows, max_distance))
        .distinct()
    )


def _link_at_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link each midpoint's neighbors to the nearest one, if it is within ``max_distance // 2``.

    Group size is bounded by the number of bit-flip masks: at most 65 for distances up to two.
    """
    flip_masks = [
        sum(1 << bit for bit in bits) - ((63 in bits) << 64)
        for weight in range((max_distance + 1) // 2 + 1)
        for bits in combinations(range(64), weight)
    ]
    neighbors = expr(
        "sort_array(collect_list(struct(bit_count(flip) AS away, fingerprint)))"
    )
    return (
        fingerprints.withColumn(
            "flip", explode(from_json(lit(str(flip_masks)), "array<long>"))
        )
        .groupBy(expr("fingerprint ^ flip"))
        .agg(neighbors.alias("visitors"))
        .filter(f"size(visitors) > 1 AND visitors[0].away <= {max_distance // 2}")
        .selectExpr(
            "visitors[0].fingerprint AS a",
            "explode(slice(visitors.fingerprint, 2, size(visitors))) AS b",
        )
    )


def _with_group_representative(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and group representative key (``first``)."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    signature = fingerprint(text_bytes(), shingle_words)
    doc_fingerprints = stage(
        docs.select(document_key().alias("key"), signature.alias("fingerprint"))
    )
    representatives = stage_result(
        partial(_find_group_representatives, doc_fingerprints, max_distance)
    )
    return skew_join(doc_fingerprints, representatives, "fingerprint")


def _find_group_representatives(signed: DataFrame, max_distance: int) -> DataFrame:
    nulls_last_key = struct(isnull("key.doc_id").alias("unnamed"), "key")
    fingerprints = stage(
        signed.groupBy("fingerprint").agg(F.min(nulls_last_key).alias("first"))
    )
    edges = stage(link_fingerprints(fingerprints.select("fingerprint"), max_distance))
    partition_id = pmod(xxhash64("a"), lit(edges.count() // _LINKS_PER_TASK + 1))
    star_edges = (
        edges.withColumn("part", partition_id)
        .groupBy("part")
        .applyInArrow(_reduce_to_star_edges, "a long, b long")
    )
    components = connected_components(star_edges).withColumnRenamed(
        "vertex", "fingerprint"
    )

    members = stage(fingerprints.join(components, "fingerprint"))
    representatives = members.groupBy("component").agg(F.min("first").alias("lowest"))
    assignments = skew_join(members, representatives, "component").select(
        "fingerprint", "lowest"
    )
    return fingerprints.join(assignments, "fingerprint", "left").selectExpr(
        "fingerprint", "coalesce(lowest, first).key AS first"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = blocks.split_words(texts)
    word_buffer, offsets = blocks.flatten(
        pc.binary_join_element_wise(words.values, b"", b" ")
    )
    shingle_lengths = np.minimum(words.per_text, shingle_words)
    shingle_counts = np.where(
        shingle_lengths > 0, words.per_text - shingle_lengths + 1, 0
    )
    first_word_indices = blocks.ranges(
        blocks.sizes_to_offsets(words.per_text)[:-1], shingle_counts
    )
    starts = offsets[first_word_indices]
    ends = offsets[first_word_indices + np.repeat(shingle_lengths, shingle_counts)] - 1
    shingles = map(
        word_buffer.__getitem__, map(slice, memoryview(starts), memoryview(ends))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_HASH_SEED)),
        np.uint64,
        len(first_word_indices),
    )

    nonempty_indices = np.flatnonzero(shingle_counts)
    text_starts = blocks.sizes_to_offsets(shingle_counts)[nonempty_indices]
    majority_bits = np.zeros((len(texts), 64), np.bool_)
    for byte_index, column in enumerate(
        hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T.copy()
    ):
        for bit in range(8):
            bit_counts = np.add.reduceat(column >> bit & 1, text_starts, dtype=np.int32)
            majority_bits[nonempty_indices, 8 * byte_index + bit] = (
                bit_counts > shingle_counts[nonempty_indices] // 2
            )
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8")[:, 0]
    )


def _reduce_to_star_edges(links: pa.Table) -> pa.Table:
    """Reduce edges to a minimal set linking each fingerprint to the lowest in its component."""
    endpoints = np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()])
    vertices, vertex_indices = np.unique(endpoints, return_inverse=True)
    edges = vertex_indices.reshape(2, -1)
    roots = np.arange(len(vertices))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_leaf = roots != np.arange(len(vertices))
    return pa.table({"a": vertices[roots[is_leaf]], "b": vertices[is_leaf]})
