"""Tests for SimHash fingerprints and near-duplicate clusters against brute-force references."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, transform
from xxhash import xxh64_intdigest

from ledgerwood.llm import jobs
from ledgerwood.llm.golay import build_blocking_keys, nearby_codewords
from ledgerwood.llm.simhash import drop_near_duplicates, link_fingerprints
from tests.llm import corpus
from tests.support.tables import assert_same_rows, read_rows, collect_rows


def compute_reference_fingerprint(text: str | None) -> int:
    words = corpus.split_words(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def flip_bits(value: int, bits) -> int:
    """Flip the given bit positions and return the result as a signed 64-bit integer."""
    return ((value ^ sum(1 << bit for bit in bits)) + 2**63) % 2**64 - 2**63


def find_connected_components(vertices, edges) -> dict[int, frozenset]:
    components = {vertex: frozenset([vertex]) for vertex in vertices}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def find_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if distance(a, b) <= max_distance
    ]


def test_golay_code_is_perfect(spark):
    sizes_df = spark.range(2048).select(
        F.size(array_distinct(nearby_codewords(col("id"))))
    )
    assert Counter(size for (size,) in sizes_df.collect()) == {1: 1 + 23 + 253, 6: 1771}


@pytest.mark.parametrize("max_distance", [0, 1, 2, 4])
def test_close_fingerprints_share_a_blocking_key(spark, max_distance):
    rng = random.Random(max_distance)
    fingerprints = [flip_bits(rng.getrandbits(64), []) for _ in range(5000)]
    pairs = [
        (a, flip_bits(a, rng.sample(range(64), max_distance))) for a in fingerprints
    ]
    keys = transform(
        array("a", "b"),
        lambda fingerprint: build_blocking_keys(fingerprint, max_distance),
    )
    keys_df = spark.createDataFrame(pairs, "a long, b long").select(keys.alias("keys"))
    assert all(set(row.keys[0]) & set(row.keys[1]) for row in keys_df.collect())


@pytest.mark.parametrize(
    ("max_distance", "crowd"), [(2, 1), (2, 8), (2, 10**6), (3, 8)]
)
def test_skewed_keys_preserve_connected_components(spark, max_distance, crowd):
    rng = random.Random(crowd)
    centres = [rng.getrandbits(64) for _ in range(3)]
    fingerprints = {
        flip_bits(rng.choice(centres), rng.sample(range(0, 64, 3), 4))
        for _ in range(400)
    }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = link_fingerprints(fingerprints_df, max_distance, crowd).collect()
    assert edges and all(distance(a, b) <= max_distance for a, b in edges)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_close_pairs(fingerprints, max_distance)
    )


def test_report_matches_all_pairs_comparison(spark, datasets, tmp_path):
    words = corpus.generate_text(1, 700).split()
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "ha " * 30_000,
        *(" ".join(words[n:][:600]) for n in range(60)),
    ]
    docs = read_rows(datasets["sample"], "documents") + corpus.make_documents(
        texts, first_id=1000
    )
    fingerprints = {
        doc["doc_id"]: compute_reference_fingerprint(doc["text"]) for doc in docs
    }
    components = find_connected_components(
        fingerprints.values(), find_close_pairs(fingerprints.values(), 2)
    )
    assert max(map(len, components.values())) > 10
    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": f"{value:016x}",
            "component_id": min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in components[value]
            ),
        }
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(
        jobs.near_duplicates(spark, corpus.write_corpus(tmp_path, docs)), expected
    )


def test_keeps_exactly_one_row_per_component(spark):
    a, b, c, d = (corpus.generate_text(n, 50) for n in range(4))
    pairs = [
        (5, a),
        (2, a.upper()),
        (None, a),
        (None, b),
        (None, b),
        (7, c),
        (7, c),
        (7, d),
    ]
    docs = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [*pairs, (8, None), (9, " ")]
    ]
    docs_df = corpus.with_clashing_columns(corpus.documents(spark, docs))
    deduped_rows = collect_rows(drop_near_duplicates(docs_df))
    expected = [(2, a.upper()), (None, b), (7, c), (7, d), (8, None)]
    assert Counter((row["doc_id"], row["text"]) for row in deduped_rows) == Counter(
        expected
    )
    corpus.assert_clashing_columns_kept(deduped_rows)


def test_texts_are_shuffled_only_once(tuned_spark):
    session = tuned_spark({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    deduped_df = drop_near_duplicates(
        corpus.documents(session, corpus.make_documents(["a b c"]))
    )
    # One exchange shuffles the texts; the other shuffles the keys of the rows to keep.
    assert (
        deduped_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 2
    )


def test_texts_are_not_shuffled_when_few_rows_are_dropped(spark):
    docs = corpus.make_documents([corpus.generate_text(n % 9, 50) for n in range(10)])
    deduped_df = drop_near_duplicates(corpus.documents(spark, docs))
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(9))
    assert (
        "hashpartitioning"
        not in deduped_df._jdf.queryExecution().executedPlan().toString()
    )


def test_hot_key_keeps_same_row_with_or_without_broadcast(spark, tuned_spark):
    duplicates = [
        {"doc_id": 1, "text": corpus.generate_text(0, 50), "source": str(n % 7)}
        for n in range(300)
    ]
    docs = duplicates + corpus.make_documents(
        [corpus.generate_text(n, 50) for n in range(3)], first_id=2
    )
    no_broadcast_session = tuned_spark({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    deduped_rows = collect_rows(drop_near_duplicates(corpus.documents(spark, docs)))
    assert sorted(row["doc_id"] for row in deduped_rows) == [1, 3, 4]
    assert_same_rows(
        drop_near_duplicates(corpus.documents(no_broadcast_session, docs[::-1])),
        deduped_rows,
    )


def test_empty_table(spark, tmp_path):
    assert (
        jobs.near_duplicates(spark, corpus.write_corpus(tmp_path, [])).collect() == []
    )
