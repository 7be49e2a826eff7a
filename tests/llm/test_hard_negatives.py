"""Test that multi-index hard negative mining exactly matches a brute-force search."""

import math
from itertools import islice, product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ledgerwood.llm.cells import assign_shards, multi_sequence
from ledgerwood.llm.hard_negatives import mine_hard_negatives
from ledgerwood.llm.multi_index import MultiIndex
from tests.llm.corpus import with_clashing_columns

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def mine_brute_force_triples(rows: list[tuple], anchor_stride: int) -> list[tuple]:
    vectors = {
        n: ([math.floor(256 * x) for x in vector], label) for n, vector, label in rows
    }
    triples = []
    for anchor in (n for n in vectors if n % anchor_stride == 0):
        query, label = vectors[anchor]
        scores = {
            n: sum(a * b for a, b in zip(query, vector))
            for n, (vector, _) in vectors.items()
        }
        ranked = sorted(vectors.keys() - {anchor}, key=lambda n: (-scores[n], n))
        for positive in [n for n in ranked if vectors[n][1] == label][:5]:
            low, high = 50 * scores[positive], 95 * scores[positive]
            negatives = [
                n
                for n in ranked
                if vectors[n][1] != label and low <= 100 * scores[n] <= high
            ]
            triples += [
                (anchor, positive, rank, negative, scores[positive], scores[negative])
                for rank, negative in enumerate(negatives[:3], 1)
            ]
    return sorted(triples)


def collect_mined_triples(embeddings_df, anchor_stride: int, **options) -> list[tuple]:
    triples_df = mine_hard_negatives(
        embeddings_df, col("vec_id") % anchor_stride == 0, **options
    )
    return sorted(map(tuple, triples_df.collect()))


def generate_clustered_embeddings(
    count: int, noise_std: float, width: int = 7
) -> list[tuple]:
    rng = np.random.default_rng(count)
    centroids = rng.normal(size=(12, width))[rng.integers(12, size=count)]
    vectors = centroids + noise_std * rng.normal(size=(count, width))
    return [
        (n, vector.tolist(), int(rng.integers(4))) for n, vector in enumerate(vectors)
    ]


def test_multi_sequence_yields_all_pairs_by_descending_sum_and_is_resumable():
    first, second, cursors, seen = (
        [9.0, 7.0, 7.0, 1.0],
        [5.0, 4.0, 0.0, -3.0],
        [0] * 4,
        [],
    )
    while len(batch := list(islice(multi_sequence(first, second, cursors), 4))) == 4:
        seen += batch[:3]
    seen += batch
    assert sorted((i, j) for _, i, j in seen) == list(product(range(4), repeat=2))
    assert [total for total, _, _ in seen] == sorted(map(sum, product(first, second)))[
        ::-1
    ]


def test_small_cells_share_a_shard_and_oversized_cells_are_split():
    first_shards, shard_counts = assign_shards(np.array([3, 0, 6, 2, 35, 1]), 10)
    assert shard_counts.tolist() == [1, 0, 1, 1, 4, 1]
    assert first_shards[shard_counts > 0].tolist() == [0, 0, 1, 2, 6]


def test_multi_step_sharded_search_with_duplicate_vectors_matches_brute_force(spark):
    rows = generate_clustered_embeddings(800, 0.4)
    rows += [(n, rows[0][1], n % 3) for n in range(800, 1200)]
    expected = mine_brute_force_triples(rows, 10)
    options = {"sample_rows": 200, "cell_rows": 16, "shard_rows": 100, "step_cells": 24}
    assert len(expected) > 1000
    assert (
        collect_mined_triples(spark.createDataFrame(rows, SCHEMA), 10, **options)
        == expected
    )


def test_handles_edge_case_vectors_and_ignores_invalid_and_duplicate_rows(spark):
    rows = [
        (n, [round(x) / 256 for x in v], label)
        for n, v, label in generate_clustered_embeddings(90, 1, width=3)
    ]
    rows += [(90, [], 1), (91, [0.01], 2), (92, [0.0] * 3, 0), (94, [0.01] * 3000, 3)]
    rows += [
        (96, [9e6, 1.0], 7),
        (97, [9e6, 0.01], 7),
        (98, [8e6, 0.02], 8),
        (100, [1.0], 99),
    ]
    invalid_vectors = [None, [None, 1.0], [math.nan], [math.inf], [-math.inf], [1e30]]
    ignored_rows = [
        (200 + 2 * n, vector, 1) for n, vector in enumerate(invalid_vectors)
    ]
    ignored_rows += [(None, [1.0], 1), (300, [1.0], None), (0, [5.0], 9), *rows[:20]]
    embeddings_df = with_clashing_columns(
        spark.createDataFrame(rows + ignored_rows, SCHEMA)
    )
    embeddings_df = embeddings_df.withColumns(
        dict.fromkeys(["id", "vector", "score"], lit("x"))
    )
    assert collect_mined_triples(
        embeddings_df, 2, cell_rows=8
    ) == mine_brute_force_triples(rows, 2)


@pytest.mark.parametrize("rows", [[], [(0, [1.0], 1)], [(1, [1.0], 1), (3, [1.0], 1)]])
def test_returns_no_rows_without_anchor_positive_pairs(spark, rows):
    assert collect_mined_triples(spark.createDataFrame(rows, SCHEMA), 2) == []


def test_exact_search_prunes_most_candidates(spark):
    rows = [
        (n, "", [round(256 * x) for x in v])
        for n, v, _ in generate_clustered_embeddings(2000, 0.05, width=8)
    ]
    vectors_df = spark.createDataFrame(
        rows, "id BIGINT, label STRING, vector ARRAY<BIGINT>"
    )
    index = MultiIndex.build(vectors_df, cell_rows=4)
    vectors = np.array([row[2] for row in rows])
    cell_by_id = dict(index.rows.select("id", "cell").collect())
    scores = vectors[:20] @ vectors.T
    thresholds = np.sort(scores)[:, -5]
    visits = index.cells.visit(
        vectors[:20], [[]] * 20, thresholds, [math.inf] * 20, limit=10**6
    )
    visited = [
        {cell for *_, cells in visit["routes"] for cell in cells} for visit in visits
    ]
    assert len(cell_by_id) == len(rows)
    assert all(
        cell_by_id[n] in visited[q]
        for q, n in np.argwhere(scores >= thresholds[:, None])
    )
    assert (
        np.mean([[cell in cells for cell in cell_by_id.values()] for cells in visited])
        < 0.3
    )
