"""Test source mixing targets, sample sizes and inclusion probabilities."""

import os
import random
from collections import defaultdict
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from ledgerwood.llm import jobs
from ledgerwood.llm.mixing import assign_round_robin_weights, expand_copies, mix_sources
from tests.llm import corpus
from tests.support.tables import assert_same_rows, collect_rows


def compute_reference_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        budget = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: budget * w / sum(uncapped.values())
            for source, w in uncapped.items()
        }
        newly_capped = {
            s: 3 * sizes[s] for s, target in targets.items() if target > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def test_sources_meet_targets_regardless_of_row_order(spark, tmp_path):
    rng = random.Random(1)
    # Document count per source, listed in code point order of the source name.
    sources = {
        "": 30,
        "Z": 3,
        "a": 900,
        "b": 200,
        "blank": 0,
        "é": 70,
        "🙂": 90,
        None: 120,
    }
    docs = [
        {"source": source, "text": "w " * int(rng.lognormvariate(4, 1))}
        for source, count in sources.items()
        for _ in range(count)
    ]
    docs += [
        {"source": source, "text": text}
        for source in ("blank", "Z")
        for text in (None, " ")
    ]
    docs += [{"source": "a", "text": "long " * 30_000}]
    docs = [doc | {"doc_id": n} for n, doc in enumerate(docs)]
    report = collect_rows(jobs.source_mix(spark, corpus.write_corpus(tmp_path, docs)))

    by_source = defaultdict(list)
    for row in report:
        assert row["size"] == len(corpus.split_words(docs[row["doc_id"]]["text"]))
        assert row["taken"] == row["copies"] * row["size"] <= 3 * row["size"]
        by_source[docs[row["doc_id"]]["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows) for source, rows in by_source.items()
    }
    targets = compute_reference_targets(
        sizes, {source: n % 3 + 1 for n, source in enumerate(sources)}
    )
    assert len(report) == len(docs) and targets["Z"] == 3 * sizes["Z"]
    for source, rows in by_source.items():
        assert {row["source_size"] for row in rows} == {sizes[source]}
        assert all(row["target"] == pytest.approx(targets[source]) for row in rows)
        assert sum(row["taken"] for row in rows) == pytest.approx(
            targets[source], rel=0.03
        )
        full_epochs = int(targets[source] / max(sizes[source], 1))
        extra_copies = [row["copies"] - full_epochs for row in rows if row["size"]]
        assert set(extra_copies) <= {0, 1}
        expected_words = sum(
            (full_epochs + row["inclusion"]) * row["size"] for row in rows
        )
        assert expected_words == pytest.approx(targets[source])

    shuffled_df = corpus.documents(spark, rng.sample(docs, len(docs))).repartition(5)
    assert_same_rows(
        mix_sources(shuffled_df, assign_round_robin_weights(shuffled_df)).select(
            *report[0]
        ),
        report,
    )


def test_documents_are_sampled_in_proportion_to_priority(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "'a b' AS text", "'web' AS source"
    )
    priority = lit([0, 1, 2, 4, 100])[(col("doc_id") % 5).cast("int")]
    mixed_df = mix_sources(
        docs_df, assign_round_robin_weights(docs_df), share=0.48, priority=priority
    )
    copies = np.array([row.copies for row in mixed_df.orderBy("doc_id").collect()])
    assert copies.sum() == 9600
    assert copies.reshape(-1, 5).mean(axis=0) == pytest.approx(
        [0, 0.2, 0.4, 0.8, 1], abs=0.025
    )


def select_reference_sample(rows: list, rounding: dict) -> set[int]:
    """Return the document IDs sampled from one source, stratified by document length."""
    target = rows[0].target
    source_size = rows[0].source_size
    selected_ids = {row.doc_id for row in rows if row.inclusion == 1}
    budget = target % source_size - sum(
        row.size for row in rows if row.doc_id in selected_ids
    )
    remaining = sorted(
        (row for row in rows if 0 < row.inclusion < 1), key=lambda row: row.odds
    )
    for bits in sorted({row.size.bit_length() for row in remaining}, reverse=True):
        stratum = [row for row in remaining if row.size.bit_length() == bits]
        remaining = [row for row in remaining if row.size.bit_length() < bits]
        quota, remaining_quota = (
            sum(row.inclusion * row.size for row in group)
            for group in (stratum, remaining)
        )
        target_count = (
            sum(row.inclusion for row in stratum) * (budget - remaining_quota) / quota
            + rounding[bits - 1]
        )
        residuals = [
            budget - words for words in accumulate([0, *(row.size for row in stratum)])
        ]
        errors = [
            max(-words, words - sum(row.size for row in remaining), 0)
            for words in residuals
        ]
        sample_size = min(
            range(len(residuals)), key=lambda n: (errors[n], abs(n - target_count))
        )
        selected_ids, budget = (
            selected_ids | {row.doc_id for row in stratum[:sample_size]},
            residuals[sample_size],
        )
    return selected_ids


def test_selects_lowest_odds_per_stratum_and_meets_small_source_targets(spark):
    docs_df = spark.read.parquet(
        f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet"
    )
    rounding_expr = (
        "transform(sequence(0, 30), n -> xxhash64(0L, n, struct(source)) / pow(2, 64))"
    )
    mixed_df = mix_sources(docs_df, assign_round_robin_weights(docs_df)).withColumn(
        "rounding", expr(rounding_expr)
    )
    for _, rows in groupby(
        mixed_df.orderBy("source").collect(), lambda row: row.source
    ):
        first, *_ = rows = list(rows)
        sampled_ids = {
            row.doc_id for row in rows if row.copies > first.target // first.source_size
        }
        assert sampled_ids == select_reference_sample(rows, first.rounding)
        assert sum(row.taken for row in rows) == pytest.approx(first.target, rel=0.03)


def test_sample_size_is_exact_with_duplicate_rows(spark):
    docs_df = corpus.documents(
        spark, [{"doc_id": 1, "text": "a b c", "source": "web"}] * 100
    )
    mixed_df = mix_sources(docs_df, assign_round_robin_weights(docs_df), share=0.5)
    assert sorted(row.taken for row in mixed_df.collect()) == [0] * 50 + [3] * 50


def test_drops_unweighted_sources_and_upsamples_duplicate_rows(spark):
    docs = [{"doc_id": None, "text": "a b", "source": None}] * 2
    docs += corpus.make_documents(["c d e f"], source="unlisted")
    docs_df = corpus.with_clashing_columns(corpus.documents(spark, docs))
    weights_df = spark.createDataFrame(
        [(None, 5), ("absent", 9)], "source string, weight int"
    )
    rows = collect_rows(expand_copies(mix_sources(docs_df, weights_df)))
    assert (
        sorted((row["text"], row["copy"]) for row in rows)
        == [("a b", 1)] * 2 + [("a b", 2)] * 2
    )
    corpus.assert_clashing_columns_kept(rows)


def test_empty_table(spark, tmp_path):
    assert jobs.source_mix(spark, corpus.write_corpus(tmp_path, [])).collect() == []
