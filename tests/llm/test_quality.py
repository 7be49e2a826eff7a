"""Tests for quality metrics, sketch merging and per-group adaptive thresholds."""

import re
from collections import Counter

import numpy as np
import pytest

from ledgerwood.llm import jobs, quality
from ledgerwood.llm.columns import WORD_PATTERN
from tests.llm import corpus
from tests.support.tables import assert_same_rows, read_rows, collect_rows


def compute_reference_counts(doc: dict) -> dict:
    text = doc["text"] or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return {
        "doc_id": doc["doc_id"],
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def with_symbols(text: str) -> str:
    return text.replace("a", "a*")


def test_report_matches_reference_counts_and_labels(spark, datasets, tmp_path):
    repeated_phrase = corpus.generate_text(1, 5)
    boundary_texts = [
        f"{repeated_phrase} {corpus.generate_text(2, 40)}\n{repeated_phrase}",
        f"{repeated_phrase} {corpus.generate_text(2, 39)}\n{repeated_phrase}",
        corpus.generate_text(3, 10),
        corpus.generate_text(3, 9),
        *("a " * n for n in (5, 6, 40_000)),
        "x\n \nx\n \nx\r\nX\nx",
        re.sub(r"\w+", r"\g<0> \g<0>", corpus.generate_text(4, 20)),
    ]
    docs = read_rows(datasets["sample"], "documents")
    docs += corpus.make_documents(
        [*boundary_texts, *corpus.EDGE_CASE_TEXTS], first_id=1000
    )
    report = collect_rows(
        jobs.quality_verdicts(spark, corpus.write_corpus(tmp_path, docs))
    )
    expected = [compute_reference_counts(doc) for doc in docs]
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in report], expected
    )

    by_id = {row["doc_id"]: row for row in report}
    assert [by_id[n]["base_failed"] for n in range(1000, 1004)] == [
        False,
        True,
        False,
        True,
    ]
    assert by_id[1008]["rejected_by"] == "stutter"
    assert all(row["kept"] is False for row in report if row["base_failed"])
    labels = read_rows(datasets["sample"], "labels")
    labelled = [(label, by_id[label["doc_id"]]) for label in labels]
    label_matches = [
        label["quality"] == row["kept"]
        for label, row in labelled
        if not row["base_failed"]
    ]
    assert np.mean(label_matches) > 0.95


def test_filter_uses_smoothed_quartiles_for_any_group_size(spark):
    rng = np.random.default_rng(1)
    group_sizes = {
        ("en", "a"): 400,
        ("en", "b"): 29,
        ("en", "c"): 31,
        ("de", "a"): 2,
        (None, None): 60,
    }
    rows = [
        (*group, int(word_count) + 1, False)
        for scale, (group, size) in enumerate(group_sizes.items(), 4)
        for word_count in rng.lognormal(scale / 2, 1.2, size)
    ]

    def is_within_threshold(row: tuple) -> bool:
        prior_samples = []
        for depth in range(3):
            values = [other[2] for other in rows if other[:depth] == row[:depth]]
            merged = np.r_[np.ceil(np.log(values) / np.log(1.02)), prior_samples]
            probabilities = (
                np.arange(quality.PRIOR_DOCUMENTS) + 0.5
            ) / quality.PRIOR_DOCUMENTS
            prior_samples = np.quantile(merged, probabilities, method="inverted_cdf")
        q1, q3 = 1.02 ** np.quantile(merged, [0.25, 0.75], method="inverted_cdf") / 1.01
        return row[2] <= q3 + 3 * max(q3 - q1, 1)

    metrics_df = spark.createDataFrame(
        rows, ["lang", "source", "n_words", "base_failed"]
    )
    results = quality.evaluate_quality_from_metrics(
        metrics_df, [quality.QualitySignal("length", "n_words", 1)]
    ).collect()
    assert [row.kept for row in results] == [
        is_within_threshold(tuple(row)) for row in results
    ]
    assert len(results) == len(rows) > sum(row.kept for row in results)


def test_thresholds_depend_on_language_and_source(spark):
    texts = [corpus.generate_text(n, 80) for n in range(40)]
    symbol_heavy_text = with_symbols(corpus.generate_text(99, 80))
    docs = corpus.make_documents(texts * 5, lang="en", source="news")
    docs += corpus.make_documents(map(with_symbols, texts), lang=None, source=None)
    group_keys = [
        ("en", "news"),
        (None, None),
        (None, "new forum"),
        ("xx", "unheard of"),
    ]
    docs += [
        {"doc_id": None, "text": symbol_heavy_text, "lang": lang, "source": source}
        for lang, source in group_keys
    ]
    docs_df = corpus.with_clashing_columns(corpus.documents(spark, docs))
    results = collect_rows(quality.evaluate_quality(docs_df))
    rejection_reasons = {
        (r["lang"], r["source"]): r["rejected_by"]
        for r in results
        if r["doc_id"] is None
    }
    assert [rejection_reasons[key] for key in group_keys] == [
        ["symbols"],
        [],
        [],
        ["symbols"],
    ]
    assert sum(row["kept"] for row in results) == len(docs) - 2
    corpus.assert_clashing_columns_kept(results)


def test_merged_sketches_match_full_dataset_quartiles(spark):
    metrics_df = spark.range(1, 4001).selectExpr(
        "id * id AS n_words", "'en' AS lang", "'web' AS source", "false AS base_failed"
    )
    signals = [quality.QualitySignal("length", "n_words", min_spread=1)]
    lower_sketch, upper_sketch = (
        quality.sketch(metrics_df.filter(f"n_words {op} 5e6"), signals)
        for op in ("<", ">=")
    )
    (merged,) = quality.learn_thresholds(
        lower_sketch.union(upper_sketch), signals
    ).collect()
    full_sketch = quality.sketch(metrics_df, signals)
    assert [merged] == quality.learn_thresholds(full_sketch, signals).collect()
    assert (merged.weight, merged.documents) == (
        4000 / (4000 + quality.PRIOR_DOCUMENTS),
        4000,
    )
    assert (merged.q1, merged.q3) == pytest.approx((1000**2, 3000**2), rel=0.01)


def test_empty_table(spark):
    assert quality.evaluate_quality(corpus.documents(spark, [])).collect() == []
