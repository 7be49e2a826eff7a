"""Test that each pipeline stage handles its injected cases and leaves other documents unchanged."""

from collections import Counter

import pytest

import corpus_pipeline
from ledgerwood.llm.staging import stage
from tests.llm import corpus
from tests.support.tables import collect_rows

# This address is synthetic test data.
EMAIL_ADDRESS = "kim.lee@mail.example.com"


def test_stages_in_sequence_affect_only_expected_documents(spark, tmp_path):
    clean_texts = [corpus.generate_text(n, 200) for n in range(60)] + [
        corpus.generate_text(60, 20_000)
    ]
    benchmark_text = corpus.generate_text(100, 30)
    injected_texts = {
        100: None,
        101: "",
        102: corpus.generate_text(101, 200).replace(" ", "### "),
        103: clean_texts[0].replace(" ", "\t"),
        104: clean_texts[-1] + " and a few words more",
        105: f"{corpus.generate_text(102, 200)} {benchmark_text}",
        106: f"{corpus.generate_text(103, 200)} {EMAIL_ADDRESS} or Mr. Ox",
        None: corpus.generate_text(104, 200),
    }
    rows = [
        doc | {"source": "abc"[doc["doc_id"] % 3]}
        for doc in corpus.make_documents(clean_texts, lang="en")
    ]
    rows += [
        rows[1],
        *({"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()),
    ]
    data_dir = corpus.write_corpus(
        tmp_path, [], [{"item_id": 1, "text": benchmark_text}]
    )
    docs_df = corpus.with_clashing_columns(corpus.documents(spark, rows))
    docs_df = docs_df.selectExpr(
        "*", *(f"7 AS {name}" for name in ("kept", "n_words", "surrogates"))
    )

    results = [collect_rows(docs_df)]
    for _, run_stage in corpus_pipeline.STAGES:
        docs_df = stage(run_stage(spark, docs_df, data_dir))
        results.append(collect_rows(docs_df))
    assert all(list(result[0]) == list(results[0][0]) for result in results[:-1])
    multisets = [
        Counter(tuple(row.values()) for row in result) for result in results[:-1]
    ]
    affected_ids = [
        sorted(row[0] for row in before - after)
        for before, after in zip(multisets, multisets[1:])
    ]
    assert affected_ids == [[100, 101, 102], [1, 103, 104], [105], [106]]

    (pseudonymized,) = (row for row in results[4] if row["doc_id"] == 106)
    assert EMAIL_ADDRESS not in pseudonymized["text"] and pseudonymized[
        "n_chars"
    ] == len(pseudonymized["text"])
    assert len(results[4]) == len(results[3])
    copies = Counter(row["doc_id"] for row in results[5])
    assert max(copies.values()) == 3 and len(copies) < len(results[4])
    corpus.assert_clashing_columns_kept(results[5])


@pytest.mark.parametrize(
    ("name", "surviving"),
    [
        ("quality_rules", [3, 3, 4, 5]),
        ("simhash_near_dedup", [0, 3, 5]),
        ("benchmark_decontamination", [0, 1, 2, 3, 3, 4, 5]),
        ("pii_surrogates", [0, 1, 2, 3, 3, 4, 5]),
        ("source_mixing", [3, 3, 4, 5]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, name, surviving
):
    duplicate_text = corpus.generate_text(1, 50)
    texts = [
        None,
        "",
        " ",
        duplicate_text,
        duplicate_text,
        corpus.generate_text(2, 30_000),
    ]
    rows = corpus.make_documents(texts) + [{"doc_id": 3, "text": duplicate_text}]
    docs_df = corpus.with_clashing_columns(corpus.documents(spark, rows)).drop(
        "n_chars"
    )
    docs_df = docs_df.selectExpr("*", "'own' AS size", "'own' AS copy")
    data_dir = corpus.write_corpus(
        tmp_path, [], [{"item_id": 1, "text": "not in any document"}]
    )
    result = collect_rows(dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir))
    assert sorted(row["doc_id"] for row in result) == surviving
    assert all(row["text"] == texts[row["doc_id"]] for row in result)
    assert all(row["size"] == row["copy"] == "own" for row in result)
    corpus.assert_clashing_columns_kept(result)


def test_empty_corpus(spark, tmp_path):
    mixed_df = corpus_pipeline.run(spark, corpus.write_corpus(tmp_path, []))
    assert mixed_df.columns == [*corpus.DOCUMENTS_SCHEMA.names, "size", "copy"]
    assert mixed_df.collect() == []
