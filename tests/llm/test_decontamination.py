"""Test FM-index search and contamination detection against brute-force scans."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerwood.llm import jobs
from ledgerwood.llm.decontamination import remove_contaminated_spans, find_contamination
from ledgerwood.llm.fm_index import FMIndex
from tests.llm import corpus
from tests.support.tables import Rows, assert_same_rows, read_rows, collect_rows

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SYMBOLS = st.integers(1, 5)


def make_benchmark_df(spark, items: Rows):
    return spark.createDataFrame(pa.Table.from_pylist(items, corpus.BENCHMARK_SCHEMA))


def find_reference_matches(docs: Rows, items: Rows) -> Rows:
    ngram_index = {}
    for item in items:
        words = corpus.split_words(item["text"], WORD_PATTERN)
        for start in range(max(len(words) - 12, 1) if words else 0):
            item_id = "" if item["item_id"] is None else str(item["item_id"])
            ngram_index.setdefault(tuple(words[start : start + 13]), set()).add(item_id)
    results = []
    for doc in docs:
        words = corpus.split_words(doc["text"], WORD_PATTERN)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        stats = {
            "n_words": len(words),
            "n_hit": len(hit_positions),
            "item_ids": sorted(matched_ids),
        }
        flag = {
            "contaminated": bool(hit_positions)
            and 20 * len(hit_positions) >= len(words)
        }
        results.append({"doc_id": doc["doc_id"], **stats, **flag})
    return results


@settings(deadline=None, max_examples=200)
@given(st.lists(SYMBOLS, max_size=200), st.lists(SYMBOLS, min_size=1, max_size=4))
def test_index_locates_every_occurrence(text, phrase):
    index = FMIndex(np.array([*text, 0]))
    symbols = np.array([symbol if symbol in text else -1 for symbol in phrase])
    (first,), (count,) = index.search(symbols, np.array([0]), np.array([len(phrase)]))
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected

    deserialized = FMIndex.from_bytes(index.to_bytes())
    (first,), (count,) = deserialized.search(
        symbols, np.array([0]), np.array([len(phrase)])
    )
    assert sorted(deserialized.locate(np.arange(first, first + count))) == expected


def test_report_matches_brute_force_scan(spark, datasets, tmp_path):
    passage = corpus.generate_text(1, 13)
    items = read_rows(datasets["sample"], "benchmark") + [
        {"item_id": 100, "text": passage}
    ]
    injected_texts = [
        f"{passage.upper().replace(' ', ', ')} {corpus.generate_text(2, 247)}",
        f"{corpus.generate_text(3, 248)} {passage}",
        *passage.rsplit(" ", 1),
        f"{'on ' * 50_000}{passage}",
    ]
    docs = read_rows(datasets["sample"], "documents")
    docs += corpus.make_documents(
        [*injected_texts, *corpus.EDGE_CASE_TEXTS], first_id=1000
    )
    data_dir = corpus.write_corpus(tmp_path, docs, items)
    report = collect_rows(jobs.benchmark_contamination(spark, data_dir))
    expected = find_reference_matches(docs, items)
    for row in expected:
        item_ids = row.pop("item_ids")
        row |= {
            "n_items": len(item_ids),
            "items_sha256": sha256(",".join(item_ids).encode()).hexdigest(),
        }
    assert_same_rows(report, expected)
    results_by_id = {
        row["doc_id"]: (row["n_hit"], row["contaminated"]) for row in report
    }
    assert [results_by_id[n] for n in (1000, 1001, 1002)] == [
        (13, True),
        (13, False),
        (0, False),
    ]


def test_handles_edge_case_rows_across_shards_and_benchmark_blocks(spark):
    docs = corpus.make_documents(
        [*corpus.EDGE_CASE_TEXTS, *(corpus.generate_text(n, 60, 6) for n in range(30))]
    )
    docs += [docs[-1], {"doc_id": None, "text": docs[-2]["text"]}]
    short_texts = [corpus.generate_text(n, n % 3 + 1, 6) for n in range(9)]
    texts = [*corpus.EDGE_CASE_TEXTS, docs[-1]["text"], *short_texts]
    items = [
        {"item_id": n % 15 or None, "text": text} for n, text in enumerate(texts)
    ] * 2
    docs_df = corpus.with_clashing_columns(corpus.documents(spark, docs))
    actual = collect_rows(
        find_contamination(
            docs_df,
            make_benchmark_df(spark, items),
            shard_bytes=500,
            benchmark_block_bytes=500,
        )
    )
    expected = find_reference_matches(docs, items)
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in actual], expected
    )
    corpus.assert_clashing_columns_kept(actual)


@pytest.mark.parametrize("block_bytes", [8 << 20, 1])
def test_overlapping_and_adjacent_matches_are_removed_as_one_span(spark, block_bytes):
    items = [
        {"item_id": n, "text": text}
        for n, text in enumerate(["b c", "c d", "e", "été"])
    ]
    docs_df = corpus.documents(
        spark, corpus.make_documents(["é a B, c d e! f été.", None])
    )
    annotated_df = find_contamination(
        docs_df, make_benchmark_df(spark, items), benchmark_block_bytes=block_bytes
    )
    cleaned, unchanged = (
        remove_contaminated_spans(annotated_df).orderBy("doc_id").collect()
    )
    assert [tuple(span) for span in cleaned.hit_spans] == [
        (2, 4, 5, 13),
        (7, 1, 17, 22),
    ]
    assert (cleaned.text, unchanged.text) == ("é a ! f .", None)


def test_empty_tables(spark):
    docs_df = corpus.documents(spark, corpus.make_documents(["a b"]))
    benchmark_df = make_benchmark_df(spark, [])
    (row,) = find_contamination(docs_df, benchmark_df).collect()
    assert (row.n_words, row.n_hit, row.contaminated) == (2, 0, False)
    assert find_contamination(corpus.documents(spark, []), benchmark_df).collect() == []


@pytest.mark.parametrize("texts", [[], [None, "a b"]])
def test_serialized_indexes_handle_empty_input_and_no_matches(spark, texts):
    benchmark_df = make_benchmark_df(
        spark, [{"item_id": 1, "text": "x"}, {"item_id": 2, "text": "y"}]
    )
    docs_df = corpus.documents(spark, corpus.make_documents(texts))
    actual = find_contamination(
        docs_df, benchmark_df, benchmark_block_bytes=1
    ).collect()
    assert [(row.n_hit, row.item_ids) for row in actual] == [(0, [])] * len(texts)
