"""Tests for suffix arrays and substring deduplication against brute-force references."""

from collections import Counter
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerwood.llm import jobs
from ledgerwood.llm.induced_sorting import compute_permuted_lcp, build_suffix_array
from ledgerwood.llm.substring_dedup import remove_duplicate_substrings
from tests.llm import corpus
from tests.support.tables import Rows, assert_same_rows, read_rows, collect_rows


def compute_removal_masks(docs: Rows, width: int) -> list[tuple[bytes, list[bool]]]:
    texts = [(doc["text"] or "").encode() for doc in docs]
    window_counts = Counter(
        text[i : i + width] for text in texts for i in range(len(text) - width + 1)
    )
    masks = [[False] * len(text) for text in texts]
    for text, mask in zip(texts, masks):
        for i in range(len(text) - width + 1):
            if window_counts[text[i : i + width]] > 1:
                mask[i : i + width] = [True] * width
    return list(zip(texts, masks))


def kept(text: bytes, mask: list[bool]) -> bytes:
    return bytes(byte for byte, removed in zip(text, mask) if not removed)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 3), min_size=1, max_size=30), st.integers(1, 6))
def test_suffix_array_and_lcp_match_brute_force(symbols, repeats):
    text = [*symbols * repeats, 0]
    suffix_array = build_suffix_array(np.array(text))
    assert suffix_array.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    predecessors, lcp_lengths = compute_permuted_lcp(np.array(text), suffix_array)
    assert lcp_lengths.tolist() == [
        len(commonprefix([text[i:], text[j:]])) for i, j in enumerate(predecessors)
    ]


def test_report_matches_brute_force(spark, datasets, tmp_path):
    passage = corpus.generate_text(1, 200)
    boundary_texts = [
        f"A{passage[:400]}B",
        f"C{passage[:400]}D",
        f"E{passage[500:899]}F",
        f"G{passage[500:899]}H",
        "z" * 400,
        "y" * 401,
        "long " * 20_000 + corpus.generate_text(2, 300),
    ]
    docs = read_rows(datasets["sample"], "documents")[:80]
    docs += corpus.make_documents(
        [*boundary_texts, *corpus.EDGE_CASE_TEXTS], first_id=1000
    )
    report = collect_rows(
        jobs.repeated_passages(spark, corpus.write_corpus(tmp_path, docs))
    )
    expected = [
        {
            "doc_id": doc["doc_id"],
            "n_bytes": len(text),
            "n_removed": sum(mask),
            "n_spans": sum(removed for removed, _ in groupby(mask)),
            "kept_sha256": sha256(kept(text, mask)).hexdigest(),
        }
        for doc, (text, mask) in zip(docs, compute_removal_masks(docs, 400))
    ]
    assert_same_rows(report, expected)
    removed = {row["doc_id"]: row["n_removed"] for row in report}
    assert [removed[n] for n in range(1000, 1006)] == [400, 400, 0, 0, 0, 401]


def test_skewed_anchors_duplicate_rows_and_null_ids(spark):
    shared_substrings = [
        corpus.generate_text(0, 30)[:size] for size in (20, 23, 24, 40)
    ]
    docs = corpus.make_documents(
        f"{corpus.generate_text(n, 6)}é{shared_substrings[n % 4]}{corpus.generate_text(-n - 999, 6)}"
        for n in range(1, 120)
    )
    docs += [
        docs[0],
        *({"doc_id": None, "text": corpus.generate_text(n, 20)} for n in (500, 501)),
    ]
    docs += [
        {"doc_id": 3, "text": corpus.generate_text(502, 20)},
        {"doc_id": None, "text": None},
    ]
    docs_df = corpus.with_clashing_columns(corpus.documents(spark, docs))
    result = collect_rows(
        remove_duplicate_substrings(docs_df, min_bytes=24, shard_segments=16)
    )
    assert Counter(
        (row["doc_id"], bytes(row["kept_bytes"])) for row in result
    ) == Counter(
        (doc["doc_id"], kept(*text_and_mask))
        for doc, text_and_mask in zip(docs, compute_removal_masks(docs, 24))
    )
    assert all(
        row["kept_text"] == row["kept_bytes"].decode(errors="replace") for row in result
    )
    corpus.assert_clashing_columns_kept(result)


def test_empty_table(spark):
    assert remove_duplicate_substrings(corpus.documents(spark, [])).collect() == []


def test_min_bytes_must_be_positive(spark):
    with pytest.raises(ValueError):
        remove_duplicate_substrings(corpus.documents(spark, []), min_bytes=0)
