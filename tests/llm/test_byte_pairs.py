"""Test that tree-reduction encoding matches reference BPE and that decoding restores the text."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from ledgerwood.llm import jobs
from ledgerwood.llm.byte_pairs import SPLIT_PATTERN, Encoder, decode, encode, read_ranks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    documents,
    make_documents,
    generate_text,
    sha256,
    with_clashing_columns,
    write_corpus,
)
from tests.support.tables import assert_same_rows, collect_rows

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
RANK_FILE = TOKENIZER_DIR / "byte_bpe_50k.tiktoken"
BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
AWKWARD = [
    "it's we'LL 'tis  two    　x \x85y \x1c z  \n \n",
    " " + "a" * 5001,
    "=" * 3000 + "-" * 777,
    "abc" * 2000,
    " " * 1000 + "9" * 1000,
    "日本語" * 500,
]


def build_tiktoken_encoding(
    ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
@pytest.mark.parametrize("leaf_bytes", [1, 8, 1000])
def test_token_ids_match_tiktoken_for_any_leaf_size(name, leaf_bytes):
    ranks = read_ranks(TOKENIZER_DIR / f"{name}.tiktoken")
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(" \n\t'sdé日  a1.🙂", k=60)) for _ in range(300)
    ]
    texts = [*EDGE_CASE_TEXTS[1:], *AWKWARD, *random_texts, generate_text(1, 500)]
    expected = build_tiktoken_encoding(ranks).encode_ordinary_batch(texts)
    assert (
        Encoder(ranks, leaf_bytes=leaf_bytes)(pa.array(texts)).to_pylist() == expected
    )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("ab", max_size=300), min_size=1, max_size=4),
)
def test_merges_match_tiktoken_for_any_rank_order(tokens, texts):
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    expected = [
        build_tiktoken_encoding(ranks, ".+").encode_ordinary(text) for text in texts
    ]
    assert Encoder(ranks, ".+", leaf_bytes=2)(pa.array(texts)).to_pylist() == expected


def test_merge_at_leaf_boundary_can_cascade_through_entire_text():
    # Each pair has higher merge priority than the previous one, so the last byte determines all merges.
    text = bytes(range(40, 105))
    ranks = BYTE_RANKS | {text[i : i + 2]: 1000 - i for i in range(len(text) - 1)}
    (ids,) = Encoder(ranks, ".+", leaf_bytes=2)(pa.array([text.decode()])).to_pylist()
    assert ids == [40, *range(999, 936, -2)]


def test_round_trip_preserves_all_rows_and_text(spark):
    rows = make_documents(
        [*EDGE_CASE_TEXTS, *AWKWARD, generate_text(2, 3000) * 100]
    ) * 2 + [{"text": "no id"}]
    docs_df = with_clashing_columns(documents(spark, rows)).withColumn(
        "token_ids", lit("stale")
    )
    result = collect_rows(decode(encode(docs_df, RANK_FILE), RANK_FILE))
    reference_encoding = build_tiktoken_encoding(read_ranks(RANK_FILE))
    assert len(result) == len(rows)
    assert_clashing_columns_kept(result)
    for row in result:
        assert row["token_ids"] == reference_encoding.encode_ordinary(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()


def test_invalid_utf8_and_unknown_ids_become_replacement_characters(spark):
    invalid_utf8_df = encode(spark.sql("SELECT STRING(X'61FF62') AS text"), RANK_FILE)
    assert decode(invalid_utf8_df, RANK_FILE).first().decoded.decode() == "a�b"
    token_ids_df = spark.createDataFrame(
        zip([None, [], [64, None, -5, 10**12]]), "token_ids ARRAY<LONG>"
    )
    decoded = [
        row.decoded.decode() for row in decode(token_ids_df, RANK_FILE).collect()
    ]
    assert decoded == ["", "", "a" + "�" * 3]


@pytest.mark.parametrize(
    "texts", [[], [None], [*EDGE_CASE_TEXTS, generate_text(3, 900)]]
)
def test_round_trip_job_hashes_token_ids_and_decoded_bytes(spark, tmp_path, texts):
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(ids),
            "ids_sha256": sha256(" ".join(map(str, ids))),
            "decoded_sha256": sha256(texts[doc_id] or ""),
        }
        for doc_id, ids in enumerate(
            build_tiktoken_encoding(read_ranks(RANK_FILE)).encode_ordinary_batch(
                [text or "" for text in texts]
            )
        )
    ]
    result_df = jobs.byte_pair_round_trip(
        spark, write_corpus(tmp_path, make_documents(texts))
    )
    assert_same_rows(result_df, expected)
