"""Tests that token counts summed over pre-tokens match the tokenizer library's full-text count."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerwood.llm import jobs
from ledgerwood.llm.token_counts import (
    SentencePieceModel,
    TokenizersModel,
    count_tokens,
)
from tests.llm import corpus
from tests.support.tables import assert_same_rows, read_rows

FRAGMENTS = [
    *" \n\r\t▁aZ9é;,'日🙂",
    "the",
    "'s",
    "  ",
    "<s>",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join)


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def load_reference_counter(path: Path):
    if path.suffix == ".model":
        processor = SentencePieceProcessor(model_file=str(path))
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def expected_counts(docs, path):
    reference_counter = load_reference_counter(path)
    return [
        {
            "doc_id": doc["doc_id"],
            "n_bytes": len(text.encode()),
            "n_tokens": reference_counter(text),
        }
        for doc in docs
        for text in [doc["text"] or ""]
    ]


@pytest.mark.parametrize(
    ("name", "kind"),
    [
        ("piece_bpe_32k.model", SentencePieceModel),
        ("byte_bpe_50k.json", TokenizersModel),
        ("word_bpe_49k.json", TokenizersModel),
    ],
)
def test_tokens_do_not_cross_pre_token_boundaries(name, kind):
    model = kind(get_tokenizer_path(name))
    reference_counter = load_reference_counter(get_tokenizer_path(name))

    @settings(deadline=None, max_examples=300)
    @given(TEXTS)
    def assert_counts_match(text):
        pre_tokens = model.split(pa.array([text.encode()]))
        piece_counts = np.array(model.count_pieces(pre_tokens.distinct.to_pylist()))
        assert piece_counts[pre_tokens.codes].sum() == reference_counter(text)

    assert_counts_match()


def test_report_matches_tokenizer_library(spark, datasets, tmp_path):
    docs = read_rows(datasets["sample"], "documents")
    long_texts = [corpus.generate_text(1, 20_000), "x" * 50_000, " " * 999]
    docs += corpus.make_documents([*corpus.EDGE_CASE_TEXTS, *long_texts], first_id=1000)
    expected = expected_counts(docs, get_tokenizer_path("piece_bpe_32k.model"))
    assert_same_rows(
        jobs.token_counts(spark, corpus.write_corpus(tmp_path, docs)),
        [row | {"over_limit": row["n_tokens"] > 4096} for row in expected],
    )


@pytest.mark.parametrize(
    ("name", "sent"), [("piece_bpe_32k.model", 0), ("byte_bpe_50k.json", 50)]
)
def test_shuffled_pre_tokens_with_duplicate_rows_and_ids(spark, name, sent):
    docs = corpus.make_documents(
        [
            *corpus.EDGE_CASE_TEXTS,
            *(corpus.generate_text(n, 99, 300) for n in range(20)),
        ]
    )
    docs += [
        {"doc_id": doc_id, "text": text}
        for doc_id in (None, 12)
        for text in ("a b", "c")
    ]
    docs += docs[-9:]
    docs_df = corpus.with_clashing_columns(corpus.documents(spark, docs))
    counts_df = count_tokens(docs_df, get_tokenizer_path(name), broadcast_terms=sent)
    assert_same_rows(counts_df, expected_counts(docs, get_tokenizer_path(name)))


def test_empty_table(spark, tmp_path):
    assert jobs.token_counts(spark, corpus.write_corpus(tmp_path, [])).collect() == []


def test_unknown_file_type(spark):
    with pytest.raises(ValueError, match="neither"):
        count_tokens(
            corpus.documents(spark, []), get_tokenizer_path("byte_bpe_50k.tiktoken")
        )
