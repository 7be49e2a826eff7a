"""Exact token counts, computed by tokenizing each distinct pre-token once instead of each document.

A pre-token is a span of text whose boundaries no token can cross, so a text's token count is the
sum over its pre-tokens. Each tokenizer type requires only its own library to be installed.
"""

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerwood.llm import blocks
from ledgerwood.llm.lexicon import (
    BROADCAST_TERMS,
    EncodedTerms,
    count_terms,
    encode_terms,
    sum_over_terms,
)
from ledgerwood.llm.staging import stage

_SPACE_MARK = "▁"
# This byte never occurs in UTF-8 text, so it is a safe placeholder for any added token.
_ADDED_TOKEN = b"\xff"


class SentencePieceModel:
    """A ``.model`` tokenizer. Splits text between any two bytes that are never adjacent in a piece."""

    def __init__(self, path: Path):
        from sentencepiece import SentencePieceProcessor

        self.processor = processor = SentencePieceProcessor(
            model_proto=path.read_bytes()
        )
        self.prefix = processor.normalize("a")[:-1].replace(_SPACE_MARK, " ")
        sample = " ﬁ  A\t "
        preserves_text = (
            processor.normalize(sample).replace(_SPACE_MARK, " ")
            == self.prefix + sample
        )
        if not preserves_text or not processor.is_byte(processor.piece_to_id("<0x00>")):
            raise ValueError(
                f"{path.name} must keep text as it is and have byte fallback"
            )

        self.separable = np.ones((256, 256), np.bool_)
        self.separable[:, 0x80:0xC0] = False
        reserved_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
        )
        for piece_id in range(processor.get_piece_size()):
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks):
                piece = list(
                    processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()
                )
                self.separable[piece[:-1], piece[1:]] = False
        # Prepended to each pre-token to absorb the dummy prefix; it never merges with what follows.
        self.lead = next(
            chr(c) for c in range(1, 128) if self.separable[c].sum() == 192
        )

    def split(self, texts: pa.Array) -> EncodedTerms:
        normalized = pc.replace_substring(texts.cast(pa.binary()), _SPACE_MARK, " ")
        prefixed = pc.binary_join_element_wise(self.prefix.encode(), normalized, b"")
        data, offsets = blocks.flatten(
            pc.if_else(pc.equal(normalized, b""), normalized, prefixed)
        )
        values = np.frombuffer(data, np.uint8)
        is_boundary = np.ones(len(data) + 1, np.bool_)
        is_boundary[1:-1] = self.separable.ravel()[
            values[:-1].astype(np.uint16) << 8 | values[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        terms_per_text = np.diff(np.searchsorted(boundaries, offsets))
        return encode_terms(blocks.binary_array(data, boundaries), terms_per_text)

    def count_pieces(self, pre_tokens: list[bytes]) -> list[int]:
        prefixed = [
            self.lead + pre_token.decode(errors="replace")
            for pre_token in [b"", *pre_tokens]
        ]
        prefix_count, *piece_counts = map(
            len, self.processor.encode(prefixed, num_threads=1)
        )
        return [count - prefix_count for count in piece_counts]


class TokenizersModel:
    """A ``.json`` tokenizer. Splits text using its own added tokens, normalizer and pre-tokenizer."""

    def __init__(self, path: Path):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(str(path))
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        if any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        ):
            raise ValueError(
                f"{path.name} has added tokens that depend on the text around them"
            )
        if self.tokenizer.pre_tokenizer is None:
            raise ValueError(f"{path.name} has no pre-tokenizer")
        self.added_raw, self.added_normalized = (
            _compile_alternation(
                [
                    token.content
                    for token in added_tokens
                    if token.normalized == normalized
                ]
            )
            for normalized in (False, True)
        )

    def _pre_tokens(self, text: str) -> Iterator[bytes]:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        segments = [
            segment
            for raw in self.added_raw.split(text)
            for segment in self.added_normalized.split(
                raw if normalizer is None else normalizer.normalize_str(raw)
            )
        ]
        yield from [_ADDED_TOKEN] * (len(segments) - 1)
        for segment in filter(None, segments):
            yield from (
                word.encode() for word, _ in pre_tokenizer.pre_tokenize_str(segment)
            )

    def split(self, texts: pa.Array) -> EncodedTerms:
        decoded = (text.decode(errors="replace") for text in texts.to_pylist())
        pre_tokens = pa.array(
            [list(self._pre_tokens(text)) for text in decoded], pa.list_(pa.binary())
        )
        return encode_terms(
            pre_tokens.flatten(), np.diff(pre_tokens.offsets).astype(np.int64)
        )

    def count_pieces(self, pre_tokens: list[bytes]) -> list[int]:
        tokenize = self.tokenizer.model.tokenize
        return [
            1 if term == _ADDED_TOKEN else len(tokenize(term.decode()))
            for term in pre_tokens
        ]


def _compile_alternation(strings: list[str]) -> re.Pattern:
    return re.compile(
        "|".join(map(re.escape, sorted(strings, key=len, reverse=True))) or "(?!)"
    )


def count_tokens(
    docs: DataFrame, tokenizer_file: str | Path, broadcast_terms: int = BROADCAST_TERMS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each full text, excluding BOS/EOS tokens.

    Counts match the tokenizer's own library. The tokenizer file is read on the driver.
    All rows are preserved, a null text has zero tokens, and other columns are ignored.
    """
    path = Path(tokenizer_file)
    model_classes = {".model": SentencePieceModel, ".json": TokenizersModel}
    if path.suffix not in model_classes:
        raise ValueError(f"{path.name} is neither a .model nor a .json tokenizer")
    tokenizer = model_classes[path.suffix](path)

    @arrow_udf("long")
    def count_pieces_udf(pre_tokens: pa.Array) -> pa.Array:
        return pa.array(tokenizer.count_pieces(pre_tokens.to_pylist()), pa.int64())

    distinct_terms = count_terms(docs, tokenizer.split)
    tokens_per_term = stage(
        distinct_terms.withColumn("n_tokens", count_pieces_udf("term"))
    )
    doc_totals = sum_over_terms(
        docs,
        tokenizer.split,
        tokens_per_term,
        {"n_tokens": 0},
        broadcast_terms=broadcast_terms,
    )
    return doc_totals.select(
        "doc_id", "n_bytes", F.round("n_tokens").cast("long").alias("n_tokens")
    )
