"""Build a table of the distinct terms in a corpus and join it to each document's terms.

Term frequencies are highly skewed. A bounded number of the most frequent terms are broadcast and
joined map-side; all others go through a shuffle join. The split has no effect on the result.
"""

from collections.abc import Callable, Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    isnull,
    length,
    lit,
    struct,
)

from ledgerwood.llm import blocks
from ledgerwood.llm.columns import document_key, text_bytes
from ledgerwood.llm.staging import stage
from ledgerwood.operators.joins import skew_join, union_all

BLOCK_BYTES = 4 << 20
BROADCAST_TERMS = 300_000
_MAX_BROADCAST_TERM_BYTES = 48


class EncodedTerms(NamedTuple):
    """Dictionary-encoded terms of a batch of texts, in order. ``codes`` index into ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    per_text: np.ndarray

    def places_in(self, known: pa.Array) -> np.ndarray:
        """Return each distinct term's index in ``known``, or ``len(known)`` if it is absent."""
        return pc.index_in(self.distinct, known).fill_null(len(known)).to_numpy()


Splitter = Callable[[pa.Array], EncodedTerms]


def encode_terms(terms: pa.Array, terms_per_text: np.ndarray) -> EncodedTerms:
    encoded = terms.dictionary_encode()
    return EncodedTerms(encoded.dictionary, encoded.indices.to_numpy(), terms_per_text)


def count_terms(docs: DataFrame, tokenize: Splitter) -> DataFrame:
    """Return each distinct ``term`` in the corpus, as bytes, with its ``count``."""

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks.split_batches_by_size(batches, "bytes", BLOCK_BYTES):
            terms = tokenize(block["bytes"])
            yield pa.record_batch(
                {"term": terms.distinct, "count": np.bincount(terms.codes)}
            )

    texts = docs.select(text_bytes().alias("bytes"))
    partial_counts = texts.mapInArrow(count_partition_terms, "term binary, count long")
    return partial_counts.groupBy("term").agg(F.sum("count").alias("count"))


def get_most_frequent_terms(lexicon: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` of the most frequent short terms. Ties are all kept or all dropped."""
    short_terms = lexicon.filter(length("term") <= _MAX_BROADCAST_TERM_BYTES)
    histogram = short_terms.groupBy("count").agg(count("*").alias("terms"))
    histogram = histogram.orderBy(desc("count")).limit(limit).collect()
    running_totals = accumulate(row.terms for row in histogram)
    counts_within_limit = [
        row["count"] for row, total in zip(histogram, running_totals) if total <= limit
    ]
    is_frequent = (
        col("count") >= counts_within_limit[-1] if counts_within_limit else lit(False)
    )
    return short_terms.filter(is_frequent).toArrow().sort_by("term").combine_chunks()


def sum_over_terms(
    docs: DataFrame,
    tokenize: Splitter,
    lexicon: DataFrame,
    defaults: Mapping[str, float],
    metrics: Mapping[str, Callable[[EncodedTerms], np.ndarray]] | None = None,
    broadcast_terms: int = BROADCAST_TERMS,
) -> DataFrame:
    """Sum columns of the lexicon over the terms of each document.

    ``defaults`` maps each column to sum to its default for terms missing from the lexicon.
    ``metrics`` compute additional per-text values in the same pass. Returns one row per input row
    with ``doc_id``, ``n_bytes``, ``n_terms``, and the sums and metrics as doubles.
    """
    metrics = metrics or {}
    frequent_terms = get_most_frequent_terms(
        lexicon.select("term", "count", *defaults), broadcast_terms
    )
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(
        frequent_terms.drop_columns("count")
    )
    value_columns = [*defaults, *metrics]

    def join_frequent_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        known_terms = broadcast_lexicon.value["term"].combine_chunks()
        lookups = {
            name: np.append(broadcast_lexicon.value[name].to_numpy(), 0.0)
            for name in defaults
        }
        for block in blocks.split_batches_by_size(batches, "bytes", BLOCK_BYTES):
            terms = tokenize(block["bytes"])
            row_indices = np.repeat(np.arange(len(block)), terms.per_text)
            pairs, frequencies = np.unique(
                row_indices << 32 | terms.codes, return_counts=True
            )
            row_indices, codes = pairs >> 32, pairs & 0xFFFFFFFF
            lookup_indices = terms.places_in(known_terms)[codes]
            rare_indices = np.flatnonzero(lookup_indices == len(known_terms))
            postings = {
                "term": terms.distinct.take(codes[rare_indices]),
                "frequency": frequencies[rare_indices],
            }
            postings = pa.record_batch(postings).to_struct_array()
            sums = {
                name: np.bincount(
                    row_indices, frequencies * lookup[lookup_indices], len(block)
                ).astype(float)
                for name, lookup in lookups.items()
            }
            yield pa.record_batch(
                {
                    "key": block["key"],
                    "rare": blocks.list_array(
                        postings, row_indices[rare_indices], len(block)
                    ),
                    "n_bytes": pc.binary_length(block["bytes"]).cast(pa.int64()),
                    "n_terms": terms.per_text,
                    **sums,
                    **{name: metric_fn(terms) for name, metric_fn in metrics.items()},
                }
            )

    texts = docs.select(document_key().alias("key"), text_bytes().alias("bytes"))
    schema = [
        f"key {texts.schema['key'].dataType.simpleString()}",
        "rare array<struct<term: binary, frequency: long>>, n_bytes long, n_terms long",
        *(f"{name} double" for name in value_columns),
    ]
    partial_sums = stage(texts.mapInArrow(join_frequent_terms, ", ".join(schema)))
    postings = partial_sums.select("key", inline("rare"))
    joined_postings = skew_join(
        postings, lexicon.select("term", *defaults), "term", "left"
    )
    # Duplicate rows share a key, so divide by the row count to avoid overcounting their terms.
    rows_per_key = count_if(isnull("term"))
    rare_sum_exprs = (
        (F.sum(col("frequency") * coalesce(name, lit(default))) / rows_per_key).alias(
            name
        )
        for name, default in defaults.items()
    )
    by_key = union_all([joined_postings, partial_sums.select("key")]).groupBy("key")
    rare_sums = by_key.agg(struct(*rare_sum_exprs).alias("rest"))
    totals = {name: col(name) + coalesce(f"rest.{name}", lit(0)) for name in defaults}
    document_sums = skew_join(partial_sums, rare_sums, "key").withColumns(totals)
    return document_sums.select("key.doc_id", "n_bytes", "n_terms", *value_columns)
