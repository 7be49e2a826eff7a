"""A hidden Markov language model, trained with Baum-Welch on a full corpus.

Each text is tokenized into ASCII-lowercased words followed by an end token. Every training token,
however rare, has its own emission in each state; out-of-vocabulary words share one extra emission.
Emission counts are stored in a DataFrame, and each group of texts receives only the counts for its
own vocabulary. Texts are encoded and shuffled once; each iteration shuffles only the counts.
"""

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ledgerwood.llm import blocks
from ledgerwood.llm.lexicon import EncodedTerms, encode_terms
from ledgerwood.llm.markov import Chain, Sequences
from ledgerwood.llm.staging import (
    iterate_with_staging,
    stage,
    stage_result,
    stages_for_result,
)
from ledgerwood.llm.term_vectors import (
    ADDENDS,
    GroupedTexts,
    to_addends,
    sum_by_slot,
    sum_totals,
    unpack_terms,
    unpack_vectors,
    build_dense_shard_row,
)
from ledgerwood.operators.joins import union_all

# This byte never occurs in UTF-8 text, so the end token cannot collide with a word.
END_TOKEN = b"\xff"
PSEUDO_COUNT = 0.5

_BLOCK_TOKENS = 1 << 19
_INITIAL_SELF_TRANSITION_PROB = 0.9


@dataclass(frozen=True)
class TrainingTotals:
    """Training corpus size and expected counts of starts, transitions and emissions per state."""

    n_tokens: int
    n_distinct: int
    emitted: np.ndarray
    starts: np.ndarray
    transitions: np.ndarray

    def chain(self, counts: np.ndarray) -> Chain:
        """Build a smoothed HMM from emission counts, splitting the prior by state occupancy."""
        states = len(self.starts)
        transitions = _normalize(self.transitions + PSEUDO_COUNT, axis=1)
        if not self.starts.any():
            transitions = (
                _INITIAL_SELF_TRANSITION_PROB * np.eye(states)
                + (1 - _INITIAL_SELF_TRANSITION_PROB) / states
            )
        prior = PSEUDO_COUNT * _normalize(self.emitted + PSEUDO_COUNT)
        emissions = counts + prior
        emissions /= self.emitted + prior * (self.n_distinct + 1)
        return Chain(_normalize(self.starts + PSEUDO_COUNT), transitions, emissions)


@dataclass(frozen=True)
class LanguageModel:
    """A trained HMM. ``counts`` holds each training token's expected emission counts by state."""

    counts: DataFrame
    totals: TrainingTotals

    @property
    def n_tokens(self) -> int:
        return self.totals.n_tokens

    @property
    def n_distinct(self) -> int:
        return self.totals.n_distinct


def fit(
    docs: DataFrame, states: int = 8, iterations: int = 5, seed: int = 0
) -> LanguageModel:
    """Train the model on every token in ``docs``. A null text contributes only an end token.

    Each iteration sums the expected counts over all texts. With empty input, the model assigns
    probability one to the out-of-vocabulary token.
    """
    if states < 1:
        raise ValueError("a model needs a state")
    with stages_for_result() as retain:
        texts = docs.select("text", lit(None).alias("doc_id"))
        corpus = GroupedTexts.for_many_passes(texts, _tokens)

        def run_em_step(previous_counts: DataFrame) -> DataFrame:
            return _compute_expected_counts(
                corpus,
                previous_counts,
                _collect_totals(corpus, previous_counts, states),
            )

        initial_counts = _initialize_counts(corpus.terms, states, seed)
        counts = stage_result(
            lambda: iterate_with_staging(initial_counts, run_em_step, iterations)
        )
        return LanguageModel(
            retain(stage, corpus.by_term(counts)),
            _collect_totals(corpus, counts, states),
        )


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute each text's HMM (``score``) and unigram (``base_score``) log10 probability.

    Also returns ``doc_id``, ``n_tokens`` and ``n_known``, the number of in-vocabulary tokens. All
    rows are preserved, null text is treated as empty, and other columns are ignored.
    """
    totals = model.totals
    states = len(model.totals.starts)
    smoothed_total = totals.n_tokens + PSEUDO_COUNT * (totals.n_distinct + 1)

    def score_group(texts: pa.Table, vocabulary: pa.Table) -> pa.Table:
        counts = unpack_vectors(vocabulary, states)
        # Each occurrence is split across states, so summing them recovers the word count.
        unigram_counts = np.rint(counts.sum(axis=1))
        is_known = (unigram_counts > 0).astype(np.int64)
        unigram_log_probs = np.log10((unigram_counts + PSEUDO_COUNT) / smoothed_total)

        def score_block(block: pa.RecordBatch) -> pa.Table:
            symbol_ids, sequences = _build_sequences(block)
            _, probabilities = totals.chain(counts.take(symbol_ids, axis=0)).forward(
                sequences
            )
            return pa.table(
                {
                    "doc_id": block["doc_id"],
                    "n_tokens": block["n_terms"],
                    "n_known": sequences.sum_each(
                        is_known[symbol_ids][sequences.symbols]
                    ),
                    "base_score": sequences.sum_each(
                        unigram_log_probs[symbol_ids][sequences.symbols]
                    ),
                    "score": sequences.sum_each(np.log10(probabilities)),
                }
            )

        return pa.concat_tables(map(score_block, _batch_by_length(texts)))

    def compute_scores() -> DataFrame:
        corpus = GroupedTexts.of(docs, _tokens, totals.n_distinct)
        counts = stage(corpus.by_slot(model.counts, states))
        schema = (
            "doc_id long, n_tokens long, n_known long, base_score double, score double"
        )
        *earlier_results, last_result = corpus.apply(
            score_group, schema, counts, states
        )
        return union_all([*map(stage, earlier_results), last_result])

    return stage_result(compute_scores)


def _tokens(texts: pa.Array) -> EncodedTerms:
    words = blocks.split_words(
        pc.binary_join_element_wise(texts.cast(pa.binary()), END_TOKEN, b" ")
    )
    return encode_terms(words.values, words.per_text)


def _normalize(weights: np.ndarray, axis: int = 0) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)


def _batch_by_length(texts: pa.Table) -> list[pa.RecordBatch]:
    """Sort and batch texts so that the sequences in each block have similar lengths."""
    batches = texts.sort_by([("n_terms", "descending")]).combine_chunks().to_batches()
    return list(blocks.split_batches_by_size(batches, "symbols", 4 * _BLOCK_TOKENS))


def _build_sequences(block: pa.RecordBatch) -> tuple[np.ndarray, Sequences]:
    """Return the block's distinct symbol ids and its texts encoded as indices into them."""
    data, offsets = blocks.flatten(block["symbols"])
    symbols = np.frombuffer(data, "<u4").astype(np.intp)
    is_used = np.bincount(symbols) > 0
    local_ids = np.cumsum(is_used) - 1
    return np.flatnonzero(is_used), Sequences(local_ids[symbols], np.diff(offsets) // 4)


def _flatten_totals(
    emission_counts: np.ndarray, start_and_transition_counts: np.ndarray
) -> np.ndarray:
    """Concatenate per-state emission totals, start counts and transition counts into one vector."""
    return np.append(emission_counts.sum(axis=0), start_and_transition_counts)


def _collect_totals(
    corpus: GroupedTexts, counts: DataFrame, states: int
) -> TrainingTotals:
    totals = sum_totals(counts, (2 + states) * states).reshape(-1, states)
    return TrainingTotals(
        corpus.n_terms, corpus.n_distinct, totals[0], totals[1], totals[2:]
    )


def _random_emission_weights(terms: pa.Array, states: int, seed: int) -> np.ndarray:
    """Return a log-normal weight per term and state, multiplying one factor per term hash byte."""
    factors = np.random.default_rng(seed).lognormal(size=(4, 256, states))
    hashes = np.fromiter(
        map(crc32, terms.to_numpy(zero_copy_only=False)), np.int64, len(terms)
    )
    return np.prod(
        [
            table[hashes >> 8 * byte_index & 255]
            for byte_index, table in enumerate(factors)
        ],
        axis=0,
    )


def _initialize_counts(term_counts: DataFrame, states: int, seed: int) -> DataFrame:
    """Split term counts randomly across states, which then specialize by language and style."""

    def initialize_shard(words: pa.Table) -> pa.Table:
        counts = unpack_vectors(words, 1)
        # Words that occur once link no texts, so random weights for them would only add noise.
        weights = np.where(
            counts > 1, _random_emission_weights(unpack_terms(words), states, seed), 1
        )
        emission_counts = counts * _normalize(weights, axis=1)
        totals = _flatten_totals(emission_counts, np.zeros((1 + states, states)))
        return build_dense_shard_row(words["shard"][0].as_py(), emission_counts, totals)

    return term_counts.groupBy("shard").applyInArrow(initialize_shard, ADDENDS)


def _compute_expected_counts(
    corpus: GroupedTexts, counts: DataFrame, totals: TrainingTotals
) -> DataFrame:
    """Sum ``Chain.expected_counts`` over the corpus, using the HMM from the previous counts."""
    states = len(totals.starts)

    def compute_group_counts(texts: pa.Table, vocabulary: pa.Table) -> pa.Table:
        previous_counts = unpack_vectors(vocabulary, states)
        emission_counts = np.zeros(previous_counts.shape)
        start_and_transition_counts = np.zeros((1 + states, states))
        for symbol_ids, sequences in map(_build_sequences, _batch_by_length(texts)):
            block_counts = totals.chain(
                previous_counts.take(symbol_ids, axis=0)
            ).expected_counts(sequences)
            start_and_transition_counts += block_counts[: 1 + states]
            emission_counts[symbol_ids] += block_counts[1 + states :]
        return to_addends(
            vocabulary,
            emission_counts,
            _flatten_totals(emission_counts, start_and_transition_counts),
        )

    partial_sums = [
        sum_by_slot(partial_counts, states)
        for partial_counts in corpus.apply(
            compute_group_counts, ADDENDS, counts, states
        )
    ]
    return (
        partial_sums[0]
        if len(partial_sums) == 1
        else sum_by_slot(union_all(map(stage, partial_sums)), states)
    )
