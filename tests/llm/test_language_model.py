"""Test that the HMM matches path enumeration and beats a unigram baseline on held-out text."""

from collections import Counter
from itertools import pairwise, product
from math import log10, prod
from zlib import crc32

import numpy as np
import pytest

from ledgerwood.llm import jobs, language_model, term_vectors
from ledgerwood.llm.markov import Chain, Sequences
from tests.llm import corpus
from tests.support.tables import assert_same_rows, read_rows, collect_rows


def tokenize(text: str | None) -> list[bytes]:
    return [
        *(word.encode() for word in corpus.split_words(text)),
        language_model.END_TOKEN,
    ]


def counts_by_word(model: language_model.LanguageModel) -> dict[bytes, np.ndarray]:
    table = model.counts.toArrow()
    vectors = term_vectors.unpack_vectors(table, len(model.totals.starts))
    return dict(sorted(zip(term_vectors.unpack_terms(table).to_pylist(), vectors)))


def build_full_chain(model: language_model.LanguageModel) -> tuple[list[bytes], Chain]:
    counts = counts_by_word(model) | {b"never seen": np.zeros_like(model.totals.starts)}
    return list(counts), model.totals.chain(np.array(list(counts.values())))


@pytest.mark.parametrize("max_steps", [1, 2, 3, 4, 5])
def test_likelihoods_and_expected_counts_match_path_enumeration(max_steps):
    dirichlet = np.random.default_rng(1).dirichlet
    chain = Chain(dirichlet([1] * 3), dirichlet([1] * 3, 3), dirichlet([1] * 4, 3).T)
    texts = [[2, 0], [1], [3, 3, 0, 1, 2], [0, 2], [1, 1, 3]]
    likelihoods, counts = [], np.zeros((1 + 3 + 4, 3))
    for text in texts:
        path_probs = {
            path: chain.start[path[0]]
            * prod(chain.transitions[transition] for transition in pairwise(path))
            * chain.emissions[text, path].prod()
            for path in product(range(3), repeat=len(text))
        }
        likelihoods.append(sum(path_probs.values()))
        for path, prob in path_probs.items():
            row_indices = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in text),
            ]
            np.add.at(counts, (row_indices, path + path), prob / likelihoods[-1])
    sequences = Sequences(
        np.concatenate(texts), np.array([len(text) for text in texts]), max_steps
    )
    assert sequences.sum_each(np.log(chain.forward(sequences)[1])) == pytest.approx(
        np.log(likelihoods)
    )
    assert chain.expected_counts(sequences) == pytest.approx(counts)


def test_chunking_long_sequences_limits_steps_and_preserves_results():
    rng = np.random.default_rng(2)
    emissions = rng.dirichlet([0.1] * 50, 4).T + 1e-14
    chain = Chain(np.full(4, 0.25), (1 - 4e-9) * np.eye(4) + 1e-9, emissions)
    lengths = np.array([3, 20_000, 2048, 2049, 1, 4096])
    symbols = rng.integers(50, size=lengths.sum())
    chunked = Sequences(symbols, lengths)
    unchunked = Sequences(symbols, lengths, max_steps=20_000)
    assert (len(chunked.steps), len(unchunked.steps)) == (2048, 20_000)
    actual, expected = (
        batch.sum_each(np.log(chain.forward(batch)[1]))
        for batch in (chunked, unchunked)
    )
    assert actual == pytest.approx(expected, rel=1e-12)
    assert chain.expected_counts(chunked) == pytest.approx(
        chain.expected_counts(unchunked), rel=1e-9
    )


def test_report_has_exact_counts_and_beats_baseline_on_held_out_text(
    spark, datasets, tmp_path
):
    sample = read_rows(datasets["sample"], "documents")
    docs = sample + corpus.make_documents(corpus.EDGE_CASE_TEXTS, first_id=1000)
    report = collect_rows(
        jobs.language_model_scores(spark, corpus.write_corpus(tmp_path, docs))
    )
    held_out_ids = {
        doc["doc_id"] for doc in docs if crc32(str(doc["doc_id"]).encode()) % 5 == 1
    }
    train_texts = [doc["text"] for doc in docs if doc["doc_id"] not in held_out_ids]
    counts = Counter(token for text in train_texts for token in tokenize(text))
    normalizer = counts.total() + 0.5 * (len(counts) + 1)
    gains = {row["doc_id"]: row.pop("score") - row["base_score"] for row in report}
    expected = [
        {
            "doc_id": doc["doc_id"],
            "held_out": doc["doc_id"] in held_out_ids,
            "n_tokens": len(tokenize(doc["text"])),
            "n_known": sum(token in counts for token in tokenize(doc["text"])),
            "train_tokens": counts.total(),
            "base_score": sum(
                log10((counts[t] + 0.5) / normalizer) for t in tokenize(doc["text"])
            ),
        }
        for doc in docs
    ]
    assert_same_rows(report, expected)
    held_out_rows = [row for row in report if row["held_out"]]
    assert sum(gains[row["doc_id"]] for row in held_out_rows) > 0.1 * sum(
        r["n_tokens"] for r in held_out_rows
    )


def test_fit_is_partition_invariant_and_scores_match_log_probabilities(spark):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *(corpus.generate_text(n, 30, 20 + n) for n in range(40)),
    ]
    train_df = corpus.documents(spark, corpus.make_documents(texts))
    model, multi_partition_model = (
        language_model.fit(train_df.repartition(n), states=3, iterations=2)
        for n in (1, 5)
    )
    words, chain = build_full_chain(model)
    assert chain.emissions == pytest.approx(
        build_full_chain(multi_partition_model)[1].emissions
    )

    emissions = dict(zip(words, chain.emissions))
    assert sum(emissions.values()) == pytest.approx(np.ones(3))

    def log_probability(text):
        predicted, total = chain.start, 0.0
        for token in tokenize(text):
            joint = predicted * emissions.get(token, emissions[b"never seen"])
            predicted = joint / joint.sum() @ chain.transitions
            total += log10(joint.sum())
        return total

    docs = corpus.make_documents(
        [*corpus.EDGE_CASE_TEXTS, corpus.generate_text(99, 20_000, 90)]
    )
    docs += [
        {"doc_id": None, "text": texts[-1]},
        {"doc_id": None, "text": "unheard of"},
    ]
    docs += docs[-3:]
    docs_df = corpus.with_clashing_columns(corpus.documents(spark, docs))
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(tokenize(text)),
            "score": log_probability(text),
        }
        for doc_id, text in map(dict.values, docs)
    ]
    scored_df = language_model.score(docs_df, model)
    assert_same_rows(scored_df.select(*expected[0]), expected)


def test_rare_words_in_large_vocabulary_score_higher_in_their_own_language(spark):
    def make_text(language: str, n: int) -> str:
        return " ".join(
            f"{language}{k % 3} {language}{k % 5} {language}{n}x{k}" for k in range(90)
        )

    texts = [make_text(language, n) for language in "ab" for n in range(400)]
    model = language_model.fit(corpus.documents(spark, corpus.make_documents(texts)))
    assert model.n_distinct == 2 * (400 * 90 + 5) + 1 > 1 << 16
    test_df = corpus.documents(
        spark, corpus.make_documents(["a1 a1 a7x1 a2 a2", "a1 a1 b7x1 a2 a2"])
    )
    monolingual, mixed_language = (
        language_model.score(test_df, model).orderBy("doc_id").collect()
    )
    assert monolingual.base_score == pytest.approx(mixed_language.base_score)
    assert monolingual.score > mixed_language.score + 0.3


def test_batched_training_matches_full_vocabulary_baum_welch(spark, monkeypatch):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *(corpus.generate_text(n, 40, 30 + 20 * n) for n in range(30)),
    ]
    train_df = corpus.documents(spark, corpus.make_documents(texts)).repartition(5)
    words, chain = build_full_chain(
        language_model.fit(train_df, states=3, iterations=0)
    )
    token_ids = [[words.index(token) for token in tokenize(text)] for text in texts]
    sequences = Sequences(
        np.concatenate(token_ids), np.array([len(ids) for ids in token_ids])
    )
    for _ in range(2):
        starts, transitions, emissions = np.split(
            chain.expected_counts(sequences), [1, 4]
        )
        occupancy = emissions.sum(axis=0) + 0.5
        starts = starts[0] + 0.5
        transitions = transitions + 0.5
        emissions = emissions + 0.5 * occupancy / occupancy.sum()
        transitions /= transitions.sum(axis=1, keepdims=True)
        chain = Chain(
            starts / starts.sum(), transitions, emissions / emissions.sum(axis=0)
        )

    monkeypatch.setattr(term_vectors, "_WAVE_BYTES", 4000)
    model = language_model.fit(train_df, states=3, iterations=2)
    assert build_full_chain(model)[1].emissions == pytest.approx(
        chain.emissions, rel=1e-9
    )
    scores = [
        row.score
        for row in language_model.score(train_df, model).sort("doc_id").collect()
    ]
    assert scores == pytest.approx(
        sequences.sum_each(np.log10(chain.forward(sequences)[1]))
    )


def test_empty_training_set_gives_every_text_probability_one(spark):
    model = language_model.fit(corpus.documents(spark, []), iterations=1)
    assert language_model.score(corpus.documents(spark, []), model).collect() == []
    scored_df = language_model.score(
        corpus.documents(spark, corpus.make_documents(["a b"])), model
    )
    assert_same_rows(
        scored_df,
        [{"doc_id": 0, "n_tokens": 3, "n_known": 0, "base_score": 0.0, "score": 0.0}],
    )


def test_grouped_apply_does_not_shuffle_texts_or_terms(spark):
    docs_df = corpus.documents(
        spark,
        corpus.make_documents([corpus.generate_text(n, 40, 60) for n in range(30)]),
    )
    grouped = term_vectors.GroupedTexts.for_many_passes(
        docs_df.repartition(5), language_model._tokens
    )
    (ids_df,) = grouped.apply(
        lambda rows, _: rows.select(["doc_id"]), "doc_id long", grouped.terms, 1
    )
    plan = ids_df._jdf.queryExecution().executedPlan().toString()
    # Expect two shuffles: one partitions slots by shard, the other partitions vectors by group.
    assert (
        plan.count("Exchange") == 2
        and "Bucketed: true" in plan
        and "terms:binary" not in plan
    )
    assert sorted(row.doc_id for row in ids_df.collect()) == list(range(30))
