"""Runnable jobs that read tables from a data directory and produce one report per operator."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from ledgerwood.llm import byte_pairs, language_model, quality
from ledgerwood.llm.columns import text_bytes
from ledgerwood.llm.decontamination import find_contamination
from ledgerwood.llm.hard_negatives import mine_hard_negatives
from ledgerwood.llm.mixing import assign_round_robin_weights, mix_sources
from ledgerwood.llm.pii.replacement import pseudonymize
from ledgerwood.llm.repair import repair_conversations, build_repair_report
from ledgerwood.llm.simhash import find_near_duplicate_groups
from ledgerwood.llm.substring_dedup import remove_duplicate_substrings
from ledgerwood.llm.token_counts import count_tokens


def _read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text", *columns
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, reach: float = 3.0
) -> DataFrame:
    """Evaluate each document against quality filters adapted to its language and source.

    Returns one row per document with its metrics, base-rule failure flag and rejection reasons.
    """
    metrics = quality.compute_quality_metrics(
        _read_documents(spark, data_dir, "lang", "source")
    ).drop("text")
    return quality.evaluate_quality_from_metrics(metrics, reach=reach).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("rejected_by", ",").alias("rejected_by"),
        "own_weight",
    )


def source_mix(
    spark: SparkSession, data_dir: str, share: float = 1.0, seed: int = 0
) -> DataFrame:
    """Report the words each document contributes to a mix with round-robin source weights 1, 2, 3.

    Returns one row per document with its source's size and target. Copies are capped at three.
    """
    docs = _read_documents(spark, data_dir, "source")
    mixed = mix_sources(docs, assign_round_robin_weights(docs), share, seed=seed)
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "inclusion"
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    limit: int = 4096,
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context limit.

    The tokenizer defaults to ``$TOKENIZER_DIR/piece_bpe_32k.model``.
    """
    path = tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = count_tokens(_read_documents(spark, data_dir), path)
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = 400
) -> DataFrame:
    """Report the effect of removing every substring that is duplicated in the corpus.

    Returns each document's byte size, removed byte and span counts, and remaining text's hash.
    """
    deduplicated = remove_duplicate_substrings(
        _read_documents(spark, data_dir), min_bytes
    )
    n_bytes = length(text_bytes()).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words, max_distance
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def language_model_scores(
    spark: SparkSession, data_dir: str, states: int = 8, iterations: int = 5
) -> DataFrame:
    """Compute each document's log10 probability under a hidden Markov model and a unigram baseline.

    Both models are trained on about 80% of the documents; the rest are flagged as held out.
    """
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    docs = _read_documents(spark, data_dir)
    model = language_model.fit(
        docs.filter(~held_out), states=states, iterations=iterations
    )
    return language_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, window: int = 13
) -> DataFrame:
    """Count the words in each document that overlap a passage in the ``benchmark`` table.

    Includes a hash of the matched item ids. Documents with at least 5% overlap are contaminated.
    """
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_contamination(
        _read_documents(spark, data_dir), benchmark, window
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII with surrogates and report each document's replacement count and PII types."""
    return pseudonymize(_read_documents(spark, data_dir)).select(
        "doc_id",
        "text",
        size("surrogates").cast("long").alias("n_replaced"),
        array_join(sort_array(array_distinct("surrogates.kind")), ",").alias("kinds"),
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, hashing the ids and the decoded text.

    The rank file defaults to ``$TOKENIZER_DIR/byte_bpe_50k.tiktoken``.
    """
    path = rank_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    serialized_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return byte_pairs.round_trip(_read_documents(spark, data_dir), path).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def hard_negatives(
    spark: SparkSession, data_dir: str, anchor_every: int = 50
) -> DataFrame:
    """Mine (anchor, positive, hard negative) training triplets from the ``embeddings`` table.

    The anchors are the rows whose id is a multiple of ``anchor_every``.
    """
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return mine_hard_negatives(embeddings, col("vec_id") % anchor_every == 0)


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the errors and minimum-cost repair for each conversation in ``conversations``."""
    turns = spark.read.parquet(f"{data_dir}/conversations.parquet")
    return build_repair_report(repair_conversations(turns))
