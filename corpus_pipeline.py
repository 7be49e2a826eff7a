"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages but the last preserve the input columns.
No stage truncates long texts, and empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, when

from ledgerwood.llm.columns import ROW_COLUMN, pack_columns, unpack_columns
from ledgerwood.llm.decontamination import find_contamination
from ledgerwood.llm.mixing import assign_round_robin_weights, expand_copies, mix_sources
from ledgerwood.llm.pii.replacement import pseudonymize
from ledgerwood.llm.quality import evaluate_quality
from ledgerwood.llm.simhash import drop_near_duplicates
from ledgerwood.llm.staging import stage_result
from ledgerwood.session import build_session


def _select_operator_inputs(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select ``text`` and the required columns, packing the rest to avoid name collisions."""
    packed = pack_columns(
        docs, **{name: col(name) for name in ("text", *required_cols)}
    )
    return packed.withColumn(ROW_COLUMN, col(ROW_COLUMN).withField("text", lit("")))


def _unique_column_name(name: str, docs: DataFrame) -> str:
    return (
        _unique_column_name(f"mix_{name}", docs)
        if name in map(str.lower, docs.columns)
        else name
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or are outliers within their group.

    Null and empty texts fail the base rules. Duplicates are each counted and get the same result.
    """
    return unpack_columns(
        evaluate_quality(_select_operator_inputs(docs, "lang", "source")).filter(
            "kept"
        ),
        "text",
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each group of exact and near duplicates.

    Null and blank texts form a single group. Identical rows are also deduplicated.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with 5% or more of their words in benchmark passages.

    All other rows pass through unchanged, including null texts, empty texts and duplicates.
    """
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return unpack_columns(
        find_contamination(_select_operator_inputs(docs), benchmark).filter(
            "NOT contaminated"
        ),
        "text",
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogates and recompute ``n_chars``, if present, for modified texts.

    All rows are kept, including null texts, empty texts and duplicates.
    """
    pseudonymized = pseudonymize(_select_operator_inputs(docs, "doc_id"))
    if "n_chars" not in docs.columns:
        return unpack_columns(pseudonymized, "text")
    n_chars = when(size("surrogates") > 0, length("text")).otherwise(
        col(ROW_COLUMN)["n_chars"]
    )
    return unpack_columns(pseudonymized, "text", n_chars=n_chars)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources using round-robin weights of 1, 2 and 3.

    Returns one row per sampled ``copy``, with its ``size`` in words. A new column is prefixed with
    ``mix_`` if its name already exists. Null and empty texts are never sampled, and duplicate rows
    are sampled individually.
    """
    mixed = mix_sources(
        _select_operator_inputs(docs, "doc_id", "source"),
        assign_round_robin_weights(docs),
    )
    new_columns = {
        _unique_column_name(name, docs): col(name) for name in ("size", "copy")
    }
    return unpack_columns(expand_copies(mixed), "text", **new_columns)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_surrogates", replace_personal_data),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    Each intermediate output is deleted once the next is written, so scratch space does not grow
    with the number of stages.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return spark.read.parquet(f"{sf_dir}/documents.parquet")
        _, stage_fn = STAGES[num_stages - 1]
        return stage_result(lambda: stage_fn(spark, run_stages(num_stages - 1), sf_dir))

    return run_stages(len(STAGES))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out_dir", help="a new folder for the mix")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.out_dir)
