"""Quality filters with adaptive thresholds per language and source.

Signal distributions vary by group: German has long words, and a code forum has many symbols. Each
signal is therefore sketched per language and source, and a document is rejected if it falls far
outside its group's interquartile range (IQR). The quantile sketches count values in logarithmic
buckets (DDSketch; Masson, Rim and Lee, 2019). They can be merged across partitions, groups and runs
by summing counts, and the result does not depend on the merge order.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    expr,
    get,
    greatest,
    lag,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerwood.llm.columns import (
    ROW_COLUMN,
    WORD_PATTERN,
    bind_once,
    pack_columns,
    text_or_empty,
    unpack_columns,
)
from ledgerwood.llm.staging import stage
from ledgerwood.operators.joins import skew_join, union_all

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
PRIOR_DOCUMENTS = 30

_REPEAT_WINDOW = 5
# Ratio between consecutive bucket widths. Keeps the relative error of a quantile within 1%.
_BUCKET_GROWTH = 1.02


@dataclass(frozen=True)
class QualitySignal:
    """A non-negative SQL expression over document metrics, where high values mean low quality.

    ``min_spread`` is a lower bound on the IQR. Without it, any small deviation would be an outlier
    in a group where nearly all documents have the same value.
    """

    name: str
    expression: str
    min_spread: float
    low_is_bad: bool = False


SIGNALS = (
    QualitySignal(
        "word_length", "word_chars / n_words", min_spread=0.5, low_is_bad=True
    ),
    QualitySignal("symbols", "n_symbols / n_words", min_spread=0.03),
    QualitySignal("capitals", "n_capitals / word_chars", min_spread=0.05),
    QualitySignal("duplicate_lines", "n_dup_lines / n_lines", min_spread=0.1),
    QualitySignal("repeated_words", "n_repeat_words / n_words", min_spread=0.05),
    QualitySignal("stutter", "n_stutters / n_words", min_spread=0.1),
)


def evaluate_quality(
    docs: DataFrame,
    signals: Sequence[QualitySignal] = SIGNALS,
    reach: float = 3,
    prior_size: int = PRIOR_DOCUMENTS,
) -> DataFrame:
    """Compute quality metrics, learn thresholds from all documents and apply them.

    Adds the columns from ``compute_quality_metrics`` and ``apply_thresholds``. All rows are
    returned, and duplicate rows are counted separately. Null text has no words and fails; a null
    ``lang`` or ``source`` is treated as a regular group. Long texts are not truncated, and empty
    input gives empty output.
    """
    return evaluate_quality_from_metrics(
        compute_quality_metrics(docs), signals, reach, prior_size
    )


def evaluate_quality_from_metrics(
    metrics: DataFrame,
    signals: Sequence[QualitySignal] = SIGNALS,
    reach: float = 3,
    prior_size: int = PRIOR_DOCUMENTS,
) -> DataFrame:
    """Like ``evaluate_quality``, but takes the output of ``compute_quality_metrics``.

    The input is staged, so drop any unneeded columns first.
    """
    metrics = stage(metrics)
    thresholds = learn_thresholds(
        stage(sketch(metrics, signals)), signals, reach, prior_size
    )
    return apply_thresholds(metrics, thresholds, signals)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the counts used by the quality signals, and the ``base_failed`` flag.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_capitals``, ``n_lines`` (lines
    containing a word), ``n_dup_lines`` (duplicates of an earlier line), ``n_stutters`` (words equal
    to the previous word) and ``n_repeat_words`` (words in a repeated 5-gram). A document fails the
    base rules if it has fewer than ten words or more than 20% of them are in repeated 5-grams.
    """
    text = col("text")
    tokenized = pack_columns(docs, text=text_or_empty()).withColumns(
        {
            "words": regexp_extract_all(text, lit(WORD_PATTERN), 0),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        }
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_capitals": length(regexp_replace(text, r"\P{Lu}+", "")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_stutters": bind_once(col("words"), _count_consecutive_repeats),
        "n_repeat_words": bind_once(col("words"), _count_repeated_ngram_words),
    }
    metrics = unpack_columns(
        tokenized, **{name: count.cast("long") for name, count in counts.items()}
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return metrics.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def sketch(metrics: DataFrame, signals: Sequence[QualitySignal] = SIGNALS) -> DataFrame:
    """Count ``documents`` per ``lang``, ``source``, ``signal`` and ``bucket`` (null for value 0).

    Documents that fail the base rules are excluded. To merge sketches, take their union.
    """
    values = metrics.filter("NOT base_failed").select(
        "lang", "source", explode(_build_signal_map(signals)).alias("signal", "value")
    )
    bucket = ceil(F.log("value") / log(_BUCKET_GROWTH)).alias("bucket")
    buckets = values.filter("value IS NOT NULL").groupBy(
        "lang", "source", "signal", bucket
    )
    return buckets.agg(F.count("*").alias("documents"))


def learn_thresholds(
    sketches: DataFrame,
    signals: Sequence[QualitySignal] = SIGNALS,
    reach: float = 3,
    prior_size: int = PRIOR_DOCUMENTS,
) -> DataFrame:
    """Compute the ``lowest`` and ``highest`` passing value per ``lang``, ``source`` and ``signal``.

    The bounds lie ``reach`` IQRs outside the quartiles ``q1`` and ``q3``. Each group's sketch is
    first smoothed with ``prior_size`` pseudo-counts from its language's distribution, and each
    language's sketch with the same number from the corpus. This stops an outlier from setting the
    bounds of a small group and has little effect on large groups. ``weight`` is the fraction of the
    smoothed sketch that comes from the group's own ``documents``.
    """
    scopes = [["signal"], ["signal", "lang"], ["signal", "lang", "source"]]
    merged = _merge_sketches(sketches.withColumn("scope", struct("signal")))
    for parent_keys, keys in pairwise(scopes):
        observed = sketches.withColumns(
            {"scope": struct(*keys), "wider": struct(*parent_keys)}
        )
        priors = _scale_sketches(merged, prior_size).withColumnRenamed("scope", "wider")
        pseudo_counts = skew_join(
            observed.select("scope", "wider").distinct(), priors, "wider"
        )
        merged = _merge_sketches(union_all([observed, pseudo_counts]))
    observed_exprs = [
        f"documents - {prior_size} AS documents",
        f"(documents - {prior_size}) / documents AS weight",
    ]
    quartiles = _compute_quartiles(merged).selectExpr(
        "scope.*", "q1", "q3", *observed_exprs
    )
    min_spreads = create_map(
        *(lit(x) for s in signals for x in (s.name, float(s.min_spread)))
    )
    margin = reach * greatest(col("q3") - col("q1"), min_spreads[col("signal")])
    is_two_sided = col("signal").isin(
        [signal.name for signal in signals if signal.low_is_bad]
    )
    return quartiles.withColumns(
        {
            "lowest": when(is_two_sided, col("q1") - margin).otherwise(0.0),
            "highest": col("q3") + margin,
        }
    ).drop("levels")


def apply_thresholds(
    metrics: DataFrame,
    thresholds: DataFrame,
    signals: Sequence[QualitySignal] = SIGNALS,
) -> DataFrame:
    """Add ``rejected_by`` (the out-of-bounds signals), ``kept`` and ``own_weight``.

    ``kept`` is true if the document passes the base rules and all signals are within bounds.
    ``own_weight`` is the weight of the document's own group in the thresholds. If a group has no
    thresholds, only the base rules apply.
    """
    group_key = struct("lang", "source")
    group_bounds = thresholds.groupBy(group_key.alias("group")).agg(
        sort_array(collect_list(struct("signal", "lowest", "highest"))).alias("fences"),
        F.max("weight").alias("own_weight"),
    )
    rows = pack_columns(metrics, group=group_key, values=_build_signal_map(signals))
    joined = skew_join(rows, stage(group_bounds), "group", "left")
    violations = F.filter(
        "fences",
        lambda bounds: ~col("values")[bounds.signal].between(
            bounds.lowest, bounds.highest
        ),
    )
    rejected_by = coalesce(violations["signal"], array())
    passes_checks = ~col(ROW_COLUMN)["base_failed"] & (size(rejected_by) == 0)
    return unpack_columns(
        joined, "own_weight", rejected_by=rejected_by, kept=passes_checks
    )


def _build_signal_map(signals: Sequence[QualitySignal]) -> Column:
    pairs = ((lit(s.name), expr(s.expression).cast("double")) for s in signals)
    return when(
        col("n_words") > 0, create_map(*(column for pair in pairs for column in pair))
    )


def _merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches per ``scope`` and add the cumulative ``share`` of documents at each bucket.

    A merged sketch has at most a few thousand buckets, regardless of the document count.
    """
    scope_window = Window.partitionBy("scope")
    cumulative_share = F.sum("documents").over(scope_window.orderBy("bucket")) / F.sum(
        "documents"
    ).over(scope_window)
    bucket_counts = sketches.groupBy("scope", "bucket").agg(
        F.sum("documents").alias("documents")
    )
    return bucket_counts.withColumn("share", cumulative_share)


def _scale_sketches(sketches: DataFrame, target_count: int) -> DataFrame:
    """Scale each merged sketch to a total of ``target_count`` documents."""
    running_total = F.round(col("share") * target_count).cast("long")
    previous_total = lag(running_total, default=0).over(
        Window.partitionBy("scope").orderBy("bucket")
    )
    scaled = sketches.select(
        "scope", "bucket", (running_total - previous_total).alias("documents")
    )
    return scaled.filter("documents > 0")


def _compute_quartiles(sketches: DataFrame) -> DataFrame:
    bucket_value = 2 * F.pow(_BUCKET_GROWTH, "bucket") / (1 + _BUCKET_GROWTH)
    return (
        sketches.withColumn("value", coalesce(bucket_value, lit(0.0)))
        .groupBy("scope")
        .agg(
            F.sum("documents").alias("documents"),
            expr("min(value) FILTER (WHERE share >= 0.25) AS q1"),
            expr("min(value) FILTER (WHERE share >= 0.75) AS q3"),
        )
    )


def _count_consecutive_repeats(words: Column) -> Column:
    return size(F.filter(words, lambda word, i: word == get(words, i - 1)))


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram. A hash check short-circuits most texts."""
    starts = sequence(lit(1), size(words) - _REPEAT_WINDOW + 1)

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, _REPEAT_WINDOW)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        return F.filter(
            sorted_ngrams,
            lambda ngram, i: (ngram.window == get(sorted_ngrams, i - 1).window)
            | (ngram.window == get(sorted_ngrams, i + 1).window),
        )["start"]

    def count_covered_words(sorted_starts: Column) -> Column:
        increments = transform(
            sorted_starts,
            lambda start, i: least(
                start - get(sorted_starts, i - 1), lit(_REPEAT_WINDOW)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def build_ngram_struct(start: Column) -> Column:
        return struct(
            array_join(get_ngram(start), " ").alias("window"), start.alias("start")
        )

    hashes = transform(starts, lambda start: xxhash64(get_ngram(start)))
    ngrams = transform(starts, build_ngram_struct)
    return (
        when(size(words) <= _REPEAT_WINDOW, 0)
        .when(size(array_distinct(hashes)) == size(words) - _REPEAT_WINDOW + 1, 0)
        .otherwise(
            bind_once(
                sort_array(bind_once(sort_array(ngrams), find_duplicate_starts)),
                count_covered_words,
            )
        )
    )
