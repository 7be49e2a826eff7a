"""Distinguish person names from other capitalized words using corpus-wide statistics.

A candidate is a run of capitalized words, optionally preceded by a title. A word is name-like if it
rarely appears in lowercase in the corpus, or if it is known: either in a name list or seen after a
title often enough. A name starts at the first name-like word. It includes later name-like words and
the word following each, which catches surnames such as Brown or Taylor.

Capitalization is not evidence for a word that is all uppercase, is repeated consecutively, or
starts a sentence before a listed given name. A run following "the" is assumed not to be a person.
In these contexts, only known words are name-like.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_max,
    col,
    count_if,
    create_map,
    explode,
    expr,
    lag,
    lead,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    str_to_map,
    transform,
    xxhash64,
)

from ledgerwood.llm.pii.entities import GIVEN_NAMES, NAME_WORD, TITLES, lemmatize
from ledgerwood.operators.joins import skew_join, union_all

# Minimum ratio of capitalized to lowercase occurrences for a word to count as a proper noun.
CAPITALS_PER_LOWER = 4
# Each distinct name in which a word follows a title offsets this many lowercase occurrences.
LOWER_PER_TITLE = 100


def explode_name_words(runs: DataFrame) -> DataFrame:
    """Return one row per word of each distinct ``run``, with its context features."""
    run = col("run")
    gender_by_title = create_map(*(lit(x) for pair in TITLES.items() for x in pair))
    tokens = regexp_extract_all(run, lit(NAME_WORD), 0)
    titles = array_intersect(tokens, lit(list(TITLES)))
    parsed = (
        runs.select("run")
        .distinct()
        .select(
            xxhash64(run).alias("run_id"),
            run.rlike("^[Tt]he ").alias("is_thing"),
            (~run.startswith(" ")).alias("opens_sentence"),
            (size(titles) > 0).alias("has_title"),
            array_max(transform(titles, lambda title: gender_by_title[title])).alias(
                "addressed_as"
            ),
            F.filter(tokens, lambda word: ~word.isin(*TITLES)).alias("words"),
        )
    )
    # Explode in a separate select to avoid re-evaluating the expressions above for every word.
    parsed = parsed.select("*", posexplode("words").alias("place", "word")).drop(
        "words"
    )
    run_window = Window.partitionBy("run_id").orderBy("place")
    word = col("word")
    prev_word = lag(word).over(run_window)
    next_word = lead(word).over(run_window)
    return parsed.withColumns(
        {
            "lemma": lemmatize(word),
            "is_last": next_word.isNull(),
            "is_echo": word.eqNullSafe(prev_word) | word.eqNullSafe(next_word),
        }
    )


def learn_lexicon(
    texts: DataFrame, words: DataFrame, names: DataFrame | None
) -> DataFrame:
    """Build a lexicon with one row per ``lemma`` found in a candidate run or a name list.

    Each row includes the ``proper``, ``known`` and ``in_use`` flags, a ``kind`` and a ``gender``.
    """
    listed_names = ",".join(
        f"{name}:{gender}"
        for (_, gender), group in GIVEN_NAMES.items()
        for name in group
    )
    listed_names = texts.sparkSession.range(1).select(
        explode(str_to_map(lit(listed_names)))
    )
    listed_names = listed_names.toDF("name", "gender")
    if names is not None:
        listed_names = listed_names.union(names.select("name", "gender"))
    tokens = texts.select(
        explode(regexp_extract_all("text", lit(r"\p{L}+"), 0)).alias("word")
    )
    evidence = [
        listed_names.withColumns(
            {"lemma": lemmatize(col("name")), "listed": lit(True)}
        ),
        tokens.groupBy("word").count().withColumn("lemma", lemmatize(col("word"))),
        words.selectExpr(
            "lemma",
            "has_title AND place = 0 AS titled",
            "IF(is_last, -1, INT(place = 0)) AS leads",
            "IF(place = 0, decode(addressed_as, 'female', 1, 'male', -1), 0) AS feminine",
        ),
    ]
    lemma_stats = (
        union_all(evidence)
        .groupBy("lemma")
        .agg(
            expr("nvl(sum(count) FILTER (WHERE word = lower(word)), 0) AS lower"),
            expr("nvl(sum(count) FILTER (WHERE word <> lower(word)), 0) AS capitals"),
            expr("any(listed) IS TRUE AS listed"),
            count_if("titled").alias("titles"),
            F.min("gender").alias("gender"),
            *(F.sum(vote_col).alias(vote_col) for vote_col in ("leads", "feminine")),
        )
    )
    return lemma_stats.filter("listed OR leads IS NOT NULL").selectExpr(
        "lemma",
        f"capitals >= {CAPITALS_PER_LOWER} * lower AS proper",
        f"listed OR {LOWER_PER_TITLE} * titles > lower AS known",
        "gender IS NOT NULL AS listed_as_given",
        "capitals > 0 AS in_use",
        "IF(IF(listed, gender IS NOT NULL, leads > 0), 'given_name', 'surname') AS kind",
        "coalesce(gender, decode(signum(feminine), 1, 'female', -1, 'male')) AS gender",
    )


def filter_name_words(words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return the ``run_id`` and ``lemma`` of each word that is part of a person name."""
    over_run = "OVER (PARTITION BY run_id ORDER BY place)"
    may_be_sentence_opener = (
        f"opens_sentence AND place = 0 AND lead(listed_as_given) {over_run} IS TRUE"
    )
    case_is_informative = (
        f"NOT (word = upper(word) OR is_echo OR is_thing OR {may_be_sentence_opener})"
    )
    flagged_words = skew_join(words, lexicon, "lemma").selectExpr(
        "*",
        f"known OR has_title AND place = 0 OR proper AND {case_is_informative} AS namelike",
    )
    has_name_context = f"NOT is_last OR has_title OR count_if(namelike) {over_run} > 1"
    is_name = f"lag(namelike) {over_run} OR namelike AND ({has_name_context} OR known AND kind = 'surname')"
    return (
        flagged_words.withColumn("is_name", expr(is_name))
        .filter("is_name")
        .select("run_id", "lemma")
    )
