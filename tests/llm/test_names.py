"""Test that person names are detected from corpus word statistics and replaced in full.

All people in these tests are fictional.
"""

import random
import re
from collections import Counter

import pytest

from ledgerwood.llm.pii.entities import GIVEN_NAMES
from ledgerwood.llm.pii.names import CAPITALS_PER_LOWER
from ledgerwood.llm.pii.replacement import pseudonymize
from tests.llm import corpus
from tests.support.tables import read_rows

# Words in angle brackets should be replaced; all others should be unchanged.
ANNOTATED_TEXTS = [
    "Dr. <Kevin> <Brown> said so. <Brown> left.",
    "<John> <Fitzgerald> <Kennedy> met <Priya> <Sharma> and <JOHN> <SMITH>.",
    "<Mary> O'<Brien> wrote to <Peter> van <Dijk> and <Tobias> J. <Wren>.",
    "<Anna> <Quill> met Sophie.",
    "Mrs. <Jessica> <Taylor> and Mr. <Mark> <Stone> came.",
    "<Mark> <Field> and <Hope> <Green> left a mark on the brown stone in the green field of hope.",
    "<Иван> <Петров> и <Сергей> <Ильин> ждут. Нет <Ивана> <Петрова> и <Сергея> <Ильина>.",
    "Green Field is a place under the Imaginary Charter, THEY SHOUTED. Bang Bang Bang.",
    " ".join(f"{name}." for name in GIVEN_NAMES["Latin", "female"][::2]),
]
TEXTS = [re.sub("[<>]", "", text) for text in ANNOTATED_TEXTS]


def changes(before: str, after: str) -> list[tuple[str, str]]:
    token_pairs = zip(
        *(re.split(r"(\w+)", text) for text in (before, after)), strict=True
    )
    return [(old, new) for old, new in token_pairs if old != new]


def rewrite_texts(spark, texts: list[str], **options) -> list[str]:
    result_df = pseudonymize(
        corpus.documents(spark, corpus.make_documents(texts)), "k", **options
    )
    return [row.text for row in result_df.orderBy("doc_id").collect()]


@pytest.fixture(scope="module")
def changed(spark):
    names_df = spark.createDataFrame(
        [("Hope", "female"), (None, None)], "name string, gender string"
    )
    return list(map(changes, TEXTS, rewrite_texts(spark, TEXTS, names=names_df)))


@pytest.fixture(scope="module")
def new(changed):
    return dict(pair for pairs in changed for pair in pairs)


def test_replaces_full_names_and_preserves_other_words(changed):
    for text, pairs in zip(ANNOTATED_TEXTS, changed):
        assert [old for old, _ in pairs] == re.findall(r"<(\w+)>", text)


def test_surrogates_are_consistent_unique_and_absent_from_input(changed, new):
    assert all(new[old] == surrogate for pairs in changed for old, surrogate in pairs)
    assert len(set(new.values())) == len(new)
    assert set(new.values()).isdisjoint(re.findall(r"\w+", " ".join(TEXTS)))


def test_preserves_gender_case_and_declension(new):
    for female_name in ("Jessica", "Hope", "Anna"):
        assert new[female_name] in GIVEN_NAMES["Latin", "female"] or new[
            female_name
        ].endswith("a")
    assert new["Mark"] in GIVEN_NAMES["Latin", "male"]
    assert new["JOHN"] == new["John"].upper() and new["SMITH"].isupper()
    for name, inflected in (
        ("Иван", "Ивана"),
        ("Петров", "Петрова"),
        ("Сергей", "Сергея"),
    ):
        assert new[inflected] == new[name] + "а"


def test_detection_of_unlisted_names_matches_word_count_reference(spark, datasets):
    rng = random.Random(1)
    texts = []
    injected_names = []
    for seed, doc in enumerate(read_rows(datasets["sample"], "documents")):
        words = re.findall(r"\b[^\W\d_]+\b", doc["text"].lower())
        name = [
            f"{word.title()}el"
            for word in corpus.generate_text(seed, 2, vocabulary=10**6).split()
        ]
        position = rng.randrange(len(words) + 1)
        texts.append(" ".join([*words[:position], *name, *words[position:]]))
        injected_names.append((words[position - 1 : position], *name))
    counts = Counter(" ".join(texts).split())
    expected = [
        (
            [given, surname]
            if preceding != ["the"]
            and counts[given] >= CAPITALS_PER_LOWER * counts[given.lower()]
            else []
        )
        for preceding, given, surname in injected_names
    ]
    detected = [
        [old for old, _ in pairs]
        for pairs in map(changes, texts, rewrite_texts(spark, texts))
    ]
    assert detected == expected
    assert sum(map(bool, detected)) >= 0.9 * len(injected_names)
