"""Tests for matching captures against URL lists as of their fetch date. All URLs are synthetic."""

import random
from datetime import date, timedelta

from ledgerwood.llm.url_lists import (
    ACTIONS,
    flag_blocked_captures,
    build_validity_intervals,
)
from tests.llm import corpus
from tests.support.tables import collect_rows

ENTRIES_SCHEMA = (
    "list_name string, pattern string, action string, listed_at date, expires_at date"
)
CAPTURES_SCHEMA = "capture long, url string, fetched_at date"


def day(number: int | None) -> date | None:
    return None if number is None else date(2024, 1, 1) + timedelta(number)


def make_entries_df(spark, rows):
    return spark.createDataFrame(
        [(*row[:3], *map(day, row[3:])) for row in rows], ENTRIES_SCHEMA
    )


def make_captures_df(spark, rows):
    return spark.createDataFrame(
        [(n, url, day(fetch_day)) for n, (url, fetch_day) in enumerate(rows)],
        CAPTURES_SCHEMA,
    )


def test_builds_validity_intervals_from_entries(spark):
    changelog = [
        ("spam", "A.example.", "block", 1, None),
        ("spam", "https://a.example/", "remove", 5, None),
        ("spam", "a.example", "allow", 7, None),
        ("spam", "a.example", "block", 7, 8),
        ("spam", "a.example", "block", 7, 9),
        ("spam", "a.example", "allow", 20, None),
        (None, "a.example", "block", 3, None),
        (None, "a.example", "block", 3, None),
        ("spam", "b.example", "block", 4, 4),
        *(("spam", "a.example", action, 2, None) for action in (None, "ban")),
        *(("spam", pattern, "block", 2, None) for pattern in (None, "", "/path")),
        ("spam", "c.example", "block", None, None),
    ]
    assert set(
        map(
            tuple, build_validity_intervals(make_entries_df(spark, changelog)).collect()
        )
    ) == {
        ("spam", "a.example", "block", day(1), day(5)),
        ("spam", "a.example", "block", day(7), day(9)),
        ("spam", "a.example", "allow", day(20), None),
        (None, "a.example", "block", day(3), None),
    }


def test_interval_boundaries_url_variants_and_invalid_rows(spark):
    changelog = [
        ("spam", "a.example", "block", 10, None),
        ("spam", "a.example", "remove", 20, None),
        (None, "a.example/docs", "allow", 15, None),
    ]
    cases = [
        *(
            ("http://a.example", fetch_day, 10 <= fetch_day < 20)
            for fetch_day in (9, 10, 10, 19, 20)
        ),
        (" HTTPS://user:word@WWW.A.Example.:8080/x?y#z", 12, True),
        ("a.example/docs/1", 14, True),
        ("a.example/docs/1", 15, False),
        ("a.example/docs2", 15, True),
        ("http://" + "x." * 5000 + "a.example" + "/y" * 50_000, 12, True),
        *(
            (url, 12, False)
            for url in ("http://nota.example", "http://a.example.org", None, "")
        ),
        *(
            (f"http://{url}", 12, False)
            for url in ("a.example@b.example", "b.example?a.example")
        ),
        ("http://a.example", None, False),
    ]
    captures_df = corpus.with_clashing_columns(
        make_captures_df(spark, [case[:2] for case in cases])
    )
    entries_df = make_entries_df(spark, changelog).drop("expires_at")
    results = collect_rows(
        flag_blocked_captures(captures_df, entries_df).orderBy("capture")
    )
    assert [row["blocked"] for row in results] == [case[2] for case in cases]
    corpus.assert_clashing_columns_kept(results)


def test_urls_are_normalized_before_matching_block_and_allow_rules(spark):
    blocked_patterns = [
        "a.example/bad",
        "a.example/page?id=7&x=%41",
        "b.example",
        "xn--bcher-kva.example",
    ]
    changelog = [
        ("spam", pattern, "block", 0, None)
        for pattern in [*blocked_patterns, "пример.example/путь"]
    ]
    changelog += [("spam", "b.example/ok", "allow", 0, None)]
    cases = {
        "a.example/%62ad": True,
        "a.example/x/../bad": True,
        "a.example/1/2/3/4/../../%2e%2E/./../../bad/": True,
        "a.example/bad/../good": False,
        "a.example/bad%2F": False,
        "a.example/%zz": False,
        "b.example/ok/../evil": True,
        "b.example/ok/./fine": False,
        "https://BÜCHER。example": True,
        "xn--e1afmkfd.example/%D0%BF%D1%83%D1%82%D1%8C": True,
        "a.example/page?x=A&id=7#top": True,
        "a.example/page?id=8&x=A": False,
        "a.example/page/sub?id=7&x=A": False,
        "a.example/page": False,
    }
    captures_df = make_captures_df(spark, [(url, 1) for url in cases])
    flagged_df = flag_blocked_captures(captures_df, make_entries_df(spark, changelog))
    assert dict(flagged_df.select("url", "blocked").collect()) == cases


def test_skewed_host_matches_changelog_replay(spark):
    rng = random.Random(1)
    patterns = [
        "a.example",
        "a.example/p",
        "a.example/p/q",
        "w.a.example",
        "w.a.example/p",
    ]
    changelog = [
        (
            *map(rng.choice, ("xy", patterns, ACTIONS)),
            listed_day,
            rng.choice([999, listed_day + 9]),
        )
        for listed_day in rng.choices(range(300), k=400)
    ]
    captures = [
        (f"{rng.choice(patterns)}/{n}", rng.randrange(300)) for n in range(3000)
    ]

    def is_blocked(url: str, fetch_day: int) -> bool:
        state = {}
        for list_name, pattern, action, listed_day, expiry_day in sorted(
            changelog, key=lambda entry: (entry[3], ACTIONS.index(entry[2]), entry[4])
        ):
            if listed_day <= fetch_day and f"{pattern}/" in url:
                state[list_name, pattern] = (
                    action if fetch_day < expiry_day else "remove"
                )
        active_rules = [
            (patterns.index(key[1]), rule_action)
            for key, rule_action in state.items()
            if rule_action != "remove"
        ]
        return max(active_rules, default=(0, None))[1] == "block"

    flagged_df = flag_blocked_captures(
        make_captures_df(spark, captures), make_entries_df(spark, changelog)
    ).orderBy("capture")
    assert [row.blocked for row in flagged_df.collect()] == [
        is_blocked(*capture) for capture in captures
    ]


def test_empty_tables(spark):
    captures_df = make_captures_df(spark, [("a.example", 1)])
    (row,) = flag_blocked_captures(captures_df, make_entries_df(spark, [])).collect()
    assert (row.blocked, row.entry) == (False, None)
    entries_df = make_entries_df(spark, [("spam", "a.example", "block", 0, None)])
    assert (
        flag_blocked_captures(make_captures_df(spark, []), entries_df).collect() == []
    )
