"""Test tree operations on a small tree against manually calculated results."""

from decimal import Decimal

import pytest

from ledgerwood.operators.trees import (
    budgets,
    funding,
    inserts,
    reshaping,
    splits,
    structure,
)
from ledgerwood.operators.trees.forest import Forest
from tests.support.tables import make_df

BUDGETS = {
    "1": 290,
    "1.1": 40,
    "1.1.1": 20,
    "1.1.1.1": 10,
    "1.1.1.2": 10,
    "1.1.2": 20,
    "1.1.2.1": 10,
    "1.1.2.2": 10,
    "1.2": 130,
    "1.2.1": 10,
    "1.2.2": 10,
    "1.2.3": 10,
    "1.9": 10,
    "1.9.1": 10,
    "1.10": 10,
}
CODES = list(BUDGETS)


@pytest.fixture(scope="module")
def forest(spark):
    activities = [
        {
            "m_id": i,
            "mer_name": "plan",
            "mer_code": code,
            "mer_node": 100 + i,
            "mer_parent": 100 + CODES.index(code.rpartition(".")[0]) if i else None,
            "year_start": 2020,
            "year_stop": 2022,
            "fin": Decimal(budget),
            "type_fin": int(code in ("1", "1.2", "1.2.3")),
        }
        for i, (code, budget) in enumerate(BUDGETS.items())
    ]
    links = [{"mtu_id": 1, "mer_id": CODES.index("1.10"), "usr_id": 7}]
    return Forest(
        make_df(spark, "activities", activities),
        make_df(spark, "activity_members", links),
    )


def log(spark, kind: str, *requests: dict):
    defaults = {"kind": kind, "mer_name": "plan", "other_name": "plan"}
    rows = [
        {"request_id": i, **defaults, **request} for i, request in enumerate(requests)
    ]
    return make_df(spark, "activity_requests", rows)


def changes(activities, column: str, before: list) -> dict:
    """Map each changed activity's original code to its new value, or None if it was deleted."""
    after = {row.m_id: row[column] for row in activities.collect()}
    return {
        CODES[i]: after.get(i) for i, old in enumerate(before) if after.get(i) != old
    }


@pytest.mark.parametrize(
    ("target", "also_gone", "recoded"),
    [
        (
            "1.1.1",
            ["1.1.1.1", "1.1.1.2", "1.1.2"],
            {"1.1.2.1": "1.1.1", "1.1.2.2": "1.1.2"},
        ),
        (
            "1.2",
            ["1.2.1", "1.2.2", "1.2.3"],
            {"1.9": "1.2", "1.9.1": "1.2.1", "1.10": "1.3"},
        ),
        ("1.9.1", [], {}),
    ],
)
def test_delete_subtrees_repairs_hierarchy(spark, forest, target, also_gone, recoded):
    pruned, _ = reshaping.delete_subtrees(
        forest, log(spark, "delete_node", {"mer_code": target})
    )
    expected = dict.fromkeys([target, *also_gone]) | recoded
    assert changes(pruned.activities, "mer_code", CODES) == expected


def test_budget_increase_propagates_until_covered_and_never_raises_fixed_root(
    spark, forest
):
    requests = [{"mer_code": "1.1.1.1", "fin": Decimal(budget)} for budget in (60, 200)]
    updated_df, report_df = funding.update_budgets(
        forest.activities, log(spark, "set_budget", *requests)
    )
    assert changes(updated_df, "fin", BUDGETS.values()) == {
        "1.1.1.1": 60,
        "1.1.1": 70,
        "1.1": 90,
    }
    assert sorted(map(tuple, report_df.collect())) == [
        (0, "applied", "ok"),
        (1, "rejected", "would_raise_fixed_root"),
    ]


def test_adding_sibling_of_parent_lowers_budget_cap_only_for_later_requests(
    spark, forest
):
    requests = [
        {
            "mer_code": code,
            "other_code": code.rpartition(".")[0],
            "fin": Decimal(budget),
        }
        for code, budget in (
            ("1.2.1.1", 500),
            ("1.2.4", 30),
            ("1.2.1.2", 500),
            ("1.2.4.1", 500),
        )
    ]
    _, report_df = inserts.add_nodes(forest, log(spark, "add_node", *requests))
    assert [row.fin for row in report_df.orderBy("request_id").collect()] == [
        110,
        30,
        80,
        100,
    ]


def test_headroom_sums_unallocated_budget_up_to_ceiling(forest):
    headroom = {
        CODES[row.m_id]: row.headroom
        for row in budgets.headroom(forest.activities).collect()
    }
    assert (headroom["1.1.1.1"], headroom["1.2.3"], headroom["1"]) == (100, 100, None)


def test_split_by_year_preserves_total_budget_and_is_idempotent(forest):
    split_forest, children_df = splits.split_by_year(forest)
    yearly_rows = (
        children_df.filter("mer_code LIKE '1.10.%'").orderBy("year_start").collect()
    )
    assert [(str(row.fin), row.link_count) for row in yearly_rows] == [
        ("3.3333", 1),
        ("3.3333", 0),
        ("3.3334", 0),
    ]
    assert splits.split_by_year(split_forest)[1].isEmpty()


def test_renumber_closes_gaps_and_is_idempotent(forest):
    expected = {"1.9": "1.3", "1.9.1": "1.3.1", "1.10": "1.4"}
    renumbered_df = reshaping.renumber(forest.activities)
    assert changes(renumbered_df, "mer_code", CODES) == expected
    assert changes(reshaping.renumber(renumbered_df), "mer_code", CODES) == expected


@pytest.mark.parametrize(("level", "count"), [(1, 1), (2, 4), (4, 4), (9, 0)])
def test_get_nodes_at_level(spark, forest, level, count):
    requests_df = log(spark, "lookup", {"mer_code": "1"})
    assert (
        structure.get_nodes_at_level(forest.activities, requests_df, level).count()
        == count
    )
