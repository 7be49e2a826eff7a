"""Bulk tree changes match a sequential reference implementation and persist a consistent forest."""

from collections import Counter
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest

from ledgerwood.plans import streams, tree_changes
from tests.support.outlines import make_request, assign_request_ids, outline
from tests.support.plain_trees import PlainForest, ReferenceReplay
from tests.support.runs import parametrize_job_runs
from tests.support.shapes import assert_same_forest, read_stored_forest
from tests.support.tables import assert_same_rows, read_rows, collect_rows, write_tables


def assert_outcomes(outcomes, expected_applied: dict[int, bool]):
    rows = collect_rows(outcomes)
    assert len(rows) == len(expected_applied)
    assert {
        row["request_id"]: row["outcome"] == "applied" for row in rows
    } == expected_applied
    assert all(row["reason"] for row in rows)


def apply_in_order(reference: PlainForest, *kinds: str) -> dict[int, bool]:
    return {
        request["request_id"]: reference.apply(request)
        for request in reference.requests(*kinds)
    }


@parametrize_job_runs(tree_changes.tree_add_within_ceilings)
def test_add_within_ceilings(run):
    reference = PlainForest(run.data_dir)
    assert_same_rows(
        run.rows,
        list(map(reference.add_within_ceilings, reference.requests("add_node"))),
    )
    assert_same_forest(read_stored_forest(run.store), reference)


@parametrize_job_runs(tree_changes.tree_add_nodes)
def test_add_nodes(run):
    reference = PlainForest(run.data_dir)
    assert_same_rows(
        run.rows,
        [reference.add_node(request) for request in reference.requests("add_node")],
    )
    assert_same_forest(read_stored_forest(run.store), reference)


@parametrize_job_runs(tree_changes.tree_delete_subtrees)
def test_delete_subtrees(run):
    reference = PlainForest(run.data_dir)
    requests = reference.requests("delete_node")
    targets = [reference.target(request) for request in requests]
    expected_applied = {
        request["request_id"]: bool(node)
        and not reference.loops(node)
        and node not in targets[:index]
        for index, (request, node) in enumerate(zip(requests, targets))
    }
    reference.delete(targets)
    assert_same_rows(
        run.rows, reference.outline("m_id", "mer_parent", "mer_code", "fin")
    )
    assert_same_forest(read_stored_forest(run.store), reference)
    assert_outcomes(run.store.read("outcomes"), expected_applied)


@parametrize_job_runs(tree_changes.member_remove_and_prune)
def test_remove_and_prune(run):
    reference = PlainForest(run.data_dir)
    nodes_with_members = [node for node in reference.nodes if reference.links_of(node)]
    assert_outcomes(
        run.store.read("outcomes"), apply_in_order(reference, "remove_member")
    )
    reference.delete(
        [node for node in nodes_with_members if not reference.links_of(node)]
    )
    assert_same_rows(run.rows, reference.outline("m_id", "mer_parent", "mer_code"))
    assert_same_forest(read_stored_forest(run.store), reference)


@parametrize_job_runs(tree_changes.tree_promote_subtree)
def test_promote_subtrees(run):
    reference = PlainForest(run.data_dir)
    reference.promote()
    assert_same_rows(
        run.rows, reference.outline("m_id", "mer_parent", "mer_code", "fin")
    )
    assert_same_forest(read_stored_forest(run.store), reference)


@parametrize_job_runs(tree_changes.budget_update)
def test_budget_update(run):
    reference = PlainForest(run.data_dir)
    old_budgets = {node["m_id"]: node["fin"] for node in reference.nodes}
    assert_outcomes(run.store.read("outcomes"), apply_in_order(reference, "set_budget"))
    expected = [
        {"m_id": node["m_id"], "old_fin": old_budgets[node["m_id"]], "fin": node["fin"]}
        for node in reference.nodes
    ]
    assert_same_rows(run.rows, expected)
    assert_same_rows(run.store.read("activities"), reference.nodes)


@parametrize_job_runs(tree_changes.budget_update_within_ceilings)
def test_budget_update_within_ceilings(run):
    reference = PlainForest(run.data_dir)
    expected = []
    for request in reference.requests("set_budget"):
        headroom, outcome = reference.set_budget_within_ceilings(request)
        expected.append(
            {
                "request_id": request["request_id"],
                "headroom": headroom,
                "outcome": outcome,
            }
        )
    assert_same_rows(run.rows, expected)
    assert_same_rows(run.store.read("activities"), reference.nodes)


@parametrize_job_runs(tree_changes.member_add)
def test_member_add_funds_empty_leaves_and_splits_leaves_with_members(run):
    reference = PlainForest(run.data_dir)
    outcomes = {row["request_id"]: row["outcome"] for row in run.rows}
    requests_by_outcome = {
        outcome: [
            r
            for r in reference.requests("add_member")
            if outcomes[r["request_id"]] == outcome
        ]
        for outcome in ("linked", "split", "deferred")
    }
    leaves = [reference.target(request) for request in requests_by_outcome["split"]]
    reference.caps = {leaf["m_id"]: reference.cap(leaf) for leaf in leaves}
    assert all(
        reference.add_member(request) for request in requests_by_outcome["linked"]
    )
    assert all(map(reference.add_member, requests_by_outcome["split"], leaves))
    assert_same_forest(read_stored_forest(run.store), reference)
    assert_same_rows(run.store.read("deferred"), requests_by_outcome["deferred"])


@parametrize_job_runs(tree_changes.tree_split_leaf)
def test_split_leaf_persists_returned_children(run):
    reference = PlainForest(run.data_dir)
    nodes_by_id = {node["m_id"]: node for node in reference.nodes}
    user_names = {
        request["request_id"]: request["user_name"] for request in reference.log
    }
    for row in run.rows:
        leaf = nodes_by_id[row["parent_id"]]
        child = reference.insert(leaf, leaf, mer_code=row["mer_code"], fin=row["fin"])
        if row["mer_code"].endswith(".1"):
            reference.hand_over(leaf, child)
        else:
            reference.link(child, reference.user(user_names[row["request_id"]]))
    assert_same_forest(read_stored_forest(run.store), reference)


@parametrize_job_runs(tree_changes.tree_split_by_year)
def test_split_by_year_persists_returned_children(run):
    reference = PlainForest(run.data_dir)
    nodes_by_id = {node["m_id"]: node for node in reference.nodes}
    for row in sorted(run.rows, key=lambda row: row["child_year"]):
        leaf = nodes_by_id[row["parent_id"]]
        year_columns = ("year_start", "year_stop")
        overrides = dict.fromkeys(year_columns, row["child_year"]) | {"fin": row["fin"]}
        reference.hand_over(
            leaf, reference.insert(leaf, leaf, mer_code=row["mer_code"], **overrides)
        )
    assert_same_forest(read_stored_forest(run.store), reference)


@parametrize_job_runs(tree_changes.tree_collapse_leaf)
def test_collapse_preserves_memberships(run):
    before = read_rows(run.data_dir, "activity_members")
    after = collect_rows(run.store.read("activity_members"))
    link_counts = [
        Counter((link["mtu_id"], link["usr_id"]) for link in links)
        for links in (before, after)
    ]
    assert link_counts[0] == link_counts[1]


@parametrize_job_runs(tree_changes.member_remove)
def test_member_remove(run):
    reference = PlainForest(run.data_dir)
    assert_outcomes(
        run.store.read("outcomes"), apply_in_order(reference, "remove_member")
    )
    assert_same_rows(run.rows, reference.links)


@parametrize_job_runs(tree_changes.member_replace)
def test_member_replace(run):
    reference = PlainForest(run.data_dir)
    reference.links = [
        link | {"old_usr_id": link["usr_id"]} for link in reference.links
    ]
    assert_outcomes(
        run.store.read("outcomes"), apply_in_order(reference, "replace_member")
    )
    assert_same_rows(run.rows, reference.links)


@parametrize_job_runs(tree_changes.members_move)
def test_members_move(run):
    reference = PlainForest(run.data_dir)
    reference.links = [
        link | {"old_mer_id": link["mer_id"]} for link in reference.links
    ]
    assert_outcomes(
        run.store.read("outcomes"), apply_in_order(reference, "move_members")
    )
    assert_same_rows(run.rows, reference.links)


@parametrize_job_runs(streams.stream_member_changes)
def test_streamed_member_changes(run):
    reference = PlainForest(run.data_dir)
    expected_applied = apply_in_order(
        reference, "remove_member", "replace_member", "move_members"
    )
    assert_same_rows(run.rows, reference.links)
    assert_outcomes(run.store.read_all("outcomes"), expected_applied)


@parametrize_job_runs(tree_changes.tree_request_replay)
def test_replay(run):
    reference = ReferenceReplay(run.data_dir)
    expected_applied = reference.replay(reference.log)
    if expected_applied:
        assert_outcomes(run.store.read_all("outcomes"), expected_applied)
    assert_same_forest(read_stored_forest(run.store), reference)
    assert len(run.rows) == len(reference.nodes)


def split_under_a_tight_ceiling(job, spark, _: str, out_dir: str):
    root, leaf, sibling = outline("1", "1.1", "1.2", fin=Decimal(70), type_fin=0)
    data_dir = write_tables(
        Path(out_dir, "in"),
        activities=[root | {"type_fin": 1, "fin": Decimal(100)}, leaf, sibling],
        activity_members=[{"mtu_id": 1, "mer_id": leaf["m_id"], "usr_id": 1}],
        persons=[{"person_id": 2, "user_name": "new"}],
        activity_requests=assign_request_ids(
            make_request("add_member", "1.1", user_name="new", fin=Decimal(20))
        ),
    )
    return job(spark, data_dir, out_dir=out_dir)


@pytest.mark.parametrize(
    "run",
    [
        (partial(split_under_a_tight_ceiling, getattr(tree_changes, name)), "empty")
        for name in ("member_add", "tree_split_leaf", "tree_request_replay")
    ],
    indirect=True,
)
def test_splits_cap_child_budgets_at_ceiling_minus_sibling_budgets(run):
    children = run.store.read("activities").filter("mer_code LIKE '1.1._'")
    assert dict(children.select("mer_code", "fin").collect()) == {
        "1.1.1": 30,
        "1.1.2": 20,
    }
