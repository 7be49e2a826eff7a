"""Test that most requests on a hot tree bypass its serial pool and produce the same forest."""

from decimal import Decimal
from functools import partial
from itertools import product
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import lit

from ledgerwood.operators.trees.forest import Forest, with_children
from ledgerwood.operators.trees.requests import (
    resolve_user,
    unresolved_user_reason,
    build_user_index,
)
from ledgerwood.operators.trees.triage import triage_hot_pools
from ledgerwood.plans.tree_changes import tree_request_replay
from ledgerwood.sources.tables import read_tables
from tests.support.outlines import make_request, assign_request_ids, outline
from tests.support.plain_trees import ReferenceReplay
from tests.support.runs import parametrize_job_runs
from tests.support.shapes import assert_same_forest, read_stored_forest
from tests.support.tables import write_tables

CODES = [
    ".".join(("1", *path))
    for depth in range(4)
    for path in product("123456", repeat=depth)
]
MEMBER_REQUEST_MIX = {"remove_member": 250, "replace_member": 600, "move_members": 50}
STRUCTURAL_REQUEST_MIX = {
    **MEMBER_REQUEST_MIX,
    "set_budget": 30,
    "add_node": 12,
    "delete_node": 3,
    "add_member": 10,
}
NON_STRUCTURAL_REQUEST_MIX = {**MEMBER_REQUEST_MIX, "set_budget": 500}


def write_hot_tree_input(kinds: dict[str, int], out_dir: str) -> str:
    rng = Random(7)
    nodes = outline(*CODES, fin=Decimal(40), type_fin=0)
    target_codes = [*CODES[7:], "1.7", "1.1.1.1.1", "1.1.1.1.2", None]
    requests = []
    for kind, count in kinds.items():
        for _ in range(count):
            other_fields = {
                "other_name": nodes[0]["mer_name"],
                "other_code": rng.choice(target_codes),
            }
            user_fields = dict(
                zip(["user_name", "new_user_name"], rng.sample("012345x", 2))
            )
            target_fields = {
                "mer_code": rng.choice(target_codes),
                "fin": rng.choice([None, 5, 30, 70]),
            }
            requests.append(
                make_request(kind, "1.1") | other_fields | user_fields | target_fields
            )
    if "delete_node" in kinds:
        # No delete targets the sixth leaf; it is merged into its parent partway through the log.
        requests += [
            make_request("delete_node", f"1.2.2.{leaf}") for leaf in range(1, 6)
        ]
        requests.append(
            make_request("add_member", "1.1.1.1", user_name="5", fin=Decimal(1))
        )
    memberships = [
        (node["m_id"], user_id) for node in nodes for user_id in rng.sample(range(5), 3)
    ]
    return write_tables(
        Path(out_dir, "input"),
        activities=nodes,
        activity_members=[
            {"mtu_id": i, "mer_id": m_id, "usr_id": user_id}
            for i, (m_id, user_id) in enumerate(memberships)
        ],
        activity_requests=assign_request_ids(*rng.sample(requests, len(requests))),
        persons=[{"person_id": i, "user_name": str(i)} for i in range(6)],
    )


def replay(kinds: dict[str, int], spark, _: str, out_dir: str):
    return tree_request_replay(
        spark, write_hot_tree_input(kinds, out_dir), 320, out_dir
    )


@pytest.mark.parametrize(
    "run",
    [
        (partial(replay, kinds), "empty")
        for kinds in (STRUCTURAL_REQUEST_MIX, NON_STRUCTURAL_REQUEST_MIX)
    ],
    ids=["a tree that is reshaped", "a tree that holds still"],
    indirect=True,
)
def test_hot_tree_replay_matches_sequential_replay(run):
    reference = ReferenceReplay(f"{run.store.root}/input")
    outcomes_df = run.store.read_all("outcomes").selectExpr(
        "request_id", "outcome = 'applied'"
    )
    assert sorted(map(tuple, outcomes_df.collect())) == sorted(
        reference.replay(reference.log).items()
    )
    assert_same_forest(read_stored_forest(run.store), reference)


def calls_left_to_their_turn(spark, _: str, out_dir: str):
    table_names = "activities", "activity_members", "activity_requests", "persons"
    nodes_df, links_df, requests_df, persons_df = read_tables(
        spark, write_hot_tree_input(STRUCTURAL_REQUEST_MIX, out_dir), *table_names
    )
    user_index = build_user_index(persons_df)
    requests_df = resolve_user(
        resolve_user(requests_df, user_index), user_index, prefix="new_"
    )
    requests_df = requests_df.withColumns(
        {"obstacle": unresolved_user_reason(), "pool": lit(0)}
    )
    return triage_hot_pools(
        Forest(with_children(nodes_df), links_df), requests_df, 320, 320
    ).left


@parametrize_job_runs(calls_left_to_their_turn, "empty")
def test_only_requests_affected_by_structural_changes_stay_serial(run):
    member_requests = [row for row in run.rows if row["kind"] in MEMBER_REQUEST_MIX]
    assert 0 < len(member_requests) < sum(MEMBER_REQUEST_MIX.values()) / 3
    assert {"1.2.2", "1.2.2.6"} & {row["mer_code"] for row in member_requests}
