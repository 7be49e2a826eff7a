"""Test replay of order-dependent logs of mixed request types, both handwritten and random."""

from decimal import Decimal
from functools import partial
from itertools import product
from pathlib import Path
from random import Random

import pytest

from ledgerwood.operators.trees.replay import MUTATING_KINDS
from ledgerwood.plans.tree_changes import tree_request_replay
from tests.support.outlines import make_request, assign_request_ids, outline
from tests.support.plain_trees import ReferenceReplay
from tests.support.runs import parametrize_job_runs
from tests.support.shapes import assert_same_forest, read_stored_forest
from tests.support.tables import write_tables

CODES = "1 1.1 2 2.1 2.2 2.2.1 2.2.1.1 3 3.1 3.1.1 3.2 3.3 5 4".split() + ["4.1"] * 100
RENAMED = {"3.3": "3.1.1", "5": "4.1"}
REQUEST_LOG = assign_request_ids(
    # Delete an only child. A child added later must not be treated as its sole remaining sibling.
    make_request("delete_node", "1.1"),
    make_request("add_node", "1.7", fin=Decimal(7)),
    # Each delete collapses the next node of a chain that no request references.
    make_request("delete_node", "2.1"),
    make_request("add_node", "2.9"),
    make_request("delete_node", "2.9"),
    # Deleting a parent cascades to one of two activities with the same key.
    make_request("set_budget", "3.1.1", fin=Decimal(1)),
    make_request("delete_node", "3.1"),
    make_request("set_budget", "3.1.1", fin=Decimal(3)),
    make_request("delete_node", "3.1"),
    # Deleting a root cascades to all but one of many activities with the same key.
    make_request("set_budget", "4.1", fin=Decimal(1)),
    make_request("delete_node", "4"),
    make_request("set_budget", "4.1", fin=Decimal(4)),
)


def replay_in_runs(
    lengths: tuple[int, ...], wave_size: int, spark, _: str, out_dir: str
):
    activities = [
        row | {"mer_code": RENAMED.get(row["mer_code"], row["mer_code"])}
        for row in outline(*CODES, fin=Decimal(10))
    ]
    links = [
        {"mtu_id": n, "mer_id": CODES.index(code)}
        for n, code in enumerate(["2.1", "2.2.1"])
    ]
    write_inputs = partial(write_tables, activities=activities, activity_members=links)
    for length in lengths:
        data_dir = write_inputs(
            Path(out_dir, str(length)), activity_requests=REQUEST_LOG[:length]
        )
        result = tree_request_replay(spark, data_dir, wave_size, out_dir)
    return result


@pytest.mark.parametrize(
    "run",
    [
        (partial(replay_in_runs, *replay_args), "empty")
        for replay_args in [((12,), 100), ((7, 12), 2)]
    ],
    ids=["at once", "in two runs of small waves"],
    indirect=True,
)
def test_requests_are_applied_in_log_order(run):
    assert sorted(
        (row["mer_code"], row["fin"], row["link_count"]) for row in run.rows
    ) == [
        ("1", 10, 0),
        ("1.1", 7, 0),
        ("2", 10, 1),
        ("2.1", 10, 0),
        ("3", 13, 0),
        ("3.1", 10, 0),
        ("3.2", 3, 0),
        ("4.1", 4, 0),
    ]
    failed = run.store.read_all("outcomes").filter("outcome <> 'applied'")
    assert {row.request_id: row.reason for row in failed.collect()} == {
        5: "activity_ambiguous",
        8: "activity_not_found",
        9: "activity_ambiguous",
    }


def replay_a_churning_forest(spark, _: str, out_dir: str):
    """Replay a random log on many small trees with few codes, so deletes, collapses, duplicate keys and splits interact."""
    rng = Random(4)
    codes = [
        "1",
        *(".".join(("1", *p)) for n in (1, 2, 3) for p in product("12", repeat=n)),
    ]
    activities, requests = [], []
    for tree_index in range(40):
        name = f"plan {tree_index % 30}"
        root_id = len(activities)
        for node_id, code in enumerate(rng.sample(codes, 9), root_id):
            parent_id = (
                rng.randrange(max(root_id, node_id - 3), node_id)
                if node_id > root_id
                else None
            )
            node_fields = {
                "m_id": node_id,
                "mer_node": node_id,
                "mer_parent": parent_id,
            }
            budget_fields = {
                "fin": Decimal(rng.randrange(99)),
                "type_fin": rng.randrange(2),
            }
            activities.append(
                {"mer_name": name, "mer_code": code, **node_fields, **budget_fields}
            )
        for kind in rng.choices([*MUTATING_KINDS, "delete_node", "add_node"], k=18):
            key_fields = {
                "mer_name": name,
                "other_name": name,
                "other_code": rng.choice(codes),
            }
            user_fields = dict(
                zip(["user_name", "new_user_name"], rng.sample("012", 2))
            )
            budget = Decimal(rng.randrange(60))
            requests.append(
                make_request(
                    kind, rng.choice(codes), fin=budget, **key_fields, **user_fields
                )
            )
    links = [
        {"mtu_id": n, "mer_id": rng.randrange(len(activities)), "usr_id": n % 3}
        for n in range(400)
    ]
    data_dir = write_tables(
        Path(out_dir, "input"),
        activities=activities,
        activity_members=links,
        activity_requests=assign_request_ids(*rng.sample(requests, len(requests))),
        persons=[{"person_id": n, "user_name": str(n)} for n in range(3)],
    )
    return tree_request_replay(spark, data_dir, 12, out_dir)


@parametrize_job_runs(replay_a_churning_forest, "empty")
def test_batched_replay_matches_sequential_replay(run):
    reference = ReferenceReplay(f"{run.store.root}/input")
    outcomes = run.store.read_all("outcomes").selectExpr(
        "request_id", "outcome = 'applied'"
    )
    assert dict(outcomes.collect()) == reference.replay(reference.log)
    assert_same_forest(read_stored_forest(run.store), reference)
    assert (
        sum("rest_activities" in commit.schemas for commit in run.store.commits()) == 1
    )


def replay_a_crowd_that_thins_late(wave_size: int, spark, _: str, out_dir: str):
    *rows_to_delete, retained_row = outline("4", *["4.1"] * 30, "5", fin=Decimal(10))
    requests = []
    for _ in range(3):
        requests += [
            make_request("delete_node", "4.1"),
            make_request("set_budget", "4.1", fin=Decimal(1)),
        ]
    requests += [
        make_request("delete_node", "4"),
        make_request("set_budget", "4.1", fin=Decimal(4)),
    ]
    data_dir = write_tables(
        Path(out_dir, "input"),
        activities=[*rows_to_delete, retained_row | {"mer_code": "4.1"}],
        activity_requests=assign_request_ids(*requests),
    )
    return tree_request_replay(spark, data_dir, wave_size, out_dir)


@pytest.mark.parametrize(
    ("run", "waves"),
    [
        ((partial(replay_a_crowd_that_thins_late, batch_size), "empty"), batch_count)
        for batch_size, batch_count in [(31, 1), (30, 2)]
    ],
    ids=["the crowd fits a task", "the crowd is too large"],
    indirect=["run"],
)
def test_requests_on_duplicated_key_do_not_need_one_batch_each(run, waves):
    assert [(row["mer_code"], row["fin"]) for row in run.rows] == [("4.1", 4)]
    reasons = [row.reason for row in sorted(run.store.read_all("outcomes").collect())]
    assert reasons == ["activity_ambiguous"] * 6 + ["ok"] * 2
    assert sum(commit.label == "wave" for commit in run.store.commits()) == waves
