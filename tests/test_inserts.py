"""Tests for activity inserts: long dependency chains, batching and the headroom cap."""

from decimal import Decimal
from pathlib import Path
from random import Random

from ledgerwood.operators.trees import inserts
from ledgerwood.operators.trees.forest import Forest
from ledgerwood.plans.tree_changes import tree_add_nodes
from ledgerwood.plans.tree_reports import budget_rollup
from ledgerwood.sources.store import Store
from ledgerwood.sources.tables import read_tables
from tests.support.outlines import make_request, assign_request_ids, outline
from tests.support.plain_trees import PlainForest
from tests.support.runs import parametrize_job_runs
from tests.support.shapes import assert_same_forest, read_stored_forest
from tests.support.tables import assert_same_rows, collect_rows, write_tables


def add_a_chain(spark, _: str, out_dir: str):
    rng = Random(3)
    requests = [
        make_request(
            "add_node",
            str(n + 1),
            other_code=str(n - (n % 10 == 9)),
            fin=Decimal(rng.randrange(90_000, 99_000)) / (1 + 9999 * (n % 10 == 8)),
            type_fin=int(n % 10 in (2, 7)),
            year_start=rng.randrange(n + 2),
            year_stop=rng.randrange(3000 - n, 3002),
        )
        for n in range(1000)
    ]
    data_dir = write_tables(
        Path(out_dir),
        activities=outline(
            "0", fin=Decimal(95_000), type_fin=1, year_start=0, year_stop=3000
        ),
        activity_members=[{"mtu_id": 1, "mer_id": 0, "usr_id": 1}],
        activity_requests=assign_request_ids(*requests),
    )
    spark.sparkContext.setJobGroup(out_dir, "a chain of adds")
    try:
        return tree_add_nodes(spark, data_dir)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(out_dir)) < 150


@parametrize_job_runs(add_a_chain, "empty")
def test_long_insert_chain_does_not_need_one_pass_per_level(run):
    reference = PlainForest(run.store.root)
    assert_same_rows(
        run.rows, [reference.add_node(request) for request in reference.log]
    )


def add_in_waves(spark, data_dir: str, out_dir: str):
    table_names = ("activities", "activity_members", "activity_requests")
    activities, links, requests = read_tables(spark, data_dir, *table_names)
    forest, report = inserts.add_nodes(Forest(activities, links), requests, wave_size=2)
    Store(spark, out_dir).publish(**forest.tables())
    return report.drop("m_id")


@parametrize_job_runs(add_in_waves, "awkward")
def test_small_batches_match_reference_forest(run):
    reference = PlainForest(run.data_dir)
    assert_same_rows(
        run.rows,
        [reference.add_node(request) for request in reference.requests("add_node")],
    )
    assert_same_forest(read_stored_forest(run.store), reference)


def add_under_one_ceiling(spark, _: str, out_dir: str):
    root, derived, leaf = outline("1", "1.1", "1.1.1", fin=Decimal(20), type_fin=0)
    requested_budgets = {
        "1.2": 50,
        "1.2.1": 40,
        "1.2.2": 40,
        "1.1.2": 50,
        "1.3": 5,
        "2": 500,
    }
    requests = [
        make_request("add_node", code, fin=Decimal(budget), type_fin=1)
        for code, budget in requested_budgets.items()
    ]
    activities = [root | {"fin": Decimal(100), "type_fin": 1}, derived, leaf]
    data_dir = write_tables(
        Path(out_dir, "in"),
        activities=activities,
        activity_requests=assign_request_ids(*requests),
    )
    report = tree_add_nodes(spark, data_dir, out_dir, cap="headroom")
    assert [row.fin for row in report.orderBy("request_id").collect()] == [
        50,
        40,
        10,
        30,
        0,
        500,
    ]
    return budget_rollup(spark, out_dir)


@parametrize_job_runs(add_under_one_ceiling, "empty")
def test_new_children_share_headroom_and_increase_derived_budgets(run):
    budgets = {row["m_id"]: row["fin"] for row in run.rows}
    assert [budgets[m_id] for m_id in range(3)] == [100, 50, 20]
    assert not any(row["drift"] for row in run.rows)


def add_within_headroom(spark, data_dir: str, out_dir: str):
    return tree_add_nodes(spark, data_dir, out_dir, cap="headroom")


@parametrize_job_runs(add_within_headroom, "awkward", "empty")
def test_headroom_cap_respects_all_budget_ceilings(run):
    before = PlainForest(run.data_dir)
    after = PlainForest(run.data_dir)
    after.by_node = {
        row["mer_node"]: row for row in collect_rows(run.store.read("activities"))
    }
    for node in after.nodes:
        if node["type_fin"] == 1 and node["fin"] is not None:
            assert node["fin"] == before.by_node.get(node["mer_node"], node)["fin"]
            assert after.total(node) <= max(node["fin"], before.total(node))
