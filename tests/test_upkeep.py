"""Test that store maintenance matches sequential replay, wherever a run is interrupted."""

from decimal import Decimal
from itertools import count
from pathlib import Path

import pytest

from ledgerwood.operators.trees.upkeep import ADD, DELETE, STAGES, ActivityStore
from ledgerwood.plans import maintenance
from ledgerwood.plans.loads import activity_store_load
from ledgerwood.plans.tree_reports import budget_rollup
from tests.support.outlines import make_request, assign_request_ids, outline
from tests.support.plain_trees import PlainForest
from tests.support.runs import parametrize_job_runs
from tests.support.stops import with_crash_at_every_commit
from tests.support.tables import Rows, assert_same_rows, write_tables

COLUMNS = "m_id mer_name mer_code mer_parent mer_node year_start year_stop fin".split()


def loaded(data_dir: str) -> PlainForest:
    reference = PlainForest(data_dir)
    activity_ids = {node["m_id"] for node in reference.nodes} | {
        link["mer_id"] for link in reference.links
    }
    node_ids = {
        node[column]
        for node in reference.nodes
        for column in ("mer_node", "mer_parent")
    }
    reference.new_ids = count(max(activity_ids - {None}, default=999) + 1)
    reference.new_nodes = count(max(node_ids - {None}, default=2499) + 1)
    reference.by_node = {
        node_id: node
        for node_id, node in reference.by_node.items()
        if all(len(node[column] or "") <= 120 for column in ("mer_name", "mer_code"))
        if all(
            abs(node[column] or 0) < 10_000
            for column in ("year_start", "year_stop", "fin")
        )
        if node["type_fin"] in (None, 0, 1)
    }
    user_ids = {
        person["person_id"]
        for person in reference.persons
        if len(person["user_name"] or "") <= 40
    } | {None}
    activity_ids = {node["m_id"] for node in reference.nodes} | {None}
    reference.links = [
        link
        for link in reference.links
        if link["mer_id"] in activity_ids and link["usr_id"] in user_ids
    ]
    return reference


def replay_sequentially(data_dir: str) -> Rows:
    reference = loaded(data_dir)
    request_id_by_activity = {}
    midpoint = len(reference.log) // 2
    for reference.log in (reference.log[:midpoint], reference.log[midpoint:]):
        for request in reference.requests(ADD):
            if reference.apply(request):
                request_id_by_activity[reference.nodes[-1]["m_id"]] = request[
                    "request_id"
                ]
        reference.delete(
            [reference.target(request) for request in reference.requests(DELETE)]
        )
        reference.roll_up()
    return [
        row | {"request_id": request_id_by_activity.get(row["m_id"])}
        for row in reference.outline(*COLUMNS)
    ]


@parametrize_job_runs(maintenance.activity_store_maintenance, "sample", "empty")
def test_store_matches_sequential_replay(run):
    assert_same_rows(run.rows, replay_sequentially(run.data_dir))
    assert budget_rollup(run.store.spark, run.store.root).filter("drift <> 0").isEmpty()
    snapshot_dirs = list(Path(run.store.root).glob("*/activities"))
    assert len(snapshot_dirs) == 2, "the load with its quarantine, and the last stage"


@parametrize_job_runs(
    with_crash_at_every_commit(maintenance.activity_store_maintenance, 7, lost=4),
    "awkward",
)
def test_crash_after_each_stage_does_not_change_result(run):
    assert_same_rows(run.rows, replay_sequentially(run.data_dir))
    assert [commit.label for commit in run.store.commits()[1:]] == [*STAGES, *STAGES]
    for kind in (ADD, DELETE):
        processed_ids = [
            row.request_id for row in ActivityStore(run.store).outcomes(kind).collect()
        ]
        expected_ids = [
            request["request_id"]
            for request in PlainForest(run.data_dir).requests(kind)
        ]
        assert sorted(processed_ids) == expected_ids


LARGE_AMOUNT = Decimal("99999999999999.9999")
REQUEST_LOG = assign_request_ids(
    make_request(ADD, "1.3"),
    make_request(ADD, "1.3"),
    make_request(DELETE, "1.3"),
    make_request(ADD, "1.4", fin=LARGE_AMOUNT),
    make_request(ADD, "1.5", fin=LARGE_AMOUNT),
)


def run_single_stages_on_a_growing_log(spark, _: str, out_dir: str):
    def write_input(*request_indices: int) -> str:
        tables = {
            "activities": outline("1", "1.1", "1.2", type_fin=0),
            "activity_requests": [REQUEST_LOG[i] for i in request_indices],
        }
        return write_tables(Path(out_dir, f"log_{len(request_indices)}"), **tables)

    with pytest.raises(FileNotFoundError):
        maintenance.activity_store_rollup(spark, out_dir)
    activity_store_load(spark, write_input(), out_dir)
    maintenance.activity_store_add(spark, write_input(0, 1, 2), out_dir)
    maintenance.activity_store_delete(spark, write_input(0, 1, 2), out_dir)
    maintenance.activity_store_maintenance(spark, write_input(0, 1, 2, 4), 1, out_dir)
    return maintenance.activity_store_maintenance(
        spark, write_input(0, 1, 2, 3, 4), 1, out_dir
    )


@parametrize_job_runs(run_single_stages_on_a_growing_log, "empty")
def test_ids_are_gapless_and_never_reused_and_late_request_is_applied(run):
    stored_by_code = {
        row["mer_code"]: (row["m_id"], row["request_id"], row["fin"])
        for row in run.rows
    }
    assert stored_by_code.pop("1") == (0, None, 2 * LARGE_AMOUNT)
    assert (stored_by_code.pop("1.5"), stored_by_code.pop("1.4")) == (
        (4, 4, LARGE_AMOUNT),
        (5, 3, LARGE_AMOUNT),
    )
    assert stored_by_code.keys() == {"1.1", "1.2"}
