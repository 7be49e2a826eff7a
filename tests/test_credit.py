"""Requests skewed to one budget ceiling run in parallel and match sequential processing."""

from decimal import Decimal
from functools import partial
from pathlib import Path
from random import Random
from threading import get_ident

import pytest

from ledgerwood.operators.trees import credit, funding
from ledgerwood.operators.trees.forest import Forest
from ledgerwood.operators.trees.inserts import add_nodes
from ledgerwood.sources.tables import read_tables
from tests.support.outlines import make_request, assign_request_ids
from tests.support.plain_trees import PlainForest
from tests.support.runs import parametrize_job_runs
from tests.support.tables import Rows, assert_same_rows, write_tables
from tests.test_branches import (
    CODES,
    generate_leaf_requests,
    make_zero_headroom_tree,
    unruly,
)


def judge(activities: Rows, calls: Rows, spark, _: str, out_dir: str):
    requests = assign_request_ids(*calls)
    data_dir = write_tables(
        Path(out_dir), activities=activities, activity_requests=requests
    )
    tables = read_tables(spark, data_dir, "activities", "activity_requests")
    updated_df, report_df = funding.update_within_ceilings(
        *tables, wave_size=len(calls) - 1
    )
    reference = PlainForest(data_dir)
    columns = ("request_id", "headroom", "outcome")
    expected = [
        (r["request_id"], *reference.set_budget_within_ceilings(r))
        for r in reference.log
    ]
    assert_same_rows(report_df, [dict(zip(columns, values)) for values in expected])
    assert_same_rows(updated_df, reference.nodes)
    return report_df


def test_sufficient_headroom_avoids_sequential_fallback(spark, tmp_path, monkeypatch):
    pool_sizes = []
    thread_id = get_ident()
    judge_waves = credit.judge_waves

    def record_pool_sizes(waves, *args):
        if get_ident() == thread_id:
            pool_sizes.append(
                [row["count"] for row in waves[0].groupBy("pool").count().collect()]
            )
        return judge_waves(waves, *args)

    monkeypatch.setattr(credit, "judge_waves", record_pool_sizes)
    judge(
        make_zero_headroom_tree(5000), generate_leaf_requests(400), spark, "", tmp_path
    )
    optimistic_sizes, sequential_sizes = pool_sizes
    assert (len(optimistic_sizes), sum(optimistic_sizes), sequential_sizes) == (
        4,
        400,
        [],
    )


@pytest.mark.parametrize(
    "run",
    [
        (partial(judge, *case), "empty")
        for case in [
            (make_zero_headroom_tree(720), generate_leaf_requests(400)),
            unruly(5),
        ]
    ],
    ids=["the money runs out", "inner ceilings and a call on the top"],
    indirect=True,
)
def test_requests_after_first_possible_conflict_run_sequentially(run):
    assert {"applied", "over_ceiling"} <= {row["outcome"] for row in run.rows}


def add_until_the_money_runs_out(spark, _: str, out_dir: str):
    rng, codes, calls = Random(3), list(CODES), []
    for segment in range(5, 125):
        codes.append(f"{rng.choice(codes)}.{segment}")
        values = {
            "fin": rng.choice([None, Decimal(-2), 4, 9]),
            "type_fin": rng.randrange(2),
        }
        calls.append(make_request("add_node", codes[-1], **values))
    tables = {
        "activities": make_zero_headroom_tree(800),
        "activity_requests": assign_request_ids(*calls),
    }
    data_dir = write_tables(Path(out_dir, "input"), **tables)
    nodes_df, requests_df, links_df = read_tables(
        spark, data_dir, *tables, "activity_members"
    )
    _, report_df = add_nodes(
        Forest(nodes_df, links_df), requests_df, cap="headroom", wave_size=100
    )
    return report_df.select(
        "request_id", "outcome", "headroom", "fin", "ancestors_raised"
    )


@parametrize_job_runs(add_until_the_money_runs_out, "empty")
def test_new_activity_budgets_match_sequential_inserts(run):
    reference = PlainForest(f"{run.store.root}/input")
    assert_same_rows(run.rows, list(map(reference.add_within_ceilings, reference.log)))
    assert {0, 9} <= {row["fin"] for row in run.rows}
