"""Requests skewed to one tree are partitioned into pools and match sequential processing."""

from decimal import Decimal
from functools import partial
from itertools import product
from pathlib import Path
from random import Random
from threading import get_ident

import pytest

from ledgerwood.operators.trees import branches, funding
from ledgerwood.sources.tables import read_tables
from tests.support.outlines import make_request, assign_request_ids, outline
from tests.support.plain_trees import PlainForest
from tests.support.tables import Rows, assert_same_rows, write_tables

CODES = [
    ".".join(("1", *path))
    for depth in range(4)
    for path in product("1234", repeat=depth)
]


def make_zero_headroom_tree(root_fin: int) -> Rows:
    """Build a tree with a fixed root, derived budgets with no headroom and 64 leaves of 10 each."""
    root, *descendants = outline(*CODES, type_fin=0)
    budgets = [
        Decimal(10 * 4 ** (3 - node["mer_code"].count("."))) for node in descendants
    ]
    funded_nodes = [node | {"fin": fin} for node, fin in zip(descendants, budgets)]
    return [root | {"type_fin": 1, "fin": Decimal(root_fin)}, *funded_nodes]


def judge(activities: Rows, calls: Rows, spark, _: str, out_dir: str):
    requests = assign_request_ids(*calls)
    data_dir = write_tables(
        Path(out_dir), activities=activities, activity_requests=requests
    )
    tables = read_tables(spark, data_dir, "activities", "activity_requests")
    updated_df, report_df = funding.update_budgets(
        *tables, branch_size=len(calls) // 10
    )
    reference = PlainForest(data_dir)
    expected = {
        request["request_id"]: reference.set_budget(request)
        for request in reference.log
    }
    assert_same_rows(updated_df, reference.nodes)
    actual = [(row.request_id, row.outcome == "applied") for row in report_df.collect()]
    assert sorted(actual) == list(expected.items())
    return report_df


def generate_leaf_requests(count: int) -> Rows:
    rng = Random(count)
    amounts = (Decimal(rng.randrange(1, 20)) for _ in range(count))
    return [
        make_request("set_budget", rng.choice(CODES[-64:]), fin=fin) for fin in amounts
    ]


def test_only_increases_propagating_beyond_branch_reach_trunk(
    spark, tmp_path, monkeypatch
):
    pool_sizes = []
    thread_id = get_ident()
    judge_waves = branches.judge_waves

    def record_pool_sizes(waves, *args):
        if get_ident() == thread_id:
            pool_sizes.append(
                [row["count"] for row in waves[0].groupBy("pool").count().collect()]
            )
        return judge_waves(waves, *args)

    monkeypatch.setattr(branches, "judge_waves", record_pool_sizes)
    over_root_budget_request = make_request("set_budget", "1.1.1.1", fin=Decimal(4900))
    judge(
        make_zero_headroom_tree(5000),
        [*generate_leaf_requests(1600), over_root_budget_request],
        spark,
        "",
        tmp_path,
    )
    branch_sizes, (trunk_size,), (merged_size,) = pool_sizes
    assert len(branch_sizes) == 16 and max(branch_sizes) <= 160
    assert trunk_size < 160 and merged_size < 320


def unruly(seed: int) -> tuple[Rows, Rows]:
    """Generate a tree with random ceilings, stale and null budgets, and requests at every level."""
    rng = Random(seed)
    nodes = make_zero_headroom_tree(rng.choice([900, 3000]))
    for node in rng.sample(nodes[1:], 25) + rng.sample(nodes[1:5], 2):
        node |= {
            "type_fin": rng.randrange(2),
            "fin": rng.choice([None, 30, 200, 2 * 10**3]),
        }
    amounts = [
        Decimal(rng.choice([-5, 3, 12, 25, 70, 150, 400, 800])) for _ in range(300)
    ]
    calls = [
        make_request("set_budget", rng.choice(CODES[1:]), fin=fin) for fin in amounts
    ]
    calls.insert(250, make_request("set_budget", "1", fin=Decimal(500 * seed)))
    return nodes, calls


@pytest.mark.parametrize(
    "run",
    [
        (partial(judge, *case), "empty")
        for case in [
            (make_zero_headroom_tree(900), generate_leaf_requests(400)),
            *map(unruly, (1, 2)),
        ]
    ],
    indirect=True,
)
def test_conflicting_branches_are_merged_and_reevaluated(run):
    assert {"ok", "would_raise_fixed_root"} <= {row["reason"] for row in run.rows}
