"""Subtree reads from the outline index match a tree traversal and prune unrelated partitions."""

from pathlib import Path

import pytest

from ledgerwood.operators.trees.outline import OutlineIndex
from ledgerwood.plans.tree_reports import subtree_read
from ledgerwood.sources.store import Store
from tests.support.tables import make_df

DEPTH = 300
# A long chain, a three-node cycle with a leaf on each node, and two activities with the same key.
PARENTS = {n: n - 1 for n in range(DEPTH)} | {501: 503, 502: 501, 503: 502}
PARENTS |= {511: 501, 512: 502, 513: 503, 600: None, 1600: None}


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    rows = [
        {
            "m_id": n,
            "mer_node": n,
            "mer_parent": parent,
            "mer_name": "plan",
            "mer_code": str(n % 1000),
        }
        for n, parent in PARENTS.items()
    ]
    store = Store(spark, tmp_path_factory.mktemp("outline"))
    return OutlineIndex.build(
        store, make_df(spark, "activities", rows), shelf_places=16
    )


def levels(index: OutlineIndex, code: str) -> dict[int, int]:
    store = index.commit.store
    subtree_df = subtree_read(store.spark, store.root, "plan", code)
    return dict(subtree_df.select("m_id", "tree_level").collect())


def test_deep_subtree_is_one_range_across_partitions(index):
    assert levels(index, "37") == {n: n - 36 for n in range(37, DEPTH)}


def test_subtree_rooted_in_cycle_returns_each_activity_at_minimum_depth(index):
    assert levels(index, "503") == {503: 1, 513: 2, 501: 2, 511: 3, 502: 3, 512: 4}
    assert levels(index, "512") == {512: 1}


def test_unknown_or_ambiguous_key_returns_empty_subtree(index):
    assert levels(index, "600") == levels(index, "none") == {}


def test_subtree_read_scans_only_its_partition(index):
    subtree_df = index.subtree("plan", "501")
    assert len(subtree_df.collect()) == 6
    scan = subtree_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert len(list(Path(index.commit.path, "outline").glob("shelf=*"))) > 4
    assert scan.metrics().apply("numPartitions").value() == 1
    assert "EqualTo(top_id,501)" in scan.metadata().apply("PushedFilters")
