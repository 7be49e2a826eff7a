"""Sparse updates to a large forest do not shuffle unaffected activities."""

from ledgerwood.operators.hierarchy import extract_subforest
from ledgerwood.operators.trees.budgets import with_rolled_budgets
from ledgerwood.operators.trees.requests import ACTIVITY_KEY, filter_activities_by_keys
from tests.support.outlines import outline
from tests.support.tables import make_df


def test_unchanged_budgets_are_not_shuffled(tuned_spark):
    session = tuned_spark({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    activities = session.range(5000, 0, -1, 2).selectExpr("id AS m_id", "id AS fin")
    rollup_df = activities.selectExpr("*", "IF(m_id = 7, 0, fin) AS rolled_fin")
    rows = with_rolled_budgets(activities, rollup_df).collect()
    rows.remove((7, 0))
    assert rows == [(m_id, m_id) for m_id in range(5000, 0, -1) if m_id != 7]


def test_filter_by_keys_returns_only_matching_activities(spark):
    activities = make_df(spark, "activities", outline("1", "1.1", "1.1", "1.2"))
    keys = activities.filter("m_id = 1").select(*ACTIVITY_KEY)
    assert sorted(
        row.m_id for row in filter_activities_by_keys(activities, keys).collect()
    ) == [1, 2]


def test_subforest_includes_ancestors_descendants_and_cycles(spark):
    parents = {1: None, 2: 1, 3: 2, 4: 3, 5: 1, 6: 7, 7: 6, 8: 7, 9: 6, 10: 999}
    parents |= dict.fromkeys(range(11, 60), 5)
    nodes = spark.createDataFrame(list(parents.items()), "node long, up long").coalesce(
        1
    )
    subforest = extract_subforest(
        nodes, nodes.filter("node IN (2, 8, 10)"), below=True, small=0
    )
    assert sorted(row.node for row in subforest.collect()) == [1, 2, 3, 4, 6, 7, 8, 10]
