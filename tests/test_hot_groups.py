"""Groups too large for one task are split or batched without changing the result."""

from decimal import Decimal
from threading import get_ident

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerwood.operators.folds import split_into_batches
from ledgerwood.operators.hierarchy import climb
from ledgerwood.operators.joins import skew_join
from ledgerwood.operators.trees import funding, members
from ledgerwood.operators.trees.forest import Forest
from ledgerwood.operators.trees.requests import build_user_index
from ledgerwood.sources.tables import read_tables
from tests.support.outlines import make_request, assign_request_ids, outline
from tests.support.plain_trees import PlainForest
from tests.support.tables import assert_same_rows, make_df


@pytest.fixture
def plain(datasets):
    return PlainForest(datasets["awkward"])


@pytest.fixture(scope="module")
def inputs(spark, datasets):
    table_names = ("activities", "activity_members", "persons", "activity_requests")
    activities, links, persons, requests = read_tables(
        spark, datasets["awkward"], *table_names
    )
    return Forest(activities, links), persons, requests


@pytest.fixture
def session(tuned_spark):
    """Return a session with automatic broadcast joins disabled and an 8 KB skew threshold."""
    return tuned_spark(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            # Spark splits a skewed partition by map task, so several map tasks are needed.
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames this thread writes to Parquet, including staged tables."""
    written_dfs = []
    thread_id = get_ident()
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        if get_ident() == thread_id:
            written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return written_dfs


def test_join_with_aggregate_on_same_key_splits_skewed_partition(session):
    facts = session.range(50_000).selectExpr(
        "IF(id % 9 = 0, id, 1) key", "xxhash64(id) value"
    )
    joined = skew_join(facts, facts.groupBy("key").count(), "key")
    regrouped = joined.groupBy("key").agg(F.max(col("value") / col("count")))
    regrouped.collect()
    assert "skew=true" in regrouped._jdf.queryExecution().executedPlan().toString()


def test_first_traversal_pass_uses_skew_join_for_high_fanout_parent(session, written):
    parent_expr = "CASE WHEN id > 20000 THEN xxhash64(id - 20000) WHEN id > 0 THEN xxhash64(0L) END"
    climb(
        session.range(40_000).selectExpr("xxhash64(id) AS node", f"{parent_expr} AS up")
    )
    first_pass = next(df for df in written if "stops" in df.columns)
    first_pass.collect()
    assert "skew=true" in first_pass._jdf.queryExecution().executedPlan().toString()


def test_batches_for_one_hot_group_do_not_rewrite_full_tables(spark, written):
    codes = ["1", "1.1", *map(str, range(2, 500))]
    activities = make_df(spark, "activities", outline(*codes, fin=Decimal(0)))
    budget_requests = assign_request_ids(
        *(make_request("set_budget", "1.1", fin=Decimal(n % 7)) for n in range(20))
    )
    updated_activities, _ = funding.update_budgets(
        activities, make_df(spark, "activity_requests", budget_requests), 1
    )
    assert dict(
        updated_activities.filter("fin > 0").select("mer_code", "fin").collect()
    ) == {"1": 6, "1.1": 5}

    links = spark.range(500).selectExpr("id AS mtu_id", "id AS mer_id", "0L AS usr_id")
    replacements = spark.range(4).selectExpr(
        "id AS request_id", "1L AS m_id", "id AS usr_id", "id + 1 AS new_usr_id"
    )
    replacements = replacements.selectExpr(
        "*", "BIGINT(NULL) AS other_id", "STRING(NULL) AS obstacle"
    )
    updated_links, _ = members.change_members(links, replacements, wave_size=1)
    assert [tuple(row) for row in updated_links.filter("usr_id > 0").collect()] == [
        (1, 1, 4)
    ]
    table_writes = [df for df in written if {"fin", "mtu_id"} & set(df.columns)]
    assert max(df.count() for df in table_writes if "obstacle" not in df.columns) <= 2


def test_replacements_on_hot_activity_are_partitioned_by_user(inputs, plain):
    for request in plain.requests("replace_member"):
        plain.apply(request)
    links, _ = members.replace_members(*inputs, wave_size=2)
    assert_same_rows(links, plain.links)


def test_batches_limit_group_size_and_preserve_order(spark):
    log = spark.range(100).selectExpr("id", "IF(id % 4 = 0, id, -1) AS pool")
    batches = [batch.collect() for batch in split_into_batches(log, "pool", "id", 30)]
    hot_group_ids = [
        sorted(row.id for row in batch if row.pool == -1) for batch in batches
    ]
    assert [len(batch) for batch in batches] == [55, 30, 15]
    assert sum(hot_group_ids, []) == [n for n in range(100) if n % 4]


def test_batched_budget_updates_match_reference(inputs, plain):
    forest, _, requests = inputs
    for request in plain.requests("set_budget"):
        plain.set_budget(request)
    updated_activities, _ = funding.update_budgets(
        forest.activities, requests, wave_size=20
    )
    assert_same_rows(updated_activities, plain.nodes)


def test_batched_budget_updates_within_ceilings_match_reference(inputs, plain):
    forest, _, requests = inputs
    for request in plain.requests("set_budget"):
        plain.set_budget_within_ceilings(request)
    updated_activities, _ = funding.update_within_ceilings(
        forest.activities, requests, wave_size=10
    )
    assert_same_rows(updated_activities, plain.nodes)


def test_batched_member_changes_match_reference(inputs, plain):
    forest, persons, requests = inputs
    for request in plain.requests("remove_member", "replace_member", "move_members"):
        plain.apply(request)
    index = members.build_member_index(forest.activities)
    resolved_requests = members.resolve_member_requests(
        requests, index, build_user_index(persons)
    )
    links, _ = members.change_members(forest.links, resolved_requests, wave_size=3)
    assert_same_rows(links, plain.links)
