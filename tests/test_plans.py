"""Check physical plans for predicate pushdown, column pruning and JVM-only execution."""

import re

import pytest

from ledgerwood.plans import banking, lending, outliers, portfolio, sales, tree_reports


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def no_broadcasts(tuned_spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    return tuned_spark(settings | {"spark.sql.maxMetadataStringLength": "2000"})


@pytest.mark.parametrize(
    ("job", "pushed", "unread"),
    [
        (banking.daily_commission_sum, "GreaterThanOrEqual(ts,2012-04-20", "currency"),
        (
            portfolio.lifo_open_lots,
            "LessThanOrEqual(trade_date,2021-06-30",
            "booked_at",
        ),
        (sales.top_buyers, "GreaterThanOrEqual(ord_time,2021-12-01", "purchase_id"),
        (lending.books_under_price, "LessThan(cost,100000", "genre"),
        (tree_reports.tree_lookup, "EqualTo(kind,lookup", "year_start"),
    ],
)
def test_scans_push_down_filters_and_prune_columns(
    no_broadcasts, datasets, job, pushed, unread
):
    plan = get_physical_plan(job(no_broadcasts, datasets["sample"]))
    assert pushed in plan
    assert not any(
        unread in read_schema for read_schema in re.findall(r"ReadSchema: (.*)", plan)
    )


@pytest.mark.parametrize(
    "job",
    [
        portfolio.lifo_open_lots,
        portfolio.quotes_asof,
        portfolio.portfolio_daily_pnl,
        banking.txn_document_asof,
        outliers.outlier_days_report,
        lending.loans_outstanding_daily,
        tree_reports.tree_audit,
    ],
)
def test_plans_avoid_cross_joins_single_partitions_and_python_udfs(
    no_broadcasts, datasets, job
):
    plan = get_physical_plan(job(no_broadcasts, datasets["sample"]))
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|Python|InArrow", plan
    )
