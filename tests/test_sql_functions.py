"""Tests for activity lookups registered as session-scoped SQL functions."""

import re
from collections import Counter
from decimal import Decimal

import pytest

from ledgerwood.operators.trees.forest import Forest
from ledgerwood.operators.trees.sql_functions import FUNCTIONS, register_functions
from tests.support.outlines import outline
from tests.support.tables import Rows, make_df


def install_test_functions(session, activities: Rows) -> None:
    links = make_df(
        session, "activity_members", [{"mtu_id": 1, "mer_id": 1, "usr_id": 7}]
    )
    persons = make_df(session, "persons", [{"person_id": 7, "user_name": "ann"}])
    register_functions(
        Forest(make_df(session, "activities", activities), links), persons
    )


@pytest.fixture(scope="module")
def session(spark):
    root, *children = outline("1", "1.1", "1.2", fin=Decimal(30), type_fin=0)
    root |= {"fin": Decimal(100), "type_fin": 1, "year_start": 2020, "year_stop": 2024}
    install_test_functions(session := spark.newSession(), [root, *children])
    return session


def test_functions_accept_literal_arguments(session):
    result = session.sql(
        """SELECT activity_parent_id('plan', '1.1'), activity_has_member('plan', '1.1', 'ann'),
           activity_allowed_amount('plan', '1.1', 500), activity_start_year('plan', '1.1', 1999),
           activity_exists('Plan', '1'), activity_child_count(NULL, '1'),
           activity_has_member('plan', '1.1', 'bob')"""
    )
    assert len(FUNCTIONS) == 14
    assert tuple(result.first()) == (0, True, 70, 2020, False, 0, None)


def test_nested_and_filter_calls_on_arbitrary_columns_are_planned_as_joins(session):
    result = session.sql(
        """SELECT code, activity_allowed_amount(name, code, 3 * activity_sibling_sum(name, code))
           FROM VALUES ('plan', '1', 0), ('plan', '1.2', 0), ('plan', '9', 0) AS t(name, code, a)
           WHERE activity_is_leaf(name, code)"""
    )
    assert result.collect() == [("1.2", 70)]
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan and not re.search("CartesianProduct|NestedLoop|Python", plan)


def test_null_arguments_do_not_match_null_activity_keys(spark):
    root, null_name_row, null_code_row = outline("1", "1.1", "1.2")
    activities = [
        root,
        null_name_row | {"mer_name": None},
        null_code_row | {"mer_code": None},
    ]
    install_test_functions(session := spark.newSession(), activities)
    result = session.sql(
        """SELECT activity_exists(name, code), activity_has_member(name, code, 'ann')
           FROM VALUES (NULL, '1.1'), ('plan', NULL) AS t(name, code)"""
    )
    assert result.collect() == [(False, False)] * 2


def test_hot_key_lookups_use_skew_joins(tuned_spark):
    session = tuned_spark(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    install_test_functions(session, outline("1", "1.1", "1.2"))
    result = session.sql("""SELECT id, activity_child_count(name, code) AS children,
                  activity_has_member(name, code, login) AS is_member
           FROM (SELECT id, IF(id % 100 = 0, 'other', 'plan') AS name,
                        IF(id % 100 = 0, string(id), '1') AS code, IF(id < 0, '', 'ann') AS login
                 FROM range(0, 40000, 1, 8))""")
    counts = Counter((row.children, row.is_member) for row in result.collect())
    assert counts == {(2, False): 39_600, (0, False): 400}
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan")[0]
    )
    skew_markers = re.findall(r"\w+Join(\(skew=true\))?", plan)
    assert skew_markers and all(skew_markers), plan


def test_multiple_calls_in_one_query_shuffle_lookup_table_once(tuned_spark):
    session = tuned_spark({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    install_test_functions(session, outline("1", "1.1", "1.2"))
    result = session.sql(
        """SELECT activity_id(name, code), activity_parent_id(name, code),
                  activity_child_count(name, code)
           FROM VALUES ('plan', '1'), ('plan', '1.2') AS t(name, code)"""
    )
    assert sorted(result.collect()) == [(0, None, 2), (2, 0, 0)]
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan")[0]
    )
    assert plan.count("- Exchange hashpartitioning(coalesce(mer_name") == 1, plan


def test_reregistering_replaces_functions_only_in_target_session(spark, session):
    other_session = spark.newSession()
    query = "SELECT activity_child_count('plan', '1')"
    for codes, expected_count in ((["1", "1.1"], 1), (["1"], 0)):
        install_test_functions(other_session, outline(*codes))
        assert other_session.sql(query).first()[0] == expected_count
    assert session.sql(query).first()[0] == 2
