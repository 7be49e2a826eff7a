"""Activity lookups as SQL functions, available to any statement in a session.

    SELECT mer_code, activity_allowed_amount(mer_name, mer_code, fin) FROM proposals
    WHERE activity_is_leaf(mer_name, mer_code)

Registration precomputes a profile for every activity. Each function body is a subquery on those
profiles, which Spark plans as a join, so calls need no per-row scan and no Python. Results match
those of ``lookups`` and reflect the tables at registration time.

The subqueries use null-safe equality (``<=>``) even though their tables have no null keys. This
makes Spark reshuffle both sides of the join, which adaptive query execution needs in order to split
a skewed activity key. All calls in a statement reuse one shuffle of the profiles.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from ledgerwood.functions.money import coalesce_zero
from ledgerwood.operators.joins import skew_join
from ledgerwood.operators.trees.budgets import CeilingLookup, budget_cap
from ledgerwood.operators.trees.forest import (
    BUDGET,
    TOTAL,
    Forest,
    aggregate_children,
    is_fixed,
    with_children,
    with_link_counts,
)
from ledgerwood.operators.trees.requests import (
    ACTIVITY_KEY,
    build_activity_index,
    build_user_index,
)
from ledgerwood.sources.scratch import stage, staging_scope
from ledgerwood.sources.store import Store

_PARENT_COLUMNS = ("m_id", "fin", "year_start", "year_stop")
_PROFILE_COLUMNS = (
    *(
        "m_id",
        "child_count",
        "link_count",
        "sibling_sum",
        "children_sum",
        "fixed_id",
        "cap",
    ),
    *(f"parent_{name}" for name in _PARENT_COLUMNS),
)


class _SqlFunction(NamedTuple):
    """``answer`` is a SQL expression over the arguments and activity profile (null if not found)."""

    returns: str
    answer: str
    argument: str = ""


def _zero_if_missing(expr: str) -> str:
    return f"IF(a.is_unique IS NULL, 0, {expr})"


def _year_within_parent(bound: str) -> _SqlFunction:
    start = "a.parent_year_start"
    stop = "a.parent_year_stop"
    in_range = f"{start} IS NULL OR {stop} IS NULL OR asked BETWEEN {start} AND {stop}"
    return _SqlFunction(
        "INT", f"IF(a.is_unique, IF({in_range}, asked, a.parent_{bound}), NULL)", "INT"
    )


FUNCTIONS = {
    "activity_exists": _SqlFunction("BOOLEAN", "a.is_unique IS NOT NULL"),
    "activity_id": _SqlFunction("BIGINT", "a.m_id"),
    "activity_parent_id": _SqlFunction("BIGINT", "a.parent_m_id"),
    "activity_is_leaf": _SqlFunction(
        "BOOLEAN", "a.is_unique IS NOT NULL AND a.child_count = 0"
    ),
    "activity_child_count": _SqlFunction("BIGINT", _zero_if_missing("a.child_count")),
    "activity_member_count": _SqlFunction("BIGINT", _zero_if_missing("a.link_count")),
    "activity_has_member": _SqlFunction(
        "BOOLEAN",
        """IF(
            a.is_unique IS NOT FALSE
                AND (SELECT any(is_unique) FROM {users} WHERE user_name <=> asked),
            (SELECT count(*) FROM {seats} WHERE mer_name <=> name AND mer_code <=> code
                AND user_name <=> asked) > 0,
            NULL
        )""",
        "STRING",
    ),
    "activity_sibling_sum": _SqlFunction(TOTAL, _zero_if_missing("a.sibling_sum")),
    "activity_children_sum": _SqlFunction(TOTAL, _zero_if_missing("a.children_sum")),
    "activity_parent_fin": _SqlFunction(
        BUDGET, "IF(NOT a.is_unique, NULL, nvl(a.parent_fin, 0))"
    ),
    "activity_fixed_id": _SqlFunction("BIGINT", "a.fixed_id"),
    "activity_allowed_amount": _SqlFunction(
        TOTAL, "IF(a.is_unique, IF(asked > a.cap, a.cap, asked), NULL)", TOTAL
    ),
    "activity_start_year": _year_within_parent("year_start"),
    "activity_stop_year": _year_within_parent("year_stop"),
}


def _build_parent_profiles(activities: DataFrame) -> DataFrame:
    """Return each ``mer_parent``'s child total and, if it exists, its attributes and ceiling."""
    totals = stage(aggregate_children(activities).select("mer_node", "children_sum"))
    parents = activities.select("mer_node", "mer_parent", "type_fin", *_PARENT_COLUMNS)
    parents = stage(totals.join(parents, "mer_node", "left"))
    return (
        CeilingLookup(parents)
        .attach(parents)
        .select(
            col("mer_node").alias("mer_parent"),
            col("children_sum").alias("family_sum"),
            *(col(name).alias(f"parent_{name}") for name in _PARENT_COLUMNS),
            "fixed_id",
            "fixed_fin",
            "distance",
        )
    )


def _build_activity_profiles(forest: Forest) -> DataFrame:
    """Return one row per name and code, with every column the SQL functions need."""
    profiles = with_link_counts(with_children(forest.activities), forest.links)
    profiles = skew_join(
        profiles, _build_parent_profiles(forest.activities), "mer_parent", "left"
    )
    profiles = profiles.withColumns(
        {
            "sibling_sum": coalesce_zero(col("family_sum") - coalesce_zero("fin")),
            "fixed_id": when(is_fixed(), col("m_id")).otherwise(col("fixed_id")),
            "fixed_fin": when(is_fixed(), col("fin")).otherwise(col("fixed_fin")),
            "distance": when(is_fixed(), 0).otherwise(col("distance") + 1),
        }
    )
    profiles = profiles.withColumn("cap", budget_cap()).dropna(subset=ACTIVITY_KEY)
    return build_activity_index(profiles.select(*ACTIVITY_KEY, *_PROFILE_COLUMNS))


def register_functions(forest: Forest, persons: DataFrame) -> None:
    """Register ``FUNCTIONS`` in the session, replacing any previous definitions.

    Each takes an activity's name and code; four also take a login, an amount or a year.
    """
    spark = persons.sparkSession
    users = build_user_index(persons).dropna(subset="user_name")
    keys = forest.activities.selectExpr("m_id AS mer_id", *ACTIVITY_KEY)
    logins = persons.selectExpr("person_id AS usr_id", "user_name")
    memberships = skew_join(skew_join(forest.links, keys, "mer_id"), logins, "usr_id")
    memberships = memberships.select(*ACTIVITY_KEY, "user_name").dropna().distinct()
    with staging_scope():
        tables = Store(spark).publish(
            profiles=_build_activity_profiles(forest), users=users, seats=memberships
        )
    views = {table: f"_activity_{table}" for table in tables.schemas}
    for table, view in views.items():
        tables.read(table).createOrReplaceTempView(view)

    def create_function(signature: str, return_type: str, body: str) -> None:
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS {return_type} RETURN {body}"
        )

    profile_schema = tables.read("profiles").drop(*ACTIVITY_KEY).schema
    fields = ", ".join(f"max({column}) AS {column}" for column in profile_schema.names)
    lookup_clause = (
        f"FROM {views['profiles']} WHERE mer_name <=> name AND mer_code <=> code"
    )
    # Calls reuse a shuffle only if they read the same plain columns. The array prevents pruning.
    profile_expr = f"element_at(array((SELECT struct({fields}) {lookup_clause})), 1)"
    for name, (return_type, template, arg_type) in FUNCTIONS.items():
        params = "name STRING, code STRING" + (
            f", asked {arg_type}" if arg_type else ""
        )
        args = "name, code" + (", asked" if arg_type else "")
        create_function(
            f"_{name}(a {profile_schema.simpleString()}, {params})",
            return_type,
            template.format(**views),
        )
        create_function(
            f"{name}({params})", return_type, f"_{name}({profile_expr}, {args})"
        )
