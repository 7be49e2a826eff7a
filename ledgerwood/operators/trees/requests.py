"""Resolve the activities and users that requests reference, and report request outcomes.

Requests identify an activity by ``mer_name`` and ``mer_code`` and a user by login. Neither key is
guaranteed to be unique, so each lookup has a status of ok, not_found or ambiguous. Null keys never
match.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, count, first, lit, when

from ledgerwood.operators.joins import hash_keys, filter_by_key_hashes, skew_join

ACTIVITY_KEY = ("mer_name", "mer_code")
OTHER_KEY = ("other_name", "other_code")

# Reasons that make a request a no-op rather than a rejection, because there is nothing to change.
_NO_OP_REASONS = ("exists", "already_member", "not_member", "already_deleted")


def filter_by_kind(requests: DataFrame, *kinds: str) -> DataFrame:
    return requests.filter(col("kind").isin(*kinds))


def _build_index(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Aggregate to one row per key, so that duplicate keys cannot fan out requests in a join."""
    is_unique = count("*") == 1
    value_columns = (
        when(is_unique, first(c)).alias(c) for c in df.columns if c not in key_columns
    )
    return df.groupBy(*key_columns).agg(is_unique.alias("is_unique"), *value_columns)


def build_activity_index(activities: DataFrame) -> DataFrame:
    """Index activities by name and code. Their other columns are null for ambiguous keys."""
    return _build_index(activities, ACTIVITY_KEY)


def filter_activities_by_keys(activities: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all activities whose name and code are in ``keys``, with rare false positives."""
    return filter_by_key_hashes(activities, ACTIVITY_KEY, hash_keys(keys.dropna()))


def build_user_index(persons: DataFrame) -> DataFrame:
    return _build_index(persons.select("user_name", "person_id"), ["user_name"])


def look_up(
    requests: DataFrame,
    index: DataFrame,
    join_keys: Sequence[str],
    status_column: str,
    *columns: str,
) -> DataFrame:
    """Left join to ``index``, adding the lookup status and ``columns`` (SQL over the index)."""
    key_aliases = [
        f"{index_key} AS {join_key}"
        for index_key, join_key in zip(index.columns, join_keys)
    ]
    entries = index.selectExpr(
        *key_aliases, *columns, f"IF(is_unique, 'ok', 'ambiguous') AS {status_column}"
    )
    joined = skew_join(requests, entries, join_keys, "left")
    return joined.withColumn(status_column, coalesce(status_column, lit("not_found")))


def resolve_activity(
    requests: DataFrame, activities: DataFrame, *columns: str
) -> DataFrame:
    """Add each request's activity lookup ``status``, and the activity's ``columns`` if it is ok."""
    index = build_activity_index(
        filter_activities_by_keys(activities, requests.select(*ACTIVITY_KEY))
    )
    return look_up(requests, index, ACTIVITY_KEY, "status", *columns)


def resolve_user(requests: DataFrame, users: DataFrame, prefix: str = "") -> DataFrame:
    """Add ``usr_id`` and ``user_status`` from the output of ``build_user_index``.

    Pass the ``new_`` prefix to resolve the replacement user's login instead.
    """
    login_column = f"{prefix}user_name"
    status_column = f"{prefix}user_status"
    return look_up(
        requests, users, [login_column], status_column, f"person_id AS {prefix}usr_id"
    )


def unresolved_reason(**status_columns: str) -> Column:
    """Return a reason such as ``activity_not_found`` for the first status column that is not ok."""
    reasons = (
        when(col(status_column) != "ok", concat(lit(f"{entity}_"), status_column))
        for entity, status_column in status_columns.items()
    )
    return coalesce(*reasons)


def unresolved_user_reason() -> Column:
    """Return the ``unresolved_reason`` for the logins that a request's kind requires."""
    requires_user = col("kind").isin("add_member", "remove_member", "replace_member")
    return coalesce(
        when(requires_user, unresolved_reason(user="user_status")),
        when(
            col("kind") == "replace_member",
            unresolved_reason(new_user="new_user_status"),
        ),
    )


def outcomes(requests: DataFrame, failure_reason: Column) -> DataFrame:
    """Return ``request_id``, ``outcome`` and ``reason``. A null failure reason means applied."""
    outcome = (
        when(failure_reason.isNull(), "applied")
        .when(failure_reason.isin(*_NO_OP_REASONS), "noop")
        .otherwise("rejected")
    )
    reason = coalesce(failure_reason, lit("ok"))
    return requests.select(
        "request_id", outcome.alias("outcome"), reason.alias("reason")
    )
