"""The activity forest, with helpers for parent, child, sibling and membership lookups.

The join keys differ: a child's ``mer_parent`` references its parent's ``mer_node``, whereas a
link's ``mer_id`` references its activity's ``m_id``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, isnotnull, struct, when

from ledgerwood.functions.money import exact_sum, coalesce_zero
from ledgerwood.operators.joins import skew_join
from ledgerwood.sources.store import Commit

DERIVED, FIXED = 0, 1
BUDGET, TOTAL = "decimal(18,4)", "decimal(38,4)"


@dataclass(frozen=True)
class Forest:
    """Activities, their membership links and, for a persisted forest, its ``id_counters``."""

    activities: DataFrame
    links: DataFrame
    counters: DataFrame | None = None

    @classmethod
    def stored_in(cls, commit: Commit, prefix: str = "") -> "Forest":
        return cls(
            commit.read(f"{prefix}activities"), commit.read(f"{prefix}activity_members")
        )

    def tables(self, prefix: str = "") -> dict[str, DataFrame]:
        """Return the activities and links, keyed by table name."""
        return {
            f"{prefix}activities": self.activities,
            f"{prefix}activity_members": self.links,
        }


def is_fixed() -> Column:
    """Return whether an activity's budget is a ceiling on its children's total."""
    return col("type_fin").eqNullSafe(FIXED)


def aggregate_children(activities: DataFrame) -> DataFrame:
    """Compute ``child_count`` and ``children_sum`` for each ``mer_node`` referenced as a parent."""
    return (
        activities.filter("mer_parent IS NOT NULL")
        .groupBy(col("mer_parent").alias("mer_node"))
        .agg(
            count("*").alias("child_count"),
            exact_sum(coalesce_zero("fin"), 4).alias("children_sum"),
        )
    )


def with_children(df: DataFrame, activities: DataFrame | None = None) -> DataFrame:
    """Add ``child_count`` and ``children_sum``. Pass all ``activities`` if ``df`` is a subset."""
    joined = df.join(
        aggregate_children(df if activities is None else activities), "mer_node", "left"
    )
    return joined.withColumns(
        {name: coalesce_zero(name) for name in ("child_count", "children_sum")}
    )


def with_sibling_sum(df: DataFrame, activities: DataFrame) -> DataFrame:
    """Add ``sibling_sum`` to rows with ``mer_parent`` and ``fin``. Roots have no siblings."""
    totals = aggregate_children(activities).selectExpr(
        "mer_node AS mer_parent", "children_sum AS _family"
    )
    sibling_sum = coalesce_zero(col("_family") - coalesce_zero("fin")).alias(
        "sibling_sum"
    )
    return skew_join(df, totals, "mer_parent", "left").select(*df.columns, sibling_sum)


def with_parent(df: DataFrame, activities: DataFrame, *columns: str) -> DataFrame:
    """Add a ``parent`` struct with ``columns`` from the activity referenced by ``mer_parent``."""
    parents = activities.select(
        col("mer_node").alias("mer_parent"), struct(*columns).alias("parent")
    )
    return skew_join(df, parents, "mer_parent", "left")


def years_within_parent() -> dict[str, Column]:
    """Return the year columns, using the ``parent`` struct's value for any outside its range."""
    start = col("parent.year_start")
    stop = col("parent.year_stop")
    is_unbounded = start.isNull() | stop.isNull()
    return {
        name: when(is_unbounded | col(name).between(start, stop), col(name)).otherwise(
            bound
        )
        for name, bound in (("year_start", start), ("year_stop", stop))
    }


def get_leaves(activities: DataFrame) -> DataFrame:
    return activities.join(aggregate_children(activities), "mer_node", "left_anti")


def with_link_counts(activities: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``link_count``, which includes links to null, unknown and duplicate users."""
    counts = links.groupBy(col("mer_id").alias("m_id")).agg(
        count("*").alias("link_count")
    )
    return activities.join(counts, "m_id", "left").withColumn(
        "link_count", coalesce_zero("link_count")
    )


def with_membership(df: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``is_member``: whether a link exists for the row's ``m_id`` and ``usr_id``."""
    memberships = links.selectExpr(
        "mer_id AS m_id", "usr_id", "true AS is_member"
    ).distinct()
    joined = skew_join(df, memberships, ["m_id", "usr_id"], "left")
    return joined.withColumn("is_member", isnotnull("is_member"))


def reassign_links(links: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Reassign the links of each ``mer_id`` in ``id_mapping`` to its ``new_mer_id``."""
    joined = skew_join(
        links, id_mapping.select("mer_id", "new_mer_id"), "mer_id", "left"
    )
    return joined.withColumn("mer_id", coalesce("new_mer_id", "mer_id")).select(
        *links.columns
    )
