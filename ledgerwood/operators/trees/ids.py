"""Deterministic id generation for new activities and links."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from ledgerwood.operators.joins import union_all
from ledgerwood.operators.running import with_row_number
from ledgerwood.operators.trees.forest import Forest
from ledgerwood.operators.trees.requests import ACTIVITY_KEY, filter_by_kind
from ledgerwood.sources.scratch import stage
from ledgerwood.sources.store import PendingCommit

# Initial value of each id sequence in an empty store.
FIRST_IDS = {"m_id": 1000, "usr_id": 300, "mer_node": 2500, "mtu_id": 700}
# Maximum number of activities one request can add: a split creates two.
_IDS_PER_REQUEST = 2


def _get_next_ids(used_ids: DataFrame) -> DataFrame:
    return used_ids.agg(
        *(
            coalesce(F.max(name) + 1, lit(FIRST_IDS[name])).alias(name)
            for name in used_ids.columns
        )
    )


def id_counters(forest: Forest, persons: DataFrame | None = None) -> DataFrame:
    """Return a single row with the next available value of each id.

    Dangling references count as used; otherwise orphaned activities and links could attach to a new
    activity. Values below the forest's stored counters also count, so deleted ids are not reused.
    """
    used_ids = [
        forest.activities.selectExpr(
            "m_id", "greatest(mer_node, mer_parent) AS mer_node"
        ),
        forest.links.selectExpr("mer_id AS m_id", "usr_id", "mtu_id"),
    ]
    if persons is not None:
        used_ids.append(persons.selectExpr("person_id AS usr_id"))
    if forest.counters is not None:
        used_ids.append(
            forest.counters.selectExpr(*(f"{name} - 1 AS {name}" for name in FIRST_IDS))
        )
    return _get_next_ids(union_all(used_ids))


def write_id_counters(pending_commit: PendingCommit, base_forest: Forest) -> None:
    """Write ``id_counters`` that exceed every id in both the base forest and the pending commit."""
    combined_tables = (
        (
            df.unionByName(pending_commit.read(name))
            if name in pending_commit.schemas
            else df
        )
        for name, df in base_forest.tables().items()
    )
    pending_commit.write(
        "id_counters", id_counters(Forest(*combined_tables, base_forest.counters))
    )


class FreeIds(NamedTuple):
    """The start of an unused range for each id sequence."""

    m_id: int
    mer_node: int
    mtu_id: int

    @classmethod
    def after(cls, forest: Forest) -> "FreeIds":
        return cls(*id_counters(forest).select(*cls._fields).first())

    def reserve(self, requests: DataFrame) -> DataFrame:
        """Add a ``free`` struct with the start of the id ranges reserved for each request.

        Requests can then allocate ids independently. As with a database sequence, unused ids leave gaps.
        """
        offset = (col("_turn") - 1) * _IDS_PER_REQUEST
        start_ids = struct(
            *((offset + start).alias(name) for name, start in self._asdict().items())
        )
        numbered = with_row_number(requests, [], ["request_id"], "_turn")
        return numbered.withColumn("free", start_ids).drop("_turn")


def assign_surrogate_keys(activities: DataFrame, requests: DataFrame) -> DataFrame:
    """Assign consecutive ids, in request order, to each requested name and code not already in use."""
    new_keys = stage(
        filter_by_kind(requests, "add_node")
        .dropna(subset=ACTIVITY_KEY)
        .groupBy(*ACTIVITY_KEY)
        .agg(F.min("request_id").alias("request_id"))
        .join(
            activities.select(*ACTIVITY_KEY).distinct(), list(ACTIVITY_KEY), "left_anti"
        )
    )
    next_ids = _get_next_ids(activities.select("m_id", "mer_node")).first().asDict()
    return with_row_number(new_keys, [], ["request_id"], "serial").select(
        "request_id",
        *ACTIVITY_KEY,
        *(
            (col("serial") + (start - 1)).alias(name)
            for name, start in next_ids.items()
        ),
    )
