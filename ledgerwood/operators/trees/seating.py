"""Order-dependent member changes, computed on memberships instead of individual links.

A membership is a distinct (activity, user) pair, regardless of duplicate links. A task receives only
the memberships that its request batch references. It emits their changes, which are then applied to
the links with joins.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from ledgerwood.operators.joins import skew_join

MEMBERSHIP_KEY = ["mer_id", "usr_id"]
MEMBERSHIP_CHANGE_SCHEMA = (
    "mer_id BIGINT, usr_id BIGINT, mtu_id BIGINT, new_mer_id BIGINT, new_usr_id BIGINT"
)


class MembershipState:
    """Tracks memberships and their origins. A change returns its failure reason, if any."""

    def __init__(self):
        self._seats: dict[int, dict[int | None, list[dict]]] = defaultdict(dict)
        self._removed: list[dict] = []
        # Maps each activity to the activities whose original links it now owns (by default, itself).
        self._holds: dict[int, list[int]] = {}

    def users(self, m_id: int) -> Collection[int | None]:
        return self._seats[m_id].keys()

    def load(self, m_id: int, usr_id: int | None) -> None:
        self._seats[m_id][usr_id] = (
            [] if usr_id is None else [{"mer_id": m_id, "usr_id": usr_id}]
        )

    def add(self, m_id: int, usr_id: int, mtu_id: int) -> None:
        self._seats[m_id][usr_id] = [{"mtu_id": mtu_id}]

    def remove(self, m_id: int, usr_id: int) -> str | None:
        if usr_id not in self.users(m_id):
            return "not_member"
        self._removed += self._seats[m_id].pop(usr_id)
        return None

    def replace(self, m_id: int, usr_id: int, new_usr_id: int) -> str | None:
        if usr_id not in self.users(m_id):
            return "not_member"
        if new_usr_id in self.users(m_id):
            return "already_member"
        self._seats[m_id][new_usr_id] = self._seats[m_id].pop(usr_id)
        return None

    def move(self, source: int, destination: int) -> None:
        """Move all members, merging small into large so that long chains of moves stay cheap."""
        smaller, larger = sorted(
            (self._seats.pop(source, {}), self._seats[destination]), key=len
        )
        larger |= {
            user: _merge_lists(origins, larger.get(user, []))
            for user, origins in smaller.items()
        }
        self._seats[destination] = larger
        moved_sources, self._holds[source] = self._holds.get(source, [source]), []
        self._holds[destination] = _merge_lists(
            moved_sources, self._holds.get(destination, [destination])
        )

    def changes(self) -> Iterator[dict]:
        """Yield ``MEMBERSHIP_CHANGE_SCHEMA`` rows for each membership and new link, then the moves."""
        yield from self._removed
        for m_id, users in self._seats.items():
            for usr_id, origins in users.items():
                yield from (
                    origin | {"new_mer_id": m_id, "new_usr_id": usr_id}
                    for origin in origins
                )
        for m_id, sources in self._holds.items():
            yield from ({"mer_id": source, "new_mer_id": m_id} for source in sources)


def _merge_lists(first: list, second: list) -> list:
    shorter, longer = sorted((first, second), key=len)
    longer.extend(shorter)
    return longer


def get_referenced_ids(batch: DataFrame, column: str, other_column: str) -> DataFrame:
    """Return the distinct non-null values of both columns per ``pool``, aliased as ``column``."""
    ids = batch.selectExpr(
        "pool", f"explode(array({column}, {other_column})) AS {column}"
    )
    return ids.dropna().distinct()


def get_referenced_memberships(links: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the memberships of the activities that a batch references.

    One row per activity represents all users that the batch does not reference.
    """
    memberships = links.selectExpr("pool", "mer_id AS m_id", "usr_id")
    memberships = skew_join(
        memberships,
        get_referenced_ids(batch, "m_id", "other_id"),
        ["pool", "m_id"],
        "left_semi",
    )
    users = get_referenced_ids(batch, "usr_id", "new_usr_id").withColumn(
        "named", col("usr_id")
    )
    return (
        skew_join(memberships, users, ["pool", "usr_id"], "left")
        .groupBy("pool", "m_id", "named")
        .agg(F.min("usr_id").alias("usr_id"))
        .drop("named")
    )


def with_new_users(links: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply user removals and replacements to ``links``, which must have a ``pool`` column."""
    user_changes = changes.selectExpr(
        "pool", *MEMBERSHIP_KEY, "new_usr_id", "new_usr_id IS NULL AS removed"
    )
    retained = skew_join(links, user_changes, ["pool", *MEMBERSHIP_KEY], "left").filter(
        "removed IS NOT TRUE"
    )
    return retained.withColumn("usr_id", coalesce("new_usr_id", "usr_id")).select(
        *links.columns
    )


def reseated(links: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``MembershipState.changes``, including moves, to links that have a ``pool`` column."""
    moves = changes.filter("usr_id IS NULL").select("pool", "mer_id", "new_mer_id")
    joined = skew_join(
        with_new_users(links, changes), moves, ["pool", "mer_id"], "left"
    )
    return joined.withColumn("mer_id", coalesce("new_mer_id", "mer_id")).select(
        *links.columns
    )
