"""Number every tree in preorder, so that each subtree is a contiguous range of positions.

An activity's position (``place``) is its parent's plus one, plus the subtree sizes of its preceding
siblings. Sizes are aggregated bottom-up and offsets summed top-down, both by pointer jumping, so no
tree has to fit in a single task. A cycle is broken above its lowest ``m_id``, which becomes the root.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    length,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from ledgerwood.functions.money import coalesce_zero
from ledgerwood.functions.text import coalesce_empty
from ledgerwood.operators.hierarchy import climb
from ledgerwood.operators.joins import skew_join
from ledgerwood.operators.running import with_running_aggregates, total
from ledgerwood.operators.trees.requests import ACTIVITY_KEY, build_activity_index
from ledgerwood.operators.trees.structure import traverse_ancestors
from ledgerwood.session import SHUFFLE_PARTITIONS
from ledgerwood.sources.scratch import stage
from ledgerwood.sources.store import Commit, Store
from ledgerwood.sources.tables import cluster_by_range

POSITIONS_PER_BUCKET = 1 << 20

# A subtree joins to every bin it overlaps, so at most two bins of extra rows need filtering out.
_POSITIONS_PER_BIN = 32
_TOP_DOWN_FOLDS = {
    "top_id": "upper.top_id",
    "tree_size": "upper.tree_size",
    "place": "lower.place + upper.place",
    "tree_level": "lower.tree_level + upper.tree_level",
}
_EXTENT_COLUMNS = [
    "top_id",
    "place",
    "tree_level",
    "size",
    "first_place",
    "last_place",
    "loop_length",
]


def _break_cycles(activities: DataFrame) -> DataFrame:
    """Return the nodes as an acyclic forest, with ``loop_length`` set on those that were in a cycle."""
    traversal = traverse_ancestors(
        activities.select("m_id", *ACTIVITY_KEY, "mer_node", "mer_parent")
    )
    cycle_nodes = traversal.parents.join(traversal.loop_nodes(), "node").select(
        "node", "loop"
    )
    cycle_lengths = cycle_nodes.groupBy("loop").agg(
        count("*").cast("int").alias("loop_length")
    )
    nodes = traversal.nodes.join(
        skew_join(cycle_nodes, cycle_lengths, "loop"), "node", "left"
    )
    parent_expr = "IF(m_id <=> loop, NULL, up) AS up"
    return stage(
        nodes.selectExpr(
            "m_id", *ACTIVITY_KEY, "node", parent_expr, "loop_length", "1L AS size"
        )
    )


def number_outline(activities: DataFrame) -> DataFrame:
    """Compute each activity's ``top_id``, ``place``, ``tree_level`` and range of reachable positions.

    Siblings are ordered by code length, code and id. An activity in a cycle can reach everything
    under its root, but ``size`` only counts its subtree after the cycle is broken.
    """
    nodes = _break_cycles(activities)
    descendant_counts = (
        climb(nodes).gather(F.sum("size").alias("size")).toDF("node", "below")
    )
    code = coalesce_empty("mer_code")
    size_and_sort_columns = {
        "size": coalesce_zero("below") + 1,
        "code": code,
        "code_length": length(code),
    }
    sized = stage(
        nodes.join(descendant_counts, "node", "left").withColumns(size_and_sort_columns)
    )
    preceding_sizes = {"elders": total("size")}
    sized = with_running_aggregates(
        sized, ["up"], ["code_length", "code", "m_id"], preceding_sizes, inclusive=False
    )
    parents = nodes.selectExpr("node AS up", "true AS has_parent")
    initial_values = {
        "top_id": col("m_id"),
        "tree_size": col("size"),
        "place": coalesce_zero(when(col("has_parent"), col("elders"))) + 1,
        "tree_level": lit(1),
    }
    offsets = stage(skew_join(sized, parents, "up", "left").withColumns(initial_values))
    positions = climb(offsets, _TOP_DOWN_FOLDS).finish()
    range_bounds = {
        "first_place": expr("IF(loop_length IS NULL, place, 1)"),
        "last_place": expr("IF(loop_length IS NULL, place + size - 1, tree_size)"),
    }
    return positions.withColumns(range_bounds).select(
        "m_id", *ACTIVITY_KEY, *_EXTENT_COLUMNS
    )


def _bucket_id(root_id: Column, chunk: Column, num_buckets: int) -> Column:
    return pmod(
        xxhash64(root_id.cast("long"), chunk.cast("long")), lit(num_buckets)
    ).cast("int")


def _relative_level(target: Column) -> Column:
    """Return the level relative to ``target``, adding the cycle length for rows reached by wrapping around."""
    in_subtree = col("place").between(
        target["place"], target["place"] + target["size"] - 1
    )
    cycle_offset = when(in_subtree, 0).otherwise(target["loop_length"])
    return (col("tree_level") - target["tree_level"] + 1 + cycle_offset).alias(
        "tree_level"
    )


@dataclass(frozen=True)
class OutlineIndex:
    """The stored ``outline`` table and ``outline_keys``, its lookup table by name and code.

    Each chunk of ``shelf_places`` positions in a tree is stored, sorted, in one bucket (a ``shelf``
    partition directory). A small tree fits in one partition; a very large one is spread across all.
    """

    commit: Commit

    @classmethod
    def build(
        cls,
        store: Store,
        activities: DataFrame,
        shelf_places: int = POSITIONS_PER_BUCKET,
    ) -> "OutlineIndex":
        num_buckets = int(store.spark.conf.get(SHUFFLE_PARTITIONS))
        bucket = _bucket_id(
            col("top_id"), expr(f"place DIV {shelf_places}"), num_buckets
        )
        rows = stage(number_outline(activities).withColumn("shelf", bucket))
        keys = build_activity_index(
            rows.select(*ACTIVITY_KEY, *_EXTENT_COLUMNS)
        ).filter("is_unique")
        keys = keys.select(*ACTIVITY_KEY, struct(*_EXTENT_COLUMNS).alias("target"))
        with store.commit("outline") as pending_commit:
            pending_commit.facts["shelving"] = [num_buckets, shelf_places]
            pending_commit.retire(["outline"])
            pending_commit.write(
                "outline",
                cluster_by_range(rows, ["shelf", "top_id", "place"]),
                ["shelf"],
            )
            pending_commit.replace(outline_keys=cluster_by_range(keys, ACTIVITY_KEY))
        return cls(pending_commit)

    @classmethod
    def stored_in(cls, store: Store) -> "OutlineIndex":
        if not (commit := store.last_with("outline")):
            raise FileNotFoundError(f"no outline index in {store.root}")
        return cls(commit)

    def rows(self) -> DataFrame:
        return self.commit.read("outline")

    def subtree(self, name: str, code: str) -> DataFrame:
        """Read one activity's subtree with a range scan; empty if the key is unknown or ambiguous."""
        matches_key = (col("mer_name") == name) & (col("mer_code") == code)
        if not (
            key_row := self.commit.read("outline_keys").filter(matches_key).first()
        ):
            return self.rows().limit(0).select("m_id", "mer_code", "tree_level")
        target, (num_buckets, chunk_size) = (
            key_row.target,
            self.commit.facts["shelving"],
        )
        chunks = range(
            target.first_place // chunk_size, target.last_place // chunk_size + 1
        )
        rows = self.rows().filter(
            col("shelf").isin(
                [
                    _bucket_id(lit(target.top_id), lit(chunk), num_buckets)
                    for chunk in chunks
                ]
            )
            & (col("top_id") == target.top_id)
            & col("place").between(target.first_place, target.last_place)
        )
        extent = struct(
            *(lit(target[column]).alias(column) for column in _EXTENT_COLUMNS)
        )
        return rows.select("m_id", "mer_code", _relative_level(extent))

    def subtrees(self, requests: DataFrame) -> DataFrame:
        """Return the subtree for every request, using a binned range join on position."""
        targets = skew_join(requests, self.commit.read("outline_keys"), ACTIVITY_KEY)
        first_bin, last_bin = (
            f"target.{bound}_place DIV {_POSITIONS_PER_BIN}"
            for bound in ("first", "last")
        )
        target_bins = targets.selectExpr(
            "request_id",
            "target",
            "target.top_id",
            f"explode(sequence({first_bin}, {last_bin})) AS bin",
        )
        rows = self.rows().withColumn("bin", expr(f"place DIV {_POSITIONS_PER_BIN}"))
        return (
            skew_join(target_bins, rows, ["top_id", "bin"])
            .filter("place BETWEEN target.first_place AND target.last_place")
            .select("request_id", "m_id", "mer_code", _relative_level(col("target")))
        )
