"""Exact top-k inner product search within score windows, using an inverted multi-index.

Cells are assigned to shards of bounded size, and the search is iterative. In each step, a query
pops its next cells from the multi-sequence heap and is routed to their shards; the best hits so far
then tighten the lower bounds of its windows. A query terminates when the next cell's upper bound is
below all its lower bounds, which guarantees exact results for every window. Each step probes a
bounded number of cells per query and does not shuffle shards that no query probes.
"""

from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_repeat,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    expr,
    lit,
    map_from_entries,
    row_number,
    size,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ledgerwood.llm.cells import (
    PROBE_SCHEMA,
    CellIndex,
    assign_shards,
    fit_codebook,
    split_subvectors,
    to_matrix,
    find_nearest_centroids,
)
from ledgerwood.llm.staging import stage, stage_with_metrics
from ledgerwood.operators.joins import skew_join

SAMPLE_ROWS = 16_384
CELL_ROWS = 256
SHARD_ROWS = 8_192
STEP_CELLS = 256

_MAX_CODEWORDS = 256
# The first step only needs to establish score lower bounds for later steps.
_FIRST_STEP_CELLS = 8
_TILE_SCORES = 1 << 19
_HITS_SCHEMA = "id bigint, window bigint, hit bigint, score bigint"


def _top_k_hits(hits: np.ndarray, k: int) -> np.ndarray:
    """Return the top ``k`` hits per query and window. Columns follow ``_HITS_SCHEMA``."""
    query_ids, windows, hit_ids, scores = hits.T
    ranked = hits[np.lexsort((hit_ids, -scores, windows, query_ids))]
    outside_top_k = (ranked[k:, :2] == ranked[: max(len(ranked) - k, 0), :2]).all(1)
    return np.delete(ranked, np.flatnonzero(outside_top_k) + k, axis=0)


def _scan(
    queries: pa.Table, rows: pa.Table, width: int, k: int, same_label: bool
) -> pa.Table:
    """Scan the probed cells of one shard and return the top hits for a block of queries."""
    hit_batches = [np.empty((0, 4), np.int64)]
    if len(queries) and len(rows):
        query_vectors = to_matrix(queries["vector"], width)
        row_vectors = to_matrix(rows["vector"], width)
        if (
            float(abs(query_vectors).max()) * float(abs(row_vectors).max()) * width
            < 2**53
        ):
            query_vectors = query_vectors.astype(np.float64)
            row_vectors = row_vectors.astype(np.float64)
        labels = pa.chunked_array(queries["label"].chunks + rows["label"].chunks)
        labels = pc.index_in(labels, labels.unique()).to_numpy()
        query_labels, row_labels = np.split(labels, [len(queries)])
        query_ids = queries["id"].to_numpy()
        row_ids = rows["id"].to_numpy()
        num_windows = len(queries["lows"][0])
        lows, highs = (
            to_matrix(queries[name], num_windows) for name in ("lows", "highs")
        )
        min_scores = lows.min(1, keepdims=True)
        row_cells = rows["cell"].to_numpy()
        probed_cells = pc.list_flatten(queries["cells"]).to_numpy()
        query_indices = pc.list_parent_indices(queries["cells"]).to_numpy()
        for cell in np.intersect1d(probed_cells, row_cells):
            members = np.flatnonzero(row_cells == cell)
            cell_queries = query_indices[probed_cells == cell]
            for tile in np.array_split(
                cell_queries, ceil(len(cell_queries) * len(members) / _TILE_SCORES)
            ):
                scores = (query_vectors[tile] @ row_vectors[members].T).astype(np.int64)
                candidates = np.nonzero(scores >= min_scores[tile])
                query_idx = tile[candidates[0]]
                row_idx = members[candidates[1]]
                score = scores[candidates][:, None]
                is_eligible = (
                    query_labels[query_idx] == row_labels[row_idx]
                ) == same_label
                is_eligible &= query_ids[query_idx] != row_ids[row_idx]
                in_window = (
                    is_eligible[:, None]
                    & (lows[query_idx] <= score)
                    & (score <= highs[query_idx])
                )
                pair_idx, window_idx = np.nonzero(in_window)
                hits = (
                    query_ids[query_idx[pair_idx]],
                    window_idx,
                    row_ids[row_idx[pair_idx]],
                    score[pair_idx],
                )
                hit_batches.append(_top_k_hits(np.column_stack(hits), k))
    columns = np.ascontiguousarray(_top_k_hits(np.concatenate(hit_batches), k).T)
    return pa.table(list(columns), ["id", "window", "hit", "score"])


def _tighten_score_lower_bounds(
    queries: DataFrame, top_hits: DataFrame, k: int
) -> DataFrame:
    """Raise the lower bound of each window that has ``k`` hits to its k-th best score.

    The bound stays inclusive because a row with an equal score may still have a lower id.
    """
    kth_scores = map_from_entries(collect_list(struct("window", "score"))).alias("last")
    full_windows = top_hits.where(col("rank") == k).groupBy("id").agg(kth_scores)
    lows = transform("lows", lambda low, window: coalesce(col("last")[window], low))
    return (
        queries.join(full_windows, "id", "left").withColumn("lows", lows).drop("last")
    )


@dataclass(frozen=True)
class MultiIndex:
    """Index of rows with a unique ``id``, a string ``label`` and a ``vector`` of ``width`` ints."""

    rows: DataFrame
    width: int
    cells: CellIndex
    shard_rows: int

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        sample_rows: int = SAMPLE_ROWS,
        cell_rows: int = CELL_ROWS,
        shard_rows: int = SHARD_ROWS,
    ) -> "MultiIndex":
        """Fit codebooks on at most ``sample_rows`` rows, index all rows and compute cell stats.

        Codebooks are sized for about ``cell_rows`` rows per cell, up to 256 codewords per subspace.
        Shorter vectors are zero-padded. The size parameters do not affect search results.
        """
        spark = rows.sparkSession
        rows, (row_count, max_length) = stage_with_metrics(
            rows, count("*"), F.max(size("vector"))
        )
        width = 2 * ceil((max_length or 1) / 2)
        padding = array_repeat(lit(0), width - size("vector"))
        rows = rows.withColumn("vector", concat("vector", padding))
        sample = (
            rows.orderBy(xxhash64("id"), "id")
            .limit(sample_rows)
            .select("vector")
            .toArrow()
        )
        sample = (
            to_matrix(sample["vector"], width) if row_count else np.zeros((1, width))
        )
        num_codes = min(max(ceil(sqrt(row_count / cell_rows)), 1), _MAX_CODEWORDS)
        codebooks = np.stack(
            [fit_codebook(points, num_codes) for points in split_subvectors(sample)]
        )

        @arrow_udf("cell bigint, first double, second double")
        def assign_cells(vectors: pa.Array) -> pa.Array:
            cell, distances = 0, []
            for points, codebook in zip(
                split_subvectors(to_matrix(vectors, width)), codebooks
            ):
                codes = find_nearest_centroids(points, codebook)
                cell = cell * num_codes + codes
                distances.append(np.linalg.norm(points - codebook[codes], axis=1))
            return pa.StructArray.from_arrays(
                [cell, *distances], ["cell", "first", "second"]
            )

        rows = stage(
            rows.withColumn("place", assign_cells("vector")).select(
                *rows.columns, "place.*"
            )
        )
        counts = np.zeros(num_codes * num_codes, np.int64)
        cell_radii = np.zeros((num_codes * num_codes, 2))
        cell_stats = rows.groupBy("cell").agg(
            count("*"), F.max("first"), F.max("second")
        )
        for cell, member_count, *distances in cell_stats.collect():
            counts[cell], cell_radii[cell] = member_count, distances
        first_radii, second_radii = cell_radii.T.reshape(2, num_codes, num_codes)
        radii = np.stack([first_radii.max(1), second_radii.max(0)])
        cells = CellIndex(codebooks, radii, *assign_shards(counts, shard_rows))
        shard_lookup = {
            "cell": range(num_codes * num_codes),
            "home": cells.first_shards,
            "shards": cells.shards,
        }
        # Safe to broadcast: the lookup has one row per cell, so at most 65,536 rows.
        sharded_rows = rows.join(
            broadcast(spark.createDataFrame(pa.table(shard_lookup))), "cell"
        )
        shard_expr = "home + pmod(xxhash64(id, cell), shards) AS shard"
        sharded_rows = sharded_rows.selectExpr(
            "id", "label", "vector", "cell", shard_expr
        )
        return cls(sharded_rows, width, cells, shard_rows)

    def search(
        self, queries: DataFrame, k: int, same_label: bool, step_cells: int = STEP_CELLS
    ) -> DataFrame:
        """Return the top ``k`` rows per query and score window, excluding the query itself.

        ``same_label`` selects whether hits must have the query's label or any other label.

        Queries are rows of the index with inclusive window bounds in ``lows`` and ``highs``. All
        must have the same number of windows. The result contains the query ``id``, the zero-based
        ``window``, the ``hit`` id, its ``score`` and its ``rank`` (score descending, id ascending).
        """
        top_hits = queries.sparkSession.createDataFrame(
            [], f"{_HITS_SCHEMA}, rank int"
        ).limit(0)
        rank_window = Window.partitionBy("id", "window").orderBy(desc("score"), "hit")
        queries = queries.selectExpr(
            "id", "label", "vector", "lows", "highs", "array() AS taken"
        )
        max_cells = min(_FIRST_STEP_CELLS, step_cells)
        while True:
            probes = queries.withColumn("visit", self._visit(max_cells)).drop("taken")
            probes, (unfinished_count,) = stage_with_metrics(
                probes, count("visit.bound")
            )
            hits = top_hits.drop("rank").unionByName(self._hits(probes, k, same_label))
            ranked = hits.withColumn("rank", row_number().over(rank_window))
            top_hits = stage(ranked.where(col("rank") <= k))
            if not unfinished_count:
                return top_hits
            queries = (
                _tighten_score_lower_bounds(probes, top_hits, k)
                .where("visit.bound >= array_min(lows)")
                .withColumn("taken", col("visit.taken"))
            )
            max_cells = step_cells

    def _visit(self, max_cells: int) -> Column:
        cells = self.cells
        width = self.width
        arrow_type = to_arrow_type(DataType.fromDDL(PROBE_SCHEMA))

        @arrow_udf(PROBE_SCHEMA)
        def probe_cells(
            vectors: pa.Array, taken: pa.Array, low: pa.Array, high: pa.Array
        ) -> pa.Array:
            state = (array.to_pylist() for array in (taken, low, high))
            return pa.array(
                cells.visit(to_matrix(vectors, width), *state, max_cells), arrow_type
            )

        taken = col("taken").cast("array<bigint>")
        return probe_cells("vector", taken, array_min("lows"), array_max("highs"))

    def _hits(self, probes: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Scan the probed shards, replicating hot shards so each replica serves one query block."""
        routed = probes.selectExpr("*", "inline(visit.routes)").drop("visit")
        shard_expr = expr("explode(sequence(first_shard, first_shard + shards - 1))")
        routed = routed.withColumn("shard", shard_expr).drop("first_shard", "shards")
        block_counts = routed.groupBy("shard").agg(
            F.ceil(count("*") / self.shard_rows).alias("blocks")
        )
        block_expr = "pmod(hash(id), blocks) AS block"
        query_blocks = skew_join(routed, block_counts, "shard").selectExpr(
            "id", "label", "vector", "lows", "highs", "cells", "shard", block_expr
        )
        replicated_rows = skew_join(self.rows, block_counts, "shard").selectExpr(
            *self.rows.columns, "explode(sequence(0, blocks - 1)) AS block"
        )
        width = self.width
        cogrouped = query_blocks.groupBy("shard", "block").cogroup(
            replicated_rows.groupBy("shard", "block")
        )
        return cogrouped.applyInArrow(
            lambda queries, rows: _scan(queries, rows, width, k, same_label),
            _HITS_SCHEMA,
        )
