"""Cells of an inverted multi-index (Babenko and Lempitsky, 2012) and their probe order.

Each vector is split into two subvectors, each assigned to the nearest codeword in its own codebook.
The pair of codewords identifies a cell. A subvector within a given radius of its codeword scores at
most the codeword's score plus that radius times the norm of the query subvector. A cell's upper
bound is the sum of its two subvector bounds.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_FIT_ITERATIONS = 10
# Tolerance relative to a bound's terms, set well above their rounding error.
_SCORE_TOLERANCE = 1e-9

PROBE_SCHEMA = """struct<
    routes: array<struct<first_shard: bigint, shards: bigint, cells: array<bigint>>>,
    taken: array<bigint>, bound: double
>"""


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert integer lists of length ``dim`` to a matrix with one row per vector."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), dim)


def split_subvectors(vectors: np.ndarray) -> np.ndarray:
    return np.stack(np.hsplit(vectors.astype(np.float64), 2))


def find_nearest_centroids(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    return np.argmax(2 * points @ codebook.T - (codebook**2).sum(1), axis=1)


def fit_codebook(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Fit a codebook with k-means, initializing from distinct sample points where possible."""
    distinct_points = np.random.default_rng(0).permutation(np.unique(points, axis=0))
    codebook = distinct_points[np.arange(num_centroids) % len(distinct_points)]
    for _ in range(_FIT_ITERATIONS):
        membership = (
            find_nearest_centroids(points, codebook)
            == np.arange(num_centroids)[:, None]
        )
        non_empty = membership.any(1)
        codebook[non_empty] = (
            membership[non_empty] @ points / membership[non_empty].sum(1, keepdims=True)
        )
    return codebook


def assign_shards(
    counts: np.ndarray, rows_per_shard: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's first shard and shard count.

    Small adjacent cells share a shard, and oversized cells are split across several.
    """
    first_shards = np.zeros(len(counts), np.int64)
    next_shard = 0
    capacity = 0
    shard_counts = -(-counts // rows_per_shard)
    for cell in np.flatnonzero(counts):
        if counts[cell] > capacity:
            next_shard = next_shard + shard_counts[cell]
            capacity = rows_per_shard
        first_shards[cell], capacity = (
            next_shard - shard_counts[cell],
            capacity - counts[cell],
        )
    return first_shards, shard_counts


def multi_sequence(
    first: list[float], second: list[float], cursor: list[int]
) -> Iterator[tuple[float, int, int]]:
    """Yield ``(sum, i, j)`` for index pairs of two descending lists, in descending order of sum.

    ``cursor[i]`` counts the consumed pairs with first index ``i`` and is updated in place. The heap
    can be rebuilt from it alone, so a later call resumes where this one stopped.
    """

    def is_on_frontier(i: int) -> bool:
        return i < len(first) and cursor[i] < (cursor[i - 1] if i else len(second))

    heap = [
        (-first[i] - second[cursor[i]], i)
        for i in range(len(first))
        if is_on_frontier(i)
    ]
    heapify(heap)
    while heap:
        negated_sum, i = heappop(heap)
        j = cursor[i]
        yield -negated_sum, i, j
        cursor[i] += 1
        if is_on_frontier(i):
            heappush(heap, (-first[i] - second[j + 1], i))
        if i + 1 < len(first) and cursor[i + 1] == j:
            heappush(heap, (-first[i + 1] - second[j], i + 1))


@dataclass(frozen=True)
class CellIndex:
    """Index metadata shared with every task. Its size depends on the codebooks, not row count."""

    codebooks: np.ndarray
    radii: np.ndarray
    first_shards: np.ndarray
    shards: np.ndarray

    def visit(
        self,
        queries: np.ndarray,
        cursors: list,
        min_scores: list,
        max_scores: list,
        limit: int,
    ) -> Iterator[dict]:
        """Yield each query's next ``limit`` cells that may score between its minimum and maximum.

        ``bound`` is an upper bound on the remaining cells, or null if none can reach the minimum.
        """
        subvectors = split_subvectors(queries)
        codebook_size = self.radii.shape[1]
        # Unlike matmul, einsum rounds identically in any batch, keeping the probe order stable.
        centroid_scores = np.einsum("hqd,hkd->hqk", subvectors, self.codebooks)
        radii = self.radii + _SCORE_TOLERANCE * (
            self.radii + np.linalg.norm(self.codebooks, axis=2)
        )
        margins = np.linalg.norm(subvectors, axis=2, keepdims=True) * radii[:, None]
        orders = np.argsort(-(centroid_scores + margins), axis=2, kind="stable")
        upper_bounds = np.take_along_axis(
            centroid_scores + margins, orders, 2
        ).swapaxes(0, 1)
        lower_bounds = np.take_along_axis(
            centroid_scores - margins, orders, 2
        ).swapaxes(0, 1)
        shard_ranges = list(zip(self.first_shards.tolist(), self.shards.tolist()))
        for order, upper, lower, cursor, min_score, max_score in zip(
            orders.swapaxes(0, 1),
            upper_bounds,
            lower_bounds,
            cursors,
            min_scores,
            max_scores,
        ):
            (rows, columns), (lower_first, lower_second) = (
                order.tolist(),
                lower.tolist(),
            )
            cursor, routes, remaining, next_bound = (
                cursor or [0] * codebook_size,
                {},
                limit,
                None,
            )
            for bound, i, j in multi_sequence(*upper.tolist(), cursor):
                if bound < min_score:
                    break
                cell = rows[i] * codebook_size + columns[j]
                if (
                    shard_ranges[cell][1]
                    and lower_first[i] + lower_second[j] <= max_score
                ):
                    if not remaining:
                        next_bound = bound
                        break
                    routes.setdefault(shard_ranges[cell], []).append(cell)
                    remaining -= 1
            routes = [(*shard_range, cells) for shard_range, cells in routes.items()]
            yield {"routes": routes, "taken": cursor, "bound": next_bound}
