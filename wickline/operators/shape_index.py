"""Partitions chart shapes into cells of roughly equal size, so similar shapes are processed by the same task.

This is an inverted multi-index (Babenko and Lempitsky, CVPR 2012). A shape is projected onto two subspaces,
each spanned by half of the principal axes, and its cell is the pair of its nearest pivots in them. Millions
of cells therefore need only a few thousand pivots.

A query may only match older shapes, which for an early query are a small fraction of each cell. The index is
therefore tiered: each tier holds the oldest quarter of the previous one in a quarter as many cells, and a
query searches the smallest tier that contains all its candidates.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wickline.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

# Fallback cell that every query searches in addition to the cells it probes.
COMMON_CELL = -1

_DISTANCES_PER_CHUNK = 1 << 21


@dataclass(frozen=True)
class ShapeIndex:
    """A tiered multi-index: ``axes`` and ``pivots`` per subspace, and an exclusive end day per tier."""

    axes: list[np.ndarray]
    pivots: list[np.ndarray]
    tier_ends: list[float]
    shape_count: int
    effort: float

    @classmethod
    def build(cls, shapes: DataFrame, cell_size: int, effort: float) -> "ShapeIndex":
        """Build the index from shape counts per ``day``, the covariance matrix, and pivots sampled by ``draw``.

        There are sqrt(shapes / cell_size) pivots, which take a few megabytes for a trillion shapes.
        """
        # Collects only one row per calendar day to the driver.
        days, counts = np.array(sorted(shapes.groupBy("day").count().collect())).T
        cumulative_counts = np.cumsum(counts)
        total = int(counts.sum())
        pivot_count = math.ceil(math.sqrt(total / cell_size))
        tier_sizes = [total / 4**tier for tier in range(1, pivot_count.bit_length())]
        tier_ends = [math.inf, *days[np.searchsorted(cumulative_counts, tier_sizes)]]

        pivot_sample = (
            shapes.orderBy("draw").limit(pivot_count).select("shape").toArrow()
        )
        points = as_matrix(pivot_sample["shape"].combine_chunks())
        principal_axes = np.linalg.eigh(shape_covariance(shapes))[1][:, ::-1]
        # Assign axes in ABBA order to balance the variance between the two subspaces.
        in_first_subspace = np.isin(np.arange(len(principal_axes)) % 4, (0, 3))
        axes = [
            principal_axes[:, in_first_subspace],
            principal_axes[:, ~in_first_subspace],
        ]
        return cls(axes, [points @ basis for basis in axes], tier_ends, total, effort)

    def place(self, shapes: DataFrame) -> DataFrame:
        """Assign each shape a ``cell`` in each of its tiers, and add a query row per cell a latest shape probes."""
        schema = "symbol string, day int, shape array<double>, draw bigint, cell bigint, is_query boolean"
        return shapes.mapInArrow(
            lambda batches: map(self._place_batch, batches), schema
        )

    def _place_batch(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        days = batch["day"].to_numpy()
        projections = [as_matrix(batch["shape"]) @ axes for axes in self.axes]
        row_indices, cells = [], []
        for tier, end in enumerate(self.tier_ends):
            tier_indices = np.flatnonzero(days < end)
            nearest = (
                _find_nearest(points[tier_indices], pivots)
                for points, pivots in zip(projections, self._pivots_of(tier))
            )
            row_indices.append(tier_indices)
            cells.append(self._cell(tier, *nearest))
        candidate_count = sum(map(len, row_indices))
        for query_index in np.flatnonzero(
            batch["is_latest"].to_numpy(zero_copy_only=False)
        ):
            tier = sum(days[query_index] <= end for end in self.tier_ends) - 1
            cells.append(
                np.append(
                    self._probe(tier, [points[query_index] for points in projections]),
                    COMMON_CELL,
                )
            )
            row_indices.append(np.full(len(cells[-1]), query_index))
        assignments = batch.select(["symbol", "day", "shape", "draw"]).take(
            np.concatenate(row_indices)
        )
        assignments = assignments.append_column("cell", pa.array(np.concatenate(cells)))
        return assignments.append_column(
            "is_query", pa.array(np.arange(len(assignments)) >= candidate_count)
        )

    def _probe(self, tier: int, projections: list[np.ndarray]) -> np.ndarray:
        """Return the cells nearest to a query.

        The probe count grows as the fourth root of the cell count, which keeps recall stable.
        """
        distances = [
            np.square(pivots - point).sum(axis=1)
            for point, pivots in zip(projections, self._pivots_of(tier))
        ]
        probe_count = math.ceil(self.effort * math.sqrt(len(distances[0])))
        first_pivots, second_pivots = (
            np.argsort(values, kind="stable")[:probe_count] for values in distances
        )
        cell_distances = np.add.outer(
            distances[0][first_pivots], distances[1][second_pivots]
        )
        rows, cols = np.divmod(
            np.argsort(cell_distances, axis=None, kind="stable")[:probe_count],
            len(second_pivots),
        )
        return self._cell(tier, first_pivots[rows], second_pivots[cols])

    def _pivots_of(self, tier: int) -> list[np.ndarray]:
        return [pivots[: len(pivots) >> tier] for pivots in self.pivots]

    def _cell(
        self, tier: int, first_pivots: np.ndarray, second_pivots: np.ndarray
    ) -> np.ndarray:
        return (tier * len(self.pivots[0]) + first_pivots) * len(
            self.pivots[0]
        ) + second_pivots


def shape_covariance(shapes: DataFrame) -> np.ndarray:
    """Compute the covariance matrix of all shapes from each task's partial sums of products."""

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.column_stack([np.ones(len(batch)), as_matrix(batch["shape"])])
            products = (points.T @ points).ravel()
            yield pa.record_batch(
                {"entry": np.arange(len(products)), "total": products}
            )

    partial_sums = shapes.select("shape").mapInArrow(
        sum_products, "entry long, total double"
    )
    sums = np.array(
        [
            total
            for _, total in sorted(partial_sums.groupBy("entry").sum("total").collect())
        ]
    )
    moments = sums.reshape(math.isqrt(len(sums)), -1) / sums[0]
    return moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])


def as_matrix(shapes: pa.ListArray) -> np.ndarray:
    """Convert an Arrow list array to a NumPy matrix with one row per shape."""
    return shapes.flatten().to_numpy().reshape(len(shapes), -1)


def distance_scores(
    points: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield scores that rank the targets by distance from each point, in chunks of points to bound memory use."""
    if not len(targets):
        return
    half_squared_norms = np.square(targets).sum(axis=1) / 2
    chunk_size = max(_DISTANCES_PER_CHUNK // len(targets), 1)
    for start in range(0, len(points), chunk_size):
        chunk = slice(start, start + chunk_size)
        yield chunk, half_squared_norms - points[chunk] @ targets.T


def _find_nearest(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    nearest = np.zeros(len(points), dtype=np.int64)
    for chunk, scores in distance_scores(points, targets):
        nearest[chunk] = scores.argmin(axis=1)
    return nearest
