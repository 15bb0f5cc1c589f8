"""Vectorised construction and search of one shard's Vamana graph (DiskANN; Subramanya et al., 2019).

The graph is stored as a matrix with one adjacency list per row, padded with ``NO_EDGE``. Searches start at point 0.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from wickline.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

NO_EDGE = -1
POINT_BATCH_SIZE = 256

# Each beam entry packs the distance bits, point id and visited flag into one integer that sorts by distance.
_EMPTY_SLOT = np.iinfo(np.int64).max


class GraphConfig(NamedTuple):
    """Graph build parameters: maximum out-degree after pruning, beam width and pruning relaxation factor."""

    degree: int = 32
    beam: int = 48
    alpha: float = 1.2


def beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return, for each query, the ``width`` nearest points found (nearest first) and all visited points.

    Each step expands the nearest unvisited point in the beam. The search ends when the whole beam is visited.
    """
    beams = np.full((len(queries), width), _EMPTY_SLOT)
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, NO_EDGE] = True
    active = np.arange(len(queries))
    candidates = np.zeros((len(queries), 1), np.int32)
    visited = []
    while len(active):
        distances = _squared_norms(
            _difference_vectors(points, candidates, queries[active])
        )
        entries = distances.view(np.int32).astype(np.int64) << 32 | candidates << 1
        entries[seen[active[:, None], candidates]] = _EMPTY_SLOT
        seen[active[:, None], candidates] = True
        beams[active] = np.sort(np.hstack([beams[active], entries]))[:, :width]

        unvisited = beams[active] & 1 == 0
        has_unvisited = unvisited.any(axis=1)
        active = active[has_unvisited]
        nearest = unvisited.argmax(axis=1)[has_unvisited]
        beams[active, nearest] |= 1
        visited.append(np.full(len(queries), NO_EDGE, np.int32))
        visited[-1][active] = _decode_point_ids(beams[active, nearest])
        candidates = edges[visited[-1][active]]
    return _decode_point_ids(beams), np.column_stack(visited)


def robust_prune(
    points: np.ndarray, sources: np.ndarray, candidates: np.ndarray, config: GraphConfig
) -> np.ndarray:
    """Select each source's neighbours from its candidates, nearest first, skipping those already covered.

    A selected neighbour covers a candidate if it is at least as close to that candidate as the source is. Slots left
    after this strict pass are filled in a relaxed pass, where the neighbour must be ``alpha`` times closer to cover it.
    """
    diffs = _difference_vectors(points, candidates, points[sources])
    sq_dists = np.where(candidates == NO_EDGE, np.inf, _squared_norms(diffs))
    rows = np.arange(len(sources))[:, None]
    order = np.argsort(sq_dists, kind="stable")
    candidates = candidates[rows, order]
    diffs = diffs[rows, order]
    sq_dists = sq_dists[rows, order]
    gram = diffs @ diffs.transpose(0, 2, 1)

    edges = np.full((len(sources), config.degree), NO_EDGE, np.int32)
    degrees = np.zeros(len(sources), int)
    min_neighbour_sq_dists = np.full_like(sq_dists, np.inf)
    for relaxation in (1, config.alpha**2):
        for rank in range(candidates.shape[1]):
            is_uncovered = (
                relaxation * min_neighbour_sq_dists[:, rank] > sq_dists[:, rank]
            )
            selected = np.flatnonzero(is_uncovered & (degrees < config.degree))
            edges[selected, degrees[selected]] = candidates[selected, rank]
            degrees[selected] += 1
            pair_sq_dists = (
                sq_dists[selected, rank, None]
                + sq_dists[selected, rank:]
                - 2 * gram[selected, rank, rank:]
            )
            min_neighbour_sq_dists[selected, rank:] = np.minimum(
                min_neighbour_sq_dists[selected, rank:], pair_sq_dists
            )
            min_neighbour_sq_dists[selected, rank] = 0
    return edges


def build_graph(points: np.ndarray, config: GraphConfig) -> np.ndarray:
    """Build the graph by inserting points in order, linking each to points its search visits and adding reverse edges.

    An adjacency list may grow to 1.5 times the degree before it is pruned again. Finally, each point gets a ring edge
    to the next one, so that every point is reachable even in tightly clustered data.
    """
    edges = np.full((len(points), config.degree * 3 // 2), NO_EDGE, np.int32)

    def prune(sources: np.ndarray, candidates: np.ndarray) -> None:
        edges[sources] = NO_EDGE
        for start in range(0, len(sources), POINT_BATCH_SIZE):
            batch = slice(start, start + POINT_BATCH_SIZE)
            edges[sources[batch], : config.degree] = robust_prune(
                points, sources[batch], candidates[batch], config
            )

    for new_ids in _growing_batches(len(points)):
        prune(new_ids, beam_search(points, edges, points[new_ids], config.beam)[1])
        targets, neighbours = _with_reverse_edges(edges, new_ids)
        overflows = (neighbours[:, edges.shape[1] :] != NO_EDGE).any(axis=1)
        edges[targets] = neighbours[:, : edges.shape[1]]
        prune(targets[overflows], neighbours[overflows])
    over_degree_ids = np.flatnonzero((edges[:, config.degree :] != NO_EDGE).any(axis=1))
    prune(over_degree_ids, edges[over_degree_ids])

    next_ids = np.roll(np.arange(len(points), dtype=np.int32), -1)[:, None]
    ring_edges = np.where(
        (edges == next_ids).any(axis=1, keepdims=True), NO_EDGE, next_ids
    )
    return np.hstack([edges[:, : config.degree], ring_edges])


def _growing_batches(n_points: int) -> Iterator[np.ndarray]:
    """Yield batches of point ids, kept small relative to the graph because points in a batch cannot find each other."""
    start = 1
    while start < n_points:
        stop = min(start + min(start // 4 + 1, POINT_BATCH_SIZE), n_points)
        yield np.arange(start, stop, dtype=np.int32)
        start = stop


def _with_reverse_edges(
    edges: np.ndarray, new_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the new points' neighbours and those neighbours' adjacency lists with reverse edges added, padding last."""
    source, slot = np.nonzero(edges[new_ids] != NO_EDGE)
    dst_ids = edges[new_ids[source], slot]
    order = np.argsort(dst_ids, kind="stable")
    targets, starts, row, counts = np.unique(
        dst_ids[order], return_index=True, return_inverse=True, return_counts=True
    )
    reverse_edges = np.full((len(targets), counts.max()), NO_EDGE, np.int32)
    reverse_edges[row, np.arange(len(order)) - starts[row]] = new_ids[source[order]]
    return targets, np.sort(np.hstack([edges[targets], reverse_edges]))[:, ::-1]


def _difference_vectors(
    points: np.ndarray, point_ids: np.ndarray, origins: np.ndarray
) -> np.ndarray:
    """Subtract each origin from its points, as distances from float32 inner products cannot resolve near duplicates."""
    diffs = points.take(point_ids, axis=0)
    diffs -= origins[:, None]
    return diffs


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ijk,ijk->ij", vectors, vectors)


def _decode_point_ids(places: np.ndarray) -> np.ndarray:
    return places.astype(np.int32) >> 1
