"""BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973), built and searched in batches.

A tree is stored as two lists of equal length. ``nodes`` holds distinct fingerprints, with the root first. ``edges``
holds each node's edge key: its parent's index times 65, plus its Hamming distance to the parent.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from wickline.llm.batches import as_lists, lengths, offsets, concat_ranges
from wickline.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

_DISTANCES = 65
_VISITS_AT_ONCE = 1 << 17


def build_edges(nodes: pa.ListArray) -> pa.ListArray:
    """Build the edges of one tree per node list, processing all trees together level by level."""
    values = nodes.flatten().to_numpy()
    sizes = lengths(nodes)
    roots = np.repeat(offsets(sizes)[:-1], sizes)
    edges = roots * _DISTANCES
    pending = np.flatnonzero(roots != np.arange(len(values)))
    parents = roots[pending]
    while len(pending):
        candidate_keys = parents * _DISTANCES + _distance(
            values[pending], values[parents]
        )
        keys, first_indices, inverse = np.unique(
            candidate_keys, return_index=True, return_inverse=True
        )
        children = pending[first_indices]
        edges[children] = keys
        should_descend = pending != children[inverse]
        pending = pending[should_descend]
        parents = children[inverse][should_descend]
    return as_lists((edges - roots * _DISTANCES).astype(np.int32), sizes)


def search(
    nodes: pa.ListArray, edges: pa.ListArray, probes: pa.ListArray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search each tree for its probes and yield matches as (probe, node) indices into the flattened lists.

    By the triangle inequality, a probe at distance d from a node can only match in subtrees with edge distances
    from d - radius to d + radius, so all other subtrees are pruned.
    """
    values = nodes.flatten().to_numpy()
    probe_values = probes.flatten().to_numpy()
    sizes = lengths(nodes)
    roots = offsets(sizes)[:-1]
    keys = edges.flatten().to_numpy() + np.repeat(roots, sizes) * _DISTANCES
    children = np.argsort(keys)
    keys = keys[children]
    stack = [(np.arange(len(probe_values)), np.repeat(roots, lengths(probes)))]
    while stack:
        probe, node = stack.pop()
        if len(probe) > _VISITS_AT_ONCE:
            stack += zip(np.array_split(probe, 2), np.array_split(node, 2))
        elif len(probe):
            distance = _distance(probe_values[probe], values[node])
            yield probe[distance <= radius], node[distance <= radius]
            start = np.searchsorted(
                keys, node * _DISTANCES + np.maximum(distance - radius, 1)
            )
            end = np.searchsorted(
                keys,
                node * _DISTANCES + np.minimum(distance + radius, 64),
                side="right",
            )
            n_children = np.maximum(end - start, 0)
            stack.append(
                (
                    np.repeat(probe, n_children),
                    children[concat_ranges(start, n_children)],
                )
            )


def _distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
