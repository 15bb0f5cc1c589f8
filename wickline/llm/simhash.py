"""Near-duplicate document detection using SimHash (Charikar, 2002) and sharded BK-trees.

Fingerprints are deduplicated first, so exact duplicates add no search cost. They are then bucketed under several bit
masks, chosen so that any two within the Hamming radius share at least one bucket (Manku et al., 2007). Each bucket is
split into shards of bounded size, with one BK-tree per shard. Each tree is searched locally and then broadcast to
the tasks that hold the rest of its bucket. The search is exact regardless of bucket and shard sizes.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.batches import lengths, sliced_udf, slices
from wickline.llm.bk_trees import build_edges, search
from wickline.llm.columns import (
    WORD,
    ascii_lower,
    find_all,
    let,
    null_to_empty,
    restore_columns,
    row_key,
    stash_columns,
)
from wickline.operators.components import connected_components
from wickline.operators.joins import look_up
from wickline.operators.rows import aggregate, derive, with_pushdown_barrier
from wickline.workspace import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHARD_SIZE = 512
# Maximum number of tree nodes to broadcast, at 12 bytes per node.
BROADCAST_NODES = 500_000
_MEAN_BUCKET = 256
_NODES_AT_ONCE = 1 << 16
_HASHES_AT_ONCE = 1 << 18


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a SimHash ``fingerprint``: a long with the bits set in more than half of the word shingles' XXH64 hashes.

    ASCII letters are lower-cased. A text with too few words forms one shingle. Null text or text with no words gives 0.
    """

    def hash_shingles(words: Column) -> Column:
        def build_shingle(start: Column) -> Column:
            return F.concat_ws(
                " ", *(F.get(words, start + offset) for offset in range(shingle_words))
            )

        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0))
        )
        return F.when(
            F.size(words) > 0,
            F.transform(starts, lambda start: F.xxhash64(build_shingle(start))),
        )

    hashed = with_pushdown_barrier(
        docs,
        "fingerprint",
        let(find_all(ascii_lower(null_to_empty("text")), WORD), hash_shingles),
    )
    majority_udf = sliced_udf(lambda: _majority_bits, "long", _HASHES_AT_ONCE)
    return hashed.withColumn("fingerprint", majority_udf("fingerprint"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one row per document with its ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and each connected component
    is labelled with its smallest id. Texts with no words all have fingerprint 0 and are linked like any other.
    A null id never counts as the smallest, so ``component_id`` is null only if every member's id is null.
    """
    members = _with_representatives(docs, shingle_words, max_distance)
    return members.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate component, preserving all columns.

    Identical rows are deduplicated, and ties between different rows with the same id are broken by row hash.
    """
    representatives = (
        _with_representatives(docs, shingle_words, max_distance)
        .filter("key = leader")
        .select("key")
        .distinct()
    )
    return restore_columns(
        stash_columns(docs, row_key())
        .dropDuplicates(["key"])
        .join(representatives, "key", "left_semi"),
        docs,
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    shard_size: int = SHARD_SIZE,
    broadcast_nodes: int = BROADCAST_NODES,
) -> DataFrame:
    """Cluster distinct ``fingerprint`` values, mapping each non-root ``node`` to its connected component's ``root``.

    An oversized bucket is usually a single cluster of near duplicates that the within-shard searches already connect.
    Any missing edge has an endpoint outside the bucket's largest component, so only those nodes probe the other
    shards' trees. The trees are broadcast if they have at most ``broadcast_nodes`` nodes in total, and are
    otherwise joined to their probes with a sort-merge join.
    """
    trees = checkpoint(_build_shard_trees(fingerprints, max_distance, shard_size))
    roots = connected_components(
        _find_edges(derive(trees, probes="nodes"), max_distance)
    )
    multi_shard_trees = trees.filter("shards > 1")
    n_nodes = multi_shard_trees.agg(F.sum(F.size("nodes"))).first()[0]
    if not n_nodes:
        return roots
    hinted_trees = (
        F.broadcast(multi_shard_trees)
        if n_nodes <= broadcast_nodes
        else multi_shard_trees.hint("merge")
    )
    trees_with_probes = _outsiders(multi_shard_trees, roots, shard_size).join(
        hinted_trees, ["bucket", "shard"]
    )
    return connected_components(
        _find_edges(trees_with_probes, max_distance).union(roots)
    )


def bucket_masks(count: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``max_distance`` match under at least one.

    Bits are assigned round-robin to blocks, and each mask clears a different set of ``max_distance`` blocks. More blocks
    mean more masks and smaller buckets, so this uses the fewest that keep buckets small for ``count`` fingerprints.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    bits_needed = math.log2(max(count / _MEAN_BUCKET, 1))
    n_blocks = min(
        64, max(max_distance + 1, math.ceil(64 * max_distance / (64 - bits_needed)))
    )
    blocks = [
        sum(1 << bit for bit in range(first_bit, 64, n_blocks))
        for first_bit in range(n_blocks)
    ]
    masks = [
        sum(selected_blocks)
        for selected_blocks in combinations(blocks, n_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with the smallest key in its component as ``leader``."""
    members = checkpoint(
        with_fingerprints(docs.select(row_key(), "text"), shingle_words).drop("text")
    )
    deduplicated = checkpoint(aggregate(members, ["fingerprint"], leader="min(key)"))
    roots = cluster_fingerprints(deduplicated, max_distance).withColumnRenamed(
        "node", "fingerprint"
    )
    clustered = checkpoint(
        derive(
            deduplicated.join(roots, "fingerprint", "left"),
            root="coalesce(root, fingerprint)",
        )
    )
    representatives = checkpoint(aggregate(clustered, ["root"], leader="min(leader)"))
    representative_lookup = checkpoint(
        look_up(
            clustered.drop("leader"), representatives, ["root"], spread_by="fingerprint"
        )
    )
    return look_up(members, representative_lookup, ["fingerprint"], spread_by="key")


def _build_shard_trees(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Build a BK-tree (``nodes`` and ``edges``) for each ``shard`` of every ``bucket`` with multiple fingerprints."""
    masks = F.array(
        *(
            F.lit(mask).cast("long")
            for mask in bucket_masks(fingerprints.count(), max_distance)
        )
    )
    masked = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    bucketed = masked.selectExpr(
        "fingerprint", "xxhash64(mask, mask & fingerprint) AS bucket"
    )
    oversized_buckets = aggregate(
        bucketed, ["bucket"], shards=f"ceil(count(*) / {shard_size})"
    ).filter("shards > 1")
    sharded = look_up(
        bucketed, checkpoint(oversized_buckets), ["bucket"], spread_by="fingerprint"
    )
    sharded = derive(
        sharded, shard="pmod(xxhash64(bucket, fingerprint), coalesce(shards, 1))"
    )
    shards = aggregate(
        sharded,
        ["bucket", "shard", "shards"],
        nodes="sort_array(collect_set(fingerprint))",
    )
    build_edges_udf = sliced_udf(lambda: build_edges, "array<int>", _NODES_AT_ONCE)
    return shards.filter("size(nodes) > 1 OR shards > 1").withColumn(
        "edges", build_edges_udf("nodes")
    )


def _outsiders(trees: DataFrame, roots: DataFrame, shard_size: int) -> DataFrame:
    """Return the nodes outside each bucket's largest component, as bounded lists of ``probes`` for every ``shard``."""
    members = trees.selectExpr("bucket", "shards", "explode(nodes) AS node").join(
        roots, "node", "left"
    )
    members = checkpoint(derive(members, root="coalesce(root, node)"))
    bucket_stats = aggregate(
        aggregate(members, ["bucket", "root"], size="count(*)"),
        ["bucket"],
        largest="max_by(root, size)",
        lists=f"(sum(size) - max(size)) DIV {shard_size} + 1",
    )
    probe_nodes = look_up(
        members, checkpoint(bucket_stats), ["bucket"], spread_by="node"
    ).filter("root != largest")
    salted = derive(probe_nodes, list="pmod(xxhash64(node), lists)")
    probes = aggregate(
        salted, ["bucket", "shards", "list"], probes="collect_list(node)"
    )
    return probes.selectExpr(
        "bucket", "explode(sequence(0, shards - 1)) AS shard", "probes"
    )


def _find_edges(trees_with_probes: DataFrame, max_distance: int) -> DataFrame:
    """Search each tree for its probes. Tasks reduce their matches to one edge per fingerprint instead of all pairs."""
    search_batches = partial(_search_tree_batches, radius=max_distance)
    return trees_with_probes.select("nodes", "edges", "probes").mapInArrow(
        search_batches, "node long, other long"
    )


def _majority_bits(hashes: pa.ListArray) -> pa.Array:
    """Compute the bitwise majority of each list of hashes. Counting byte values first takes 8 passes instead of 64."""
    sizes = lengths(hashes)
    bin_offsets = np.repeat(np.arange(len(sizes)) * 256, sizes)
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(np.float64)
    bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=len(sizes) * 256).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte_values in hashes.flatten().to_numpy().view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(2 * np.hstack(bit_counts) > sizes[:, None], axis=1)
        .view(np.int64)
        .ravel()
    )


def _search_tree_batches(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slices(
            lengths(batch["nodes"]) + lengths(batch["probes"]), _NODES_AT_ONCE
        ):
            nodes, edges, probes = batch[row_slice].columns
            node_values = nodes.flatten().to_numpy()
            probe_values = probes.flatten().to_numpy()
            fingerprints, inverse = np.unique(
                np.concatenate([node_values, probe_values]), return_inverse=True
            )
            roots = np.arange(len(fingerprints))
            for probe_indices, node_indices in search(nodes, edges, probes, radius):
                roots = _union_sets(
                    roots,
                    inverse[len(node_values) + probe_indices],
                    inverse[node_indices],
                )
            is_non_root = roots != np.arange(len(fingerprints))
            yield pa.record_batch(
                {
                    "node": fingerprints[is_non_root],
                    "other": fingerprints[roots[is_non_root]],
                }
            )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair (union-find) and return each element's root, the smallest member of its set."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots
