"""Test SimHash near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    ODD_ROWS,
    ascii_lower,
    documents,
    prose,
    with_conflicting_columns,
    words,
)
from wickline.llm import bk_trees, simhash

ALL_BITS = (1 << 64) - 1


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def distance(left: int, right: int) -> int:
    return ((left ^ right) & ALL_BITS).bit_count()


def reference_fingerprint(text: str | None) -> int:
    tokens = words(ascii_lower(text))
    shingles = (
        [
            " ".join(tokens[start : start + 4])
            for start in range(max(len(tokens) - 3, 1))
        ]
        if tokens
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return signed(
        sum(
            (2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)) << bit
            for bit in range(64)
        )
    )


def connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return components


def near_pairs(fingerprints, radius: int = 4):
    return (
        pair for pair in combinations(set(fingerprints), 2) if distance(*pair) <= radius
    )


def clustered_fingerprints(count: int) -> list[int]:
    """Generate fingerprints in chains and dense clusters, about a third of them near a single value."""
    rng = random.Random(0)
    fingerprints = [rng.getrandbits(64) for _ in range(count // 10)]
    while len(fingerprints) < count:
        base = (
            fingerprints[0] if len(fingerprints) % 3 == 0 else rng.choice(fingerprints)
        )
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    return sorted({signed(value) for value in fingerprints})


def test_near_duplicate_groups_match_brute_force(spark):
    original = prose(0, 600).split()
    edits = [
        " ".join(original[:pos] + ["changed"] * (pos // 40) + original[pos:])
        for pos in range(0, 600, 20)
    ]
    texts = [
        *edits,
        *[edits[3].upper()] * 30,
        *(prose(seed, seed) for seed in range(1, 30)),
        prose(99, 30_000),
    ]
    rows = [*enumerate(texts), *ODD_ROWS, (None, edits[0])]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = connected_components(fingerprints, near_pairs(fingerprints))

    def min_doc_id(fp: int) -> int | None:
        return min(
            (
                i
                for (i, _), other in zip(rows, fingerprints)
                if other in groups[fp] and i is not None
            ),
            default=None,
        )

    docs_df = with_conflicting_columns(
        documents(spark, rows),
        "key",
        "fingerprint",
        "document",
        "component_id",
        "leader",
    )
    expected = [
        (doc_id, fp, min_doc_id(fp)) for (doc_id, _), fp in zip(rows, fingerprints)
    ]
    assert max(map(len, groups.values())) > 5
    assert_same_rows(simhash.near_duplicate_groups(docs_df).collect(), expected)

    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id").collect(),
        [(min_doc_id(min(group)),) for group in set(groups.values())],
    )


@pytest.mark.parametrize("broadcast_nodes", [0, simhash.BROADCAST_NODES])
def test_skewed_buckets_preserve_components_with_and_without_broadcast(
    spark, broadcast_nodes
):
    fingerprints = clustered_fingerprints(900)
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    edges = simhash.cluster_fingerprints(
        df, 4, shard_size=16, broadcast_nodes=broadcast_nodes
    ).collect()
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, near_pairs(fingerprints)
    )


def test_dense_cluster_is_connected_without_cross_shard_probes(spark, monkeypatch):
    probes = []
    original_outsiders = simhash._outsiders
    monkeypatch.setattr(
        simhash,
        "_outsiders",
        lambda *args: probes.append(original_outsiders(*args)) or probes[0],
    )
    roots_df = simhash.cluster_fingerprints(
        spark.range(4096).toDF("fingerprint"), 4, shard_size=64
    )
    assert_same_rows(roots_df.collect(), [(value, 0) for value in range(1, 4096)])
    assert probes[0].isEmpty()


def test_bk_tree_is_keyed_by_distance_and_search_prunes_most_nodes(monkeypatch):
    fingerprints = clustered_fingerprints(1500)
    nodes = pa.array([fingerprints])
    edges = bk_trees.build_edges(nodes)
    keys = edges[0].as_py()
    assert len(set(keys)) == len(keys)
    assert all(
        distance(value, fingerprints[key // 65]) == key % 65
        for value, key in zip(fingerprints, keys)
    )

    batch_sizes, hamming = [], bk_trees._distance
    monkeypatch.setattr(
        bk_trees,
        "_distance",
        lambda left, right: batch_sizes.append(len(left)) or hamming(left, right),
    )
    matches = (
        match
        for batch in bk_trees.search(nodes, edges, nodes, 4)
        for match in zip(*batch)
    )
    matched_pairs = {
        (fingerprints[probe], fingerprints[node])
        for probe, node in matches
        if probe < node
    }
    assert matched_pairs == {tuple(sorted(pair)) for pair in near_pairs(fingerprints)}
    assert sum(batch_sizes) < 0.4 * len(fingerprints) ** 2


@pytest.mark.parametrize(
    ("count", "n_masks"), [(0, 5), (10**6, 5), (10**8, 15), (10**10, 35)]
)
def test_any_four_differing_bits_are_excluded_by_at_least_one_mask(count, n_masks):
    masks = simhash.bucket_masks(count, 4)
    rng = random.Random(1)
    assert len(masks) == n_masks
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & differing_bits == 0 for mask in masks)


def test_drop_near_duplicates_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []
