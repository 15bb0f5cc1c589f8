"""Tests for graph-based nearest-neighbour search, compared against brute force. All vectors are synthetic."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import with_conflicting_columns
from wickline.llm.neighbours import (
    SEARCH_BEAM_WIDTH,
    SHARD_SIZE,
    build_index,
    nearest_neighbours,
)
from wickline.llm.pruned_graph import (
    NO_EDGE,
    GraphConfig,
    beam_search,
    build_graph,
    robust_prune,
)
from wickline.llm.queries import similar_embeddings


def table(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, vector array<double>"
    ).coalesce(3)


def clustered_vectors(seed: int, count: int, width: int) -> np.ndarray:
    """Generate unit vectors, half uniformly distributed and half in tight clusters with skewed sizes."""
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(count, width))
    points[::2] = (
        points[2 * np.minimum(rng.zipf(1.5, count // 2), 99) + 1] + 0.05 * points[::2]
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def brute_force_neighbours(
    ids: np.ndarray, vectors: np.ndarray, query_mask: np.ndarray, k: int
) -> list[tuple]:
    norms = np.linalg.norm(vectors, axis=1)
    neighbours = []
    for query in np.flatnonzero(query_mask):
        scores = (vectors * vectors[query]).sum(axis=1) / (norms * norms[query])
        top_k = [row for row in np.lexsort((ids, -scores)) if ids[row] != ids[query]][
            :k
        ]
        neighbours += [
            (int(ids[query]), rank, int(ids[row]), float(scores[row]))
            for rank, row in enumerate(top_k, 1)
        ]
    return neighbours


def recall(actual, expected) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_robust_prune_matches_reference():
    points = clustered_vectors(0, 200, 6).astype(np.float32)
    config = GraphConfig(degree=12, alpha=1.3)
    candidates = np.array(
        [[*range(20 + source, 200, 2)][:80] + [NO_EDGE] * 3 for source in range(20)],
        np.int32,
    )
    pruned = robust_prune(points, np.arange(20), candidates, config)

    def distance(first: int, second: int) -> float:
        return math.dist(points[first], points[second])

    for source, edges in enumerate(pruned):
        ordered, selected = (
            sorted(candidates[source, :80], key=lambda point: distance(source, point)),
            [],
        )
        for alpha in (1, config.alpha):
            for position, point in enumerate(ordered):
                nearer = [edge for edge in selected if edge in ordered[: position + 1]]
                if all(
                    alpha * distance(edge, point) > distance(source, point)
                    for edge in nearer
                ):
                    selected.append(point)
        assert [edge for edge in edges if edge != NO_EDGE] == selected[: config.degree]


def test_beam_search_on_full_shard_has_high_recall_and_visits_few_nodes():
    points = clustered_vectors(1, SHARD_SIZE + 200, 64).astype(np.float32)
    points, queries = points[:SHARD_SIZE], points[SHARD_SIZE:]
    edges = build_graph(points, GraphConfig())
    assert edges.shape == (SHARD_SIZE, GraphConfig().degree + 1)
    beams, visited = beam_search(points, edges, queries, SEARCH_BEAM_WIDTH)
    nearest = np.argsort(-(queries.astype(float) @ points.T.astype(float)))[:, :5]
    assert (
        np.mean(
            [
                len(set(beam[:5]) & set(expected)) / 5
                for beam, expected in zip(beams, nearest)
            ]
        )
        >= 0.9
    )
    assert (visited != NO_EDGE).sum(axis=1).max() < 2 * SEARCH_BEAM_WIDTH


def test_all_nodes_are_reachable_in_low_degree_graph():
    points = clustered_vectors(2, 300, 8).astype(np.float32)
    beams, _ = beam_search(
        points,
        build_graph(points, GraphConfig(degree=2, beam=2)),
        points[:3],
        width=300,
    )
    assert (np.sort(beams) == np.arange(300)).all()


def test_sharded_search_is_deterministic_with_high_recall_and_exact_scores(
    spark, tmp_path
):
    vectors = clustered_vectors(3, 6000, 32) * np.random.default_rng(3).uniform(
        0.1, 10, (6000, 1)
    )
    ids = np.arange(6000) * 3 - 99
    df = table(spark, zip(ids.tolist(), vectors.tolist()))
    index = build_index(df, shard_size=2000, min_shards=1)
    assert (
        sorted(row.vec_id for row in index.select("vec_id").collect()) == ids.tolist()
    )
    index.write.parquet(str(tmp_path / "index"))

    queries = df.filter("vec_id % 25 = 0")
    actual = nearest_neighbours(
        queries, spark.read.parquet(str(tmp_path / "index")), beam=32, block_size=100
    ).collect()
    expected = brute_force_neighbours(ids, vectors, ids % 25 == 0, 5)
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
    ranked = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(actual):
        query = vectors[(query_id + 99) // 3]
        vector = vectors[(vec_id + 99) // 3]
        assert score == pytest.approx(
            query @ vector / math.hypot(*query) / math.hypot(*vector), abs=1e-14
        )
        ranked[query_id].append((-score, vec_id))
        assert rank == len(ranked[query_id]) and ranked[query_id] == sorted(
            ranked[query_id]
        )
    rebuilt_index = build_index(df.repartition(5), shard_size=2000, min_shards=1)
    assert_same_rows(
        nearest_neighbours(queries, rebuilt_index, beam=32).collect(), actual
    )


def test_duplicate_vectors_do_not_skew_shards_and_ties_break_by_id(spark):
    vectors = clustered_vectors(4, 1500, 16)
    ids = np.arange(1500)
    vectors[::3] = vectors[0]
    df = table(spark, zip(ids.tolist(), vectors.tolist()))
    index = build_index(df)
    assert (
        max(Counter(row.shard for row in index.select("shard").collect()).values())
        < 250
    )
    actual = nearest_neighbours(df.filter("vec_id % 30 = 0"), index).collect()
    assert_same_rows(actual, brute_force_neighbours(ids, vectors, ids % 30 == 0, 5))


def test_handles_edge_case_rows_and_empty_input(spark):
    valid_rows = [
        (1, [3.0, 4.0]),
        (2, [1e300, 0.0]),
        (3, [1e-300]),
        (4, [0.0, -1.0, 0.0]),
    ]
    valid_rows += [(5, [4.0, 3.0]), (5, [0.0, 2.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    df = table(
        spark,
        [
            *valid_rows,
            valid_rows[1],
            valid_rows[0],
            (None, [3.0, 4.0]),
            *enumerate(invalid_vectors, 10),
        ],
    )
    df = with_conflicting_columns(
        df, "shard", "node", "edges", "tile", "query", "score", "rank"
    )
    actual = nearest_neighbours(df, build_index(df), k=9).collect()
    assert Counter(row.query_id for row in actual) == {1: 5, 2: 5, 3: 5, 4: 5, 5: 8}
    expected = [(1, 1, 5, 0.96), (1, 2, 5, 0.8), (1, 5, 4, -0.8)]
    assert_same_rows(
        [row for row in actual if row.query_id == 1 and row.vec_id > 3], expected
    )
    assert [row.vec_id for row in sorted(actual) if row.query_id == 4] == [
        2,
        3,
        5,
        1,
        5,
    ]

    empty_df = df.limit(0)
    for queries, vectors in ((empty_df, df), (df, empty_df)):
        result = nearest_neighbours(queries, build_index(vectors))
        assert result.isEmpty() and result.columns == [
            "query_id",
            "rank",
            "vec_id",
            "score",
        ]


def test_report_matches_brute_force_on_sample_data(spark, data_dir):
    embeddings = pq.read_table(f"{data_dir}/embeddings.parquet")
    ids = embeddings["vec_id"].to_numpy()
    vectors = np.array(embeddings["embedding"].to_pylist())
    report = similar_embeddings(spark, data_dir)
    assert report.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert_same_rows(
        report.collect(), brute_force_neighbours(ids, vectors, ids % 50 == 0, 5)
    )
