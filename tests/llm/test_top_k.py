"""Test top-k inner product search against brute-force scoring of all pairs."""

import math
import random

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpus import with_conflicting_columns
from wickline.llm import top_k
from wickline.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from wickline.llm.top_k import (
    ValueBounds,
    find_top_k_rows,
    read_sorted_lists,
    top_inner_products,
)


def reference_top_k(queries, vectors, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = [
            (sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        top_scores = sorted(scores, key=lambda pair: (-pair[0], pair[1]))[:k]
        results += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_scores, 1)
        ]
    return results


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>"),
        "row",
        "shard",
        "score",
    )


def test_quantises_embeddings_and_excludes_invalid_rows(spark, tmp_path):
    valid_rows = list(
        enumerate(
            np.random.default_rng(0).normal(size=(450, 12)).astype(np.float32).tolist()
        )
    )
    invalid_rows = [
        (500, None),
        (600, [1.0, None]),
        (700, [math.nan]),
        (701, [math.inf] * 12),
        (None, [9.0] * 12),
    ]
    embeddings_df = spark.createDataFrame(
        valid_rows + invalid_rows, "vec_id long, embedding array<float>"
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    vectors = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in valid_rows
    ]
    assert_same_rows(
        nearest_embeddings(spark, str(tmp_path)).collect(),
        reference_top_k(vectors[::100], vectors, 10),
    )


@pytest.mark.parametrize("largest", [2, 1 << 29])
def test_handles_ties_duplicates_and_ragged_vectors_across_shards_and_blocks(
    spark, largest
):
    rng = random.Random(0)
    vectors = [
        (vec_id, [rng.randint(-largest, largest) for _ in range(rng.randint(0, 5))])
        for vec_id in range(150)
    ]
    vectors += [(vec_id, [1, 1, 1]) for vec_id in range(150, 230)] + vectors[:12]
    queries = vectors[::10]
    result_df = top_inner_products(
        table(spark, queries), table(spark, vectors), k=7, shard_size=20, block_size=10
    )
    assert_same_rows(result_df.collect(), reference_top_k(queries, vectors, 7))


def test_ranking_is_exact_when_scores_overflow_long(spark):
    vectors = list(
        enumerate([factor << 31] for factor in (2, 1, 3, -3, -1, -2, 0, 3, 1 << 31))
    )
    queries = [(-1, [1 << 32]), (-2, [-(1 << 63)])]
    result_df = top_inner_products(
        table(spark, queries), table(spark, vectors), k=8, shard_size=3
    )
    expected = [
        (*row[:3], min(max(row[3], -(1 << 63)), (1 << 63) - 1))
        for row in reference_top_k(queries, vectors, 8)
    ]
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("vectors", [[], [(0, [1])], [(0, [1]), (1, [-3]), (2, [2])]])
def test_returns_all_candidates_when_fewer_than_k(spark, vectors):
    result_df = top_inner_products(table(spark, [(0, [1])]), table(spark, vectors))
    assert_same_rows(result_df.collect(), reference_top_k([(0, [1])], vectors, 10))


def test_nearest_embeddings_match_reference_sql_on_sample_data(spark, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/embeddings.parquet").create_view("embeddings")
    assert_matches_sql(
        nearest_embeddings(spark, data_dir).toArrow(),
        connection,
        NEAREST_EMBEDDINGS_SQL,
    )


def top_k_pairs(
    bounds_iter, queries, query_ids, row_ids, k: int
) -> list[tuple[int, int]]:
    return sorted(
        pair
        for batch in find_top_k_rows(bounds_iter, queries, query_ids, row_ids, k)
        for pair in zip(*batch)
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(0, 1 << 32),
    st.integers(1, 120),
    st.integers(1, 6),
    st.integers(1, 12),
    st.sampled_from([1, 3, 99]),
)
def test_score_bounds_hold_and_yield_exact_top_k(seed, n_rows, n_dims, k, largest):
    rng = np.random.default_rng(seed)
    queries, vectors = (
        rng.integers(-largest, largest + 1, (size, n_dims)).astype(float)
        for size in (5, n_rows)
    )
    scores = queries @ vectors.T
    row_ids = np.sort(rng.integers(0, n_rows, n_rows))
    for value_bounds in read_sorted_lists(vectors):
        lower, upper = value_bounds.bounds(queries, np.arange(n_rows))
        assert (lower <= scores).all() and (scores <= upper).all()
    ranked = enumerate(np.argsort(-scores, axis=1, kind="stable"))
    expected = sorted(
        (query, row)
        for query, rows in ranked
        for row in rows[row_ids[rows] != query][:k]
    )
    assert (
        top_k_pairs(read_sorted_lists(vectors), queries, np.arange(5), row_ids, k)
        == expected
    )


def test_scan_stops_early_when_no_other_row_can_reach_top_k():
    vectors = np.random.default_rng(0).integers(-10, 10, (2000, 4)).astype(float)
    vectors[:3] = [1000, -1000, 1000, 1000]
    bounds_iter = read_sorted_lists(vectors)
    actual = top_k_pairs(
        bounds_iter, np.array([[1.0, -2, 3, 4]]), np.array([-1]), np.arange(2000), 3
    )
    assert actual == [(0, 0), (0, 1), (0, 2)]
    assert len(list(bounds_iter)) == len(list(read_sorted_lists(vectors))) - 1


def test_pruned_candidates_are_not_reevaluated(monkeypatch):
    vectors = np.floor(100 * np.random.default_rng(0).normal(size=(8000, 32)))
    row_counts = []
    original_bounds = ValueBounds.bounds
    monkeypatch.setattr(
        ValueBounds,
        "bounds",
        lambda *args: row_counts.append(len(args[-1])) or original_bounds(*args),
    )
    assert (
        len(
            top_k_pairs(
                read_sorted_lists(vectors),
                vectors[:8],
                np.arange(8),
                np.arange(8000),
                10,
            )
        )
        == 80
    )
    assert row_counts[0] == 8000 and row_counts[-1] < 200


def test_high_dimensional_vectors_use_smaller_shards(spark, monkeypatch):
    monkeypatch.setattr(top_k, "_COMPONENTS_PER_SIDE", 1000)
    vectors_df = spark.range(5000).selectExpr("array_repeat(id, 100) AS vector")
    assert top_k._count_tiles(
        vectors_df.limit(30), vectors_df, top_k.BLOCK_SIZE, top_k.SHARD_SIZE
    ) == (3, 500)
