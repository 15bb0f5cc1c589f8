"""Test correlation clustering and chart similarity search against brute-force results."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import bar_rows, bars, create_dataframe, random_candles
from tests.comparing import assert_same_rows
from wickline.operators.comovement import comovement_clusters
from wickline.operators.components import connected_components
from wickline.operators.shape_index import shape_covariance
from wickline.operators.similarity import find_similar_windows
from wickline.queries.inputs import read_history_bars


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(150), 150)
    star = [(999, leaf) for leaf in range(500, 800)]
    edges = [*zip(chain, chain[1:]), *star, (1000, 1001), (1001, 1002), (1002, 1000)]
    edge_table = pa.table(list(zip(*edges)), names=["node", "other"])
    nodes_by_root = {0: range(1, 150), 500: [*range(501, 800), 999], 1000: [1001, 1002]}
    expected = [(node, root) for root, nodes in nodes_by_root.items() for node in nodes]
    assert_same_rows(
        connected_components(spark.createDataFrame(edge_table)).collect(), expected
    )


def test_links_require_min_overlapping_days_and_nonzero_return_variance(spark):
    walk = random_candles(0, 31)
    doubling = [(2**n,) * 4 for n in range(31)]
    low_variance = [(2**n * 1000 + n % 2,) * 4 for n in range(31)]
    histories = {
        "A": walk,
        "B": walk,
        "SHORT": walk[:30],
        "X": low_variance,
        "Y": low_variance,
    }
    histories |= {
        "UP1": doubling,
        "UP2": doubling,
        "FLAT1": [(5,) * 4] * 31,
        "FLAT2": [(5,) * 4] * 31,
    }
    clusters_df = comovement_clusters(
        bars(spark, histories), min_correlation=0.9, min_days=30
    )
    assert_same_rows(
        clusters_df.where("link_count > 0").collect(),
        [("A", "A", 2, 1), ("B", "A", 2, 1), ("X", "X", 2, 1), ("Y", "X", 2, 1)],
    )


def test_histories_with_minimum_overlap_are_linked_at_block_size_one(spark):
    walk = random_candles(0, 200)
    day_ranges = {"A": (0, 60), "B": (29, 120), "C": (90, 200)}
    rows = [
        row
        for symbol, (start, end) in day_ranges.items()
        for row in bar_rows(symbol, walk[start:end], start)
    ]
    clusters_df = comovement_clusters(
        create_dataframe(spark, "bar_history", rows), min_days=30, block_size=1
    )
    assert_same_rows(
        clusters_df.collect(), [("A", "A", 2, 1), ("B", "A", 2, 1), ("C", "C", 1, 0)]
    )


def test_finds_cluster_containing_one_third_of_symbols(spark):
    histories = {f"S{i:02d}": random_candles(i % 3 and i, 80) for i in range(60)}
    clusters_df = comovement_clusters(
        bars(spark, histories), min_correlation=0.9, block_size=24
    ).where("link_count > 0")
    assert_same_rows(
        clusters_df.collect(),
        [(symbol, "S00", 20, 19) for symbol in list(histories)[::3]],
    )


def test_shape_covariance_is_computed_over_all_rows(spark):
    points = np.random.default_rng(0).random((30_000, 5))
    points[::3] = points[0]
    shapes_df = spark.createDataFrame(pa.table({"shape": points.tolist()})).repartition(
        3
    )
    np.testing.assert_allclose(
        shape_covariance(shapes_df), np.cov(points.T, bias=True), atol=1e-12
    )


def exact_distances(history_df) -> dict[str, dict[tuple, float]]:
    """Return the Euclidean distance to every candidate for each symbol whose latest window is complete and not flat."""
    shapes, latest_keys = {}, []
    for symbol, symbol_pdf in (
        history_df.toPandas().sort_values("trade_date").groupby("symbol")
    ):
        closes = symbol_pdf.close_price.to_numpy(float)
        dates = list(symbol_pdf.trade_date)
        for end in range(20, len(closes)):
            window = closes[end - 20 : end + 1]
            if np.ptp(window):
                shapes[symbol, dates[end]] = (window - window.min()) / np.ptp(window)
        latest_keys.append((symbol, dates[-1]))
    matrix = np.array(list(shapes.values()))
    return {
        query[0]: {
            key: distance
            for key, distance in zip(
                shapes, np.linalg.norm(matrix - shapes[query], axis=1)
            )
            if key[0] != query[0] and key[1] < query[1]
        }
        for query in latest_keys
        if query in shapes
    }


def recall(history_df, results) -> float:
    """Validate match counts, distances and ranks, then return recall@5 against the exact nearest neighbours."""
    hits = []
    for symbol, distances in exact_distances(history_df).items():
        matches = sorted(row for row in results if row.symbol == symbol)
        actual = [row.distance for row in matches]
        assert [row.match_rank for row in matches] == list(
            range(1, min(len(distances), 5) + 1)
        )
        assert len({(row.match_symbol, row.match_date) for row in matches}) == len(
            matches
        )
        assert actual == sorted(actual)
        assert actual == pytest.approx(
            [distances[row.match_symbol, row.match_date] for row in matches], abs=1e-9
        )
        hits += [
            distance <= sorted(distances.values())[:5][-1] + 1e-9 for distance in actual
        ]
    assert len(hits) == len(results)
    return np.mean(hits)


@pytest.mark.parametrize(
    "options", [{}, {"cell_size": 50}, {"cell_size": 500, "shard_size": 20}]
)
def test_similarity_search_meets_recall_threshold(spark, any_dir, options):
    history_df = read_history_bars(spark, any_dir)
    assert (
        recall(history_df, find_similar_windows(history_df, **options).collect()) >= 0.9
    )


def test_histories_ending_early_match_all_available_candidates(spark):
    lengths = {"FIRST": 21, "SECOND": 22, "THIRD": 24, "LONG": 3000, "TOO_SHORT": 20}
    rows = [
        row
        for symbol, length in lengths.items()
        for row in bar_rows(symbol, random_candles(length, length))
    ]
    history_df = create_dataframe(spark, "bar_history", rows)
    assert (
        recall(history_df, find_similar_windows(history_df, cell_size=50).collect())
        >= 0.8
    )
