"""Test whitening against a single-machine NumPy reference. All vectors are synthetic."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import with_conflicting_columns
from wickline.llm import whitening
from wickline.llm.queries import whitened_embeddings
from wickline.llm.row_blocks import BlockMatrix


def table(spark, rows, element_type: str = "double"):
    return spark.createDataFrame(
        list(rows), f"vec_id long, vector array<{element_type}>"
    ).coalesce(3)


def correlated_vectors(seed: int, count: int, width: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.normal(size=(count, width)) @ rng.normal(size=(width, width))


def reference_whiten(
    train: np.ndarray, vectors: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the whitened vectors and explained variance ratios, using an SVD of the centred training data."""
    _, singular, components = np.linalg.svd(
        train - train.mean(axis=0), full_matrices=False
    )
    components = [
        component * np.sign(component[np.abs(component).argmax()])
        for component in components[:count]
    ]
    whitened = (
        (vectors - train.mean(axis=0))
        @ np.transpose(components)
        / singular[:count]
        * math.sqrt(len(train))
    )
    return whitened, singular[:count] ** 2 / (singular**2).sum()


@pytest.mark.parametrize("rows_per_block", [7, 1024])
def test_whitening_with_large_mean_matches_numpy_across_block_sizes(
    spark, rows_per_block
):
    vectors = correlated_vectors(0, 500, 9) + 1e7
    df = table(spark, enumerate(vectors.tolist()))
    model = whitening.fit_whitening(df, 5, rows_per_block)
    expected_vectors, expected_ratios = reference_whiten(vectors, vectors, 5)
    actual = sorted(whitening.whiten(df, model, rows_per_block).collect())
    assert [row.vec_id for row in actual] == list(range(500))
    np.testing.assert_allclose(
        [row.vector for row in actual], expected_vectors, atol=1e-7
    )
    np.testing.assert_allclose(model.explained, expected_ratios, rtol=1e-10)


def test_identity_error_is_computed_on_input_rows(spark):
    vectors = correlated_vectors(1, 200, 4)
    df = table(spark, enumerate(vectors.tolist()))
    model = whitening.fit_whitening(df)
    assert whitening.identity_error(df, model) < 1e-10
    assert whitening.identity_error(
        table(spark, enumerate((2 * vectors + 5).tolist())), model
    ) == pytest.approx(3)


def test_projection_is_balanced_across_available_cores(spark, monkeypatch):
    original_multiply = BlockMatrix.multiply
    blocks_per_task = []

    def multiply_spy(left: BlockMatrix, right: BlockMatrix) -> BlockMatrix:
        product = original_multiply(left, right)
        blocks_per_task.extend(product.blocks.glom().map(len).collect())
        return product

    monkeypatch.setattr(BlockMatrix, "multiply", multiply_spy)
    df = table(spark, enumerate(correlated_vectors(2, 900, 2).tolist())).repartition(3)
    whitening.whiten(df, whitening.fit_whitening(df), rows_per_block=1)
    assert sum(blocks_per_task) == 900
    assert max(blocks_per_task) <= 1.5 * 900 / spark.sparkContext.defaultParallelism


def test_handles_duplicate_ragged_and_invalid_vectors(spark):
    valid_rows = [
        (1, [1.0, 0.0, 5.0]),
        (1, [1.0, 0.0, 5.0]),
        (None, [-1.0, 0.0, 5.0]),
        (3, [0.0, 3.0, 5.0]),
        (4, [0.0]),
    ]
    invalid = [None, [1.0, None, 1.0], [math.nan] * 3, [math.inf, 0.0, 0.0]]
    df = with_conflicting_columns(
        table(spark, [*valid_rows, *enumerate(invalid, 10)]),
        "rest",
        "product",
        "block",
        "aside_0",
    )
    train_df = whitening.distinct_vectors(df)
    model = whitening.fit_whitening(train_df, 16)
    assert (model.moments.count, model.moments.sums) == (4, [0, 3, 15])

    whitened_df = whitening.whiten(df, model)
    assert whitened_df.columns == df.columns
    actual = sorted(whitened_df.collect(), key=lambda row: row.vec_id or 2)
    assert [(row.vec_id, row.rest) for row in actual] == [
        (vec_id, {"in": "the way"}) for vec_id, _ in valid_rows
    ]
    distinct = np.array([row.vector for row in actual[1:]])
    np.testing.assert_allclose(distinct.T @ distinct / 4, np.eye(3), atol=1e-12)
    assert actual[0].vector == actual[1].vector
    assert whitening.whiten(df.limit(0), model).isEmpty()


@pytest.mark.parametrize(
    ("vectors", "components"),
    [([], 0), ([[]], 0), ([[7, 9]] * 3, 0), ([[0, 0, 1], [1, 2, 1], [3, 6, 1]], 1)],
)
def test_drops_zero_variance_components(spark, vectors, components):
    df = table(spark, enumerate(vectors), "long")
    model = whitening.fit_whitening(df, 16)
    assert [len(row.vector) for row in whitening.whiten(df, model).collect()] == [
        components
    ] * len(vectors)
    assert whitening.identity_error(df, model) < 1e-12


def test_deviation_is_exact_or_null_on_long_overflow(spark):
    df = table(
        spark,
        enumerate([[2**62, 1], [2**62 + 10**9 + 1, 2], [2**62 + 4 * 10**9]]),
        "long",
    )
    moments = whitening.measure(df.filter("vec_id < 2"))
    actual = df.select("vec_id", moments.deviation("vector")).collect()
    assert [deviation for _, deviation in sorted(actual)] == [
        (10**9 + 1) ** 2 + 1
    ] * 2 + [None]


def test_report_fits_on_distinct_vectors_and_includes_all_valid_rows(
    spark, data_dir, tmp_path
):
    sample_embeddings = pq.read_table(f"{data_dir}/embeddings.parquet")[
        "embedding"
    ].to_pylist()
    embeddings = [*sample_embeddings, *[sample_embeddings[0]] * 250]
    rows = list(enumerate([*embeddings, None, [math.nan] * 64, [None] * 64]))
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    report_df = whitened_embeddings(spark, str(tmp_path))
    assert report_df.schema.simpleString() == (
        "struct<vec_id:bigint,component:int,n:bigint,deviation:bigint,"
        "whitened:double,explained:double,identity_error:double>"
    )
    actual = report_df.orderBy("vec_id", "component").toArrow()
    vec_id, component, n, deviation, whitened, explained, error = (
        col.to_numpy().reshape(-1, 16) for col in actual
    )

    quantised = np.floor(64 * np.array(embeddings)).astype(np.int64) + 1_000_000
    train = np.unique(quantised, axis=0)
    expected_vectors, expected_ratios = reference_whiten(train, quantised, 16)
    assert (vec_id.T == np.arange(len(quantised))).all() and (
        component == np.arange(1, 17)
    ).all()
    assert (
        n == len(sample_embeddings)
    ).all() and 0 < error.max() == error.min() < 1e-10
    assert (
        deviation.T == ((len(train) * quantised - train.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    np.testing.assert_allclose(whitened, expected_vectors, atol=1e-8)
    np.testing.assert_allclose(
        explained, np.tile(expected_ratios, (len(quantised), 1)), rtol=1e-10
    )


def test_report_is_empty_for_empty_input(spark, tmp_path):
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert whitened_embeddings(spark, str(tmp_path)).isEmpty()
