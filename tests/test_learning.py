"""Tests for the ML models: holdout accuracy, look-ahead bias and scoring with saved models."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import DecisionTreeRegressionModel, LinearRegressionModel

from tests.builders import (
    QUIET_CANDLE,
    bar_rows,
    bars,
    day,
    create_dataframe,
    random_candles,
)
from tests.comparing import assert_same_rows
from wickline.functions.labels import FEATURED_PATTERNS
from wickline.learning import anomalies, candle_size, direction, marks, paths
from wickline.learning.common import load_model
from wickline.operators.rows import derive
from wickline.operators.shapes import with_shape
from wickline.queries.inputs import read_history_bars, tagged_bars
from wickline.queries.models import FORECAST_CUTOFF, MARKS_CUTOFF
from wickline.schemas import BAR_KEY
from wickline.sources.partitions import open_table
from wickline.workspace import checkpoint


def assert_scores_close(
    expected_pdf: pd.DataFrame, actual_df, column: str, key=BAR_KEY
) -> None:
    joined_pdf = expected_pdf.merge(
        actual_df.select(*key, column).toPandas(), on=list(key)
    )
    assert len(joined_pdf) > 50
    np.testing.assert_allclose(
        joined_pdf[f"{column}_x"], joined_pdf[f"{column}_y"], rtol=1e-9
    )


def reference_examples(history_df) -> pd.DataFrame:
    """Compute forecast targets and baselines in pandas for bars with at least 20 prior bars and a next bar."""
    pdf = history_df.toPandas().sort_values("trade_date")
    by_symbol = pdf.groupby("symbol")
    sizes = (
        (abs(pdf.high_price - pdf.low_price) / pdf.close_price)
        .astype(float)
        .groupby(pdf.symbol)
    )
    pdf = pdf.assign(
        next_date=by_symbol.trade_date.shift(-1),
        next_close=by_symbol.close_price.shift(-1),
        next_size=sizes.shift(-1),
        baseline=sizes.transform(
            lambda size: size.rolling(20).apply(np.mean, raw=True)
        ),
    )[by_symbol.cumcount() >= 20].dropna(subset="next_date")
    return pdf.assign(
        up=pdf.close_price >= pdf.open_price, rose=pdf.next_close > pdf.close_price
    )


@pytest.mark.parametrize(
    ("learn", "outcomes"),
    [
        (direction.learn_direction, ["rose"]),
        (candle_size.learn_size, ["next_size", "baseline"]),
    ],
)
def test_every_holdout_bar_has_score_and_actual_outcome(
    spark, awkward_dir, output, learn, outcomes
):
    history_df = read_history_bars(spark, awkward_dir)
    cutoff = day(-15)
    scored_rows = learn(history_df, cutoff, output).collect()
    reference_pdf = reference_examples(history_df)
    expected_pdf = reference_pdf[reference_pdf.trade_date >= cutoff][
        [*BAR_KEY, *outcomes]
    ]
    assert_same_rows(
        [row[:-1] for row in scored_rows], expected_pdf.itertuples(index=False)
    )
    assert scored_rows and all(0 <= row[-1] <= 1 for row in scored_rows)


def test_direction_model_is_no_worse_than_candle_colour_baseline_without_lookahead(
    spark, data_dir, output
):
    history_df = read_history_bars(spark, data_dir)
    scored_pdf = direction.learn_direction(
        history_df, FORECAST_CUTOFF, output
    ).toPandas()

    reference_pdf = reference_examples(history_df)
    rise_rates = (
        reference_pdf[reference_pdf.next_date < FORECAST_CUTOFF]
        .groupby("up")
        .rose.mean()
    )
    holdout_pdf = reference_pdf[reference_pdf.trade_date >= FORECAST_CUTOFF].merge(
        scored_pdf, how="outer"
    )
    assert len(holdout_pdf) == len(scored_pdf)
    baseline_error = np.mean((holdout_pdf.up.map(rise_rates) - holdout_pdf.rose) ** 2)
    assert (
        np.mean((holdout_pdf.rise_probability - holdout_pdf.rose) ** 2)
        <= 1.01 * baseline_error
    )
    assert (
        scored_pdf[scored_pdf.rose].rise_probability.mean()
        > scored_pdf[~scored_pdf.rose].rise_probability.mean()
    )

    examples_df = direction.build_direction_examples(
        history_df.where("trade_date <= DATE '2023-11-10'")
    )
    rescored_df = direction.score_direction(
        examples_df, load_model(spark, LogisticRegressionModel, output)
    )
    assert_scores_close(scored_pdf, rescored_df, "rise_probability")


def test_size_model_beats_moving_average_baseline_without_lookahead(
    spark, data_dir, output
):
    history_df = read_history_bars(spark, data_dir)
    scored_pdf = candle_size.learn_size(history_df, FORECAST_CUTOFF, output).toPandas()
    assert np.isfinite(scored_pdf.forecast).all() and scored_pdf.forecast.min() >= 0
    assert np.mean(abs(scored_pdf.forecast - scored_pdf.next_size)) < np.mean(
        abs(scored_pdf.baseline - scored_pdf.next_size)
    )

    reference_pdf = reference_examples(history_df)
    expected_pdf = reference_pdf[reference_pdf.trade_date >= FORECAST_CUTOFF]
    columns = [*BAR_KEY, "next_size", "baseline"]
    assert_same_rows(
        scored_pdf[columns].itertuples(index=False),
        expected_pdf[columns].itertuples(index=False),
    )

    examples_df = candle_size.build_size_examples(
        history_df.where("trade_date <= DATE '2023-11-10'")
    )
    rescored_df = candle_size.score_size(
        examples_df, load_model(spark, LinearRegressionModel, output)
    )
    assert_scores_close(scored_pdf, rescored_df, "forecast")


def test_marks_model_beats_pattern_base_rates_without_label_leakage(
    spark, data_dir, output
):
    labelled_df = tagged_bars(spark, data_dir)
    scored_pdf = marks.learn_marks(labelled_df, MARKS_CUTOFF, output).toPandas()

    labelled_pdf = labelled_df.toPandas()
    train_labels = labelled_pdf[labelled_pdf.trade_date < MARKS_CUTOFF].patterns
    base_rates = {
        name: np.mean([name in list(names) for names in train_labels])
        for name in set(scored_pdf.pattern_name)
    }
    joined_pdf = scored_pdf.merge(labelled_pdf)
    assert len(scored_pdf) == 7 * (len(labelled_pdf) - len(train_labels))
    assert list(joined_pdf.stored) == [
        name in list(names)
        for name, names in zip(joined_pdf.pattern_name, joined_pdf.patterns)
    ]
    assert scored_pdf.probability.between(0, 1).all()
    baseline_error = np.mean(
        (scored_pdf.pattern_name.map(base_rates) - scored_pdf.stored) ** 2
    )
    assert (
        np.mean((scored_pdf.probability - scored_pdf.stored) ** 2)
        <= 0.85 * baseline_error
    )

    masked_df = derive(
        labelled_df.where("trade_date <= DATE '2025-01-10'"), patterns="array('Doji')"
    )
    rescored_df = marks.score_marks(
        marks.compute_bar_proportions(masked_df),
        load_model(spark, DecisionTreeRegressionModel, output),
    )
    assert_scores_close(
        scored_pdf, rescored_df, "probability", [*BAR_KEY, "pattern_name"]
    )


def test_every_holdout_bar_is_scored_per_pattern_regardless_of_label_text(
    spark, awkward_dir, output
):
    labelled_df = tagged_bars(spark, awkward_dir)
    cutoff = day(-15)
    scored_rows = marks.learn_marks(labelled_df, cutoff, output).collect()
    holdout_rows = [row for row in labelled_df.collect() if row.trade_date >= cutoff]
    expected = [
        (row.symbol, row.trade_date, name, name in row.patterns)
        for row in holdout_rows
        for name in FEATURED_PATTERNS
    ]
    assert_same_rows([row[:-1] for row in scored_rows], expected)
    assert scored_rows and all(0 <= row.probability <= 1 for row in scored_rows)


def test_marks_model_is_independent_of_partitioning(spark, data_dir):
    proportions_df = marks.compute_bar_proportions(tagged_bars(spark, data_dir))
    # Replicate the rows so the dataset is large enough for Spark to sample it when finding tree splits.
    replicated_df = checkpoint(
        proportions_df.selectExpr("*", "explode(sequence(1, 4)) AS copy")
    )
    first_tree, second_tree = (
        marks.fit_marks(replicated_df.repartition(n)).toDebugString.splitlines()[1:]
        for n in (3, 8)
    )
    assert first_tree == second_tree


def test_path_clustering_produces_compact_clusters_and_writes_centroids(
    spark, any_dir, output
):
    labelled_df = tagged_bars(spark, any_dir)
    assignments_df = paths.learn_paths(labelled_df, output).withColumnRenamed(
        "event_date", "trade_date"
    )
    joined_pdf = (
        with_shape(labelled_df)
        .where("size(patterns) > 0")
        .join(assignments_df, list(BAR_KEY), "full")
        .toPandas()
    )
    shapes = np.stack(joined_pdf["shape"])
    clusters = joined_pdf.shape_cluster.to_numpy()
    assert set(clusters) == set(range(8))
    centroids = np.stack(
        [shapes[clusters == cluster].mean(axis=0) for cluster in range(8)]
    )
    squared_distances = np.square(shapes[:, None] - centroids).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == clusters) >= 0.95
    assert (
        np.square(shapes - centroids[clusters]).sum()
        <= 0.6 * np.square(shapes - shapes.mean(axis=0)).sum()
    )

    centroid_rows = sorted(open_table(spark, f"{output}/centres").collect())
    assert [row["size"] for row in centroid_rows] == np.bincount(clusters).tolist()
    np.testing.assert_allclose([row.centre for row in centroid_rows], centroids)


def test_flags_injected_anomalies_but_not_stock_split(spark, output):
    candles = [list(candle) for candle in random_candles(6, 1500, level=1000)]
    candles[1000:] = [[price / 10 for price in candle] for candle in candles[1000:]]
    candles[100][3] *= 10
    candles[200] = [price * 10 for price in candles[200]]
    candles[300][1] = candles[300][2] - 1
    candles[400][2] /= 10
    rows = [
        {**row, "volume": 1000 + 37 * i % 900}
        for i, row in enumerate(bar_rows("A", candles))
    ]
    rows[500]["volume"] *= 10_000
    flagged_df = anomalies.learn_anomalies(
        create_dataframe(spark, "bar_history", rows), output
    ).where("is_anomaly")
    reasons = {row.trade_date: row.reason for row in flagged_df.collect()}
    assert reasons.pop(day(100)) in ("price_spike", "body_size")
    assert reasons == {
        day(200): "price_spike",
        day(300): "impossible_bar",
        day(400): "range_size",
        day(500): "volume_surge",
    }


def test_saved_bands_flag_boundary_and_consecutive_anomalies(spark, output):
    clean_candles = random_candles(6, 300, level=1000)
    anomalies.learn_anomalies(bars(spark, {"CLEAN": clean_candles}), output)
    reason_by_day = {
        0: "unconfirmed_jump",
        20: "price_spike",
        21: "price_spike",
        39: "unconfirmed_jump",
    }
    batch = {
        "WRONG": [
            [price * (10 if n in reason_by_day else 1) for price in candle]
            for n, candle in enumerate(clean_candles[:40])
        ],
        "SPLIT": [
            [price * (10 if n < 36 else 1) for price in candle]
            for n, candle in enumerate(clean_candles[:40])
        ],
    }
    flagged_df = anomalies.score_with_saved_bands(bars(spark, batch), output).where(
        "is_anomaly"
    )
    assert_same_rows(
        flagged_df.select(*BAR_KEY, "reason").collect(),
        [("WRONG", day(n), reason_by_day[n]) for n in reason_by_day],
    )


@pytest.mark.parametrize("candle", [QUIET_CANDLE, (5, 5, 5, 5)])
@pytest.mark.parametrize(
    "learn", [direction.learn_direction, candle_size.learn_size, marks.learn_marks]
)
def test_training_handles_zero_variance_history(spark, output, learn, candle):
    history_df = derive(bars(spark, {"A": [candle] * 40}), patterns="array('Doji')")
    scores = [row[-1] for row in learn(history_df, day(30), output).collect()]
    assert scores and all(0 <= score <= 1 for score in scores)


def test_path_clustering_handles_fewer_shapes_than_clusters(spark, output):
    uptrend_df = derive(
        bars(spark, {"A": [(n, n, n, n) for n in range(1, 25)]}),
        patterns="array('Doji')",
    )
    assert [
        row.shape_cluster for row in paths.learn_paths(uptrend_df, output).collect()
    ] == [0] * 4
