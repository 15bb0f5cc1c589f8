"""Predict the probability of a higher next close using logistic regression on candle shapes and signals."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from wickline.learning.common import (
    WARM_UP_BARS,
    clipped_ratio,
    save_model,
    split_by_time,
    with_features,
    with_next_bar,
)
from wickline.operators.detectors import DEFAULT_REGISTRY
from wickline.operators.patterns import with_signals
from wickline.operators.rows import derive
from wickline.schemas import BAR_KEY
from wickline.workspace import checkpoint

FEATURES = (
    "IF(is_up, 1, -1)",
    clipped_ratio("close - open", "bar_range"),
    clipped_ratio("upper_shadow", "bar_range"),
    clipped_ratio("lower_shadow", "bar_range"),
    "bar_range = 0",
    *(f"sign({detector.column})" for detector in DEFAULT_REGISTRY),
)


def build_direction_examples(bars: DataFrame) -> DataFrame:
    """Build features and the next-close label ``rose`` for each bar after the warm-up period.

    Features use only the current and earlier bars.
    """
    signals_df = with_next_bar(
        with_signals(bars, keep_measures=True), next_close="close_price"
    )
    examples = with_features(
        signals_df.filter(f"bar_ordinal >= {WARM_UP_BARS}"), FEATURES
    )
    return examples.selectExpr(
        *BAR_KEY, "next_date", "next_close > close_price AS rose", "features"
    )


def fit_direction(examples: DataFrame) -> LogisticRegressionModel:
    """Fit the model. Features are not standardised, so regularisation penalises the rarest patterns most."""
    estimator = LogisticRegression(
        regParam=0.02, standardization=False, maxIter=30, tol=1e-4
    )
    return estimator.fit(examples.selectExpr("features", "double(rose) AS label"))


def score_direction(examples: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Score the examples and add a ``rise_probability`` column."""
    rise_probability = vector_to_array("probability")[1]
    return model.transform(examples).select(
        *examples.columns, rise_probability.alias("rise_probability")
    )


def learn_direction(bars: DataFrame, cutoff: date, output: str) -> DataFrame:
    """Train on data available before the cutoff, save the model to ``output`` and score the holdout bars.

    If the training set is empty, no model is saved and every probability is 0.5.
    """
    train_df, holdout_df = split_by_time(
        checkpoint(build_direction_examples(bars)), cutoff
    )
    if train_df.isEmpty():
        scored_df = derive(holdout_df, rise_probability="0.5D")
    else:
        model = fit_direction(train_df)
        save_model(bars.sparkSession, model, output)
        scored_df = score_direction(holdout_df, model)
    return scored_df.select(*BAR_KEY, "rose", "rise_probability")
