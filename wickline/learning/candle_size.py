"""Forecast the size of a symbol's next candle, defined as its range divided by its close.

Sizes are skewed, so the mean is a poor estimate of a typical value. A cube-root transform makes them nearly
symmetric, so linear regression on the transformed values approximates the median, which minimizes absolute error.
"""

from datetime import date

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame

from wickline.learning.common import (
    WARM_UP_BARS,
    save_model,
    split_by_time,
    with_features,
    with_next_bar,
)
from wickline.operators.rows import derive
from wickline.operators.timeline import BY_SYMBOL, with_ordinal
from wickline.schemas import BAR_KEY
from wickline.workspace import checkpoint

# Window lengths in bars. Each feature is a rolling mean of the cube root of the size.
LOOKBACK_WINDOWS = (1, 5, 20, 60)


def build_size_examples(bars: DataFrame) -> DataFrame:
    """Build features, ``next_size`` and a ``baseline`` (20-bar mean size) for each bar after the warm-up period."""
    sizes_df = derive(
        with_ordinal(bars),
        size="double(abs(high_price - low_price)) / double(close_price)",
    )
    # Clip the size at 1: a range larger than the close is a data error and must not distort the fit.
    cbrt_df = derive(sizes_df, root="cbrt(least(size, 1))")
    rolling_means = {
        f"root_{n}": f"avg(root) {BY_SYMBOL.over_rows(1 - n, 0)}"
        for n in LOOKBACK_WINDOWS
    }
    labelled_df = with_next_bar(
        derive(
            cbrt_df,
            baseline=f"avg(size) {BY_SYMBOL.over_rows(1 - WARM_UP_BARS, 0)}",
            **rolling_means,
        ),
        next_size="size",
        label="root",
    )
    examples_df = with_features(
        labelled_df.filter(f"bar_ordinal >= {WARM_UP_BARS}"), rolling_means
    )
    return examples_df.select(
        *BAR_KEY, "next_date", "next_size", "baseline", "label", "features"
    )


def fit_size(examples_df: DataFrame) -> LinearRegressionModel:
    """Fit the model in a single pass using the normal equation solver."""
    return LinearRegression(solver="normal", regParam=1e-5).fit(examples_df)


def score_size(examples_df: DataFrame, model: LinearRegressionModel) -> DataFrame:
    """Add a non-negative ``forecast`` column."""
    return model.transform(examples_df).selectExpr(
        *examples_df.columns, "pow(greatest(prediction, 0), 3) AS forecast"
    )


def learn_size(bars: DataFrame, cutoff: date, output: str) -> DataFrame:
    """Train on data known before the cutoff, save the model to ``output`` and forecast the holdout bars.

    If no training example has a positive target size, no model is saved and the forecast falls back to the baseline.
    """
    train_df, holdout_df = split_by_time(checkpoint(build_size_examples(bars)), cutoff)
    if train_df.filter("label > 0").isEmpty():
        scored_df = derive(holdout_df, forecast="baseline")
    else:
        model = fit_size(train_df)
        save_model(bars.sparkSession, model, output)
        scored_df = score_size(holdout_df, model)
    return scored_df.select(*BAR_KEY, "next_size", "baseline", "forecast")
