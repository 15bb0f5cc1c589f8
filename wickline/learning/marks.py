"""Model how annotators label the featured patterns, using stored labels as training data.

Annotators rely on approximate proportions, such as a shadow about twice the body, which map well to decision
tree splits. A single regression tree covers all patterns: there is one example per bar and pattern name, the name
is a categorical feature, and a leaf's mean is the fraction of its examples that were labelled with the pattern.
"""

from datetime import date

from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame

from wickline.functions.labels import FEATURED_PATTERNS
from wickline.learning.common import clipped_ratio, save_model, with_features
from wickline.operators.patterns import with_measures
from wickline.operators.rows import derive
from wickline.operators.timeline import BY_SYMBOL
from wickline.schemas import BAR_KEY
from wickline.workspace import checkpoint


def _bucketize_share(component: str) -> str:
    """Return SQL that bins a component's share of the bar range into 40 buckets."""
    return f"ceil(40 * greatest({clipped_ratio(component, 'bar_range')}, 0))"


def _bucketize_ratio(value: str, baseline: str) -> str:
    """Return SQL that bins a ratio into 18 buckets on each side of zero, with finer buckets for small ratios."""
    return f"sign({value}) * sign({baseline}) * ceil(18 * try_divide(abs({value}), abs({value}) + abs({baseline})))"


# Spark derives a tree's candidate splits from a sample of the rows. With low-cardinality features every
# sample yields the same candidates, so the model does not depend on how the rows are partitioned.
PROPORTIONS = {
    "body_share": _bucketize_share("body"),
    "upper_share": _bucketize_share("upper_shadow"),
    "lower_share": _bucketize_share("lower_shadow"),
    "turn": "sign(close - open) - sign(prior_close - prior_open)",
    "overshoot": _bucketize_ratio("open - prior_close", "prior_close - prior_open"),
    "retracement": _bucketize_ratio("close - prior_close", "prior_open - prior_close"),
    "step": "sign(close - prior_close)",
    "gap": "sign(open - prior_close)",
    "trend": "sign(prior_close - older_close)",
}
_FEATURE_METADATA = {
    "ml_attr": {
        "num_attrs": 1 + len(PROPORTIONS),
        "attrs": {
            "nominal": [
                {"idx": 0, "name": "pattern_name", "vals": list(FEATURED_PATTERNS)}
            ],
            "numeric": [
                {"idx": index, "name": name}
                for index, name in enumerate(PROPORTIONS, 1)
            ],
        },
    }
}


def compute_bar_proportions(bars: DataFrame) -> DataFrame:
    """Return each bar's key, ``patterns`` and proportion features, using only current and earlier prices."""
    lagged_df = derive(
        with_measures(bars),
        prior_open=f"lag(open) {BY_SYMBOL.over}",
        prior_close=f"lag(close) {BY_SYMBOL.over}",
        older_close=f"lag(close, 4) {BY_SYMBOL.over}",
    )
    return derive(lagged_df, **PROPORTIONS).select(*BAR_KEY, "patterns", *PROPORTIONS)


def fit_marks(proportions: DataFrame) -> DecisionTreeRegressionModel:
    """Fit the regression tree on the output of ``compute_bar_proportions``."""
    tree = DecisionTreeRegressor(
        maxDepth=10, maxBins=256, minInstancesPerNode=25, seed=0
    )
    return tree.fit(
        _build_examples(proportions).selectExpr("features", "double(stored) AS label")
    )


def score_marks(
    proportions: DataFrame, model: DecisionTreeRegressionModel
) -> DataFrame:
    """Return the ``stored`` label and predicted label ``probability`` for each bar and featured pattern."""
    scored_df = model.transform(_build_examples(proportions))
    return scored_df.selectExpr(
        *BAR_KEY, "pattern_name", "stored", "prediction AS probability"
    )


def learn_marks(bars: DataFrame, cutoff: date, output: str) -> DataFrame:
    """Train on bars before the cutoff, save the model to ``output`` and score the holdout bars.

    If the training set is empty, no model is saved and every probability is 0.
    """
    proportions = checkpoint(compute_bar_proportions(bars))
    train_df = proportions.filter(f"trade_date < DATE '{cutoff}'")
    holdout_df = proportions.filter(f"trade_date >= DATE '{cutoff}'")
    if train_df.isEmpty():
        return _build_examples(holdout_df).selectExpr(
            *BAR_KEY, "pattern_name", "stored", "0D AS probability"
        )
    model = fit_marks(train_df)
    save_model(bars.sparkSession, model, output)
    return score_marks(holdout_df, model)


def _build_examples(proportions: DataFrame) -> DataFrame:
    names_sql = ", ".join(f"'{name}'" for name in FEATURED_PATTERNS)
    exploded_df = proportions.selectExpr(
        "*", f"posexplode(array({names_sql})) AS (name_no, pattern_name)"
    )
    labelled_df = derive(exploded_df, stored="array_contains(patterns, pattern_name)")
    return with_features(labelled_df, ["name_no", *PROPORTIONS]).withMetadata(
        "features", _FEATURE_METADATA
    )
