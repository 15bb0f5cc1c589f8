"""Anomaly detection for bars that are likely data errors.

The model is a small table with the normal band of each feature, estimated from quantiles so that outliers
do not widen it. Features are ratios within a symbol, which makes them comparable across symbols.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.operators.bars import IS_INCONSISTENT
from wickline.operators.rows import aggregate, derive
from wickline.operators.timeline import BY_SYMBOL
from wickline.schemas import BAR_KEY, BAR_VALUE_COLUMNS
from wickline.sources.outputs import replace_table
from wickline.sources.partitions import open_table
from wickline.workspace import checkpoint

_NEIGHBOURS, _WITNESSES = 5, 3

ANOMALY_FEATURES = {
    # Signed log distance to the k-th nearest close among neighbouring bars (k = _WITNESSES). A split or real
    # news causes a lasting level shift, which no longer counts as a spike once k bars have confirmed it.
    "price_spike": f"get(sort_array(filter(steps, step -> step.size IS NOT NULL)), {_WITNESSES - 1}).signed",
    "body_size": "ln(double(close_price) / double(open_price))",
    "range_size": "ln(double(high_price) / double(low_price))",
    "volume_surge": "log_volume - usual_log_volume",
}
_INVALID_BAR_CONDITION = f"{IS_INCONSISTENT} OR volume < 0"
_MIN_BAND_WIDTH = 0.01


def compute_anomaly_features(bars: DataFrame) -> DataFrame:
    """Return each bar with a ``traits`` map of feature name to value. Features that cannot be computed are null."""
    log_df = derive(
        bars,
        log_close="ln(double(close_price))",
        log_volume="IF(volume > 0, ln(volume), NULL)",
    )
    offsets = [offset for offset in range(-_NEIGHBOURS, _NEIGHBOURS + 1) if offset]
    windowed_df = derive(
        log_df,
        levels=f"array({', '.join(f'lead(log_close, {offset}) {BY_SYMBOL.over}' for offset in offsets)})",
        is_at_edge=f"count(*) {BY_SYMBOL.over_rows(-_WITNESSES, _WITNESSES)} <= {2 * _WITNESSES}",
        usual_log_volume=f"avg(log_volume) {BY_SYMBOL.over_rows(-20, -1)}",
    )
    delta_expr = "struct(abs(log_close - level) AS size, log_close - level AS signed)"
    deltas_df = derive(windowed_df, steps=f"transform(levels, level -> {delta_expr})")
    map_entries = ", ".join(
        f"'{name}', {expression}" for name, expression in ANOMALY_FEATURES.items()
    )
    return deltas_df.selectExpr(
        *BAR_KEY, *BAR_VALUE_COLUMNS, "is_at_edge", f"map({map_entries}) AS traits"
    )


def fit_bands(features_df: DataFrame) -> DataFrame:
    """Estimate each feature's median (``centre``) and 5th-to-95th percentile range (``width``)."""
    values_df = features_df.selectExpr("explode(traits) AS (trait, value)")
    quantiles_df = aggregate(
        values_df,
        ["trait"],
        levels="percentile_approx(value, array(0.05D, 0.5D, 0.95D), 2000)",
    )
    return quantiles_df.selectExpr(
        "trait",
        "levels[1] AS centre",
        f"greatest(levels[2] - levels[0], {_MIN_BAND_WIDTH}D) AS width",
    )


def score_bars(
    features_df: DataFrame, bands_df: DataFrame, threshold: float = 6.0
) -> DataFrame:
    """Add each bar's ``anomaly_score``: the largest deviation of any feature from its centre, in band widths.

    Bars that score above the threshold or are invalid are flagged with ``is_anomaly`` and a ``reason``.
    In the first or last few bars of a history, a spike is indistinguishable from a level shift, so its reason is
    ``unconfirmed_jump``.
    """
    bands_map = bands_df.select(
        F.expr("map_from_entries(collect_list(struct(trait, struct(centre, width))))")
    ).scalar()
    score_exprs = ", ".join(
        f"struct(coalesce(abs(traits.{name} - bands.{name}.centre) / bands.{name}.width, 0) AS score,"
        f" '{name}' AS trait)"
        for name in ANOMALY_FEATURES
    )
    scored_df = derive(
        features_df.withColumn("bands", bands_map), worst=f"greatest({score_exprs})"
    )
    feature_expr = "IF(worst.trait = 'price_spike' AND is_at_edge, 'unconfirmed_jump', worst.trait)"
    reason_expr = f"CASE WHEN worst.score > {threshold} THEN {feature_expr} WHEN {_INVALID_BAR_CONDITION} THEN 'impossible_bar' END"
    return derive(scored_df, reason=reason_expr).selectExpr(
        *BAR_KEY,
        *BAR_VALUE_COLUMNS,
        "worst.score AS anomaly_score",
        "reason IS NOT NULL AS is_anomaly",
        "reason",
    )


def learn_anomalies(bars: DataFrame, output: str) -> DataFrame:
    """Fit the bands on all bars, save them to the table ``output/bands``, and score every bar."""
    features_df = checkpoint(compute_anomaly_features(bars))
    return score_bars(
        features_df, replace_table(fit_bands(features_df), f"{output}/bands")
    )


def score_with_saved_bands(bars: DataFrame, output: str) -> DataFrame:
    """Score new bars using the bands saved under ``output``. Include the preceding month of bars as lookback."""
    return score_bars(
        compute_anomaly_features(bars), open_table(bars.sparkSession, f"{output}/bands")
    )
