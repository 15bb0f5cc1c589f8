"""Chart markers and summaries of detected signals. Every operator expects one bar per symbol and date."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.operators.detectors import DEFAULT_REGISTRY, Registry, max_lookback
from wickline.operators.patterns import (
    TrailingMean,
    prices_fit_long,
    unpivot_signals,
    with_directions,
    with_measures,
    with_signals,
)
from wickline.operators.rows import aggregate, derive, first_per_key
from wickline.operators.timeline import BY_SYMBOL, Timeline

# Markers are drawn 0.5% above the high of a bullish bar and 0.5% below the low of a bearish one.
BULLISH_MARKER_PRICE = "double(high_price * 1.005)"
BEARISH_MARKER_PRICE = "double(low_price * 0.995)"


def signal_markers(
    bars: DataFrame,
    timeline: Timeline = BY_SYMBOL,
    registry: Registry = DEFAULT_REGISTRY,
) -> DataFrame:
    """Return one chart marker per bar and matching pattern."""
    return unpivot_signals(with_signals(bars, timeline, registry), registry).selectExpr(
        *timeline.bar_key,
        "pattern_name",
        "direction",
        f"IF(signal > 0, {BULLISH_MARKER_PRICE}, {BEARISH_MARKER_PRICE}) AS marker_price",
        "IF(signal > 0, '^', 'v') AS marker",
        "IF(signal > 0, 'lime', 'red') AS color",
    )


def flagged_histories(
    bars: DataFrame,
    timeline: Timeline = BY_SYMBOL,
    registry: Registry = DEFAULT_REGISTRY,
) -> DataFrame:
    """Return all bars of histories with at least one signal, with pattern names and a marker price per direction."""
    with_markers = derive(
        with_directions(bars, timeline, registry),
        flagged=f"bool_or(is_bullish OR is_bearish) {timeline.over_all}",
        bullish_marker=f"IF(is_bullish, {BULLISH_MARKER_PRICE}, NULL)",
        bearish_marker=f"IF(is_bearish, {BEARISH_MARKER_PRICE}, NULL)",
    )
    return with_markers.filter("flagged").drop("flagged")


def signal_presence(
    bars: DataFrame,
    timeline: Timeline = BY_SYMBOL,
    registry: Registry = DEFAULT_REGISTRY,
) -> DataFrame:
    """Count bullish and bearish signals per history and pattern, including patterns with no matches."""
    count_structs = ", ".join(
        f"struct('{detector.name}' AS pattern_name, count_if({detector.column} > 0) AS bullish_count,"
        f" count_if({detector.column} < 0) AS bearish_count)"
        for detector in registry
    )
    per_history = aggregate(
        with_signals(bars, timeline, registry),
        timeline.keys,
        counts=f"array({count_structs})",
    )
    return per_history.selectExpr(*timeline.keys, "inline(counts)").selectExpr(
        *timeline.keys,
        "pattern_name",
        "bullish_count > 0 AS has_bullish",
        "bearish_count > 0 AS has_bearish",
        "bullish_count",
        "bearish_count",
    )


def market_breadth(bars: DataFrame, registry: Registry = DEFAULT_REGISTRY) -> DataFrame:
    """Count advancing, declining, bullish and bearish symbols per trading day, with a running net signal count."""
    with_prior_close = derive(
        with_directions(bars, registry=registry),
        prior_close=f"lag(close_price) {BY_SYMBOL.over}",
    )
    daily_counts = aggregate(
        with_prior_close,
        ["trade_date"],
        symbol_count="count(*)",
        advancers="count_if(close_price > prior_close)",
        decliners="count_if(close_price < prior_close)",
        bullish_symbols="count_if(is_bullish)",
        bearish_symbols="count_if(is_bearish)",
    )
    # An unpartitioned window is safe here because only one row per calendar day remains.
    return derive(
        daily_counts,
        running_net="sum(bullish_symbols - bearish_symbols) OVER (ORDER BY trade_date)",
    )


def latest_signals(
    bars: DataFrame, recent_bars: int = 5, registry: Registry = DEFAULT_REGISTRY
) -> DataFrame:
    """Return the latest match per symbol and pattern within the last ``recent_bars`` bars.

    Only symbols that traded on the latest trading day are included. Detection runs only on the recent bars
    and the lookback they require.
    """
    ranked = derive(bars, recency=f"row_number() {BY_SYMBOL.over_future}")
    trailing_bars = derive(
        ranked.filter(f"recency <= {recent_bars + max_lookback(registry)}"),
        last_date=f"first(trade_date) {BY_SYMBOL.over_future}",
        last_close=f"first(close_price) {BY_SYMBOL.over_future}",
    )
    active_bars = trailing_bars.filter(
        F.col("last_date") == bars.select(F.max("trade_date")).scalar()
    )
    recent_signals = with_signals(active_bars, registry=registry).filter(
        f"recency <= {recent_bars}"
    )
    return first_per_key(
        unpivot_signals(recent_signals, registry), ["symbol", "pattern_name"], "recency"
    ).selectExpr(
        "symbol",
        "pattern_name",
        "trade_date AS signal_date",
        "signal",
        "recency - 1 AS bars_ago",
        "close_price AS signal_close",
        "last_close",
    )


def doji_sweep(
    bars: DataFrame,
    lookbacks: Sequence[int] = (5, 10, 20),
    limit_percents: Sequence[int] = (5, 10, 20),
) -> DataFrame:
    """Count the bars and symbols with a doji for each combination of lookback and body limit, in a single pass."""
    means = {
        lookback: TrailingMean("bar_range", lookback, prices_fit_long(bars))
        for lookback in lookbacks
    }
    sum_exprs = {
        name: expression
        for mean in means.values()
        for name, expression in mean.sums(BY_SYMBOL).items()
    }
    param_grid = list(product(lookbacks, limit_percents))
    per_symbol = aggregate(
        derive(with_measures(bars), **sum_exprs),
        ["symbol"],
        **{
            f"eligible_{lookback}": f"count_if(bar_ordinal >= {lookback})"
            for lookback in lookbacks
        },
        **{
            f"matches_{lookback}_{limit}": f"count_if(body <= {means[lookback].share(Fraction(limit, 100), 'floor')})"
            for lookback, limit in param_grid
        },
    )
    result_structs = ", ".join(
        f"struct({lookback} AS lookback, {limit} AS limit_percent, coalesce(sum(eligible_{lookback}), 0) AS eligible_bars,"
        f" coalesce(sum(matches_{lookback}_{limit}), 0) AS match_count,"
        f" count_if(matches_{lookback}_{limit} > 0) AS symbol_count)"
        for lookback, limit in param_grid
    )
    return aggregate(per_symbol, [], results=f"array({result_structs})").selectExpr(
        "inline(results)"
    )
