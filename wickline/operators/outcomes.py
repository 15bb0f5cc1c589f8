"""Price action around and after signals. Every operator expects one bar per symbol and date."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.operators.detectors import DEFAULT_REGISTRY, Registry
from wickline.operators.patterns import unpivot_signals, with_directions, with_signals
from wickline.operators.quantiles import exact_medians
from wickline.operators.rows import aggregate, derive
from wickline.operators.timeline import BY_SYMBOL
from wickline.schemas import BAR_KEY
from wickline.workspace import checkpoint


def forward_returns(
    bars: DataFrame,
    horizons: Sequence[int] = (1, 4, 20),
    registry: Registry = DEFAULT_REGISTRY,
) -> DataFrame:
    """Summarize forward returns per pattern, direction and horizon, with the mean over all bars as a baseline."""
    return_exprs = ", ".join(
        f"struct({horizon} AS horizon,"
        f" double(lead(close_price, {horizon}) {BY_SYMBOL.over} - close_price) / double(close_price) AS change)"
        for horizon in horizons
    )
    signals = with_directions(bars, registry=registry)
    per_bar = checkpoint(
        signals.selectExpr("bullish", "bearish", f"array({return_exprs}) AS ahead")
    )
    returns = per_bar.selectExpr("bullish", "bearish", "inline(ahead)").filter(
        "change IS NOT NULL"
    )
    signal_returns = returns.selectExpr(
        "horizon",
        "change",
        "stack(2, 'bullish', bullish, 'bearish', bearish) AS (direction, names)",
    ).selectExpr("explode(names) AS pattern_name", "direction", "horizon", "change")

    keys = ["pattern_name", "direction", "horizon"]
    hit_rate = "avg(int(IF(direction = 'bullish', change > 0, change < 0)))"
    summary = aggregate(
        signal_returns,
        keys,
        signal_count="count(*)",
        mean_return="avg(change)",
        hit_rate=hit_rate,
    )
    baselines = aggregate(returns, ["horizon"], baseline_return="avg(change)")
    # Safe to broadcast: these tables have at most one row per detector, direction and horizon.
    joined = exact_medians(signal_returns, keys, "change").join(
        F.broadcast(summary), keys
    )
    return joined.join(F.broadcast(baselines), "horizon").selectExpr(
        *keys,
        "signal_count",
        "mean_return",
        "median AS median_return",
        "hit_rate",
        "baseline_return",
    )


def target_stop_outcomes(
    bars: DataFrame,
    exit_threshold: Decimal = Decimal("0.05"),
    max_bars: int = 20,
    registry: Registry = DEFAULT_REGISTRY,
) -> DataFrame:
    """Determine whether each signal hit its profit target or its stop loss first within ``max_bars`` bars.

    A bar that reaches both levels counts as a stop, because the intraday order is unknown.
    """
    with_lookahead = derive(
        with_directions(bars, registry=registry),
        ahead=f"collect_list(struct(trade_date, high_price, low_price)) {BY_SYMBOL.over_rows(1, max_bars)}",
    )
    with_levels = derive(
        with_lookahead.filter("is_bullish OR is_bearish"),
        upper_level=f"close_price * {1 + exit_threshold:f}",
        lower_level=f"close_price * {1 - exit_threshold:f}",
    )
    touch_flags_expr = "transform(ahead, bar -> bar.high_price >= upper_level OR bar.low_price <= lower_level)"
    with_first_touch = derive(
        with_levels, first_touch=f"int(array_position({touch_flags_expr}, true))"
    )
    exits = derive(
        with_first_touch, exit="get(ahead, first_touch - 1)", later_bars="size(ahead)"
    )
    directions_expr = """
        stack(2, 'bullish', is_bullish, exit.low_price <= lower_level,
                 'bearish', is_bearish, exit.high_price >= upper_level) AS (direction, signalled, stopped)
    """
    outcome_expr = f"""
        CASE WHEN stopped THEN 'stop' WHEN NOT stopped THEN 'target'
             WHEN later_bars = {max_bars} THEN 'expired' ELSE 'pending' END
    """
    return (
        exits.selectExpr("*", directions_expr)
        .filter("signalled")
        .selectExpr(
            *BAR_KEY,
            "direction",
            f"{outcome_expr} AS outcome",
            "exit.trade_date AS exit_date",
            "nullif(first_touch, 0) AS bars_held",
        )
    )


def confirmed_reversals(
    bars: DataFrame,
    fast: int = 5,
    slow: int = 20,
    registry: Registry = DEFAULT_REGISTRY,
) -> DataFrame:
    """Find counter-trend signals on above-average volume, and flag whether the next close confirms them."""
    fast_window = BY_SYMBOL.over_rows(-fast, -1)
    slow_window = BY_SYMBOL.over_rows(-slow, -1)
    with_totals = derive(
        with_signals(bars, registry=registry),
        fast_total=f"sum(close_price) {fast_window}",
        slow_total=f"sum(close_price) {slow_window}",
        volume_total=f"sum(CAST(volume AS decimal(19,0))) {slow_window}",
        volume_count=f"count(volume) {slow_window}",
        next_close=f"lead(close_price) {BY_SYMBOL.over}",
    )
    high_volume = with_totals.filter(
        f"bar_ordinal >= {slow} AND volume_total > 0 AND CAST(volume AS decimal(19,0)) * volume_count > volume_total"
    )
    reversals = unpivot_signals(high_volume, registry).filter(
        f"signal * (fast_total * {slow} - slow_total * {fast}) < 0"
    )
    return reversals.selectExpr(
        *BAR_KEY,
        "pattern_name",
        "direction",
        "volume / (double(volume_total) / volume_count) AS volume_ratio",
        "IF(signal > 0, next_close > close_price, next_close < close_price) AS confirmed",
    )


def average_crossovers(
    bars: DataFrame,
    fast: int = 5,
    slow: int = 20,
    registry: Registry = DEFAULT_REGISTRY,
) -> DataFrame:
    """Find moving average crossovers of the close, each with the date of the latest signal in the same direction."""
    with_totals = derive(
        with_directions(bars, registry=registry),
        fast_total=f"sum(close_price) {BY_SYMBOL.over_rows(1 - fast, 0)}",
        slow_total=f"sum(close_price) {BY_SYMBOL.over_rows(1 - slow, 0)}",
        last_bullish=f"max(IF(is_bullish, trade_date, NULL)) {BY_SYMBOL.over_past}",
        last_bearish=f"max(IF(is_bearish, trade_date, NULL)) {BY_SYMBOL.over_past}",
    )
    without_ties = with_totals.filter(
        f"bar_ordinal >= {slow - 1} AND fast_total * {slow} != slow_total * {fast}"
    )
    with_trend = derive(
        without_ties, above=f"fast_total * {slow} > slow_total * {fast}"
    )
    crossovers = derive(with_trend, was_above=f"lag(above) {BY_SYMBOL.over}").filter(
        "above != was_above"
    )
    return crossovers.selectExpr(
        *BAR_KEY,
        "IF(above, 'bullish', 'bearish') AS direction",
        f"double(fast_total) / {fast} AS sma{fast}",
        f"double(slow_total) / {slow} AS sma{slow}",
        "IF(above, last_bullish, last_bearish) AS last_signal_date",
    )
