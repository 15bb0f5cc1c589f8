"""Backtest each pattern as a portfolio that trades all of its signals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.operators.bars import IS_INCONSISTENT
from wickline.operators.detectors import DEFAULT_REGISTRY, Registry
from wickline.operators.rows import aggregate, derive
from wickline.operators.splits import signals_across_splits
from wickline.operators.timeline import BY_SYMBOL

HOLDING_BARS = 4


def equity_curves(
    bars: DataFrame,
    splits: DataFrame,
    holding_bars: int = HOLDING_BARS,
    registry: Registry = DEFAULT_REGISTRY,
) -> DataFrame:
    """Return ``position_count``, ``day_growth``, ``equity`` and ``peak_equity`` per pattern and trading day.

    Bars whose open or close is outside the high-low range are dropped, and prices are split-adjusted. Each signal
    opens a position at its symbol's next open, long if bullish and short if bearish, and holds it for
    ``holding_bars`` bars or until the history ends. Positions may overlap, have no transaction costs, and are equally
    weighted each day. Days without positions have a growth factor of 1. Equity and peak equity both start at 1.
    """
    if holding_bars < 1:
        raise ValueError("a position must be held for at least one bar")
    bar_struct = "struct(trade_date, double(traded.open_price) AS open, double(traded.close_price) AS close, step)"
    forward_bars = f"collect_list({bar_struct}) {BY_SYMBOL.over_rows(0, holding_bars)}"
    signals = signals_across_splits(
        bars.filter(f"NOT ({IS_INCONSISTENT})"), splits, registry, ahead=forward_bars
    )
    return _compound_growth(_daily_growth(_expand_holding_periods(signals), registry))


def _expand_holding_periods(signals: DataFrame) -> DataFrame:
    """Explode each signal into one row per bar held, with the detector index (``place``) and the bar's ``growth``.

    ``ahead`` starts with the current bar, which has null growth but preserves trading days that have no signal.
    """
    matches = "filter(transform(adjusted_signals, (signal, place) -> struct(place, signal)), each -> each.signal != 0)"
    positions = signals.selectExpr("ahead", f"inline_outer({matches})")
    bars = derive(
        positions, n="explode(sequence(0, IF(signal IS NULL, 0, size(ahead) - 1)))"
    )
    ratios = derive(
        bars,
        ratio="ahead[n].close / IF(n <= 1, ahead[n].open, get(ahead, n - 1).close * ahead[n].step)",
    )
    growth = "CASE WHEN n = 0 THEN NULL WHEN signal > 0 THEN ratio ELSE greatest(2 - ratio, 0D) END"
    return ratios.selectExpr(
        "ahead[n].trade_date AS trade_date", "place", f"{growth} AS growth"
    )


def _daily_growth(positions: DataFrame, registry: Registry) -> DataFrame:
    """Return the position count and mean growth for every detector and day. Partial aggregation limits the shuffle."""
    stats = aggregate(
        positions,
        ["trade_date", "place"],
        figures="struct(count(growth) AS n, avg(growth) AS mean)",
    )
    stats_by_detector = "map_from_entries(collect_list(struct(place, figures)) FILTER (WHERE place IS NOT NULL))"
    pattern_names = F.posexplode(F.lit([detector.name for detector in registry])).alias(
        "place", "pattern_name"
    )
    daily_stats = aggregate(stats, ["trade_date"], by_place=stats_by_detector).select(
        "*", pattern_names
    )
    return daily_stats.selectExpr(
        "pattern_name",
        "trade_date",
        "coalesce(by_place[place].n, 0) AS position_count",
        "coalesce(by_place[place].mean, 1D) AS day_growth",
    )


def _compound_growth(daily_growth: DataFrame) -> DataFrame:
    """Compound daily growth into equity and peak equity. Window partitions are bounded at one row per trading day."""
    window = (
        Window.partitionBy("pattern_name")
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    curves = daily_growth.withColumn("equity", F.product("day_growth").over(window))
    return curves.withColumn(
        "peak_equity", F.greatest(F.max("equity").over(window), F.lit(1.0))
    )
