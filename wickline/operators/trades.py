"""Aggregates individual trades into candles. The input may be arbitrarily skewed by symbol."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wickline.operators.detectors import DEFAULT_REGISTRY, Registry, max_lookback
from wickline.operators.numbering import number_rows
from wickline.operators.patterns import with_labels
from wickline.operators.rows import aggregate, derive
from wickline.operators.timeline import Timeline

IS_VALID_TRADE = "price > 0 AND quantity > 0"
TRADE_ORDER = ("traded_at", "trade_id")
BY_TICK_BAR = Timeline(("symbol",), "bar_no")


def clean_trades(raw_trades: DataFrame) -> DataFrame:
    """Keep trades with a positive price and quantity, and deduplicate them. Duplicates match in all columns."""
    return raw_trades.filter(IS_VALID_TRADE).distinct()


def trade_candles(
    trades: DataFrame,
    key: Sequence[str],
    order_by: str = f"struct({', '.join(TRADE_ORDER)})",
    **extra_aggs: str,
) -> DataFrame:
    """Aggregate trades into one OHLCV candle per key, with ``trade_count`` and any SQL aggregates in ``extra_aggs``."""
    return aggregate(
        trades,
        key,
        open_price=f"min_by(price, {order_by})",
        high_price="max(price)",
        low_price="min(price)",
        close_price=f"max_by(price, {order_by})",
        volume="sum(quantity)",
        trade_count="count(*)",
        **extra_aggs,
    )


def daily_bars(trades: DataFrame) -> DataFrame:
    """Build one bar per symbol and calendar day, with the volume-weighted average price (VWAP) as ``avg_price``."""
    vwap = "double(sum(price * CAST(quantity AS decimal(19,0)))) / sum(quantity)"
    # Clamp to the day's range: floating-point division can be off in the last digit on a day with only one price.
    clamped_vwap = f"least(greatest({vwap}, double(min(price))), double(max(price)))"
    return trade_candles(
        derive(trades, trade_date="date(traded_at)"),
        ["symbol", "trade_date"],
        avg_price=clamped_vwap,
    )


def with_interval(
    trades: DataFrame, minutes: int = 15, grace_minutes: int = 10
) -> DataFrame:
    """Add the tumbling ``window_start``, and ``is_late`` for trades received after the window's grace period."""
    if minutes <= 0 or 1440 % minutes:
        raise ValueError("the interval must divide a day into equal parts")
    start_minute = (
        f"int((hour(traded_at) * 60 + minute(traded_at)) DIV {minutes}) * {minutes}"
    )
    windowed = derive(
        trades,
        window_start=f"CAST(date(traded_at) AS timestamp_ntz) + {start_minute} * INTERVAL 1 MINUTE",
    )
    return derive(
        windowed,
        is_late=f"received_at > window_start + INTERVAL {minutes + grace_minutes} MINUTES",
    )


def tick_candles(trades: DataFrame, trades_per_candle: int = 10) -> DataFrame:
    """Group each symbol's consecutive trades into candles of a fixed trade count, numbered from 0 as ``bar_no``."""
    numbered = number_rows(
        trades.select("symbol", *TRADE_ORDER, "price", "quantity"),
        ["symbol"],
        TRADE_ORDER,
        "place",
    )
    bucketed = derive(numbered, bar_no=f"place DIV {trades_per_candle}")
    return trade_candles(
        bucketed,
        BY_TICK_BAR.bar_key,
        "place",
        started_at="min(traded_at)",
        ended_at="max(traded_at)",
    )


def label_long_histories(
    candles: DataFrame,
    timeline: Timeline = BY_TICK_BAR,
    registry: Registry = DEFAULT_REGISTRY,
    block_size: int = 4096,
) -> DataFrame:
    """Apply ``with_labels`` to histories of any length. The order column must start at 0 and have no gaps.

    Each history is split into blocks that are labelled independently. A block overlaps the previous one
    by the maximum lookback, so its first candles have all the history they need.
    """
    overlap = max_lookback(registry)
    if block_size < overlap:
        raise ValueError(f"a block must hold at least {overlap} candles")
    primary_block = f"{timeline.order} DIV {block_size}"
    blocks_expr = f"explode(sequence({primary_block}, ({timeline.order} + {overlap}) DIV {block_size})) AS _block"
    block_timeline = Timeline((*timeline.keys, "_block"), timeline.order)
    labelled = with_labels(
        candles.selectExpr("*", blocks_expr), block_timeline, registry
    )
    return labelled.filter(f"_block = {primary_block}").drop("_block", "bar_ordinal")
