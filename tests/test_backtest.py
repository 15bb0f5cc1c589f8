"""Test backtest equity curves against hand-calculated values."""

from tests.builders import (
    DOJI_CANDLE,
    WARM_UP,
    bars,
    day,
    create_dataframe,
    random_candles,
)
from tests.comparing import assert_same_rows
from tests.test_series import splits
from wickline.operators.backtest import equity_curves
from wickline.operators.detectors import BEARISH, DOJI, Detector
from wickline.plans.backtest import write_equity_curves
from wickline.sources.partitions import open_table

SELL_AT_ONCE = Detector(
    "SellAtOnce", "sell_at_once", lookback=0, rule="bar_ordinal = 0", signal=BEARISH
)


def moves(*prices: tuple[float, float]) -> list[tuple]:
    """Build OHLC candles with no shadows from (open, close) pairs."""
    return [
        (open_, max(open_, close), min(open_, close), close) for open_, close in prices
    ]


def collect_curve_metrics(curves_df, first_day: int = 0) -> list:
    return (
        curves_df.filter(curves_df.trade_date >= day(first_day))
        .drop("pattern_name")
        .collect()
    )


def test_long_position_enters_at_next_open_and_is_held_across_split(spark):
    candles = moves((100, 110), (120, 132), (60, 33), (40, 66), (70, 99))
    curves_df = equity_curves(
        bars(spark, {"A": [*WARM_UP, DOJI_CANDLE, *candles]}),
        splits(spark, {15: (1, 2)}),
        4,
        [DOJI],
    )
    expected = [
        (day(12), 0, 1.0, 1.0, 1.0),
        (day(13), 1, 1.1, 1.1, 1.1),
        (day(14), 1, 1.2, 1.32, 1.32),
        (day(15), 1, 0.5, 0.66, 1.32),
        (day(16), 1, 2.0, 1.32, 1.32),
        (day(17), 0, 1.0, 1.32, 1.32),
    ]
    assert_same_rows(collect_curve_metrics(curves_df, 12), expected)


def test_short_position_caps_loss_at_stake_and_skips_invalid_bars(spark):
    invalid_candle = (10, 11, 9, 100)
    histories = {
        "A": [*moves((9, 10), (10, 50)), invalid_candle, *moves((45, 40))],
        "B": moves((9, 10), (10, 8)),
    }
    curves_df = equity_curves(
        bars(spark, histories), splits(spark, {}), 2, [SELL_AT_ONCE]
    )
    expected = [
        (day(0), 0, 1.0, 1.0, 1.0),
        (day(1), 2, 0.6, 0.6, 1.0),
        (day(3), 1, 1.2, 0.72, 1.0),
    ]
    assert_same_rows(collect_curve_metrics(curves_df), expected)


def test_signal_direction_is_preserved_when_cumulative_share_counts_overflow(spark):
    history_df = bars(spark, {"A": random_candles(3, 300)}).filter("row_id % 3 = 0")
    max_int = 2**31 - 1
    offsetting = dict.fromkeys(
        range(1, 300, 3), (max_int, max_int - 1)
    ) | dict.fromkeys(range(2, 300, 3), (max_int - 1, max_int))
    unadjusted, adjusted = (
        equity_curves(history_df, splits(spark, ratios)).collect()
        for ratios in ({}, offsetting)
    )
    assert any(row.position_count > 1 for row in unadjusted)
    assert_same_rows(adjusted, unadjusted)


def test_rerun_overwrites_equity_curves(spark, output):
    empty_actions_df = create_dataframe(spark, "corporate_actions", [])
    for bar_count in (30, 20):
        write_equity_curves(
            bars(spark, {"A": random_candles(1, bar_count)}), empty_actions_df, output
        )
    assert open_table(spark, f"{output}/equity").count() == 14 * 20
