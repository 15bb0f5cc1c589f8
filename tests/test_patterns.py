"""Tests for the pattern detectors: hand-built cases, label invariants and custom registries."""

import random
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import (
    DOJI_CANDLE,
    QUIET_CANDLE,
    WARM_UP,
    bar_rows,
    bars,
    create_dataframe,
    random_candles,
)
from wickline.operators.detectors import DEFAULT_REGISTRY, DOJI, Detector, Thresholds
from wickline.operators.fraction_rules import match_patterns
from wickline.operators.patterns import with_labels, with_signals
from wickline.operators.signals import doji_sweep
from wickline.schemas import PRICE_COLUMNS

# Case name -> (candles appended after the warm-up, all expected signals for the last candle).
CASES = {
    "quiet": ([QUIET_CANDLE], {}),
    "engulfing up": ([(102, 103, 99, 100), (99, 104, 98, 103)], {"Engulfing": 100}),
    "engulfing down": ([(103, 104, 98, 99)], {"Engulfing": -100}),
    "engulfing with an equal edge": ([(102, 104, 98, 99)], {}),
    "hammer": ([(99, 100.1, 96, 100)], {"Hammer": 100}),
    "inverted hammer": ([(97, 101, 96.9, 98)], {"InvertedHammer": 100}),
    "shooting star": ([(104, 107, 102.9, 103)], {"ShootingStar": -100}),
    "doji": ([DOJI_CANDLE], {"Doji": 100, "SpinningTop": 100}),
    "doji on the limit": ([(101, 103, 99, 101.4)], {"Doji": 100, "SpinningTop": 100}),
    "doji one tick over the limit": ([(101, 103, 99, 101.4001)], {"SpinningTop": 100}),
    "dragonfly": (
        [(101, 101.1, 98, 101)],
        {"Doji": 100, "DragonflyDoji": 100, "SpinningTop": 100},
    ),
    "gravestone": (
        [(101, 104, 100.9, 101)],
        {"Doji": 100, "GravestoneDoji": 100, "SpinningTop": 100},
    ),
    "piercing line": (
        [(104, 105, 98, 99), (97, 103, 96, 102.5)],
        {"PiercingLine": 100},
    ),
    "piercing to the middle only": ([(104, 105, 98, 99), (97, 103, 96, 101.5)], {}),
    "dark cloud": (
        [(100, 106, 99, 105), (107, 108, 101, 101.5)],
        {"DarkCloudCover": -100},
    ),
    "spinning top up": ([(100.5, 103.5, 98.5, 101.5)], {"SpinningTop": 100}),
    "spinning top down": ([(101.5, 103.5, 98.5, 100.5)], {"SpinningTop": -100}),
    "marubozu up": ([(100, 105, 100, 105)], {"Marubozu": 100}),
    "marubozu down": ([(101, 101, 96, 96)], {"Marubozu": -100}),
    "baby up": (
        [(102, 103, 96, 97), (94, 95, 93, 94), (96, 101, 95.5, 100)],
        {"AbandonedBaby": 100},
    ),
    "baby up to the limit only": (
        [(102, 103, 96, 97), (94, 95, 93, 94), (96, 101, 95.5, 98.5)],
        {},
    ),
    "baby down": (
        [(100, 106, 99, 105), (108, 109, 107, 108), (106, 106.5, 101, 102)],
        {"AbandonedBaby": -100},
    ),
    "counterattack up": (
        [(102, 103, 96, 97), (92, 98, 91, 97.1)],
        {"CounterAttack": 100},
    ),
    "counterattack down": (
        [(100, 106, 99, 105), (110, 111, 104, 105.1)],
        {"CounterAttack": -100},
    ),
    "hanging man": ([(103, 104.1, 100, 104)], {"HangingMan": -100}),
}


def labels_by_symbol(labelled_df) -> dict[str, list[list[str]]]:
    labels = {}
    for row in sorted(labelled_df.collect(), key=lambda row: row.trade_date):
        labels.setdefault(row.symbol, []).append(row.patterns)
    return labels


@pytest.fixture(scope="module")
def last_signals(spark):
    signals_df = with_signals(
        bars(spark, {case: WARM_UP + candles for case, (candles, _) in CASES.items()})
    )
    return {
        row.symbol: row
        for row in sorted(signals_df.collect(), key=lambda row: row.trade_date)
    }


@pytest.mark.parametrize("case", CASES)
def test_detectors_emit_expected_signals(last_signals, case):
    row = last_signals[case]
    assert {
        detector.name: row[detector.column]
        for detector in DEFAULT_REGISTRY
        if row[detector.column]
    } == CASES[case][1]


def test_labels_require_full_lookback_window(spark):
    labels = labels_by_symbol(with_labels(bars(spark, {"flat": [(5, 5, 5, 5)] * 11})))
    assert labels["flat"] == [[]] * 10 + [["Doji"]]


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 999),
    factor=st.integers(2, 10**6),
    shift=st.decimals("0.0001", 9 * 10**13, places=4),
)
def test_labels_depend_only_on_shape_and_order_of_preceding_bars(
    spark, seed, factor, shift
):
    candles = random_candles(seed, 300)
    rows = [
        *bar_rows("original", candles),
        *bar_rows(
            "scaled", [[price * factor for price in candle] for candle in candles]
        ),
        *bar_rows(
            "shrunk",
            [[Decimal(price) / 10_000 for price in candle] for candle in candles],
        ),
        *bar_rows(
            "shifted", [[price + shift for price in candle] for candle in candles]
        ),
        *reversed(bar_rows("stored backwards with gaps", candles, step=40)),
        *bar_rows("cut short", candles[:150]),
    ]
    labels = labels_by_symbol(with_labels(create_dataframe(spark, "bar_history", rows)))
    assert any(labels["original"])
    for variant in labels.values():
        assert variant == labels["original"][: len(variant)]


def test_signals_match_ta_lib(spark):
    talib = pytest.importorskip("talib")
    # Add jitter to avoid exact threshold values, where TA-Lib's floating-point results may differ.
    noise = np.random.default_rng(0).uniform(
        [-0.2, 0.2, -0.5, -0.2], [0.2, 0.5, -0.2, 0.2], (2000, 4)
    )
    prices = (np.array(random_candles(0, 2000)) + noise).round(4)
    signals_pdf = (
        with_signals(bars(spark, {"walk": prices.tolist()}))
        .toPandas()
        .sort_values("trade_date")
    )
    for detector in DEFAULT_REGISTRY:
        talib_func = getattr(talib, "CDL" + detector.name.upper().removesuffix("LINE"))
        assert (
            signals_pdf[detector.column].tolist()
            == talib_func(*np.ascontiguousarray(prices.T)).tolist()
        )


def test_maximum_price_range_does_not_overflow(spark):
    max_range_candle = (
        "0.0001",
        "99999999999999.9999",
        "0.0001",
        "99999999999999.9999",
    )
    labels = labels_by_symbol(
        with_labels(bars(spark, {"wide": [max_range_candle] * 14 + [QUIET_CANDLE]}))
    )
    assert "Doji" in labels["wide"][-1]


def test_thresholds_keep_tick_precision_at_large_prices(spark):
    price_range = 10**12
    boundary_candle = (1, 10**12, 1, 1 + 10**11)
    ranges = {
        "on the limit": price_range,
        "a tick short": price_range - Decimal("0.0001"),
    }
    histories = {
        name: [
            *[(1, 1 + price_range, 1, 1)] * 9,
            (1, 1 + last_range, 1, 1),
            boundary_candle,
        ]
        for name, last_range in ranges.items()
    }
    labels = labels_by_symbol(with_labels(bars(spark, histories), registry=[DOJI]))
    assert (labels["on the limit"][-1], labels["a tick short"][-1]) == (["Doji"], [])
    assert doji_sweep(bars(spark, histories), [10], [10]).first().match_count == 1


@pytest.mark.parametrize("scale", [Decimal("0.0001"), Decimal("99999999999.9999")])
def test_labels_match_exact_fraction_implementation(spark, scale):
    rng = random.Random(0)
    random_walk = [
        rng.sample(candle, 4) if rng.random() < 0.1 else candle
        for candle in random_candles(2, 600)
    ]
    candles = [
        [price * scale + Decimal(rng.choice([0, 0, 1])) / 10_000 for price in candle]
        for candle in random_walk
    ]
    exact_candles = [list(map(Fraction, candle)) for candle in candles]
    expected = [
        match_patterns(exact_candles[max(end - 12, 0) : end + 1])
        for end in range(len(exact_candles))
    ]
    assert (
        list(map(set, labels_by_symbol(with_labels(bars(spark, {"A": candles})))["A"]))
        == expected
    )


def test_double_and_decimal_prices_produce_same_labels(spark):
    decimal_df = bars(spark, {"walk": random_candles(1, 300)})
    double_df = decimal_df.withColumns(
        {name: F.col(name).cast("double") for name in PRICE_COLUMNS}
    )
    assert labels_by_symbol(with_labels(double_df)) == labels_by_symbol(
        with_labels(decimal_df)
    )


def test_registry_determines_label_names_and_order(spark):
    custom_detector = Detector(
        "Higher Than Before",
        "higher",
        lookback=3,
        rule="close > close_3 AND volume_1 > 0",
    )
    history_df = bars(spark, {"A": WARM_UP + [(103, 105, 101, 103)]})
    assert labels_by_symbol(with_labels(history_df, registry=[custom_detector, DOJI]))[
        "A"
    ][-1] == ["Higher Than Before", "Doji"]
    assert labels_by_symbol(with_labels(history_df, registry=[DOJI, custom_detector]))[
        "A"
    ][-1] == ["Doji", "Higher Than Before"]


def test_thresholds_are_configurable(spark):
    history_df = bars(spark, {"A": WARM_UP + [(101, 103, 99, 102)]})
    lenient = Thresholds(size_bars=3, negligible_share=Fraction(1, 4))
    assert labels_by_symbol(with_labels(history_df, registry=[DOJI]))["A"][-1] == []
    assert labels_by_symbol(
        with_labels(history_df, registry=[DOJI], thresholds=lenient)
    )["A"][-1] == ["Doji"]


def test_incomplete_moving_average_window_matches_no_patterns(spark):
    history_df = bars(spark, {"flat": [(5, 5, 5, 5)] * 21})
    labels = labels_by_symbol(
        with_labels(history_df, thresholds=Thresholds(size_bars=20))
    )
    assert labels["flat"] == [[]] * 20 + [["Doji"]]


def test_raises_on_column_name_collision_with_measure(spark):
    with pytest.raises(ValueError, match="body"):
        with_signals(bars(spark, {"A": WARM_UP}).withColumn("body", F.lit("text")))


@pytest.mark.parametrize(
    "registry",
    [[], [DOJI, DOJI], [Detector("Far", "far", lookback=1, rule="close > close_2")]],
)
def test_rejects_invalid_registry(spark, registry):
    with pytest.raises(ValueError):
        with_signals(bars(spark, {"A": WARM_UP}), registry=registry)
