"""Test operators that partition large or skewed groups against plain Python reference implementations."""

import random
import statistics
from decimal import Decimal
from fractions import Fraction
from functools import partial
from math import prod

import pyarrow as pa
import pytest

from tests.builders import (
    WARM_UP,
    bar_rows,
    bars,
    day,
    create_dataframe,
    with_row_ids,
    random_candles,
)
from tests.comparing import assert_same_rows
from tests.test_patterns import CASES
from wickline.operators.bars import collect_histories
from wickline.operators.detectors import DEFAULT_REGISTRY, DOJI, Detector
from wickline.operators.joins import look_up
from wickline.operators.numbering import number_rows
from wickline.operators.patterns import with_labels
from wickline.operators.quantiles import exact_medians
from wickline.operators.renames import stitch_histories, valid_renames
from wickline.operators.rows import derive
from wickline.operators.splits import label_across_splits, valid_splits
from wickline.operators.trades import BY_TICK_BAR, label_long_histories
from wickline.schemas import BAR_KEY


def actions(spark, action_type: str, records):
    rows = [{"action_type": action_type, **record} for record in records]
    return create_dataframe(spark, "corporate_actions", with_row_ids(rows, "action_id"))


def splits(spark, ratios: dict[int, tuple[int, int]]):
    records = (
        {
            "symbol": "A",
            "effective_date": day(offset),
            "old_shares": old,
            "new_shares": new,
        }
        for offset, (old, new) in ratios.items()
    )
    return valid_splits(actions(spark, "SPLIT", records))


@pytest.fixture(scope="module")
def long_history() -> list[tuple]:
    """Return candles spanning many blocks of the recursive series, with one outlier whose effect must decay."""
    candles = random_candles(5, 5000)
    candles[1370] = (10**13,) * 4
    return candles


def test_number_rows_matches_row_number_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(9000).selectExpr(
        "IF(id % 3 = 0, string(id % 7), '3 busy') AS k", "-id AS moment"
    )
    numbered_df = number_rows(df, ["k"], ["moment"], "n")
    comparison_df = derive(
        numbered_df, plain="row_number() OVER (PARTITION BY k ORDER BY moment)"
    )
    assert comparison_df.filter("n = plain - 1").count() == 9000


@pytest.mark.parametrize("block_size", [12, 50])
def test_blockwise_labelling_matches_full_history_labelling(spark, block_size):
    bars_df = derive(bars(spark, {"A": random_candles(2, 1500)}), bar_no="row_id")
    blockwise_df = label_long_histories(bars_df, block_size=block_size)
    assert_same_rows(
        blockwise_df.collect(),
        with_labels(bars_df, BY_TICK_BAR).drop("bar_ordinal").collect(),
    )


@pytest.mark.parametrize("accuracy", [50, 10_000])
def test_medians_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(4)
    groups = {
        f"{size} values": [rng.gauss(0, 1) for _ in range(size)]
        for size in (1, 2, 3, 10, 49, 100, 5000, 5001)
    }
    groups["mostly zero"] = [0.0] * 3000 + groups["100 values"]
    groups["two levels"] = [-1.0, 4.0] * 1000
    table = pa.Table.from_pylist(
        [{"k": key, "v": value} for key, values in groups.items() for value in values]
    )
    medians_df = exact_medians(
        spark.createDataFrame(table).repartition(7), ["k"], "v", accuracy
    )
    assert_same_rows(
        medians_df.collect(),
        [(key, statistics.median(values)) for key, values in groups.items()],
    )


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_salted_and_broadcast_lookups_match_left_join(spark, broadcast_limit):
    df = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, 0, nullif(id % 50, 7)) AS k", "id"
    )
    lookup_df = spark.range(0, 80, 2).selectExpr("id AS k", "-id AS v")
    joined_df = look_up(df, lookup_df, ["k"], "id", broadcast_limit)
    assert_same_rows(joined_df.collect(), df.join(lookup_df, "k", "left").collect())


def test_long_rename_chains_can_reuse_earlier_symbols(spark):
    symbols = [f"N{i % 25}" for i in range(41)]
    records = [
        {"symbol": symbols[n - 1], "new_symbol": symbols[n], "effective_date": day(n)}
        for n in range(1, 41)
    ]
    rows = [
        *bar_rows("N0", WARM_UP[:2]),
        *bar_rows("N0", WARM_UP[:1], 26),
        *bar_rows("N15", WARM_UP[:1], 40),
    ]
    history_df = create_dataframe(spark, "bar_history", with_row_ids(rows, "row_id"))
    stitched_df = stitch_histories(
        history_df, valid_renames(actions(spark, "RENAME", records))
    )
    assert_same_rows(
        stitched_df.select(
            "row_id", "current_symbol", "rename_count", "stitched_ordinal"
        ).collect(),
        [(0, "N15", 40, 0), (1, "N15", 15, 1), (2, "N0", 0, 0), (3, "N15", 0, 2)],
    )


def test_stitch_histories_handles_skewed_rename_targets(spark, monkeypatch):
    monkeypatch.setattr(
        "wickline.operators.renames.look_up", partial(look_up, broadcast_limit=0)
    )
    targets = {f"S{i}": f"T{i}" if i % 3 else "HUB" for i in range(90)}
    renames = [
        *((*rename, 1) for rename in targets.items()),
        ("HUB", "NEXT", 2),
        ("NEXT", "LAST", 3),
    ]
    records = [
        {"symbol": old, "new_symbol": new, "effective_date": day(offset)}
        for old, new, offset in renames
    ]
    history_df = bars(spark, dict.fromkeys(targets, WARM_UP[:1]))
    stitched_df = stitch_histories(
        history_df, valid_renames(actions(spark, "RENAME", records))
    )
    expected = [
        (old, "LAST", 3) if new == "HUB" else (old, new, 1)
        for old, new in targets.items()
    ]
    assert_same_rows(
        stitched_df.select("symbol", "current_symbol", "rename_count").collect(),
        expected,
    )


def test_collect_histories_orders_skewed_symbol_across_months(spark):
    rng = random.Random(0)
    rows = [
        bar_rows(f"S{n}" if n % 3 else "BUSY", WARM_UP[:1], rng.randrange(100))[0]
        for n in range(900)
    ]
    rows = with_row_ids(with_row_ids(rows, "volume"), "row_id")
    history = (
        collect_histories(
            create_dataframe(spark, "bar_history", rows).repartition(5), "row_id"
        )
        .filter("symbol = 'BUSY'")
        .first()
    )
    assert history.bar_count == 300
    expected = sorted((row["trade_date"], row["volume"]) for row in rows[::3])
    assert [(bar.trade_date, bar.volume) for bar in history.bars] == expected


def test_three_for_one_split_preserves_doji_at_threshold(spark):
    pre_split = [(300, 310, 299, 306)] * 5 + [(300, 310, 297, 306)] * 5
    history_df = bars(
        spark, {"A": [*pre_split, (101, 103, 99, 101.4), (101, 103, 99, 101.9)]}
    )
    labelled_df = label_across_splits(
        history_df, splits(spark, {10: (1, 3)}), [DOJI]
    ).filter("factor = 1")
    assert_same_rows(
        labelled_df.select("trade_date", "raw_patterns", "adjusted_patterns").collect(),
        [(day(10), ["Doji"], ["Doji"]), (day(11), ["Doji"], [])],
    )


def test_adjustment_reverses_closely_spaced_splits(spark):
    candles = random_candles(8, 200)
    ratios = {
        -5: (1, 2),
        20: (1, 3),
        21: (2, 7),
        25: (5, 3),
        32: (1, 11),
        120: (2, 1),
        500: (1, 3),
    }

    def to_raw_price(day_offset: int, price: int) -> Decimal:
        raw_price = price / prod(
            Fraction(*ratio)
            for split_day, ratio in ratios.items()
            if split_day > day_offset
        )
        return Decimal(raw_price.numerator) / raw_price.denominator

    raw_df = bars(
        spark,
        {
            "A": [
                [to_raw_price(n, price) for price in candle]
                for n, candle in enumerate(candles)
            ]
        },
    )
    adjusted_df = label_across_splits(raw_df, splits(spark, ratios)).select(
        *BAR_KEY, "adj_close", "adjusted_patterns"
    )
    expected_df = with_labels(bars(spark, {"A": candles})).selectExpr(
        *BAR_KEY, "double(close_price)", "patterns"
    )
    assert_same_rows(adjusted_df.collect(), expected_df.collect())


def test_noop_splits_preserve_doji_despite_later_outlier(spark):
    candles = [
        *[(300, 310, 299, 306)] * 5,
        *[(300, 310, 297, 306)] * 5,
        (301, 303, 299, 302.2),
        (1, 9**13, 1, 1),
    ]
    noop_splits_df = splits(spark, dict.fromkeys((3, 5, 7), (2**31 - 1, 2**31 - 1)))
    labelled_df = label_across_splits(
        bars(spark, {"A": candles}), noop_splits_df, [DOJI]
    )
    assert labelled_df.filter(
        f"trade_date = '{day(10)}'"
    ).first().adjusted_patterns == ["Doji"]


def test_adjustment_is_exact_when_share_count_product_would_overflow(spark):
    max_int = 2**31 - 1
    pattern_candles = [
        candle for candles, _ in CASES.values() for candle in (*WARM_UP, *candles)
    ]
    rows = bar_rows("A", [*random_candles(9, 400), *pattern_candles], step=3)
    # The two splits between each pair of consecutive bars cancel out.
    split_days, undo_days = (range(start, 3 * len(rows), 3) for start in (1, 2))
    splits_df = splits(
        spark,
        dict.fromkeys(split_days, (max_int, max_int - 1))
        | dict.fromkeys(undo_days, (max_int - 1, max_int)),
    )
    labelled_rows = label_across_splits(
        create_dataframe(spark, "bar_history", rows), splits_df
    ).collect()
    assert [row.adjusted_patterns for row in labelled_rows] == [
        row.raw_patterns for row in labelled_rows
    ]
    assert len(
        {name for row in labelled_rows for name in row.adjusted_patterns}
    ) == len(DEFAULT_REGISTRY)


@pytest.mark.parametrize("shares", [3, 2**31 - 1])
def test_custom_detectors_use_prices_adjusted_to_current_bar_at_any_split_ratio(
    spark, shares
):
    candles, split_index = random_candles(10, 60), 30
    raw_candles = [
        [price * (2 if i < split_index else 1) for price in candle]
        for i, candle in enumerate(candles)
    ]
    split_days, undo_days = (range(start, 3 * len(candles), 3) for start in (1, 2))
    ratios = dict.fromkeys(split_days, (shares, shares - 1)) | dict.fromkeys(
        undo_days, (shares - 1, shares)
    )
    closes = [close for *_, close in candles]
    threshold = statistics.median(closes[split_index:])
    detector = Detector(
        "Own", "own", lookback=5, rule=f"close >= close_5 AND close_price > {threshold}"
    )

    history_df = create_dataframe(
        spark, "bar_history", bar_rows("A", raw_candles, step=3)
    )
    labelled_df = label_across_splits(
        history_df, splits(spark, ratios | {3 * split_index: (1, 2)}), [detector, DOJI]
    )
    actual = [row.adjusted_patterns for row in sorted(labelled_df.collect())]

    def get_expected_patterns(i: int) -> list[str]:
        (open_price, _, _, close_price), prior_candles = candles[i], candles[i - 10 : i]
        is_custom_match = (
            i >= 5 and close_price >= closes[i - 5] and raw_candles[i][-1] > threshold
        )
        is_doji = i >= 10 and 100 * abs(close_price - open_price) <= sum(
            high - low for _, high, low, _ in prior_candles
        )
        return ["Own"] * is_custom_match + ["Doji"] * is_doji

    assert actual == [get_expected_patterns(i) for i in range(len(candles))]
    assert {name for patterns in actual for name in patterns} == {"Own", "Doji"}
