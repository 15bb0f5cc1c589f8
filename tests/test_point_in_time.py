"""Tests for point-in-time labels, which should match a full recompute after each batch arrives."""

import random
from datetime import datetime, timedelta

import duckdb

from tests.builders import (
    DOJI_CANDLE,
    QUIET_CANDLE,
    WARM_UP,
    day,
    quote_row,
    quotes,
    random_candles,
)
from tests.comparing import assert_same_rows
from wickline.operators import point_in_time
from wickline.operators.point_in_time import labels_as_of
from wickline.plans.labelling import label_as_known
from wickline.sources.partitions import open_table


def evening(number: int) -> datetime:
    return datetime(2024, 1, 1, 18) + timedelta(days=number)


def test_correction_starts_new_validity_period_only_when_labels_change(spark, output):
    rows = [
        quote_row("A", day(offset), candle)
        for offset, candle in enumerate([*WARM_UP, DOJI_CANDLE])
    ]
    rows += [
        quote_row("A", day(12), (101, 103, 99, 101.2), landed_at=evening(13)),
        quote_row("A", day(12), (1, 1, 1, 1), landed_at=evening(14)),
        quote_row("A", day(12), QUIET_CANDLE, landed_at=evening(14)),
        quote_row("A", day(12), close_price="-", landed_at=evening(15)),
        quote_row("A", day(12), DOJI_CANDLE, landed_at=evening(16)),
    ]
    label_as_known(quotes(spark, [quote_row("EARLIER", day(0))]), output)
    label_as_known(quotes(spark, rows), output)
    versions_df = open_table(spark, f"{output}/versions")
    doji_labels = ["Doji", "SpinningTop"]
    assert_same_rows(
        versions_df.drop("symbol", "bearish").collect(),
        [
            *((day(offset), evening(offset), None, []) for offset in range(12)),
            (day(12), evening(12), evening(14), doji_labels),
            (day(12), evening(14), evening(16), []),
            (day(12), evening(16), None, doji_labels),
        ],
    )
    assert open_table(spark, f"{output}/rejected").count() == 1
    assert labels_as_of(versions_df, str(evening(4))).count() == 5
    assert [
        row.bullish for row in labels_as_of(versions_df, str(evening(14))).collect()
    ] == [[]] * 13


def test_only_bars_near_correction_are_relabelled(spark, output, monkeypatch):
    original_as_known = point_in_time._as_known
    replayed_rows = []

    def spy_as_known(requested_df, versions_df):
        replayed_rows.extend(requested_df.collect())
        return original_as_known(requested_df, versions_df)

    monkeypatch.setattr(point_in_time, "_as_known", spy_as_known)
    rows = [
        quote_row("A", day(offset), candle)
        for offset, candle in enumerate(random_candles(0, 400))
    ]
    redelivered_rows = [{**row, "landed_at": evening(450)} for row in rows]
    label_as_known(
        quotes(
            spark,
            [
                *rows,
                *redelivered_rows,
                quote_row("A", day(100), landed_at=evening(500)),
            ],
        ),
        output,
    )
    assert sorted(row.trade_date for row in replayed_rows) == [
        day(offset) for offset in range(88, 113)
    ]
