"""Tests for history table loads: idempotency, failure recovery and incremental loads."""

import random
from pathlib import Path

import pytest

from tests.builders import (
    DOJI_CANDLE,
    WARM_UP,
    bar_rows,
    bars,
    day,
    create_dataframe,
    with_row_ids,
    quote_row,
    quotes,
    random_candles,
)
from tests.comparing import assert_same_rows
from tests.stopping import stopped_at
from wickline.operators.context import WindowSpan
from wickline.operators.patterns import with_labels
from wickline.operators.revision import keep_trading_days, rows_near_changes
from wickline.operators.rows import derive
from wickline.plans import history
from wickline.plans.end_to_end import run_all_stages
from wickline.plans.labelling import label_table
from wickline.schemas import BAR_COLUMNS, BAR_KEY, SchemaError
from wickline.sources.outputs import VersionedOutput
from wickline.sources.partitions import Partitioned, open_table

FEED = [
    quote_row("A", day(11), (100, 103, 99, 101)),
    quote_row("A", day(12), (1, 1, 1, 1)),
    quote_row("A", day(12), DOJI_CANDLE),
    quote_row("A", day(12), close_price="-"),
]


def history_table(spark, output) -> Partitioned:
    return Partitioned(spark, f"{output}/history")


@pytest.mark.parametrize(
    ("load", "last_closes"),
    [
        (history.append_quotes, [1, 101, 101.1, 102]),
        (history.merge_quotes, [1, 102]),
        (history.upsert_quotes, [101, 101.1]),
        (history.relabel_quotes, [101, 101.1]),
    ],
)
def test_interrupted_load_preserves_data_and_retry_is_idempotent(
    spark, output, load, last_closes
):
    args = (bars(spark, {"A": WARM_UP}), quotes(spark, FEED), output)
    with stopped_at("history", from_version=2):
        load(*args)
    assert history_table(spark, output).read().count() == len(WARM_UP)

    assert_same_rows(load(*args).collect(), load(*args).collect())
    latest_df = (
        history_table(spark, output).read().filter(f"trade_date >= DATE '{day(11)}'")
    )
    assert sorted(float(row.close_price) for row in latest_df.collect()) == last_closes
    assert [
        row.reason for row in open_table(spark, f"{output}/rejected").collect()
    ] == ["bad_close"]


@pytest.mark.parametrize(
    ("load", "action"),
    [(history.merge_quotes, "kept"), (history.upsert_quotes, "unchanged")],
)
def test_new_load_of_identical_rows_is_a_noop(spark, output, load, action):
    args = (bars(spark, {"A": WARM_UP}), quotes(spark, FEED), output)
    load(*args)
    rows_before = history_table(spark, output).read().collect()
    assert {row.action for row in load(*args, "again").collect()} == {action}
    assert_same_rows(history_table(spark, output).read().collect(), rows_before)


def test_incremental_relabelling_matches_full_recompute(spark, output):
    rng = random.Random(3)
    steps = {"DAILY": 2, "THIN": 45}
    rows = [
        row
        for symbol, step in steps.items()
        for row in bar_rows(symbol, random_candles(step, 250), step=step)
    ]
    history_df = create_dataframe(spark, "bar_history", with_row_ids(rows, "row_id"))
    latest_by_key = {(row["symbol"], row["trade_date"]): row for row in rows}
    for seed in range(2):
        feed = []
        for candle in random_candles(seed, 16):
            symbol = rng.choice(list(steps))
            day_offset = rng.randrange(-3, 253) * steps[symbol] + rng.randrange(2)
            feed.append(quote_row(symbol, day(day_offset), candle))
            latest_by_key[symbol, day(day_offset)] = bar_rows(
                symbol, [candle], day_offset
            )[0]
        assert (
            not history.relabel_quotes(history_df, quotes(spark, feed), output)
            .filter("change = 'relabelled'")
            .isEmpty()
        )
    expected_df = with_labels(
        create_dataframe(spark, "bar_history", latest_by_key.values())
    ).select(*BAR_COLUMNS, "patterns")
    assert_same_rows(
        history_table(spark, output).read().drop("month").collect(),
        expected_df.collect(),
    )


@pytest.mark.parametrize(
    "load", [history.merge_quotes, history.upsert_quotes, history.relabel_quotes]
)
def test_daily_load_does_not_read_old_partitions(spark, output, load):
    history_df = bars(spark, {"A": random_candles(0, 200), "B": random_candles(1, 200)})
    load(history_df, quotes(spark, [quote_row("A", day(200))]), output)
    old_files = list(Path(output, "history").glob("*/month=2024-0[1-5]-01/*.parquet"))
    for file in old_files:
        file.write_text("spoiled for the test")
    load(history_df, quotes(spark, [quote_row("A", day(201))]), output)
    assert len(old_files) == 5
    assert (
        history_table(spark, output)
        .read_periods(["2024-07-01"])
        .filter(f"trade_date > '{day(199)}'")
        .count()
        == 2
    )


def test_lookback_reads_same_rows_regardless_of_history_length(spark, tmp_path):
    def read_lookback_keys(years: int) -> set:
        rows = [
            row
            for symbol in "AB"
            for row in bar_rows(symbol, random_candles(0, 365 * years), -365 * years)
        ]
        table = Partitioned(spark, f"{tmp_path}/{years}", also=keep_trading_days)
        version = table.create(create_dataframe(spark, "bar_history", rows))
        for file in Path(version.folder).glob("month=*/*.parquet"):
            if file.parent.name != "month=2023-12-01":
                file.write_text("spoiled for the test")
        lookback_df = rows_near_changes(
            table, bars(spark, {"A": WARM_UP[:1]}), WindowSpan(before=12, after=0)
        )
        return {(row.symbol, row.trade_date) for row in lookback_df.collect()}

    assert (
        read_lookback_keys(10)
        == read_lookback_keys(1)
        == {("A", day(day_offset)) for day_offset in range(-31, 0)}
    )


def test_pipeline_resumes_from_first_incomplete_stage(spark, output):
    args = (quotes(spark, FEED[2:]), bars(spark, {"A": WARM_UP}), output)
    with stopped_at("labelled"):
        run_all_stages(*args)
    committed_folders = VersionedOutput(spark, f"{output}/bars").live_folders()
    assert (
        committed_folders and not VersionedOutput(spark, f"{output}/labelled").exists()
    )

    events_df = run_all_stages(*args).select("origin", "window_bars", "image_name")
    assert_same_rows(
        events_df.collect(), [("feed", 13, "A_2024-01-13_Doji_SpinningTop.png")]
    )
    assert VersionedOutput(spark, f"{output}/bars").live_folders() == committed_folders
    assert open_table(spark, f"{output}/rejected_quotes").count() == 1
    assert run_all_stages(quotes(spark, FEED[3:]), *args[1:]).isEmpty()


def test_jobs_raise_on_schema_mismatch(spark, output):
    history_df = bars(spark, {"A": WARM_UP})
    feed_df = quotes(spark, FEED)
    with pytest.raises(
        SchemaError, match="close_price must be decimal.* but is missing"
    ):
        label_table(history_df.drop("close_price"), output)
    with pytest.raises(SchemaError, match="date1 must be string but is int"):
        run_all_stages(derive(feed_df, date1="1"), history_df, output)


def test_labelling_keeps_first_duplicate_regardless_of_series(spark, output):
    rows = [
        {**bar_rows("A", WARM_UP[:1])[0], "series": series}
        for series in ("ZZ", "EQ", None, "ZZ")
    ]
    labelled_df = label_table(
        create_dataframe(
            spark, "bar_history", with_row_ids(with_row_ids(rows, "volume"), "row_id")
        ),
        output,
    )
    assert_same_rows(labelled_df.select("series", "volume").collect(), [("ZZ", 0)])


def test_labelling_quarantines_invalid_rows_and_overwrites_output(spark, output):
    rows = bar_rows("A", [*WARM_UP[:2], (1, 0, 1, 1)])
    rows[0]["trade_date"] = None
    label_table(bars(spark, {"EARLIER": WARM_UP}), output)
    label_table(
        create_dataframe(spark, "bar_history", with_row_ids(rows, "row_id")), output
    )
    assert_same_rows(
        open_table(spark, f"{output}/labelled").select(*BAR_KEY).collect(),
        [("A", day(1))],
    )
    rejected_df = open_table(spark, f"{output}/rejected").select("row_id", "reason")
    assert_same_rows(rejected_df.collect(), [(0, "bad_date"), (2, "bad_high")])
