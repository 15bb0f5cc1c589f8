"""Test that streaming jobs match the batch result regardless of input order or where they are interrupted."""

import os
import random
import re
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    DOJI_CANDLE,
    QUIET_CANDLE,
    WARM_UP,
    bar_rows,
    day,
    exchange_text,
    with_row_ids,
    quote_row,
    write_folder,
    write_parquet,
)
from tests.comparing import assert_same_rows
from wickline.sources.partitions import open_table
from wickline.streaming import events, quotes, trades
from wickline.streaming.landing import LandingZone, replay_table

# Jobs that update a table: (start function, read function, input table, table whose write is interrupted).
JOBS = {
    "stream_latest_quotes": (
        quotes.start_snapshot,
        quotes.read_snapshot,
        "daily_quotes",
        "snapshot",
    ),
    "stream_feed_monitor": (
        quotes.start_monitor,
        quotes.read_monitor,
        "daily_quotes",
        "monitor",
    ),
    "stream_label_bars": (
        events.start_labelling,
        events.read_events,
        "bar_history",
        "events",
    ),
    "stream_event_windows": (
        events.start_chart_queue,
        events.read_chart_queue,
        "tagged_bars",
        "events",
    ),
    "stream_intraday_bars": (
        trades.start_candles,
        trades.read_candles,
        "trade_prints",
        "candles",
    ),
}


class StreamHarness:
    """Writes one file at a time to the landing zone and restarts the streaming job for each."""

    def __init__(self, spark, start, table: str, output: str):
        self.spark = spark
        self.start = start
        self.table = table
        self.output = output
        self.folder = Path(output).with_name("landing")
        self.files = 0

    def land(self, rows) -> None:
        self.files += 1
        write_parquet(self.folder / f"{self.files}.parquet", self.table, rows)
        self.start(
            self.spark, LandingZone(str(self.folder)), self.output
        ).awaitTermination()


def test_old_trades_are_evicted_from_state_without_double_counting(spark, output):
    def make_trade(trade_id: int) -> dict:
        ts = datetime(2024, 1, 1 + 10 * trade_id, 10)
        return dict(
            trade_id=trade_id,
            symbol="A",
            traded_at=ts,
            received_at=ts,
            price=Decimal(5),
            quantity=1,
        )

    folder = Path(output).with_name("landing")
    for file_index, trade_ids in enumerate([(0, 1), (1, 2), (0, 1, 2)]):
        write_parquet(
            folder / f"{file_index}.parquet", "trade_prints", map(make_trade, trade_ids)
        )
        os.utime(folder / f"{file_index}.parquet", (1_700_000_000 + file_index,) * 2)
    query = trades.start_candles(
        spark, LandingZone(str(folder), files_per_batch=1), output
    )
    query.awaitTermination()
    assert [
        row.trade_count for row in trades.read_candles(spark, output).collect()
    ] == [1, 1, 1]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_daily_csv_files_are_ingested_incrementally(spark, tmp_path, output):
    files = {
        "monday.csv": exchange_text(
            [quote_row("B", day(0), low_price="-"), quote_row("A", day(0))]
        ),
        "resent/monday.csv": exchange_text(
            [quote_row("A", day(0), (1, 1, 1, 1)), quote_row("B", day(0))]
        ),
        "from an old backup.csv": "a made-up error page",
    }
    write_folder(
        tmp_path / "landing place",
        {"_hidden.csv": files["monday.csv"], "empty.csv": ""},
    )
    for (path, text), mtime in zip(
        files.items(), (1_700_000_000, 1_700_000_001, 1_000_000_000)
    ):
        folder = write_folder(tmp_path / "landing place", {path: text})
        os.utime(Path(folder, path), (mtime, mtime))
        quotes.start_file_ingest(spark, LandingZone(folder), output).awaitTermination()
    history_df = quotes.read_history(spark, output).select(
        "symbol", "close_price", "source_file"
    )
    assert_same_rows(
        history_df.collect(), [("A", 102, "monday.csv"), ("B", 102, "monday.csv")]
    )
    reasons = sorted(
        row.reason.partition(":")[0]
        for row in quotes.read_rejected(spark, output).collect()
    )
    assert reasons == ["bad_low", "missing columns"]
    skipped_df = open_table(spark, f"{output}/passed_over")
    assert sorted(row.file_path for row in skipped_df.collect()) == [
        "_hidden.csv",
        "empty.csv",
    ]


def test_monitor_does_not_modify_shared_session_config(spark, output, monkeypatch):
    monkeypatch.setattr(spark.conf, "set", None)
    StreamHarness(spark, quotes.start_monitor, "daily_quotes", output).land(
        [quote_row("A", day(0))]
    )
    assert len(list(Path(output).glob("checkpoint/state/0/[0-9]*"))) == 4


def test_late_bar_retracts_event(spark, output):
    rows = with_row_ids(
        bar_rows("A", [*WARM_UP, QUIET_CANDLE, (103, 104, 98, 99)], step=2), "row_id"
    )
    harness = StreamHarness(spark, events.start_labelling, "bar_history", output)
    harness.land(rows)
    assert_same_rows(
        events.read_events(spark, output).collect(), [("A", day(26), [], ["Engulfing"])]
    )
    harness.land(
        with_row_ids(bar_rows("A", [(102, 103, 99, 100)], first_day=25), "row_id", 100)
    )
    assert events.read_events(spark, output).isEmpty()


def test_event_is_queued_only_after_four_subsequent_bars(spark, output):
    rows = with_row_ids(bar_rows("A", [DOJI_CANDLE, *[QUIET_CANDLE] * 4]), "row_id")
    rows[0]["patterns"] = '["Doji"]'
    harness = StreamHarness(spark, events.start_chart_queue, "tagged_bars", output)
    harness.land(rows[:4])
    assert events.read_chart_queue(spark, output).isEmpty()
    harness.land(rows[4:])
    queued_rows = events.read_chart_queue(spark, output).collect()
    assert_same_rows(queued_rows, [("A", day(0), ["Doji"], day(0), day(4), 5, 103, 99)])


def test_replay_table_preserves_order_across_batches(
    spark, awkward_dir, tmp_path, output
):
    landing = replay_table(
        spark,
        awkward_dir,
        "daily_quotes",
        str(tmp_path / "landing"),
        ["quote_id"],
        batches=4,
    )
    ids_per_batch = []

    def record_batch(batch_df, _token):
        ids_per_batch.append(sorted(row.quote_id for row in batch_df.collect()))

    landing.start(
        landing.read(spark, "daily_quotes"), output, record_batch
    ).awaitTermination()
    assert len(ids_per_batch) == 4
    assert sum(ids_per_batch, []) == sorted(
        pq.read_table(f"{awkward_dir}/daily_quotes.parquet")["quote_id"].to_pylist()
    )
