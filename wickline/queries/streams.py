"""Queries that replay a stored table through a streaming job and return the job's output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wickline.streaming import events, quotes, trades
from wickline.streaming.landing import LandingZone, replay_table
from wickline.workspace import new_scratch_path

REPLAY_BATCHES = 3


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full feed and return the resulting equity history."""
    return quotes.read_history(
        spark, _replay(spark, data_dir, quotes.start_ingest, "daily_quotes", "quote_id")
    )


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full feed and return the latest bar and previous close for each listing."""
    return quotes.read_snapshot(
        spark,
        _replay(spark, data_dir, quotes.start_snapshot, "daily_quotes", "quote_id"),
    )


def stream_feed_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and count files, invalid rows and late-arriving rows per arrival date."""
    return quotes.read_monitor(
        spark,
        _replay(spark, data_dir, quotes.start_monitor, "daily_quotes", "quote_id"),
    )


def stream_label_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored history, including late-arriving bars, and return the pattern events."""
    return events.read_events(
        spark, _replay(spark, data_dir, events.start_labelling, "bar_history", "row_id")
    )


def stream_event_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the labelled history and return the queue of featured events ready for chart rendering."""
    return events.read_chart_queue(
        spark,
        _replay(spark, data_dir, events.start_chart_queue, "tagged_bars", "row_id"),
    )


def stream_intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trades in arrival order and aggregate them into 15-minute candles."""
    output_dir = _replay(
        spark, data_dir, trades.start_candles, "trade_prints", "received_at", "trade_id"
    )
    return trades.read_candles(spark, output_dir)


def _replay(
    spark: SparkSession,
    data_dir: str,
    start_job: Callable[[SparkSession, LandingZone, str], StreamingQuery],
    table: str,
    *order: str,
) -> str:
    scratch_dir = new_scratch_path(spark, "stream")
    landing_zone = replay_table(
        spark, data_dir, table, f"{scratch_dir}/landing", list(order), REPLAY_BATCHES
    )
    start_job(spark, landing_zone, f"{scratch_dir}/output").awaitTermination()
    return f"{scratch_dir}/output"
