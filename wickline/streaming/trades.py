"""Streaming job that aggregates individual trades into intraday candles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wickline.operators.rows import aggregate, derive
from wickline.operators.trades import (
    IS_VALID_TRADE,
    TRADE_ORDER,
    trade_candles,
    with_interval,
)
from wickline.sources.outputs import append_to_table
from wickline.sources.partitions import Partitioned, DatePartition, open_table
from wickline.streaming.landing import LandingZone
from wickline.workspace import cached, run_concurrently, new_session_with_conf

CANDLE_KEY = ("symbol", "window_start")
_DAY_PARTITION = DatePartition("day", "date(window_start)")
# Watermarks require a TIMESTAMP, so convert independently of the session time zone.
# The initial watermark is the epoch, so clamp values to at least one second after it.
_RECEIVED_AT_EXPR = "timestamp_seconds(greatest(timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', received_at), 1))"


def start_candles(
    spark: SparkSession,
    landing: LandingZone,
    output: str,
    minutes: int = 15,
    grace_minutes: int = 10,
    disorder: str | None = "7 days",
) -> StreamingQuery:
    """Start a query that upserts candles into ``output/candles`` and appends late trades to ``output/late_trades``.

    Lateness depends only on a trade's own two timestamps, not on its micro-batch. Trades are deduplicated using
    the state store, then merged into their day's partition, with one candle per symbol and interval. Candles are
    visible immediately and are updated until their grace period ends.

    Files must arrive in ``received_at`` order, within the watermark delay ``disorder``. Spark evicts state older
    than the watermark and drops incoming rows that old as if they were duplicates. If ``disorder`` is None, state
    is retained indefinitely.
    """
    # Each state store partition writes files in every micro-batch, so use only one partition per core.
    spark = new_session_with_conf(
        spark, "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    )
    candle_table = Partitioned(spark, f"{output}/candles", _DAY_PARTITION)
    sort_key = f"struct({', '.join(TRADE_ORDER)})"

    def process_batch(batch_df: DataFrame, token: str) -> None:
        with cached(batch_df.drop("receipt")) as trades:
            if candle_table.exists() and trades.isEmpty():
                return
            updates = trade_candles(
                trades.filter("NOT is_late"),
                CANDLE_KEY,
                first=f"min({sort_key})",
                last=f"max({sort_key})",
            )
            run_concurrently(
                spark,
                lambda: candle_table.update(updates, _merge_candles, token),
                lambda: append_to_table(
                    trades.filter("is_late").drop("is_late"),
                    f"{output}/late_trades",
                    token,
                ),
            )

    valid_trades = derive(
        landing.read(spark, "trade_prints").filter(IS_VALID_TRADE),
        receipt=_RECEIVED_AT_EXPR,
    )
    watermarked_trades = (
        valid_trades.withWatermark("receipt", disorder) if disorder else valid_trades
    )
    deduplicated_trades = watermarked_trades.dropDuplicates(["trade_id", "receipt"])
    return landing.start(
        with_interval(deduplicated_trades, minutes, grace_minutes),
        output,
        process_batch,
    )


def read_candles(spark: SparkSession, output: str) -> DataFrame:
    """Read the current candles written by ``start_candles``."""
    return open_table(spark, f"{output}/candles").drop(
        _DAY_PARTITION.column, "first", "last"
    )


def read_late_trades(spark: SparkSession, output: str) -> DataFrame:
    """Read the deduplicated trades that arrived after their candle's grace period."""
    return open_table(spark, f"{output}/late_trades")


def _merge_candles(stored: DataFrame, added: DataFrame) -> DataFrame:
    """Merge stored and new candles, using the ``first`` and ``last`` sort keys to select open and close prices."""
    return aggregate(
        stored.unionByName(added),
        CANDLE_KEY,
        open_price="min_by(open_price, first)",
        high_price="max(high_price)",
        low_price="min(low_price)",
        close_price="max_by(close_price, last)",
        volume="sum(volume)",
        trade_count="sum(trade_count)",
        first="min(first)",
        last="max(last)",
    )
