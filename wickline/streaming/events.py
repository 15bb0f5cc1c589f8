"""Streaming jobs that maintain event tables from late and out-of-order bars.

Bars may arrive arbitrarily late, so the full history in ``output/bars`` serves as state and no watermark is used.
Each micro-batch is merged into its monthly partitions. The batch operators then recompute the events near its bars,
and the affected partitions of ``output/events`` are rewritten, dropping events that are no longer valid.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wickline.operators.bars import IS_VALID_BAR, decode_patterns
from wickline.operators.context import (
    SURROUNDING,
    WindowSpan,
    filter_patterns,
    with_window_extent,
)
from wickline.operators.detectors import DEFAULT_REGISTRY, Registry, max_lookback
from wickline.operators.patterns import with_directions
from wickline.operators.revision import (
    affected_bars,
    keep_trading_days,
    rows_near_changes,
)
from wickline.operators.rows import derive, first_per_key
from wickline.schemas import BAR_KEY, PRICE_COLUMNS
from wickline.sources.partitions import (
    MONTH_PARTITION,
    Partitioned,
    appended,
    open_table,
)
from wickline.streaming.landing import LandingZone


def start_labelling(
    spark: SparkSession,
    landing: LandingZone,
    output: str,
    registry: Registry = DEFAULT_REGISTRY,
) -> StreamingQuery:
    """Maintain one event for each bar with a signal, listing its ``bullish`` and ``bearish`` pattern names."""

    def detect_events(bars: DataFrame) -> DataFrame:
        event_sql = "IF(is_bullish OR is_bearish, struct(bullish, bearish), NULL)"
        return derive(with_directions(bars, registry=registry), event=event_sql)

    stream_df = (
        landing.read(spark, "bar_history")
        .filter(IS_VALID_BAR)
        .select("row_id", *BAR_KEY, *PRICE_COLUMNS)
    )
    span = WindowSpan(before=max_lookback(registry), after=0)
    return _start_event_stream(stream_df, landing, output, span, detect_events)


def start_chart_queue(
    spark: SparkSession, landing: LandingZone, output: str
) -> StreamingQuery:
    """Queue each featured event with its window bounds, once all following bars in the window have arrived."""

    def detect_events(bars: DataFrame) -> DataFrame:
        is_ready = f"size(patterns) > 0 AND bars_after = {SURROUNDING.after}"
        fields = (
            "patterns, window_start, window_end, window_bars, window_high, window_low"
        )
        return derive(
            with_window_extent(bars, SURROUNDING),
            event=f"IF({is_ready}, struct({fields}), NULL)",
        )

    labelled_bars = filter_patterns(
        decode_patterns(landing.read(spark, "tagged_bars").filter(IS_VALID_BAR))
    )
    stream_df = labelled_bars.select(
        "row_id", *BAR_KEY, "high_price", "low_price", "patterns"
    )
    return _start_event_stream(stream_df, landing, output, SURROUNDING, detect_events)


def read_events(spark: SparkSession, output: str) -> DataFrame:
    """Read the current events written by ``start_labelling``."""
    return open_table(spark, f"{output}/events").drop(MONTH_PARTITION.column)


def read_chart_queue(spark: SparkSession, output: str) -> DataFrame:
    """Read the current queue written by ``start_chart_queue``."""
    return read_events(spark, output).withColumnRenamed("trade_date", "event_date")


def _start_event_stream(
    stream_df: DataFrame,
    landing: LandingZone,
    output: str,
    span: WindowSpan,
    detect_events: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    """Start a query where ``detect_events`` derives each bar's nullable ``event`` struct from bars within ``span``."""
    spark = stream_df.sparkSession
    history = Partitioned(spark, f"{output}/bars", also=keep_trading_days)
    events = Partitioned(spark, f"{output}/events")

    def process_batch(batch_df: DataFrame, token: str) -> None:
        if events.find(token):
            return
        incoming_bars = history.changes(
            history.update(
                first_per_key(batch_df, BAR_KEY, "row_id"), _merge_keep_first, token
            )
        )
        changed_keys = incoming_bars.selectExpr(*BAR_KEY, "true AS changed")
        bars = rows_near_changes(history, incoming_bars, span).join(
            changed_keys, list(BAR_KEY), "left"
        )
        revised_events = affected_bars(detect_events(bars), span).selectExpr(
            *BAR_KEY, "event.*", "event IS NOT NULL AS holds"
        )
        events.update(revised_events, _apply_event_revisions, token)

    return landing.start(stream_df, output, process_batch)


def _merge_keep_first(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    return first_per_key(appended(stored, arrived), BAR_KEY, "row_id")


def _apply_event_revisions(stored: DataFrame, revised: DataFrame) -> DataFrame:
    return appended(
        stored.drop("holds").join(revised, list(BAR_KEY), "left_anti"),
        revised.filter("holds"),
    )
