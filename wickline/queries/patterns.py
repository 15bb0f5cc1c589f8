"""Queries that detect candlestick patterns."""

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import detectors
from wickline.operators.bars import BY_WEEK, weekly_candles
from wickline.operators.cleaning import clean_quotes
from wickline.operators.context import pattern_events
from wickline.operators.detectors import Detector
from wickline.operators.patterns import (
    find_matches,
    unpivot_signals,
    with_labels,
    with_signals,
)
from wickline.operators.rows import first_per_key
from wickline.operators.splits import label_across_splits, valid_splits
from wickline.operators.timeline import BY_LISTING
from wickline.operators.trades import clean_trades, label_long_histories, tick_candles
from wickline.plans.labelling import label_as_known, label_table
from wickline.queries.inputs import read_history_bars, read_raw_quotes
from wickline.schemas import BAR_KEY, BAR_VALUE_COLUMNS
from wickline.sources.tables import read_with_inferred_schema, read_table
from wickline.workspace import new_scratch_path

# Example registry that combines two custom detectors with a built-in one.
CUSTOM_REGISTRY = (
    Detector(
        "InsideBar", "inside_bar", lookback=1, rule="high < high_1 AND low > low_1"
    ),
    detectors.DOJI,
    Detector(
        "Gap",
        "gap",
        lookback=1,
        rule="low > high_1 OR high < low_1",
        signal="IF(low > high_1, 100, -100)",
    ),
)


def label_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: label each bar in the stored history with the patterns that it completes."""
    return label_table(
        read_with_inferred_schema(spark, data_dir, "bar_history"),
        new_scratch_path(spark, "labels"),
    )


def point_in_time_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point-in-time version of the signals for the feed's equity bars, with its validity period."""
    return label_as_known(
        read_raw_quotes(spark, data_dir), new_scratch_path(spark, "versions")
    )


def pattern_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per bar with a signed signal column for each of the 14 patterns."""
    signals = with_signals(read_history_bars(spark, data_dir))
    return signals.select(
        *BAR_KEY, *(detector.column for detector in detectors.DEFAULT_REGISTRY)
    )


def pattern_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pattern names for each bar without writing any output."""
    return with_labels(read_history_bars(spark, data_dir)).select(*BAR_KEY, "patterns")


def pattern_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pattern matches using a custom, ordered detector registry."""
    signals = with_signals(read_history_bars(spark, data_dir), registry=CUSTOM_REGISTRY)
    return unpivot_signals(signals, CUSTOM_REGISTRY).select(
        *BAR_KEY, "pattern_name", "registry_pos", "signal"
    )


def pattern_engulfing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars whose body engulfs the previous body and has the opposite colour."""
    return find_matches(read_history_bars(spark, data_dir), detectors.ENGULFING)


def pattern_hammer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars with a long lower shadow and a small body near or below the previous low."""
    return find_matches(read_history_bars(spark, data_dir), detectors.HAMMER)


def pattern_inverted_hammer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars with a long upper shadow and a small body that gaps below the previous body."""
    return find_matches(read_history_bars(spark, data_dir), detectors.INVERTED_HAMMER)


def pattern_shooting_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars with a long upper shadow and a small body that gaps above the previous body."""
    return find_matches(read_history_bars(spark, data_dir), detectors.SHOOTING_STAR)


def pattern_doji(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars whose body is negligible relative to recent ranges."""
    return find_matches(read_history_bars(spark, data_dir), detectors.DOJI)


def pattern_dragonfly_doji(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find doji with a lower shadow and little or no upper shadow."""
    return find_matches(read_history_bars(spark, data_dir), detectors.DRAGONFLY_DOJI)


def pattern_gravestone_doji(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find doji with an upper shadow and little or no lower shadow."""
    return find_matches(read_history_bars(spark, data_dir), detectors.GRAVESTONE_DOJI)


def pattern_piercing_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find long bullish bars that open below a long bearish bar and retrace over half of its body."""
    return find_matches(read_history_bars(spark, data_dir), detectors.PIERCING_LINE)


def pattern_dark_cloud_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bearish bars that open above a long bullish bar and retrace over half of its body."""
    return find_matches(read_history_bars(spark, data_dir), detectors.DARK_CLOUD_COVER)


def pattern_spinning_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars with a small body and both shadows longer than the body."""
    return find_matches(read_history_bars(spark, data_dir), detectors.SPINNING_TOP)


def pattern_marubozu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars with a long body and negligible shadows."""
    return find_matches(read_history_bars(spark, data_dir), detectors.MARUBOZU)


def pattern_abandoned_baby(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find long reversal bars following a doji that gaps away from both adjacent bars."""
    return find_matches(read_history_bars(spark, data_dir), detectors.ABANDONED_BABY)


def pattern_counterattack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find long bars that follow a long bar of the opposite colour and close at the same level."""
    return find_matches(read_history_bars(spark, data_dir), detectors.COUNTERATTACK)


def pattern_hanging_man(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars with a long lower shadow and a small body near or above the previous high."""
    return find_matches(read_history_bars(spark, data_dir), detectors.HANGING_MAN)


def label_all_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect pattern events across all series in the feed, partitioned by listing."""
    bars = first_per_key(
        clean_quotes(read_raw_quotes(spark, data_dir), series=None),
        BY_LISTING.bar_key,
        "quote_id",
    )
    events = pattern_events(with_labels(bars, BY_LISTING))
    return events.select(*BY_LISTING.bar_key, "bar_ordinal", "close_price", "patterns")


def weekly_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily bars into weekly candles and label their patterns."""
    return with_labels(
        weekly_candles(read_history_bars(spark, data_dir)), BY_WEEK
    ).drop("bar_ordinal")


def tick_bar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build tick bars of ten trades each and label their patterns."""
    trades = clean_trades(
        read_table(spark, data_dir, "trade_prints").drop("received_at")
    )
    return label_long_histories(tick_candles(trades)).selectExpr(
        "symbol",
        "bar_no",
        "started_at",
        "ended_at",
        *BAR_VALUE_COLUMNS,
        "int(trade_count) AS trade_count",
        "patterns"
    )


def split_adjusted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return split-adjusted prices with each bar's patterns before and after adjustment."""
    splits = valid_splits(read_table(spark, data_dir, "corporate_actions"))
    return label_across_splits(read_history_bars(spark, data_dir), splits)
