"""Queries on bullish and bearish signals in the stored history and their outcomes."""

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import outcomes, signals
from wickline.operators.patterns import unpivot_signals, with_signals
from wickline.plans.backtest import write_equity_curves
from wickline.queries.inputs import read_history_bars
from wickline.schemas import BAR_COLUMNS, BAR_KEY
from wickline.sources.tables import read_table
from wickline.workspace import new_scratch_path


def signal_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each pattern match as bullish or bearish."""
    matches = unpivot_signals(with_signals(read_history_bars(spark, data_dir)))
    return matches.select(*BAR_KEY, "pattern_name", "signal", "direction")


def signal_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a chart marker for each match, above the bar if bullish and below it if bearish."""
    return signals.signal_markers(read_history_bars(spark, data_dir))


def signal_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the presence of bullish and bearish signals for each symbol and pattern."""
    return signals.signal_presence(read_history_bars(spark, data_dir))


def bars_of_flagged_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history of every symbol that has at least one signal."""
    return signals.flagged_histories(read_history_bars(spark, data_dir)).select(
        *BAR_COLUMNS
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing, declining, bullish and bearish symbols per trading day."""
    return signals.market_breadth(read_history_bars(spark, data_dir))


def latest_signal_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patterns in the last five bars of each active symbol."""
    return signals.latest_signals(read_history_bars(spark, data_dir))


def doji_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count doji matches under nine detector configurations for parameter tuning."""
    return signals.doji_sweep(read_history_bars(spark, data_dir))


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward returns over 1, 4 and 20 bars to evaluate each pattern."""
    return outcomes.forward_returns(read_history_bars(spark, data_dir))


def signal_target_or_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each signal hit a 5% profit target or a 5% stop loss first within 20 bars."""
    return outcomes.target_stop_outcomes(read_history_bars(spark, data_dir))


def confirmed_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-volume countertrend signals and flag whether the next bar confirmed them."""
    return outcomes.confirmed_reversals(read_history_bars(spark, data_dir))


def sma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crossovers of the 5-bar and 20-bar SMAs of the close, with the latest signal in the same direction."""
    return outcomes.average_crossovers(read_history_bars(spark, data_dir))


def backtest_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each pattern long and short on split-adjusted prices and return the daily equity curves."""
    bars, actions = (
        read_table(spark, data_dir, table)
        for table in ("bar_history", "corporate_actions")
    )
    return write_equity_curves(bars, actions, new_scratch_path(spark, "backtest"))
