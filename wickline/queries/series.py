"""Queries that sort, smooth, validate and compare price histories."""

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import averages, comovement, quality, similarity
from wickline.operators.quantiles import candle_quantiles
from wickline.operators.renames import stitch_histories, valid_renames
from wickline.operators.timeline import sort_histories, with_ordinal
from wickline.plans.ingest import ingest_trades
from wickline.queries.inputs import read_history_bars, read_raw_quotes
from wickline.schemas import BAR_COLUMNS, BAR_KEY
from wickline.sources.tables import read_table
from wickline.workspace import new_scratch_path


def sort_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored bars clustered by symbol, in ascending date order."""
    return sort_histories(read_history_bars(spark, data_dir).select(*BAR_COLUMNS))


def bar_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's zero-based index in its symbol's history."""
    return with_ordinal(read_history_bars(spark, data_dir)).select(
        *BAR_KEY, "bar_ordinal"
    )


def volume_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's volume, classified as up or down by price direction."""
    return averages.with_volume_direction(read_history_bars(spark, data_dir)).select(
        *BAR_KEY, "volume", "volume_direction"
    )


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's ordinal, 5-bar and 20-bar simple moving averages of the close, and volume direction."""
    sma_df = averages.with_volume_direction(
        averages.with_moving_averages(read_history_bars(spark, data_dir))
    )
    return sma_df.select(
        *BAR_KEY, "bar_ordinal", "close_price", "sma5", "sma20", "volume_direction"
    )


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's 5-bar and 20-bar exponential moving averages of the close."""
    ema_df = averages.with_exponential_averages(read_history_bars(spark, data_dir))
    return ema_df.select(*BAR_KEY, "close_price", "ema5", "ema20")


def heikin_ashi_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each bar to a smoothed Heikin-Ashi candle."""
    return averages.heikin_ashi(read_history_bars(spark, data_dir))


def bars_from_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate individual trades into daily bars, for use on days without an exchange file."""
    bars = ingest_trades(
        read_table(spark, data_dir, "trade_prints"),
        new_scratch_path(spark, "trade-bars"),
    )
    return bars.drop("series")


def stitch_renamed_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve symbol renames and return each bar's current symbol and its ordinal in the combined history."""
    renames = valid_renames(read_table(spark, data_dir, "corporate_actions"))
    stitched = stitch_histories(
        read_history_bars(spark, data_dir).select(*BAR_KEY, "row_id"), renames
    )
    return stitched.selectExpr(
        *BAR_KEY,
        "current_symbol",
        "rename_count",
        "int(stitched_ordinal) AS stitched_ordinal"
    )


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-symbol data quality issues in the stored history that would distort pattern detection."""
    return quality.bar_quality(read_table(spark, data_dir, "bar_history"))


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing trading days within each history. Pattern detection silently ignores these gaps."""
    return quality.history_gaps(read_history_bars(spark, data_dir))


def prev_close_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes whose reported previous close differs from the prior bar's close, suggesting a missing file."""
    return quality.prev_close_breaks(read_raw_quotes(spark, data_dir))


def approx_candle_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly percentiles of body, range and shadow sizes."""
    return candle_quantiles(read_history_bars(spark, data_dir))


def comovement_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols with correlated returns, whose signals are therefore not independent."""
    return comovement.comovement_clusters(read_history_bars(spark, data_dir))


def similar_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each symbol's latest chart window to the five most similar earlier windows from other symbols."""
    return similarity.find_similar_windows(read_history_bars(spark, data_dir))
