"""Data quality checks for issues in bar histories that distort pattern detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.cells import parse_price
from wickline.operators.bars import IS_INCONSISTENT, IS_VALID_BAR
from wickline.operators.cleaning import clean_quotes
from wickline.operators.joins import look_up
from wickline.operators.rows import aggregate, derive, first_per_key
from wickline.operators.timeline import BY_LISTING, BY_SYMBOL
from wickline.schemas import BAR_KEY, BAR_VALUE_COLUMNS
from wickline.workspace import checkpoint


def bar_quality(df: DataFrame) -> DataFrame:
    """Count the invalid, inconsistent, no-volume, duplicate and late-arriving stored rows per symbol.

    Rows are pre-aggregated by symbol and date, so duplicates never reach a window function. A row is late if
    a row with a later date was stored before it. The aggregates determine this for most days; only days with
    both on-time and late rows need a second, row-level pass.
    """
    values_differ = " OR ".join(
        f"min({name}) != max({name})" for name in BAR_VALUE_COLUMNS
    )
    daily_stats = aggregate(
        derive(df, trade_date=f"IF({IS_VALID_BAR}, trade_date, NULL)"),
        BAR_KEY,
        copies="count(*)",
        first_id="min(row_id)",
        last_id="max(row_id)",
        inconsistent=f"count_if({IS_INCONSISTENT})",
        no_volume="count_if(volume IS NULL OR volume <= 0)",
        conflicting=f"{values_differ} OR count(volume) NOT IN (0, count(*))",
    )
    is_partially_late = "usable AND overtaken_at BETWEEN first_id AND last_id"
    counts = checkpoint(
        aggregate(
            derive(
                daily_stats,
                usable="trade_date IS NOT NULL",
                overtaken_at=f"min(first_id) {BY_SYMBOL.over_later}",
            ),
            ["symbol"],
            row_count="sum(copies)",
            unusable_rows="sum(IF(usable, 0, copies))",
            inconsistent_rows="sum(IF(usable, inconsistent, 0))",
            no_volume_rows="sum(IF(usable, no_volume, 0))",
            repeated_rows="sum(IF(usable, copies - 1, 0))",
            conflicting_dates="count_if(usable AND conflicting)",
            late_rows="sum(IF(usable AND first_id > overtaken_at, copies, 0))",
            mixed_days=f"collect_list(IF({is_partially_late}, struct(trade_date, overtaken_at), NULL))",
        )
    )
    mixed_days = counts.selectExpr("symbol", "inline(mixed_days)")
    late_rows = look_up(
        df.filter(IS_VALID_BAR), mixed_days, BAR_KEY, spread_by="row_id"
    ).filter("row_id > overtaken_at")
    extra_late_counts = aggregate(late_rows, ["symbol"], also_late="count(*)")
    joined = counts.drop("mixed_days").join(extra_late_counts, "symbol", "left")
    return derive(joined, late_rows="late_rows + coalesce(also_late, 0)").drop(
        "also_late"
    )


def history_gaps(bars: DataFrame) -> DataFrame:
    """Find gaps where a symbol's consecutive bars skip days on which another symbol traded."""
    date_window = "OVER (ORDER BY trade_date)"
    # Trading days are bounded by the calendar, so a single-partition window and a broadcast are safe.
    market_days = derive(
        bars.select("trade_date").distinct(),
        day_no=f"row_number() {date_window}",
        next_day=f"lead(trade_date) {date_window}",
        prior_day=f"lag(trade_date) {date_window}",
    )
    bar_pairs = bars.join(F.broadcast(market_days), "trade_date").selectExpr(
        "symbol",
        f"lag(trade_date) {BY_SYMBOL.over} AS before_date",
        "trade_date AS after_date",
        f"day_no - lag(day_no) {BY_SYMBOL.over} - 1 AS missed_days",
        f"lag(next_day) {BY_SYMBOL.over} AS first_missed",
        "prior_day AS last_missed",
        f"double(open_price) / double(lag(close_price) {BY_SYMBOL.over}) AS price_ratio",
    )
    return bar_pairs.filter("missed_days > 0")


def prev_close_breaks(quotes: DataFrame) -> DataFrame:
    """Find bars whose reported previous close differs from the close of the listing's previous bar."""
    parsed = quotes.withColumn("stated_close", parse_price("prev_close"))
    bars = first_per_key(
        clean_quotes(parsed, series=None), BY_LISTING.bar_key, "quote_id"
    )
    compared = bars.selectExpr(
        *BY_LISTING.bar_key,
        "stated_close",
        f"lag(trade_date) {BY_LISTING.over} AS prior_date",
        f"lag(close_price) {BY_LISTING.over} AS prior_close",
    )
    return compared.filter("stated_close != prior_close")
