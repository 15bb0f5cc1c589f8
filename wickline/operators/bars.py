"""Validate and deduplicate stored rows into one bar per symbol and date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.labels import names_from_json
from wickline.operators.cleaning import REJECTION_REASONS
from wickline.operators.rows import aggregate, derive, first_per_key
from wickline.operators.timeline import BY_LISTING, Timeline
from wickline.schemas import BAR_KEY, BAR_VALUE_COLUMNS, PRICE_COLUMNS, require_schema

BY_WEEK = Timeline(("symbol",), "week_start")

_INVALID_CONDITIONS = {
    name: (
        f"{name} IS NULL OR {name} <= 0" if name in PRICE_COLUMNS else f"{name} IS NULL"
    )
    for name in REJECTION_REASONS
}
IS_VALID_BAR = " AND ".join(
    f"{name} > 0" if name in PRICE_COLUMNS else f"{name} IS NOT NULL"
    for name in REJECTION_REASONS
)
IS_INCONSISTENT = "high_price < greatest(open_price, close_price) OR low_price > least(open_price, close_price)"


def as_history(df: DataFrame) -> DataFrame:
    """Validate against the bar history schema, adding a deterministic ``row_id`` if the column is missing."""
    return require_schema(_with_row_id(df), "bar_history")


def _with_row_id(df: DataFrame) -> DataFrame:
    return df if "row_id" in df.columns else derive(df, row_id="xxhash64(*)")


def clean_bars(df: DataFrame) -> DataFrame:
    """Keep rows with a symbol, a date and four positive prices, deduplicated to the lowest ``row_id`` per bar."""
    return first_per_key(df.filter(IS_VALID_BAR), BAR_KEY, "row_id")


def clean_bars_sorted(df: DataFrame) -> DataFrame:
    """Variant of ``clean_bars`` for jobs that keep ``series`` and then apply window functions to each history.

    Aggregating a string makes Spark sort on both sides of the shuffle. Adding the series to the key allows hash
    aggregation instead, and the few duplicates across series are removed using the sort the window needs anyway.
    """
    per_series = first_per_key(df.filter(IS_VALID_BAR), [*BAR_KEY, "series"], "row_id")
    with_prev_date = derive(
        per_series,
        _earlier="lag(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date, row_id)",
    )
    return with_prev_date.filter("NOT _earlier <=> trade_date").drop("_earlier")


def find_invalid_rows(df: DataFrame) -> DataFrame:
    """Return the rows that fail bar validation, each with the first applicable ``reason``."""
    cases = " ".join(
        f"WHEN {condition} THEN '{REJECTION_REASONS[name]}'"
        for name, condition in _INVALID_CONDITIONS.items()
    )
    return derive(
        df.filter(" OR ".join(_INVALID_CONDITIONS.values())), reason=f"CASE {cases} END"
    )


def decode_patterns(bars: DataFrame) -> DataFrame:
    """Parse ``patterns`` from a JSON string into an array of names. An array column is left unchanged."""
    if dict(bars.dtypes)["patterns"] != "string":
        return bars
    return bars.withColumn("patterns", names_from_json(F.col("patterns")))


def clean_labelled_bars(df: DataFrame) -> DataFrame:
    """Apply ``clean_bars`` to a labelled history and decode ``patterns`` into an array of names."""
    return decode_patterns(clean_bars(_with_row_id(df)))


def weekly_candles(bars: DataFrame) -> DataFrame:
    """Aggregate bars into one candle per symbol and week (Monday to Sunday). Weeks without bars are omitted."""
    return bars.groupBy(
        "symbol", F.trunc("trade_date", "week").alias("week_start")
    ).agg(
        F.min_by("open_price", "trade_date").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", "trade_date").alias("close_price"),
        F.sum("volume").alias("volume"),
        F.count("*").cast("int").alias("bar_count"),
    )


def collect_histories(
    df: DataFrame, arrival: str, timeline: Timeline = BY_LISTING
) -> DataFrame:
    """Return one record per history with its ``bar_count`` and all its ``bars``, sorted by date, then ``arrival``.

    Each month of a history is collected and sorted separately, so the final aggregation only concatenates the
    monthly arrays. A record is still a single row and must fit in one task. If duplicates can make a history
    too large for that, add a period such as the year to the timeline's keys, or export files instead.
    """
    bar_fields = ", ".join(
        f"bar.{name} AS {name}" for name in (timeline.order, *BAR_VALUE_COLUMNS)
    )
    sorted_bars_sql = f"sort_array(collect_list(struct({', '.join((timeline.order, arrival, *BAR_VALUE_COLUMNS))})))"
    monthly_chunks = aggregate(
        derive(df, month=f"trunc({timeline.order}, 'month')"),
        [*timeline.keys, "month"],
        piece=f"transform({sorted_bars_sql}, bar -> struct({bar_fields}))",
    )
    all_bars_sql = "flatten(sort_array(collect_list(struct(month, piece))).piece)"
    return aggregate(
        monthly_chunks, timeline.keys, bar_count="sum(size(piece))", bars=all_bars_sql
    )
