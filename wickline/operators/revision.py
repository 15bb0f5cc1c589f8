"""Find the subset of a history that new, late or corrected bars can affect, for incremental recomputation.

Windows are measured in bars, so no fixed date range is sufficient: the twelfth preceding bar may be years old.
Each history therefore has a small index table of the days on which each symbol has a bar in each month. The index
identifies the months within range of a change, so only those partitions are read.
"""

from pyspark.sql import DataFrame

from wickline.operators.context import WindowSpan
from wickline.operators.rows import aggregate, derive
from wickline.operators.timeline import BY_SYMBOL, Timeline
from wickline.sources.outputs import Version
from wickline.sources.partitions import MONTH_PARTITION, Partitioned
from wickline.workspace import checkpoint

_BY_MONTH = Timeline(("symbol",), "month")
_TRADING_DAYS_FOLDER = "trading_days"


def keep_trading_days(
    history: Partitioned, changes: DataFrame, version: Version
) -> None:
    """Write the updated trading-day index as part of each history version, so the two always stay in sync."""
    bitmaps = _to_day_bitmaps(changes)
    if history.exists():
        bitmaps = bitmaps.unionByName(_read_day_bitmaps(history))
    aggregate(bitmaps, _BY_MONTH.bar_key, days="bit_or(days)").write.parquet(
        f"{version.folder}/{_TRADING_DAYS_FOLDER}"
    )


def rows_near_changes(
    history: Partitioned, changes: DataFrame, span: WindowSpan
) -> DataFrame:
    """Read the stored rows needed to recompute every result whose ``span`` contains a changed bar.

    ``changes`` holds the keys of the changed bars, which may not be stored yet. The history must be written with
    ``keep_trading_days``.
    """
    bitmaps = derive(_read_day_bitmaps(history), changed="false").unionByName(
        derive(_to_day_bitmaps(changes), changed="true")
    )
    months = checkpoint(_months_near_changes(bitmaps, span.before + span.after))
    pruned = history.read().filter(
        MONTH_PARTITION.among(
            MONTH_PARTITION.of(months.withColumnRenamed("month", "trade_date"))
        )
    )
    return pruned.join(months, list(_BY_MONTH.bar_key), "left_semi").drop("month")


def affected_bars(
    bars: DataFrame, span: WindowSpan, timeline: Timeline = BY_SYMBOL
) -> DataFrame:
    """Return the bars with a ``changed`` bar within their ``span``. Expects one row per bar."""
    flagged = derive(
        bars,
        _affected=f"bool_or(changed) {timeline.over_rows(-span.before, span.after)}",
    )
    return flagged.filter("_affected").drop("_affected")


def _to_day_bitmaps(bars: DataFrame) -> DataFrame:
    """Return each bar's symbol and month, with its day encoded as one bit of the ``days`` bitmap."""
    return bars.selectExpr(
        "symbol",
        f"{MONTH_PARTITION.start} AS month",
        "shiftleft(1L, day(trade_date)) AS days",
    )


def _read_day_bitmaps(history: Partitioned) -> DataFrame:
    reader = history.spark.read.schema("symbol string, month date, days long")
    return reader.parquet(f"{history.current_folder()}/{_TRADING_DAYS_FOLDER}")


def _months_near_changes(bitmaps: DataFrame, max_distance: int) -> DataFrame:
    months = aggregate(
        bitmaps,
        _BY_MONTH.bar_key,
        bars="bit_count(bit_or(days))",
        changed="bool_or(changed)",
    )
    cumulative_counts = derive(months, bars_through=f"sum(bars) {_BY_MONTH.over_past}")
    distances = derive(
        derive(cumulative_counts, bars_before="bars_through - bars"),
        since_change=f"bars_before - max(IF(changed, bars_through, NULL)) {_BY_MONTH.over_past}",
        until_change=f"min(IF(changed, bars_before, NULL)) {_BY_MONTH.over_future} - bars_through",
    )
    return distances.filter(
        f"least(since_change, until_change) < {max_distance}"
    ).select(*_BY_MONTH.bar_key)
