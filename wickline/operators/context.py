"""Pattern events and the windows of bars around them. Input bars need a ``patterns`` array of pattern names."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.labels import FEATURED_PATTERNS, filter_names
from wickline.operators.averages import AVERAGE_LENGTHS, with_moving_averages
from wickline.operators.rows import aggregate, derive
from wickline.operators.timeline import BY_SYMBOL, Timeline, with_ordinal
from wickline.schemas import BAR_VALUE_COLUMNS

IS_EVENT = "size(patterns) > 0"


@dataclass(frozen=True)
class WindowSpan:
    """The number of bars in a window before and after its event. Windows are truncated at history boundaries."""

    before: int
    after: int


TRAILING = WindowSpan(before=20, after=0)
SURROUNDING = WindowSpan(before=20, after=4)


def pattern_events(bars: DataFrame) -> DataFrame:
    """Return the bars that match at least one pattern."""
    return bars.filter(IS_EVENT)


def filter_patterns(
    bars: DataFrame, allowed: Sequence[str] = FEATURED_PATTERNS
) -> DataFrame:
    """Filter ``patterns`` to the allowed names. No bars are dropped, so windows can still be built afterwards."""
    return bars.withColumn("patterns", filter_names("patterns", allowed))


def explode_patterns(bars: DataFrame) -> DataFrame:
    """Return one row per bar and ``pattern_name``, with the name's array index as ``pattern_pos``."""
    return bars.selectExpr("*", "posexplode(patterns) AS (pattern_pos, pattern_name)")


def event_windows(
    bars: DataFrame,
    span: WindowSpan,
    timeline: Timeline = BY_SYMBOL,
    **event_columns: Column,
) -> DataFrame:
    """Return one row for each bar in each event's window.

    A row holds the window bar's columns, ``event_date``, the bar's ``pos`` in the window and its offset
    from the event as ``rel_pos``. ``event_columns`` adds columns that are evaluated once, on the event's bar.

    A window function collects, for each bar, the events whose windows contain it. This avoids a join and a
    shuffle of the result, which is many times larger than the input.
    """
    fields = {
        "event_date": F.col(timeline.order),
        "event_ordinal": F.col("bar_ordinal"),
        **event_columns,
    }
    event = F.when(
        F.expr(IS_EVENT),
        F.struct(*(value.alias(name) for name, value in fields.items())),
    )
    with_event = with_ordinal(bars, timeline).withColumn("_event", event)
    with_event_list = derive(
        with_event,
        _events=f"collect_list(_event) {timeline.over_rows(-span.after, span.before)}",
    )
    return derive(
        with_event_list.selectExpr("*", "inline(_events)"),
        pos=f"bar_ordinal - greatest(event_ordinal - {span.before}, 0)",
        rel_pos="bar_ordinal - event_ordinal",
    ).drop("_event", "_events", "event_ordinal")


def event_windows_with_averages(
    bars: DataFrame,
    span: WindowSpan = SURROUNDING,
    timeline: Timeline = BY_SYMBOL,
    lengths: Sequence[int] = AVERAGE_LENGTHS,
    **event_columns: Column,
) -> DataFrame:
    """Return ``event_windows`` with moving averages that use only bars inside the window.

    Once a window has enough bars, its moving average equals the one over the full history, so each average is
    computed once per bar and set to null during the window's warm-up period.
    """
    windows = event_windows(
        with_moving_averages(bars, timeline, lengths), span, timeline, **event_columns
    )
    return derive(
        windows, **{f"sma{n}": f"IF(pos >= {n - 1}, sma{n}, NULL)" for n in lengths}
    )


def last_window_bars(
    bars: DataFrame, span: WindowSpan = SURROUNDING, timeline: Timeline = BY_SYMBOL
) -> DataFrame:
    """Return the last bar of each event's window without materializing the windows."""
    forward_window = timeline.over_rows(0, span.after)
    with_last_bar = derive(
        with_ordinal(bars, timeline),
        bars_after=f"int(count(*) {forward_window}) - 1",
        last_bar=f"last(struct({timeline.order}, {', '.join(BAR_VALUE_COLUMNS)})) {forward_window}",
    )
    return pattern_events(with_last_bar).selectExpr(
        *timeline.keys,
        f"{timeline.order} AS event_date",
        "close_price AS event_close",
        f"last_bar.{timeline.order} AS last_date",
        f"least(bar_ordinal, {span.before}) + bars_after AS last_pos",
        "bars_after",
        *(f"last_bar.{name}" for name in BAR_VALUE_COLUMNS),
    )


def with_window_extent(
    bars: DataFrame, span: WindowSpan, timeline: Timeline = BY_SYMBOL
) -> DataFrame:
    """Add the date range, size and price range of each bar's window, and the number of following bars in it."""
    window = timeline.over_rows(-span.before, span.after)
    return derive(
        bars,
        window_start=f"min({timeline.order}) {window}",
        window_end=f"max({timeline.order}) {window}",
        window_bars=f"int(count(*) {window})",
        window_high=f"max(high_price) {window}",
        window_low=f"min(low_price) {window}",
        bars_after=f"int(count(*) {timeline.over_rows(0, span.after)}) - 1",
    )


def drop_overlapping_events(
    bars: DataFrame, span: WindowSpan = TRAILING, timeline: Timeline = BY_SYMBOL
) -> DataFrame:
    """Greedily select events with non-overlapping windows per history and pattern, earliest first.

    Whether an event is kept depends on the last kept one, so each pattern's events (at most one per bar of
    the history) are processed sequentially. ``skipped_after`` counts the events dropped after each kept one.
    """
    exploded = with_ordinal(bars, timeline).selectExpr(
        "*", "explode(array_distinct(patterns)) AS pattern_name"
    )
    sorted_events_sql = (
        f"sort_array(collect_list(struct(bar_ordinal, {timeline.order})))"
    )
    selected_indices_sql = f"""
        aggregate(
            sequence(0, size(events) - 1),
            array(0),
            (kept, place) -> IF(
                events[place].bar_ordinal - events[element_at(kept, -1)].bar_ordinal > {span.before + span.after},
                concat(kept, array(place)),
                kept
            )
        )
    """
    with_indices = derive(
        aggregate(exploded, [*timeline.keys, "pattern_name"], events=sorted_events_sql),
        places=selected_indices_sql,
    )
    selected_events_sql = f"""
        transform(places, (place, number) -> struct(
            events[place].{timeline.order} AS {timeline.order},
            number + 1 AS kept_no,
            coalesce(get(places, number + 1), size(events)) - place - 1 AS skipped_after
        ))
    """
    return with_indices.selectExpr(
        *timeline.keys, "pattern_name", f"inline({selected_events_sql})"
    )
