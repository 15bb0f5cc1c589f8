"""Point-in-time bar labels that account for late-arriving and corrected rows.

Relabelling every history after each delivery would take quadratic time. However, most bars arrive in order:
after the bars they depend on and before any of those is corrected. A single pass over the first version of each
bar labels these. Late arrivals and corrections are replayed on just the surrounding bars, as of their arrival time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.operators.context import WindowSpan
from wickline.operators.detectors import DEFAULT_REGISTRY, Registry, max_lookback
from wickline.operators.patterns import with_directions
from wickline.operators.revision import affected_bars
from wickline.operators.rows import aggregate, derive, last_per_key
from wickline.operators.timeline import BY_SYMBOL, Timeline
from wickline.schemas import BAR_KEY, PRICE_COLUMNS
from wickline.workspace import checkpoint

_BY_BAR = Timeline(BAR_KEY, "known_from")
_BY_MOMENT = Timeline(("symbol", "known_from"))


def label_versions(df: DataFrame, registry: Registry = DEFAULT_REGISTRY) -> DataFrame:
    """Return each bar's ``bullish`` and ``bearish`` pattern names, with one row per validity period (SCD type 2).

    As of a given time, a bar is the row with the highest ``quote_id`` whose ``landed_at`` is at or before that time.
    Periods run from ``known_from`` (inclusive) to ``known_to`` (exclusive), which is null for the current version.
    """
    span = WindowSpan(before=max_lookback(registry), after=0)
    versions = checkpoint(_price_versions(df))
    first_versions = checkpoint(_with_in_order_flag(versions.filter("is_first"), span))
    changes = versions.filter("NOT is_first").union(
        first_versions.filter("NOT in_turn")[versions.columns]
    )

    initial_labels = with_directions(
        first_versions.select(*_BY_BAR.bar_key, "prices.*", "in_turn"),
        BY_SYMBOL,
        registry,
    )
    replayed = with_directions(
        _as_known(_bars_around_changes(changes, first_versions, span), versions),
        _BY_MOMENT,
        registry,
    )
    columns = [*_BY_BAR.bar_key, "bullish", "bearish"]
    labels = initial_labels.filter("in_turn")[columns].union(
        affected_bars(replayed, span, _BY_MOMENT)[columns]
    )
    return _validity_periods(labels, "struct(bullish, bearish)").select(
        *_BY_BAR.bar_key, "known_to", "bullish", "bearish"
    )


def labels_as_of(versions: DataFrame, timestamp: str) -> DataFrame:
    """Filter the output of ``label_versions`` to the labels valid at a timestamp such as ``2024-03-01 09:15:00``."""
    as_of = F.lit(timestamp).cast("timestamp_ntz")
    return versions.filter(
        (F.col("known_from") <= as_of)
        & (F.isnull("known_to") | (F.col("known_to") > as_of))
    )


def _validity_periods(df: DataFrame, value: str) -> DataFrame:
    """Keep the rows where a bar's ``value`` changes, and set ``known_to`` to the time of the next change."""
    changes = derive(df, _repeats=f"{value} <=> lag({value}) {_BY_BAR.over}").filter(
        "NOT _repeats"
    )
    return derive(changes, known_to=f"lead(known_from) {_BY_BAR.over}").drop("_repeats")


def _price_versions(df: DataFrame) -> DataFrame:
    """Build the validity periods of each bar's ``prices``, deduplicating per bar and delivery before the shuffle."""
    arrivals = df.selectExpr(
        *BAR_KEY, "landed_at AS known_from", "quote_id", *PRICE_COLUMNS
    )
    deliveries = derive(
        last_per_key(arrivals, _BY_BAR.bar_key, "quote_id"),
        prices=f"struct({', '.join(PRICE_COLUMNS)})",
        leading_id=f"max(quote_id) {_BY_BAR.over_past}",
        is_first=f"row_number() {_BY_BAR.over} = 1",
    )
    return _validity_periods(
        deliveries.filter("quote_id = leading_id").select(
            *_BY_BAR.bar_key, "prices", "is_first"
        ),
        "prices",
    )


def _with_in_order_flag(first_versions: DataFrame, span: WindowSpan) -> DataFrame:
    """Add ``in_turn``: true if a bar's lookback bars were known and uncorrected on arrival, and no later bar came first."""
    lookback_window = BY_SYMBOL.over_rows(-span.before, 0)
    return derive(
        first_versions,
        in_turn=f"""
            max(known_from) {lookback_window} = known_from AND (min(known_to) {lookback_window} <= known_from) IS NOT TRUE
            AND min(known_from) {BY_SYMBOL.over_future} = known_from
        """,
    )


def _bars_around_changes(
    changes: DataFrame, first_versions: DataFrame, span: WindowSpan
) -> DataFrame:
    """Return the bars known at each change time within the lookback distance on either side, with a ``changed`` flag.

    Both date arrays are bounded by the trading calendar, and a symbol's calendar is joined at most once per delivery.
    """
    calendars = aggregate(
        first_versions,
        ["symbol"],
        calendar="sort_array(collect_list(struct(trade_date, known_from)))",
    )
    deliveries = aggregate(
        changes, _BY_MOMENT.keys, dates="collect_list(trade_date)"
    ).join(calendars, "symbol")
    known_dates = deliveries.selectExpr(
        "*", "filter(calendar, bar -> bar.known_from <= known_from).trade_date AS known"
    )
    slice_expr = f"slice(known, int(greatest(array_position(known, day) - {span.before}, 1)), {2 * span.before + 1})"
    explode_expr = f"posexplode(array_union(dates, flatten(transform(dates, day -> {slice_expr})))) AS (place, trade_date)"
    bars = known_dates.selectExpr(
        *_BY_MOMENT.keys, "size(dates) AS changes", explode_expr
    )
    return bars.selectExpr(*_BY_BAR.bar_key, "place < changes AS changed")


def _as_known(wanted: DataFrame, versions: DataFrame) -> DataFrame:
    """As-of join prices to the ``wanted`` bars, using a union and forward fill to avoid joining every version."""
    unioned = wanted.unionByName(
        versions.select(*_BY_BAR.bar_key, "prices"), allowMissingColumns=True
    )
    versions_first_order = Timeline(BAR_KEY, "known_from, prices IS NULL")
    filled = derive(
        unioned, prices=f"last(prices, true) {versions_first_order.over_past}"
    )
    return filled.filter("changed IS NOT NULL").select(*wanted.columns, "prices.*")
