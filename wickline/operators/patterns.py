"""Pattern detection: evaluate a registry of detectors over all price histories at once.

All detectors share one shuffle, one sort and two window passes. The first pass computes each bar's measures
relative to the preceding bars; the second adds the lagged values that the rules reference.

Prices move in ticks, so bars often fall exactly on a threshold. Decimal prices are therefore converted to
integer ticks, and each threshold to its floor and ceiling. This is exact for all prices
of up to 18 digits, and much faster than decimal arithmetic.
"""

import re
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wickline.operators.detectors import (
    DEFAULT_REGISTRY,
    Detector,
    Registry,
    Thresholds,
)
from wickline.operators.rows import derive
from wickline.operators.timeline import BY_SYMBOL, Timeline
from wickline.schemas import PRICE_COLUMNS

DEFAULT_THRESHOLDS = Thresholds()
_MAX_LONG_DIGITS = 18
_SHAPE = {
    "body": "abs(close - open)",
    "bar_range": "high - low",
    "body_top": "greatest(open, close)",
    "body_bottom": "least(open, close)",
}
_SHADOWS = {"upper_shadow": "high - body_top", "lower_shadow": "body_bottom - low"}
_FLAGS = {
    "is_up": "close >= open",
    "is_long": "body > mean_body",
    "is_short": "body < mean_body_up",
    "is_doji": "body <= negligible",
    "shaved_top": "upper_shadow < negligible_up",
    "shaved_bottom": "lower_shadow < negligible_up",
}
_LAG_REFERENCE = re.compile(r"\b(\w+)_([1-9][0-9]*)\b")


@dataclass(frozen=True)
class TrailingMean:
    """SQL expression builder for the mean of a ``measure`` over the preceding ``count`` bars.

    A sum of ticks could overflow a long, so values are divided by ``count`` and the quotients and remainders
    are summed separately.
    """

    measure: str
    count: int
    in_ticks: bool

    def sums(self, timeline: Timeline) -> dict[str, str]:
        """Return the window sum expressions that ``share`` depends on, keyed by column name."""
        parts = (
            {"quotients": f" DIV {self.count}", "remainders": f" % {self.count}"}
            if self.in_ticks
            else {"sum": ""}
        )
        frame = timeline.over_rows(-self.count, -1)
        return {
            self._column(part): f"sum({self.measure}{operation}) {frame}"
            for part, operation in parts.items()
        }

    def share(self, fraction: Fraction, rounding: str) -> str:
        """Return SQL for a fraction of the mean, rounded to ticks by ``floor`` or ``ceil``; null during warm-up."""
        numerator, denominator = fraction.as_integer_ratio()
        expr = f"{self._column('sum')} * {numerator} / {denominator * self.count}"
        if self.in_ticks:
            remainder = f"({self._column('quotients')} % {denominator} * {self.count} + {self._column('remainders')})"
            integer_part = (
                f"{self._column('quotients')} DIV {denominator} * {numerator}"
            )
            expr = f"{integer_part} + {rounding}({remainder} * {numerator} / {denominator * self.count})"
        return f"IF(bar_ordinal >= {self.count}, {expr}, NULL)"

    def _column(self, part: str) -> str:
        return f"{self.measure}{self.count}_{part}"


def prices_fit_long(bars: DataFrame) -> bool:
    """Return whether the prices are decimals that fit in a long. Other prices are compared in their original type."""
    price_type = bars.schema["close_price"].dataType
    return (
        isinstance(price_type, DecimalType) and price_type.precision <= _MAX_LONG_DIGITS
    )


def with_measures(
    bars: DataFrame,
    timeline: Timeline = BY_SYMBOL,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Add ``bar_ordinal`` and the measure columns documented in ``wickline.operators.detectors``."""
    in_ticks = prices_fit_long(bars)

    def build_price_expr(column: str) -> str:
        return (
            f"bigint({column} * {10 ** bars.schema['close_price'].dataType.scale})"
            if in_ticks
            else column
        )

    body_mean = TrailingMean("body", thresholds.size_bars, in_ticks)
    range_mean = TrailingMean("bar_range", thresholds.size_bars, in_ticks)
    distance_mean = TrailingMean("bar_range", thresholds.distance_bars, in_ticks)
    threshold_specs = {
        "mean_body": (body_mean, Fraction(1)),
        "negligible": (range_mean, thresholds.negligible_share),
        "near": (distance_mean, thresholds.near_share),
        "equal": (distance_mean, thresholds.equal_share),
    }
    # Each step may reference columns added by earlier steps.
    steps = [
        {
            column.removesuffix("_price"): build_price_expr(column)
            for column in PRICE_COLUMNS
        },
        _SHAPE,
        {"bar_ordinal": f"row_number() {timeline.over} - 1"}
        | {
            name: expr
            for mean in (body_mean, range_mean, distance_mean)
            for name, expr in mean.sums(timeline).items()
        },
        _SHADOWS
        | {
            name: mean.share(fraction, "floor")
            for name, (mean, fraction) in threshold_specs.items()
        }
        | {
            f"{name}_up": mean.share(fraction, "ceil")
            for name, (mean, fraction) in threshold_specs.items()
        },
        {name: f"({condition}) IS TRUE" for name, condition in _FLAGS.items()},
    ]
    if conflicting_cols := set().union(*steps).intersection(bars.columns) - {
        "bar_ordinal"
    }:
        raise ValueError(
            f"these column names are needed for measures: {', '.join(sorted(conflicting_cols))}"
        )
    for step in steps:
        bars = derive(bars, **step)
    return bars


def validate_registry(registry: Registry) -> None:
    """Raise a ``ValueError`` if the registry is empty or has duplicate signal column names."""
    if not registry or len({detector.column for detector in registry}) < len(registry):
        raise ValueError(
            "a registry needs at least one detector, each with a signal column of its own"
        )


def with_signals(
    bars: DataFrame,
    timeline: Timeline = BY_SYMBOL,
    registry: Registry = DEFAULT_REGISTRY,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    keep_measures: bool = False,
) -> DataFrame:
    """Add ``bar_ordinal`` and one signal column per detector: positive, negative, or 0 for no match."""
    validate_registry(registry)
    measures = with_measures(bars, timeline, thresholds)
    lag_exprs = {
        f"{name}_{offset}": f"lag({name}, {offset}, {'false' if name in _FLAGS else 'NULL'}) {timeline.over}"
        for detector in registry
        for name, offset in _parse_lag_references(detector, measures.columns)
    }
    signal_exprs = ", ".join(
        f"IF(bar_ordinal >= {detector.lookback}, IF({detector.rule}, {detector.signal}, 0), 0) AS {detector.column}"
        for detector in registry
    )
    columns = (
        measures.columns
        if keep_measures
        else dict.fromkeys([*bars.columns, "bar_ordinal"])
    )
    # Wrap the rules in a generator so that predicate pushdown does not copy them into every downstream signal filter.
    return derive(measures, **lag_exprs).selectExpr(
        *(f"`{name}`" for name in columns), f"inline(array(struct({signal_exprs})))"
    )


def _parse_lag_references(
    detector: Detector, columns: list[str]
) -> list[tuple[str, int]]:
    """Return a (column, offset) pair for each lagged column that a detector references."""
    matches = _LAG_REFERENCE.finditer(f"{detector.rule} {detector.signal}")
    references = [
        (match[1], int(match[2]))
        for match in matches
        if match[1] in columns and match[0] not in columns
    ]
    if any(offset > detector.lookback for _, offset in references):
        raise ValueError(
            f"{detector.name} reads further back than its lookback of {detector.lookback}"
        )
    return references


def signal_names(
    registry: Registry = DEFAULT_REGISTRY, condition: str = "!= 0"
) -> Column:
    """Return the names of the detectors whose signal satisfies a SQL ``condition``, in registry order."""
    name_exprs = (
        f"IF({detector.column} {condition}, '{detector.name}', NULL)"
        for detector in registry
    )
    # Unlike array_remove, array_compact creates a codegen boundary, keeping the generated method small enough to compile.
    return F.expr(f"array_compact(array({', '.join(name_exprs)}))")


def with_labels(
    bars: DataFrame,
    timeline: Timeline = BY_SYMBOL,
    registry: Registry = DEFAULT_REGISTRY,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Add ``bar_ordinal`` and ``patterns``, the names of the patterns that each bar completes."""
    signals = with_signals(bars, timeline, registry, thresholds)
    return signals.withColumn("patterns", signal_names(registry)).drop(
        *(detector.column for detector in registry)
    )


def with_directions(
    bars: DataFrame,
    timeline: Timeline = BY_SYMBOL,
    registry: Registry = DEFAULT_REGISTRY,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Add ``bar_ordinal``, the ``bullish`` and ``bearish`` pattern names, and ``is_bullish`` and ``is_bearish`` flags.

    A bar can be both bullish and bearish. The three doji patterns have positive signals, so they count as bullish.
    """
    signals = with_signals(bars, timeline, registry, thresholds)
    columns = {}
    for direction, condition in (("bullish", "> 0"), ("bearish", "< 0")):
        columns[direction] = signal_names(registry, condition)
        columns[f"is_{direction}"] = F.expr(
            " OR ".join(f"{detector.column} {condition}" for detector in registry)
        )
    return signals.withColumns(columns).drop(
        *(detector.column for detector in registry)
    )


def find_matches(
    bars: DataFrame, detector: Detector, timeline: Timeline = BY_SYMBOL
) -> DataFrame:
    """Return the key and ``signal`` of every bar that matches the given detector."""
    signals = with_signals(bars, timeline, [detector])
    return signals.selectExpr(*timeline.bar_key, f"{detector.column} AS signal").filter(
        "signal != 0"
    )


def unpivot_signals(
    signals: DataFrame, registry: Registry = DEFAULT_REGISTRY
) -> DataFrame:
    """Unpivot to one row per bar and match, with ``pattern_name``, ``registry_pos``, ``signal`` and ``direction``."""
    columns = [detector.column for detector in registry]
    names = ", ".join(f"'{detector.name}'" for detector in registry)
    exploded = signals.selectExpr(
        "*", f"posexplode(array({', '.join(columns)})) AS (registry_pos, signal)"
    )
    return derive(
        exploded.filter("signal != 0").drop(*columns),
        pattern_name=f"array({names})[registry_pos]",
        direction="IF(signal > 0, 'bullish', 'bearish')",
    )
