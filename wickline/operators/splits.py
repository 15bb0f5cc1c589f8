"""Split-adjusted prices and the pattern labels computed from them."""

from collections.abc import Callable
from fractions import Fraction
from math import prod

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.operators.detectors import (
    DEFAULT_REGISTRY,
    SIGNAL_BY_COLOUR,
    Registry,
    max_lookback,
)
from wickline.operators.fraction_rules import match_patterns
from wickline.operators.patterns import validate_registry, with_signals
from wickline.operators.rows import aggregate, derive, last_per_key
from wickline.operators.timeline import Timeline
from wickline.schemas import BAR_KEY, PRICE_TYPE, PRICE_COLUMNS
from wickline.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

_BY_SCOPE = Timeline(("symbol", "scope_date"))
_PER_BAR_COLUMNS = ("factor", "step", "traded")
_PRICE_LIMIT = 1e14
# Euclid's algorithm, which takes at most 46 steps on 32-bit integers.
_SHARE_COUNT_GCD = """
    aggregate(sequence(1, 46), array(old_shares, new_shares),
        (pair, step) -> IF(pair[1] = 0, pair, array(pair[1], pair[0] % pair[1])), pair -> pair[0])
"""


def valid_splits(actions: DataFrame) -> DataFrame:
    """Return the latest valid split record per symbol and effective date."""
    valid_actions = actions.filter(
        "action_type = 'SPLIT' AND effective_date IS NOT NULL AND old_shares > 0 AND new_shares > 0"
    )
    key = ("symbol", "effective_date")
    return last_per_key(valid_actions, key, "action_id").select(
        *key, "old_shares", "new_shares"
    )


def label_across_splits(
    bars: DataFrame, splits: DataFrame, registry: Registry = DEFAULT_REGISTRY
) -> DataFrame:
    """Return each bar's adjustment ``factor``, adjusted prices, and labels before and after adjustment."""

    def build_pattern_names_expr(signals_column: str) -> str:
        matches = (
            f"IF({signals_column}[{i}] != 0, '{detector.name}', NULL)"
            for i, detector in enumerate(registry)
        )
        return f"array_compact(array({', '.join(matches)}))"

    return signals_across_splits(bars, splits, registry).selectExpr(
        *BAR_KEY,
        "factor",
        *(
            f"double(traded.{price}) * factor AS adj_{price.removesuffix('_price')}"
            for price in PRICE_COLUMNS
        ),
        f"{build_pattern_names_expr('raw_signals')} AS raw_patterns",
        f"{build_pattern_names_expr('adjusted_signals')} AS adjusted_patterns",
    )


def signals_across_splits(
    bars: DataFrame,
    splits: DataFrame,
    registry: Registry = DEFAULT_REGISTRY,
    **window_exprs: str,
) -> DataFrame:
    """Return each unadjusted bar as ``traded``, with ``raw_signals`` and ``adjusted_signals`` per detector.

    ``factor`` converts the bar's prices to the latest share basis, and ``step`` converts the previous bar's prices
    to this bar's basis. ``window_exprs`` adds SQL window columns over these; adding them later would cost another
    shuffle.

    Labels are invariant under uniform price scaling, so only bars with a split in their lookback can change.
    Each such bar is relabelled in its own copy of the lookback window, called its scope. For built-in detectors,
    prices in a scope are multiplied by integers rather than divided, which keeps ties exact. The rare scope that
    overflows the price type falls back to a UDF using Python fractions; a pre-check of the symbols with splits
    omits the UDF from the plan when no scope can overflow. All other steps share one partitioning by symbol.

    Custom detectors may use absolute price thresholds, so they receive prices on the labelled bar's share basis
    for any split ratio. Pre-split prices are rounded to a tick, and are null if they overflow the price type.
    """
    scoped_bars = _replicate_to_scopes(
        _merge_splits(bars.select(*BAR_KEY, *PRICE_COLUMNS), splits),
        max_lookback(registry),
    )
    scope_signals = _with_scope_signals(scoped_bars, registry)
    with_signal_array = scope_signals.withColumn(
        "signals", F.array(*(detector.column for detector in registry))
    )
    per_bar = aggregate(
        with_signal_array.filter("scope_date IS NULL OR scope_date = trade_date"),
        BAR_KEY,
        **{name: f"first({name})" for name in _PER_BAR_COLUMNS},
        raw_signals="first(signals) FILTER (WHERE scope_date IS NULL)",
        rescaled="first(signals) FILTER (WHERE scope_date IS NOT NULL)",
        oversized="first(struct(oversized_bars AS bars, scope_splits AS splits)) FILTER (WHERE is_oversized)",
    )
    adjusted = F.coalesce("rescaled", "raw_signals")
    if _may_overflow_price(bars, splits):
        per_bar = per_bar.withColumn(
            "exact", _make_exact_signals_udf(registry)("oversized")
        )
        adjusted = F.coalesce(
            F.expr("zip_with(exact, rescaled, (known, own) -> coalesce(known, own))"),
            adjusted,
        )
    output_columns = (*BAR_KEY, *_PER_BAR_COLUMNS, *window_exprs, "raw_signals")
    return derive(per_bar, **window_exprs).select(
        *output_columns, adjusted.alias("adjusted_signals")
    )


def _may_overflow_price(bars: DataFrame, splits: DataFrame) -> bool:
    """Check whether any price nears the limit when multiplied by the larger share count of each of its splits."""
    weights = splits.groupBy("symbol").agg(
        F.product(F.greatest("old_shares", "new_shares")).alias("weight")
    )
    affected_bars = bars.join(splits, "symbol", "left_semi")
    max_prices = aggregate(
        affected_bars, ["symbol"], price=f"max(greatest({', '.join(PRICE_COLUMNS)}))"
    )
    return (
        not max_prices.join(weights, "symbol")
        .filter(F.col("price") * F.col("weight") > _PRICE_LIMIT / 2)
        .isEmpty()
    )


def _merge_splits(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Union bars and splits, adding the cumulative ``factor`` of later splits and each row's ``age`` in bars.

    A split has the same age as the first post-split bar, and its ratio is included in that bar's ``step``.
    """
    reduced_shares = (
        "old_shares DIV divisor AS old_shares, new_shares DIV divisor AS new_shares"
    )
    split_events = derive(splits, divisor=_SHARE_COUNT_GCD).selectExpr(
        "symbol",
        "effective_date AS trade_date",
        f"struct(effective_date, {reduced_shares}) AS split",
    )
    latest_first = Window.partitionBy("symbol").orderBy(
        F.desc("trade_date"), F.isnotnull("split")
    )
    cumulative_window = latest_first.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ratio = F.expr("coalesce(split.old_shares / split.new_shares, 1)")
    merged = bars.unionByName(split_events, allowMissingColumns=True).withColumns(
        {
            "factor": F.product(ratio).over(cumulative_window),
            "age": F.count("close_price").over(cumulative_window),
        }
    )
    same_age_window = (
        Window.partitionBy("symbol")
        .orderBy("age")
        .rangeBetween(Window.currentRow, Window.currentRow)
    )
    return merged.withColumn("step", F.product(ratio).over(same_age_window))


def _replicate_to_scopes(merged: DataFrame, lookback: int) -> DataFrame:
    """Emit each bar once with a null ``scope_date``, and once for every scope that contains it."""

    def build_age_window(preceding: int, following: int) -> str:
        return f"OVER (PARTITION BY symbol ORDER BY age RANGE BETWEEN {preceding} PRECEDING AND {following} FOLLOWING)"

    with_splits = derive(
        merged,
        recent_splits=f"collect_list(split) {build_age_window(0, max(lookback - 1, 0))}",
    )
    has_scope = "split IS NULL AND size(recent_splits) > 0"
    scope = f"IF({has_scope}, struct(trade_date AS scope_date, recent_splits AS scope_splits), NULL)"
    with_scopes = derive(
        with_splits, scopes=f"collect_list({scope}) {build_age_window(lookback, 0)}"
    ).filter("split IS NULL")
    traded_struct = f"struct(trade_date, {', '.join(PRICE_COLUMNS)}) AS traded"
    return with_scopes.selectExpr(
        *BAR_KEY, "factor", "step", traded_struct, "inline(array_append(scopes, NULL))"
    )


def _with_scope_signals(scoped_bars: DataFrame, registry: Registry) -> DataFrame:
    """Add signal columns, using integer-scaled prices for built-in detectors and adjusted prices for custom ones."""
    validate_registry(registry)
    result = _scale_to_common_basis(scoped_bars)
    if builtin_detectors := [
        detector for detector in registry if detector in DEFAULT_REGISTRY
    ]:
        result = with_signals(result, _BY_SCOPE, builtin_detectors)
    if custom_detectors := [
        detector for detector in registry if detector not in DEFAULT_REGISTRY
    ]:
        result = with_signals(
            _adjust_to_latest_basis(result), _BY_SCOPE, custom_detectors
        )
    return result


def _adjust_to_latest_basis(scoped_bars: DataFrame) -> DataFrame:
    """Adjust each bar's prices to the share basis of the last bar in its scope."""
    later_splits = "filter(scope_splits, split -> split.effective_date > trade_date)"
    ratio = f"aggregate({later_splits}, 1D, (total, split) -> total * split.old_shares / split.new_shares)"

    def build_adjusted_expr(price: str) -> str:
        return f"IF(ratio != 1, try_cast(traded.{price} * ratio AS {PRICE_TYPE}), traded.{price})"

    return derive(
        derive(scoped_bars, ratio=ratio),
        **{price: build_adjusted_expr(price) for price in PRICE_COLUMNS},
    )


def _scale_to_common_basis(scoped_bars: DataFrame) -> DataFrame:
    """Scale each scope's prices to a common share basis, and collect the bars of any scope that overflows."""
    shares = "IF(split.effective_date > trade_date, split.old_shares, split.new_shares)"
    weight = f"aggregate(coalesce(scope_splits, array()), 1L, (total, split) -> try_multiply(total, {shares}))"
    weighted = derive(
        derive(scoped_bars, weight=f"CAST({weight} AS decimal(19, 0))"),
        **{
            price: f"try_cast(traded.{price} * weight AS {PRICE_TYPE})"
            for price in PRICE_COLUMNS
        },
    )
    has_overflow = " OR ".join(f"{price} IS NULL" for price in PRICE_COLUMNS)
    flagged = derive(
        weighted,
        is_oversized=f"bool_or({has_overflow}) {_BY_SCOPE.over_all} AND scope_date IS NOT NULL",
    )
    return derive(
        flagged,
        oversized_bars=f"collect_list(IF(is_oversized, traded, NULL)) {_BY_SCOPE.over_all}",
    )


def _make_exact_signals_udf(registry: Registry) -> Callable[[Column | str], Column]:
    """Build a UDF that computes exact signals for the last bar of a scope. Custom detectors get null."""
    signal_specs = [
        (detector.name, detector.signal) if detector in DEFAULT_REGISTRY else None
        for detector in registry
    ]

    def label_scope(bars: list[dict], splits: list[dict]) -> list[int | None]:
        def adjust_prices(bar: dict) -> list[Fraction]:
            later_splits = (
                split for split in splits if split["effective_date"] > bar["trade_date"]
            )
            factor = prod(
                Fraction(split["old_shares"], split["new_shares"])
                for split in later_splits
            )
            return [Fraction(bar[price]) * factor for price in PRICE_COLUMNS]

        matched_patterns = match_patterns(list(map(adjust_prices, bars)))
        colour_signal = (
            100 if bars[-1]["close_price"] >= bars[-1]["open_price"] else -100
        )

        def resolve_signal(name: str, signal: str) -> int:
            return (
                (colour_signal if signal == SIGNAL_BY_COLOUR else int(signal))
                if name in matched_patterns
                else 0
            )

        return [spec and resolve_signal(*spec) for spec in signal_specs]

    @F.arrow_udf("array<int>")
    def label_scopes(scopes: pa.Array) -> pa.Array:
        if scopes.null_count == len(scopes):
            return pa.nulls(len(scopes), pa.list_(pa.int32()))
        return pa.array(
            [scope and label_scope(**scope) for scope in scopes.to_pylist()],
            pa.list_(pa.int32()),
        )

    return label_scopes
