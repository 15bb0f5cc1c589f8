"""The built-in ``wickline.operators.detectors`` rules in exact fractions, for prices that overflow Spark types."""

from collections.abc import Sequence
from fractions import Fraction

from wickline.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

Candle = Sequence[Fraction]


class _BarMeasures:
    """Measures of the last candle in a sequence of (open, high, low, close) candles."""

    def __init__(self, candles: Sequence[Candle]):
        *preceding, (self.open, self.high, self.low, self.close) = candles
        self.bottom, self.top = sorted((self.open, self.close))
        self.body, self.upper, self.lower = (
            self.top - self.bottom,
            self.high - self.top,
            self.bottom - self.low,
        )
        ranges = [high - low for _, high, low, _ in preceding]
        mean_body = Fraction(
            sum(abs(close - open_) for open_, _, _, close in preceding[-10:]), 10
        )
        self.negligible = Fraction(sum(ranges[-10:]), 100)
        self.near = Fraction(sum(ranges[-5:]), 25)
        self.is_up, self.is_doji = self.close >= self.open, self.body <= self.negligible
        self.is_long, self.is_short = self.body > mean_body, self.body < mean_body
        self.shaved_top, self.shaved_bottom = (
            self.upper < self.negligible,
            self.lower < self.negligible,
        )


def match_patterns(candles: Sequence[Candle]) -> set[str]:
    """Return the patterns completed by the last candle, given its full history or at least 12 preceding candles."""
    if len(candles) < 3:
        return set()
    first = _BarMeasures(candles[:-2])
    prior = _BarMeasures(candles[:-1])
    bar = _BarMeasures(candles)
    reverses = bar.is_up != prior.is_up
    has_hammer_shape = bar.is_short and bar.shaved_top and bar.lower > bar.body
    has_inverted_hammer_shape = (
        bar.is_short and bar.shaved_bottom and bar.upper > bar.body
    )
    midpoint = (prior.open + prior.close) / 2
    is_island = (
        prior.high < min(first.low, bar.low)
        if bar.is_up
        else prior.low > max(first.high, bar.high)
    )
    retraces = (
        10 * (bar.close - first.close) * (1 if bar.is_up else -1) > 3 * first.body
        and bar.is_up != first.is_up
    )
    rules_by_lookback = {
        2: {
            "Engulfing": reverses and bar.top > prior.top and bar.bottom < prior.bottom
        },
        10: {
            "Doji": bar.is_doji,
            "DragonflyDoji": bar.is_doji
            and bar.shaved_top
            and bar.lower > bar.negligible,
            "GravestoneDoji": bar.is_doji
            and bar.shaved_bottom
            and bar.upper > bar.negligible,
            "SpinningTop": bar.is_short and min(bar.upper, bar.lower) > bar.body,
            "Marubozu": bar.is_long and bar.shaved_top and bar.shaved_bottom,
        },
        11: {
            "Hammer": has_hammer_shape and bar.bottom - prior.low <= prior.near,
            "HangingMan": has_hammer_shape and prior.high - bar.bottom <= prior.near,
            "InvertedHammer": has_inverted_hammer_shape and bar.top < prior.bottom,
            "ShootingStar": has_inverted_hammer_shape and bar.bottom > prior.top,
            "PiercingLine": prior.is_long
            and bar.is_long
            and bar.is_up
            and bar.open < prior.low
            and midpoint < bar.close < prior.open,
            "DarkCloudCover": prior.is_long
            and reverses
            and bar.open > prior.high
            and prior.open < bar.close < midpoint,
            "CounterAttack": prior.is_long
            and bar.is_long
            and reverses
            and 4 * abs(bar.close - prior.close) <= prior.near,
        },
        12: {
            "AbandonedBaby": first.is_long
            and prior.is_doji
            and bar.is_long
            and is_island
            and retraces
        },
    }
    applicable_rules = (
        rules
        for lookback, rules in rules_by_lookback.items()
        if lookback < len(candles)
    )
    return {
        name for rules in applicable_rules for name, matches in rules.items() if matches
    }
