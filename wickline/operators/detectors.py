"""Candlestick pattern detectors, each defined as a rule over a bar and the preceding bars.

A rule is a Spark SQL predicate. It may reference any bar column and these derived measures:

===============================  ==================================================================
``open``, ``close``              the opening and closing prices
``high``, ``low``                the highest and lowest prices
``body``, ``bar_range``          the distance between open and close, and from low to high
``body_top``, ``body_bottom``    the higher and the lower of open and close
``upper_shadow``                 the distance from the top of the body to the high
``lower_shadow``                 the distance from the low to the bottom of the body
``is_up``                        whether the close is at or above the open
``mean_body``                    the mean body of the previous 10 bars
``negligible``                   10% of the mean range of the previous 10 bars
``near``, ``equal``              20% and 5% of the mean range of the previous 5 bars
``is_long``, ``is_short``        whether the body is above, or below, ``mean_body``
``is_doji``                      whether the body is at most ``negligible``
``shaved_top``                   whether the upper shadow is below ``negligible``
``shaved_bottom``                whether the lower shadow is below ``negligible``
===============================  ==================================================================

A numeric suffix is a lag: ``close_1`` is the previous close, and ``is_long_2`` is ``is_long`` two bars back.
The numbers above are the ``Thresholds`` defaults. Measures are expressed in ticks (the last decimal place of a
price), so compare them with each other; for a monetary amount, use a column such as ``close_price``.
The four thresholds are rounded down to whole ticks, which keeps ``<=`` and ``>`` exact. For ``<`` and ``>=``, use
the rounded-up variants: ``mean_body_up``, ``negligible_up``, ``near_up`` and ``equal_up``.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

BULLISH = "100"
BEARISH = "-100"
SIGNAL_BY_COLOUR = "IF(is_up, 100, -100)"


@dataclass(frozen=True)
class Thresholds:
    """Settings for the long, negligible, near and equal thresholds. Ratios use ``Fraction`` for exact comparisons."""

    size_bars: int = 10
    negligible_share: Fraction = Fraction(1, 10)
    distance_bars: int = 5
    near_share: Fraction = Fraction(1, 5)
    equal_share: Fraction = Fraction(1, 20)


@dataclass(frozen=True)
class Detector:
    """A pattern definition: its label ``name``, its signal ``column`` and the ``rule`` a bar must satisfy.

    ``signal`` is the SQL value emitted for a match, positive for bullish. ``lookback`` is the number of
    preceding bars required for a match, and must cover every bar that the rule reads.
    """

    name: str
    column: str
    lookback: int
    rule: str
    signal: str = SIGNAL_BY_COLOUR

    def __post_init__(self):
        if not re.fullmatch(r"[\w -]+", self.name) or not self.column.isidentifier():
            raise ValueError(
                f"unusable detector name or column: {self.name!r}, {self.column!r}"
            )


ENGULFING = Detector(
    "Engulfing",
    "engulfing",
    lookback=2,
    rule="is_up != is_up_1 AND IF(is_up, close > open_1 AND open < close_1, open > close_1 AND close < open_1)",
)
HAMMER = Detector(
    "Hammer",
    "hammer",
    lookback=11,
    rule="is_short AND shaved_top AND lower_shadow > body AND body_bottom - low_1 <= near_1",
    signal=BULLISH,
)
INVERTED_HAMMER = Detector(
    "InvertedHammer",
    "inverted_hammer",
    lookback=11,
    rule="is_short AND shaved_bottom AND upper_shadow > body AND body_top < body_bottom_1",
    signal=BULLISH,
)
SHOOTING_STAR = Detector(
    "ShootingStar",
    "shooting_star",
    lookback=11,
    rule="is_short AND shaved_bottom AND upper_shadow > body AND body_bottom > body_top_1",
    signal=BEARISH,
)
DOJI = Detector("Doji", "doji", lookback=10, rule="is_doji", signal=BULLISH)
DRAGONFLY_DOJI = Detector(
    "DragonflyDoji",
    "dragonfly_doji",
    lookback=10,
    rule="is_doji AND shaved_top AND lower_shadow > negligible",
    signal=BULLISH,
)
GRAVESTONE_DOJI = Detector(
    "GravestoneDoji",
    "gravestone_doji",
    lookback=10,
    rule="is_doji AND shaved_bottom AND upper_shadow > negligible",
    signal=BULLISH,
)
PIERCING_LINE = Detector(
    "PiercingLine",
    "piercing_line",
    lookback=11,
    rule="""
        is_long_1 AND is_long AND is_up AND NOT is_up_1
        AND open < low_1 AND close < open_1 AND 2 * (close - close_1) > body_1
    """,
    signal=BULLISH,
)
DARK_CLOUD_COVER = Detector(
    "DarkCloudCover",
    "dark_cloud_cover",
    lookback=11,
    rule="""
        is_long_1 AND is_up_1 AND NOT is_up
        AND open > high_1 AND close > open_1 AND 2 * (close_1 - close) > body_1
    """,
    signal=BEARISH,
)
SPINNING_TOP = Detector(
    "SpinningTop",
    "spinning_top",
    lookback=10,
    rule="is_short AND upper_shadow > body AND lower_shadow > body",
)
MARUBOZU = Detector(
    "Marubozu", "marubozu", lookback=10, rule="is_long AND shaved_top AND shaved_bottom"
)
# The close must penetrate more than 30% into the first body. Multiplying the penetration by 10 could overflow, so
# the product is split evenly across both sides of the inequality.
ABANDONED_BABY = Detector(
    "AbandonedBaby",
    "abandoned_baby",
    lookback=12,
    rule="""
        is_long_2 AND is_doji_1 AND is_long AND is_up != is_up_2 AND IF(
            is_up,
            high_1 < low_2 AND low > high_1 AND 5 * (close - close_2) > 3 * body_2 - 5 * (close - close_2),
            low_1 > high_2 AND high < low_1 AND 5 * (close_2 - close) > 3 * body_2 - 5 * (close_2 - close)
        )
    """,
)
COUNTERATTACK = Detector(
    "CounterAttack",
    "counterattack",
    lookback=11,
    rule="is_long_1 AND is_long AND is_up != is_up_1 AND abs(close - close_1) <= equal_1",
)
HANGING_MAN = Detector(
    "HangingMan",
    "hanging_man",
    lookback=11,
    rule="is_short AND shaved_top AND lower_shadow > body AND high_1 - body_bottom <= near_1",
    signal=BEARISH,
)

# A registry is any sequence of detectors. Its order determines the order of pattern names in a label.
Registry = Sequence[Detector]

DEFAULT_REGISTRY: Registry = (
    ENGULFING,
    HAMMER,
    INVERTED_HAMMER,
    SHOOTING_STAR,
    DOJI,
    DRAGONFLY_DOJI,
    GRAVESTONE_DOJI,
    PIERCING_LINE,
    DARK_CLOUD_COVER,
    SPINNING_TOP,
    MARUBOZU,
    ABANDONED_BABY,
    COUNTERATTACK,
    HANGING_MAN,
)


def max_lookback(registry: Registry = DEFAULT_REGISTRY) -> int:
    """Return the number of preceding bars a label depends on, which is also how many later labels a bar can affect."""
    return max((detector.lookback for detector in registry), default=0)
