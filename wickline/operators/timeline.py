"""Window specifications that define how bars are partitioned into histories and ordered.

Offsets are measured in bars: a lookback of 20 means 20 rows, regardless of calendar gaps.

Windows over a daily timeline are safe under skew because bars are first deduplicated to one per date.
However many raw rows a symbol has, its history holds at most 366 bars a year. Intraday histories have no
such bound; ``wickline.operators.trades`` splits them into blocks.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from wickline.operators.rows import derive


@dataclass(frozen=True)
class Timeline:
    """A window specification: ``keys`` partition rows into histories, and ``order`` must be unique within each."""

    keys: tuple[str, ...]
    order: str = "trade_date"

    @property
    def bar_key(self) -> tuple[str, ...]:
        """The columns that uniquely identify a bar."""
        return (*self.keys, self.order)

    @property
    def over(self) -> str:
        """The SQL ``OVER`` clause for functions without a frame, such as ``lag``."""
        return self._over("")

    @property
    def over_past(self) -> str:
        """The ``OVER`` clause for the current bar and all earlier bars."""
        return self._over("ROWS UNBOUNDED PRECEDING")

    @property
    def over_future(self) -> str:
        """The ``OVER`` clause for the current and all later bars, sorted descending so Spark needs only one pass."""
        return self._over("DESC ROWS UNBOUNDED PRECEDING")

    @property
    def over_later(self) -> str:
        """Like ``over_future``, but excluding the current bar."""
        return self._over("DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING")

    @property
    def over_all(self) -> str:
        """The ``OVER`` clause for the entire history."""
        return self._over("ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING")

    def over_rows(self, start: int, end: int) -> str:
        """Return the ``OVER`` clause for row offsets ``start`` to ``end`` inclusive; negative offsets are earlier."""
        return self._over(f"ROWS BETWEEN {_frame_bound(start)} AND {_frame_bound(end)}")

    def _over(self, suffix: str) -> str:
        return (
            f"OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {self.order} {suffix})"
        )


def _frame_bound(offset: int) -> str:
    if offset == 0:
        return "CURRENT ROW"
    return f"{-offset} PRECEDING" if offset < 0 else f"{offset} FOLLOWING"


BY_SYMBOL = Timeline(("symbol",))
BY_LISTING = Timeline(("symbol", "series"))
BY_FILE = Timeline(("file_path",))


def with_ordinal(bars: DataFrame, timeline: Timeline = BY_SYMBOL) -> DataFrame:
    """Add ``bar_ordinal``, the bar's zero-based position in its history."""
    return derive(bars, bar_ordinal=f"row_number() {timeline.over} - 1")


def sort_histories(bars: DataFrame, timeline: Timeline = BY_SYMBOL) -> DataFrame:
    """Repartition by history and sort each one oldest first, avoiding a global sort."""
    return bars.repartition(*timeline.keys).sortWithinPartitions(*timeline.bar_key)
