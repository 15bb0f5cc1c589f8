"""Chart shapes: the trailing closes of each bar, normalised to remove price level and scale."""

from pyspark.sql import DataFrame

from wickline.operators.context import TRAILING
from wickline.operators.rows import derive
from wickline.operators.timeline import BY_SYMBOL, Timeline

SHAPE_LENGTH = TRAILING.before + 1


def with_shape(
    bars: DataFrame, timeline: Timeline = BY_SYMBOL, length: int = SHAPE_LENGTH
) -> DataFrame:
    """Add ``shape``, the last ``length`` closes min-max scaled to [0, 1].

    Drops bars with insufficient history and bars whose trailing closes are all equal.
    """
    windowed = derive(
        bars,
        _closes=f"collect_list(double(close_price)) {timeline.over_rows(1 - length, 0)}",
    )
    with_bounds = derive(
        windowed.filter(f"size(_closes) = {length}"),
        _low="array_min(_closes)",
        _high="array_max(_closes)",
    )
    scaled = derive(
        with_bounds.filter("_high > _low"),
        shape="transform(_closes, price -> (price - _low) / (_high - _low))",
    )
    return scaled.drop("_closes", "_low", "_high")
