"""Quantiles for groups that are too large to sort or buffer in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.operators.rows import aggregate, derive

CANDLE_MEASURES = {
    "body": "abs(close_price - open_price)",
    "range": "high_price - low_price",
    "upper": "high_price - greatest(open_price, close_price)",
    "lower": "least(open_price, close_price) - low_price",
}


def candle_quantiles(
    bars: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99), accuracy: int = 1000
) -> DataFrame:
    """Estimate monthly percentiles of each candle measure relative to the close, with rank error at most 1/accuracy."""
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    map_entries = ", ".join(
        f"'{name}', percentile_approx(double({measure}) / double(close_price), array({probabilities}), {accuracy})"
        for name, measure in CANDLE_MEASURES.items()
    )
    monthly = derive(bars, month_start="trunc(trade_date, 'month')")
    return (
        aggregate(
            monthly,
            ["month_start"],
            bar_count="count(*)",
            measures=f"map({map_entries})",
        )
        .selectExpr("*", "explode(measures) AS (measure, estimates)")
        .selectExpr("*", "posexplode(estimates) AS (place, estimate)")
        .withColumn("percent", F.get(F.lit(list(percentiles)), "place"))
        .select("month_start", "measure", "percent", "bar_count", "estimate")
    )


def exact_medians(
    df: DataFrame, keys: Sequence[str], column: str, accuracy: int = 10_000
) -> DataFrame:
    """Compute the exact ``median`` of a column of finite doubles, for a small, fixed set of groups of any size.

    Spark's ``median`` buffers all of a group's values in one task. Instead, approximate percentiles bound each
    group's median, and a second pass collapses the values outside those bounds into two counts. Only the distinct
    values within the bounds, about 8/accuracy of the rows, are then sorted.
    """
    margin = min(4 / accuracy, 0.5)
    bounds_expr = f"percentile_approx({column}, array({0.5 - margin}D, {0.5 + margin}D), {accuracy})"
    binned = derive(
        df.join(F.broadcast(aggregate(df, keys, bracket=bounds_expr)), list(keys)),
        level=f"CASE WHEN {column} < bracket[0] THEN double('-inf') WHEN {column} > bracket[1] THEN double('inf')"
        f" ELSE {column} END",
    )
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    cumulative_counts = derive(
        aggregate(binned, [*keys, "level"], weight="count(*)"),
        reached=f"sum(weight) OVER ({partition_clause} ORDER BY level)",
        total=f"sum(weight) OVER ({partition_clause})",
    )
    median_rows = cumulative_counts.filter(
        "2 * reached >= total AND 2 * (reached - weight) <= total"
    )
    return aggregate(median_rows, keys, median="avg(level)")
