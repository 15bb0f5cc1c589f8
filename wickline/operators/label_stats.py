"""Statistics on stored bar labels. Each bar's pattern names are in the ``patterns`` array column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.dates import report_periods
from wickline.functions.labels import filter_names
from wickline.operators.context import pattern_events
from wickline.operators.detectors import DEFAULT_REGISTRY, Registry
from wickline.operators.patterns import with_labels
from wickline.operators.rows import aggregate, derive
from wickline.operators.timeline import BY_SYMBOL
from wickline.workspace import checkpoint

# A null name is a sentinel for "any bar", so one aggregation computes both per-pattern counts and totals.
_NAMES_WITH_TOTAL = "array_append(sort_array(array_distinct(patterns)), string(NULL))"

# 2**14 HyperLogLog registers keep the standard error of distinct counts below one percent.
_SKETCH_SIZE_LOG2 = 14


def audit_labels(bars: DataFrame, registry: Registry = DEFAULT_REGISTRY) -> DataFrame:
    """Count matches and mismatches between stored and recomputed labels, per symbol and pattern."""
    stored = bars.withColumn(
        "stored", filter_names("patterns", [detector.name for detector in registry])
    )
    exploded = with_labels(stored.drop("patterns"), registry=registry).selectExpr(
        "*", "explode(array_union(stored, patterns)) AS pattern_name"
    )
    compared = derive(
        exploded,
        is_stored="array_contains(stored, pattern_name)",
        detected="array_contains(patterns, pattern_name)",
    )
    return aggregate(
        compared,
        ["symbol", "pattern_name"],
        agreed="count_if(is_stored AND detected)",
        stored_only="count_if(NOT detected)",
        detected_only="count_if(NOT is_stored)",
        first_mismatch="min(IF(is_stored != detected, trade_date, NULL))",
    )


def pattern_frequency(bars: DataFrame) -> DataFrame:
    """Compute each pattern's event count, symbol count and share of all bars, per month, per year and overall."""
    exploded = derive(
        bars,
        month="trunc(trade_date, 'month')",
        pattern_name=f"explode({_NAMES_WITH_TOTAL})",
    )
    monthly = aggregate(
        exploded, ["pattern_name", "month", "symbol"], events="count(*)"
    )
    counts = checkpoint(
        aggregate(
            monthly.withColumn("period", F.explode(report_periods("month"))),
            ["pattern_name", "period"],
            event_count="sum(events)",
            symbol_count="count(DISTINCT symbol)",
        )
    )
    totals = counts.filter("pattern_name IS NULL").selectExpr(
        "period", "event_count AS bar_count"
    )
    # Safe to broadcast: there is only one total per calendar period.
    joined = counts.filter("pattern_name IS NOT NULL").join(
        F.broadcast(totals), "period"
    )
    return joined.selectExpr(
        "pattern_name",
        "period",
        "event_count",
        "symbol_count",
        "event_count / bar_count AS bar_share",
    )


def pattern_cooccurrence(bars: DataFrame, max_lag: int = 4) -> DataFrame:
    """Compute co-occurrence counts and lift for pattern pairs on the same bar or up to ``max_lag`` bars apart.

    Identical pairs of label arrays are aggregated first, so only distinct ones are exploded into pattern pairs.
    """
    lead_exprs = ", ".join(
        f"lead(names, {lag}) {BY_SYMBOL.over}" for lag in range(max_lag + 1)
    )
    with_leads = derive(
        derive(bars, names=_NAMES_WITH_TOTAL), later=f"array({lead_exprs})"
    )
    pairs = with_leads.selectExpr(
        "names", "posexplode(later) AS (bar_lag, later_names)"
    ).filter("later_names IS NOT NULL")
    label_pairs = aggregate(
        pairs, ["bar_lag", "names", "later_names"], pairs="count(*)"
    )
    name_pairs = label_pairs.selectExpr("*", "explode(names) AS first_name").selectExpr(
        "*", "explode(later_names) AS second_name"
    )
    counts = checkpoint(
        aggregate(
            name_pairs,
            ["bar_lag", "first_name", "second_name"],
            pair_count="sum(pairs)",
        )
    )

    def get_marginal_counts(total_col: str, *rollup_cols: str) -> DataFrame:
        totals = counts.filter(" AND ".join(f"{name} IS NULL" for name in rollup_cols))
        return totals.drop(*rollup_cols).withColumnRenamed("pair_count", total_col)

    lag_totals = get_marginal_counts("per_lag", "first_name", "second_name")
    return (
        counts.filter("bar_lag > 0 OR first_name != second_name")
        .join(
            get_marginal_counts("with_first", "second_name"), ["bar_lag", "first_name"]
        )
        .join(
            get_marginal_counts("with_second", "first_name"), ["bar_lag", "second_name"]
        )
        .join(F.broadcast(lag_totals), "bar_lag")
        .selectExpr(
            *counts.columns,
            "double(pair_count) * per_lag / (double(with_first) * with_second) AS lift",
        )
    )


def top_events(bars: DataFrame, per_day: int = 10) -> DataFrame:
    """Return each day's top events by traded value. Each task keeps only its local top N before the shuffle."""
    events = derive(
        pattern_events(bars).filter("volume > 0"),
        value="close_price * CAST(volume AS decimal(19,0))",
    )
    ranked = derive(
        events,
        day_rank="row_number() OVER (PARTITION BY trade_date ORDER BY value DESC, row_id)",
    )
    return ranked.filter(f"day_rank <= {per_day}").selectExpr(
        "trade_date", "day_rank", "symbol", "patterns", "double(value) AS traded_value"
    )


def sample_events(bars: DataFrame, per_pattern: int = 50, seed: int = 0) -> DataFrame:
    """Return a uniform sample of each pattern's bars, along with the ``population`` size.

    Bars are ranked by a seeded hash, so the sample is independent of row order and partitioning, and
    each task keeps only its local top N before the shuffle.
    """
    exploded = checkpoint(
        bars.selectExpr(
            "symbol", "trade_date", "explode(array_distinct(patterns)) AS pattern_name"
        )
    )
    sort_key = f"xxhash64({seed}, pattern_name, symbol, trade_date), symbol, trade_date"
    ranked = derive(
        exploded,
        sample_no=f"row_number() OVER (PARTITION BY pattern_name ORDER BY {sort_key})",
    )
    populations = aggregate(exploded, ["pattern_name"], population="count(*)")
    sampled = ranked.filter(f"sample_no <= {per_pattern}").join(
        populations, "pattern_name"
    )
    return sampled.select(
        "pattern_name", "sample_no", "symbol", "trade_date", "population"
    )


def monthly_symbol_sketches(df: DataFrame) -> DataFrame:
    """Compute the row count and a mergeable HyperLogLog sketch of symbols, per pattern and month."""
    exploded = df.filter("symbol IS NOT NULL AND trade_date IS NOT NULL").selectExpr(
        "symbol",
        "trunc(trade_date, 'month') AS month_start",
        "explode(array_distinct(patterns)) AS pattern_name",
    )
    sketch_expr = f"hll_sketch_agg(xxhash64(symbol), {_SKETCH_SIZE_LOG2})"
    return aggregate(
        exploded,
        ["pattern_name", "month_start"],
        row_count="count(*)",
        symbols=sketch_expr,
    )


def estimate_symbols(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate each pattern's distinct symbol count per month, per year and overall."""
    return aggregate(
        sketches.withColumn("period", F.explode(report_periods("month_start"))),
        ["pattern_name", "period"],
        row_count="sum(row_count)",
        symbol_estimate="hll_sketch_estimate(hll_union_agg(symbols))",
    )
