"""Test approximate aggregations and sampling against exact results."""

import numpy as np
import pandas as pd
import pytest

from wickline.operators import label_stats
from wickline.operators.quantiles import candle_quantiles
from wickline.queries.inputs import read_history_bars, tagged_bars
from wickline.queries.labels import approx_symbols_per_pattern, patterns_from_json
from wickline.sources.tables import read_table


def test_candle_quantile_rank_error_is_within_one_percent(spark, any_dir):
    history_df = read_history_bars(spark, any_dir)
    history_pdf = history_df.toPandas()
    o, h, low, c = (
        history_pdf[f"{name}_price"].to_numpy(float)
        for name in ("open", "high", "low", "close")
    )
    measures = {
        "body": abs(c - o),
        "range": h - low,
        "upper": h - np.maximum(o, c),
        "lower": np.minimum(o, c) - low,
    }
    months = np.array([date.replace(day=1) for date in history_pdf.trade_date])

    estimates = candle_quantiles(history_df).collect()
    assert len(estimates) == len(set(months)) * 16
    for row in estimates:
        values = (measures[row.measure] / c)[months == row.month_start]
        quantile = row.percent / 100
        assert row.bar_count == len(values)
        assert (
            np.sum(values < row.estimate - 1e-9) <= (quantile + 0.01) * len(values) + 1
        )
        assert (
            np.sum(values <= row.estimate + 1e-9) >= (quantile - 0.01) * len(values) - 1
        )


def test_symbol_estimates_are_close_to_exact_distinct_counts(spark, any_dir):
    keys_df = (
        read_table(spark, any_dir, "tagged_bars")
        .select("row_id", "symbol", "trade_date")
        .dropna()
    )
    events_pdf = (
        keys_df.join(patterns_from_json(spark, any_dir), "row_id")
        .toPandas()
        .explode("patterns")
        .drop_duplicates()
    )
    dates = pd.to_datetime(events_pdf.trade_date)
    periods_pdf = pd.concat(
        events_pdf.assign(period=dates.dt.strftime(fmt))
        for fmt in ("%Y-%m", "%Y", "all")
    )
    exact_counts = periods_pdf.groupby(["patterns", "period"]).symbol.agg(
        ["size", "nunique"]
    )

    estimates = approx_symbols_per_pattern(spark, any_dir).collect()
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        row_count, symbol_count = exact_counts.loc[row.pattern_name, row.period]
        assert row.row_count == row_count
        assert row.symbol_estimate == pytest.approx(symbol_count, rel=0.05, abs=2)


def test_merged_sketches_deduplicate_symbols_across_months(spark):
    labelled_df = spark.range(150_000).selectExpr(
        "string(id % 100000) AS symbol",
        "add_months(DATE '2024-01-01', id DIV 50000) AS trade_date",
        "array('Doji') AS patterns",
    )
    estimates = label_stats.estimate_symbols(
        label_stats.monthly_symbol_sketches(labelled_df)
    ).collect()
    expected = {
        "2024-01": 50_000,
        "2024-02": 50_000,
        "2024-03": 50_000,
        "2024": 100_000,
        "all": 100_000,
    }
    assert {row.period: row.symbol_estimate for row in estimates} == pytest.approx(
        expected, rel=0.03
    )


def test_samples_have_expected_size_and_match_population_distribution(spark, any_dir):
    labelled_df = tagged_bars(spark, any_dir)
    events_pdf = (
        labelled_df.select("symbol", "trade_date", "patterns")
        .toPandas()
        .explode("patterns")
        .drop_duplicates()
    )
    samples = dict(
        list(label_stats.sample_events(labelled_df).toPandas().groupby("pattern_name"))
    )
    for pattern_name, population in events_pdf.groupby("patterns"):
        sample = samples.pop(pattern_name)
        assert sorted(sample.sample_no) == list(range(1, min(len(population), 50) + 1))
        assert set(sample.population) == {len(population)}
        assert len(
            sample[["symbol", "trade_date"]].drop_duplicates().merge(population)
        ) == len(sample)
        for column in ("symbol", "trade_date"):
            for cutoff in set(population[column]):
                assert (sample[column] <= cutoff).mean() == pytest.approx(
                    (population[column] <= cutoff).mean(), abs=0.35
                )
    assert not samples


def test_samples_depend_on_seed_and_not_on_row_order(spark, any_dir):
    labelled_df = tagged_bars(spark, any_dir)
    sample = set(label_stats.sample_events(labelled_df).collect())
    assert (
        set(label_stats.sample_events(labelled_df.repartition(5)).collect()) == sample
    )
    assert set(label_stats.sample_events(labelled_df, seed=1).collect()) != sample
