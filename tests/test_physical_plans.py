"""Tests for the physical plan properties that performance and resilience to data skew depend on."""

import re

import pytest

from wickline.operators import audits
from wickline.operators.calendar import DateRange
from wickline.plans.ingest import scan_daily_files
from wickline.queries.catalog import all_queries
from wickline.workspace import checkpoint


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(query) -> str:
        df = all_queries()[query](spark, data_dir) if isinstance(query, str) else query
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_all_detectors_share_one_sort_and_two_windows(plan_of):
    operator_names = operators(plan_of("pattern_matrix"))
    assert [
        operator_names.count(name) for name in ("Scan", "Exchange", "Sort", "Window")
    ] == [1, 2, 1, 2]


def test_labelling_deduplicates_with_hash_aggregate_and_sorts_once(
    plan_of, monkeypatch
):
    monkeypatch.setattr("wickline.plans.labelling.replace_table", lambda df, _path: df)
    operator_names = operators(plan_of("label_bars"))
    assert [
        operator_names.count(name)
        for name in ("Scan", "HashAggregate", "SortAggregate", "Sort")
    ] == [1, 2, 0, 1]


def test_backtest_shuffles_by_symbol_once_without_joins(plan_of, monkeypatch):
    monkeypatch.setattr("wickline.plans.backtest.replace_table", lambda df, _path: df)
    plan = plan_of("backtest_patterns")
    assert len(re.findall(r"hashpartitioning\(symbol#\d+, \d+\)", plan)) == 1
    assert operators(plan).count("Scan") == 2
    assert not re.search("Join|SinglePartition|Python", plan)


def test_partial_deduplication_runs_before_first_shuffle(plan_of):
    plan = plan_of("pattern_matrix")
    assert "partial_min_by" in plan
    assert operators(plan).index("HashAggregate") < operators(plan).index("Exchange")


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("pattern_engulfing")
    assert "GreaterThan(close_price,0" in re.search("PushedFilters: .*", plan)[0]
    assert "volume" not in re.search("ReadSchema: .*", plan)[0]
    assert "sum(" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "context_surrounding",
        "exponential_averages",
        "signal_target_or_stop",
        "non_overlapping_events",
        "signal_presence",
    ],
)
def test_per_symbol_queries_avoid_joins_python_udfs_and_extra_shuffles(plan_of, name):
    plan = plan_of(name)
    assert operators(plan).count("Exchange") == 2
    assert not re.search("Join|Python|Arrow|SinglePartition", plan)


@pytest.mark.parametrize(
    "name", ["top_events_per_day", "event_review_sample", "latest_signal_screen"]
)
def test_rankings_apply_window_group_limit_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


def test_validation_filter_does_not_reparse_values(plan_of):
    assert not any(
        "decimal" in condition
        for condition in re.findall("Condition : .*", plan_of("clean_daily"))
    )


@pytest.mark.parametrize("name", ["scan_recursive", "download_audit"])
def test_file_text_column_is_scanned_once(plan_of, name, monkeypatch):
    monkeypatch.setattr(
        audits, "checkpoint", lambda df: df.explain("formatted") or checkpoint(df)
    )
    assert len(re.findall("ReadSchema: .*file_text", plan_of(name))) == 1


def test_scan_prunes_files_outside_date_range_without_opening_them(
    spark, tmp_path, capsys
):
    out_of_range_file = tmp_path / "sec_bhavdata_full_01022024.csv"
    for path in (out_of_range_file, tmp_path / "sec_bhavdata_full_02012024.csv"):
        path.write_text("SYMBOL\n")
    files_df = scan_daily_files(
        spark, str(tmp_path), DateRange.parse("01012024", "01022024")
    )
    out_of_range_file.unlink()
    assert [row.file_path for row in files_df.collect()] == [
        "sec_bhavdata_full_02012024.csv"
    ]
    files_df.explain()
    assert re.search(
        r"FileScan binaryFile .*DataFilters: .*file_name#", capsys.readouterr().out
    )
