"""Quarantine tables and audit reports written by jobs so that no input is silently dropped."""

import logging
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

from wickline.operators.csv_scan import (
    summarize_file_headers,
    rejected_lines,
    valid_lines,
)
from wickline.operators.rows import derive, first_per_key
from wickline.operators.timeline import BY_FILE
from wickline.sources.outputs import append_to_table, replace_table
from wickline.workspace import cached, run_concurrently

_log = logging.getLogger(__name__)

Result = TypeVar("Result")


def quarantine(rejected: DataFrame, path: str, token: str | None = None) -> None:
    """Overwrite a quarantine table with rejected rows, rebalancing to avoid one small file per input split."""
    _log_count(
        "rejected rows", replace_table(rejected.hint("rebalance"), path, token), path
    )


def add_to_quarantine(rejected: DataFrame, path: str, token: str) -> None:
    """Append the rejected rows of one load or batch to a quarantine table."""
    _log_count(
        "rejected rows", append_to_table(rejected.hint("rebalance"), path, token), path
    )


def write_report(
    report: DataFrame, path: str, log_label: str, condition: str = "true"
) -> DataFrame:
    """Overwrite a report, log the count of rows matching ``condition`` as ``log_label``, and return the written table."""
    written = replace_table(report, path)
    _log_count(log_label, written.filter(condition), path)
    return written


def _log_count(log_label: str, df: DataFrame, path: str) -> None:
    if _log.isEnabledFor(logging.INFO) and (count := df.count()):
        _log.info("%s: %d, listed in %s", log_label, count, path)


def file_bars(scan: DataFrame) -> DataFrame:
    """Deduplicate valid lines, keeping the first per date and treating each file as a separate history."""
    return first_per_key(valid_lines(scan), BY_FILE.bar_key, "line_no").drop("line_no")


def run_with_scan_reports(
    scan: DataFrame, output: str, process_scan: Callable[[DataFrame], Result]
) -> Result:
    """Run ``process_scan`` on a CSV scan while concurrently writing its ``files`` and ``rejected_lines`` reports.

    The scan is cached so the files are read and parsed only once.
    """
    with cached(derive(scan, line="IF(verdict = 'valid', NULL, line)")) as cached_scan:
        result, *_ = run_concurrently(
            scan.sparkSession,
            lambda: process_scan(cached_scan),
            lambda: write_report(
                summarize_file_headers(cached_scan),
                f"{output}/files",
                "unreadable files",
                "problem IS NOT NULL",
            ),
            lambda: quarantine(rejected_lines(cached_scan), f"{output}/rejected_lines"),
        )
    return result
