"""Ingestion audit reports per calendar day, per download and per file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions import dates
from wickline.functions.paths import base_name, has_csv_extension
from wickline.operators.calendar import DateRange
from wickline.operators.cleaning import EQUITY_SERIES, validate_quotes
from wickline.operators.csv_scan import (
    EXCHANGE_FILE,
    summarize_file_headers,
    scan_texts,
)
from wickline.operators.joins import look_up
from wickline.operators.rows import aggregate, derive, with_pushdown_barrier
from wickline.workspace import checkpoint

DOWNLOAD_KEY = ("download_id", "board", "file_name")


def classify_days(counts: DataFrame, days: DateRange) -> DataFrame:
    """Assign each day in the range a ``status``: weekend, missing, unreadable or loaded.

    ``counts`` has one row per ``file_date`` that had a file, with its ``valid_rows`` and any other counts.
    """
    calendar = days.days(counts.sparkSession, "file_date")
    status = F.when(dates.is_weekend("file_date"), "weekend").otherwise(
        F.expr(
            "CASE WHEN valid_rows IS NULL THEN 'missing' WHEN valid_rows = 0 THEN 'unreadable' ELSE 'loaded' END"
        )
    )
    joined = calendar.join(counts, "file_date", "left")
    return joined.select(
        "file_date", status.alias("status"), *counts.drop("file_date").columns
    ).fillna(0)


def audit_ingest(quotes: DataFrame, days: DateRange) -> DataFrame:
    """Return the status of each day in the range, with row and delivery counts for its daily file."""
    trade_date_counts = aggregate(
        validate_quotes(quotes),
        ["source_file", "landed_at", "trade_date"],
        row_count="count(*)",
        valid_rows="count_if(reason IS NULL)",
        equity_rows=f"count_if(reason IS NULL AND series = '{EQUITY_SERIES}')",
    )
    with_file_date = with_pushdown_barrier(
        trade_date_counts, "file_date", dates.daily_file_date("source_file")
    )
    counts = aggregate(
        with_file_date,
        ["file_date"],
        row_count="sum(row_count)",
        valid_rows="sum(valid_rows)",
        equity_rows="sum(equity_rows)",
        other_day_rows="sum(IF(trade_date != file_date, valid_rows, 0))",
        deliveries="count(DISTINCT landed_at)",
    )
    return classify_days(counts, days)


def scan_downloads(downloads: DataFrame) -> DataFrame:
    """Scan downloaded daily files. Non-200 responses are marked ``failed`` and their text is not parsed."""
    responses = downloads.selectExpr(
        *DOWNLOAD_KEY,
        "NOT http_status <=> 200 AS failed",
        "IF(http_status = 200, file_text, NULL) AS file_text",
    )
    return scan_texts(responses, EXCHANGE_FILE)


def classify_downloads(scan: DataFrame) -> DataFrame:
    """Return each download's line counts and ``status``: failed, unreadable, empty, rejected or loaded."""
    status = """
        CASE WHEN failed THEN 'failed' WHEN problem IS NOT NULL THEN 'unreadable'
             WHEN data_lines = 0 THEN 'empty' WHEN valid_lines = 0 THEN 'rejected' ELSE 'loaded' END
    """
    report = summarize_file_headers(scan, [*DOWNLOAD_KEY, "failed"])
    return derive(
        report, status=status, problem="IF(failed, 'no successful response', problem)"
    ).drop("failed")


def download_audit(downloads: DataFrame) -> DataFrame:
    """Run ``classify_downloads`` and set ``needs_retry`` where no attempt for the same board and file was loaded."""
    statuses = checkpoint(classify_downloads(scan_downloads(downloads)))
    retry_flags = aggregate(
        statuses, ["board", "file_name"], needs_retry="bool_and(status != 'loaded')"
    )
    return look_up(
        statuses, retry_flags, ["board", "file_name"], spread_by="download_id"
    ).select(
        *DOWNLOAD_KEY,
        "status",
        "data_lines",
        "malformed_lines",
        "valid_lines",
        "needs_retry",
    )


def file_inventory(scan: DataFrame) -> DataFrame:
    """Summarize scanned files: base names, duplicate names, readability, line counts and date coverage."""
    valid_date = "IF(verdict = 'valid', trade_date, NULL)"
    report = summarize_file_headers(
        scan,
        distinct_dates=f"count(DISTINCT {valid_date})",
        first_date=f"min({valid_date})",
        last_date=f"max({valid_date})",
    )
    files = checkpoint(report.withColumn("base_name", base_name("file_path")))
    name_counts = aggregate(files, ["base_name"], same_name_files="count(*)")
    return look_up(files, name_counts, ["base_name"], spread_by="file_path").select(
        "file_path",
        "base_name",
        has_csv_extension(F.col("base_name")).alias("is_csv"),
        "same_name_files",
        F.isnull("problem").alias("readable"),
        "data_lines",
        "valid_lines",
        "distinct_dates",
        "first_date",
        "last_date",
    )
