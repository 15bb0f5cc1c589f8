"""Queries that ingest exchange files and update the stored price history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.paths import base_name, safe_file_name
from wickline.operators import audits
from wickline.operators.bars import collect_histories
from wickline.operators.calendar import DateRange
from wickline.operators.cleaning import clean_quotes
from wickline.operators.csv_scan import valid_lines
from wickline.operators.rows import aggregate
from wickline.plans import history, ingest
from wickline.plans.csv_histories import export_histories, roll_up_histories
from wickline.plans.end_to_end import run_all_stages
from wickline.queries.inputs import (
    INGEST_END,
    INGEST_START,
    read_history_bars,
    read_raw_quotes,
)
from wickline.schemas import BAR_COLUMNS
from wickline.sources.csv_files import unpack_daily_files
from wickline.sources.histories import read_histories, write_named_parts
from wickline.sources.outputs import VersionedOutput
from wickline.sources.tables import (
    read_with_inferred_schema,
    read_table,
    read_text_table,
)
from wickline.workspace import new_scratch_path

# History through this date was bulk loaded. Each later day is a separate incremental load.
BULK_LOAD_END = "2024-01-07"


def ingest_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed as daily files, ingest the date range into per-symbol histories and read them back."""
    landing_dir = _land_daily_files(spark, data_dir)
    return ingest.ingest_daily_files(
        spark, INGEST_START, INGEST_END, landing_dir, new_scratch_path(spark, "ingest")
    )


def scan_daily_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed as daily files and return the valid rows in the ingest date range, across all series."""
    scan = ingest.scan_daily_files(
        spark,
        _land_daily_files(spark, data_dir),
        DateRange.parse(INGEST_START, INGEST_END),
    )
    return valid_lines(scan).select(
        F.col("quote_id").cast("bigint"),
        base_name("file_path").alias("source_file"),
        *BAR_COLUMNS,
    )


def ingest_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the downloaded files in the date range and return one equity bar per board, symbol and date."""
    downloads = read_text_table(spark, data_dir, "daily_downloads")
    return ingest.ingest_downloads(
        downloads, INGEST_START, INGEST_END, new_scratch_path(spark, "downloads")
    )


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a file was expected, received and usable for each day in the ingest date range."""
    return audits.audit_ingest(
        read_raw_quotes(spark, data_dir), DateRange.parse(INGEST_START, INGEST_END)
    )


def download_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status of each download and which files need a retry."""
    return audits.download_audit(read_text_table(spark, data_dir, "daily_downloads"))


def append_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's equity rows to the stored history as is and return the result."""
    return history.append_quotes(*_build_load_arguments(spark, data_dir))


def merge_new_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert only the feed bars missing from the stored history and return the result."""
    return history.merge_quotes(*_build_load_arguments(spark, data_dir))


def upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each feed bar into the stored history and return the result."""
    return history.upsert_quotes(*_build_load_arguments(spark, data_dir))


def relabel_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed to the labelled history and return the new or changed labels."""
    return history.relabel_quotes(*_build_load_arguments(spark, data_dir))


def quotes_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the stored history with the feed and return all pattern events to be charted."""
    quotes, stored_bars = (
        read_with_inferred_schema(spark, data_dir, name)
        for name in ("daily_quotes", "bar_history")
    )
    return run_all_stages(quotes, stored_bars, new_scratch_path(spark, "events"))


def sink_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feed as one CSV history per symbol, then read back and summarise each history."""
    quotes = clean_quotes(read_raw_quotes(spark, data_dir), series=None)
    exported = read_histories(
        spark, export_histories(quotes, new_scratch_path(spark, "export"))
    )
    listing_stats = aggregate(
        exported,
        ["symbol_key", "symbol", "series"],
        row_count="count(*)",
        first_date="min(trade_date)",
        last_date="max(trade_date)",
        total_volume="sum(volume)",
    )
    return aggregate(
        listing_stats,
        ["symbol_key"],
        row_count="sum(row_count)",
        spellings="count(DISTINCT symbol)",
        series_count="count(DISTINCT series)",
        first_date="min(first_date)",
        last_date="max(last_date)",
        total_volume="coalesce(sum(total_volume), 0)",
    )


def compact_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored bars as one CSV part file per history and load, then compact and read back each history."""
    scratch_dir = new_scratch_path(spark, "roll-up")
    histories = VersionedOutput(spark, f"{scratch_dir}/histories")
    part_name = F.expr(
        f"'load-' || greatest(trade_date, DATE '{BULK_LOAD_END}') || '.csv'"
    )
    with histories.writing() as version:
        write_named_parts(read_history_bars(spark, data_dir), version.folder, part_name)

    report = roll_up_histories(spark, histories.path, scratch_dir).selectExpr(
        "symbol_key AS name", "parts AS parts_before"
    )
    bars = read_histories(spark, histories.current_folder(), numbered=True)
    return (
        bars.withColumn("name", safe_file_name(F.col("symbol_key")))
        .join(report, "name")
        .drop("name")
    )


def group_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the feed into one record per listing, with its bars sorted by date."""
    return collect_histories(
        clean_quotes(read_raw_quotes(spark, data_dir), series=None), arrival="quote_id"
    )


def _land_daily_files(spark: SparkSession, data_dir: str) -> str:
    return unpack_daily_files(
        read_table(spark, data_dir, "daily_quotes"), new_scratch_path(spark, "landing")
    )


def _build_load_arguments(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, str]:
    return (
        read_table(spark, data_dir, "bar_history"),
        read_raw_quotes(spark, data_dir),
        new_scratch_path(spark, "history"),
    )
