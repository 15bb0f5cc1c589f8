"""Queries on folders of per-symbol CSV files."""

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.paths import CSV_EXTENSION, history_file_name
from wickline.operators.audits import file_inventory
from wickline.operators.csv_scan import (
    BAR_FILE,
    LABELLED_FILE,
    summarize_file_headers,
    header_columns,
    scan_texts,
    valid_lines,
)
from wickline.plans.labelling import (
    import_labelled_folder,
    label_folder,
    write_labelled_files,
)
from wickline.queries.inputs import tagged_bars, unpack_table_to_folder
from wickline.schemas import BAR_COLUMNS
from wickline.sources.csv_files import scan_folder
from wickline.sources.tables import read_table, read_text_table
from wickline.workspace import new_scratch_path


def scan_recursive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively list the bar files with their names, readability, line counts and date coverage."""
    return file_inventory(
        scan_texts(read_text_table(spark, data_dir, "symbol_files"), BAR_FILE)
    )


def count_csv_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line counts for the bar files with a ``.csv`` extension."""
    folder = unpack_table_to_folder(spark, data_dir, "symbol_files")
    report = summarize_file_headers(scan_folder(spark, folder, BAR_FILE, CSV_EXTENSION))
    return report.selectExpr(
        "file_path",
        "problem IS NULL AS readable",
        "data_lines",
        "malformed_lines",
        "valid_lines",
    )


def scan_bars_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid lines of the bar files as typed rows."""
    scan = scan_folder(
        spark, unpack_table_to_folder(spark, data_dir, "symbol_files"), BAR_FILE
    )
    return valid_lines(scan).select("file_path", "line_no", *BAR_COLUMNS)


def scan_labelled_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the labelled ``.csv`` files into one typed table, with their labels as arrays."""
    folder = unpack_table_to_folder(spark, data_dir, "labelled_files")
    return import_labelled_folder(spark, folder, new_scratch_path(spark, "import"))


def label_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every bar file, write the labelled files and read them back."""
    folder = unpack_table_to_folder(spark, data_dir, "symbol_files")
    return _read_labelled(
        spark, label_folder(spark, folder, new_scratch_path(spark, "labelled"))
    )


def sink_labelled_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the labelled history as one labelled file per symbol, and read the files back."""
    bars = tagged_bars(spark, data_dir).withColumn("file_path", history_file_name())
    return _read_labelled(
        spark, write_labelled_files(bars, new_scratch_path(spark, "export"))
    ).drop("file_path")


def trim_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and trimmed header fields of every successful download."""
    downloads = read_table(spark, data_dir, "daily_downloads").filter(
        "http_status = 200"
    )
    return header_columns(downloads.select("download_id", "file_text")).drop(
        "column_name"
    )


def normalize_header_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header fields of every bar file with the lowercase names used for column matching."""
    return header_columns(read_table(spark, data_dir, "symbol_files")).drop("stripped")


def _read_labelled(spark: SparkSession, folder: str) -> DataFrame:
    lines = valid_lines(scan_folder(spark, folder, LABELLED_FILE))
    return lines.selectExpr("file_path", *BAR_COLUMNS, "patterns AS patterns_json")
