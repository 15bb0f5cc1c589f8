"""Queries that clean raw exchange rows, either end to end or step by step to trace where a row is dropped."""

from pyspark.sql import DataFrame, SparkSession

from wickline.functions import dates
from wickline.operators import cleaning
from wickline.plans.ingest import separate_quotes
from wickline.queries.inputs import read_raw_quotes
from wickline.schemas import BAR_COLUMNS, EXCHANGE_COLUMNS, PRICE_COLUMNS
from wickline.sources.tables import read_table
from wickline.workspace import new_scratch_path


def clean_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's valid equity rows as typed bars, including duplicates."""
    return cleaning.clean_quotes(read_raw_quotes(spark, data_dir)).select(
        "quote_id", *BAR_COLUMNS
    )


def scan_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into accepted and rejected rows, and return the rejected rows with their rejection reasons."""
    _, rejected = separate_quotes(
        read_raw_quotes(spark, data_dir), new_scratch_path(spark, "quarantine")
    )
    return rejected.select("quote_id", "source_file", "reason", "raw_value")


def trim_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim every field in the feed and convert blank values to null."""
    return cleaning.trim_strings(read_raw_quotes(spark, data_dir), EXCHANGE_COLUMNS)


def filter_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed rows in the equity series, including invalid ones."""
    return cleaning.filter_series(trim_strings(spark, data_dir))


def drop_unused_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the seven raw feed columns that bars do not use."""
    return cleaning.drop_unused_columns(read_table(spark, data_dir, "daily_quotes"))


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the raw feed columns to match the bar schema, leaving values unparsed."""
    return cleaning.rename_columns(drop_unused_columns(spark, data_dir))


def project_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's OHLC prices as numbers. Missing or unparseable values become null."""
    return cleaning.parse_prices(read_raw_quotes(spark, data_dir)).select(
        "quote_id", *PRICE_COLUMNS
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's trade date and the date in its source file name."""
    return read_raw_quotes(spark, data_dir).select(
        "quote_id",
        dates.EXCHANGE.parse_cell("date1").alias("trade_date"),
        dates.daily_file_date("source_file").alias("file_date"),
    )


def format_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored row's date in the formats used by bar files, labelled files and image names."""
    return read_table(spark, data_dir, "bar_history").select(
        "row_id",
        dates.DAY_FIRST.format("trade_date").alias("day_first"),
        dates.ISO.format("trade_date").alias("iso"),
        dates.COMPACT.format("trade_date").alias("compact"),
    )
