"""Shared input readers for the queries."""

from pyspark.sql import DataFrame, SparkSession

from wickline.operators.bars import clean_labelled_bars, clean_bars
from wickline.sources.folders import unpack_files
from wickline.sources.tables import read_table, read_text_table
from wickline.workspace import new_scratch_path

# Date range loaded by the ingest queries, in DDMMYYYY format. The end date is exclusive.
INGEST_START, INGEST_END = "01012024", "05042025"


def read_raw_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of the daily exchange files as unparsed strings."""
    return read_text_table(spark, data_dir, "daily_quotes")


def read_history_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored history, deduplicated by symbol and date."""
    return clean_bars(read_table(spark, data_dir, "bar_history"))


def tagged_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled history, deduplicated by symbol and date, with the stored pattern names in ``patterns``."""
    return clean_labelled_bars(read_table(spark, data_dir, "tagged_bars"))


def unpack_table_to_folder(spark: SparkSession, data_dir: str, table: str) -> str:
    """Unpack a table of file contents into a scratch directory for file-based jobs and return its path."""
    return unpack_files(
        read_table(spark, data_dir, table), new_scratch_path(spark, table)
    )
