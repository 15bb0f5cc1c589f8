"""Queries on the date ranges of ingest requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions import dates
from wickline.operators import calendar
from wickline.sources.tables import read_table, read_text_table


def calendar_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every calendar day in each requested range, including the start and end dates."""
    return calendar.calendar_days(read_text_table(spark, data_dir, "ingest_requests"))


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every weekday in each requested range, excluding the end date."""
    return calendar.trading_days(read_table(spark, data_dir, "ingest_requests"))


def daily_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected file for each requested trading day and whether it has landed."""
    requests = read_text_table(spark, data_dir, "ingest_requests")
    return calendar.file_manifest(requests, read_table(spark, data_dir, "daily_quotes"))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each user-entered date range and convert its start date to the other date formats."""
    return calendar.check_requests(read_table(spark, data_dir, "ingest_requests"))


def is_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each request starts or ends on a weekend. Unparseable dates yield false."""
    requests = calendar.parse_requests(read_table(spark, data_dir, "ingest_requests"))
    return requests.select(
        "request_id",
        dates.is_weekend("start_date").alias("starts_on_weekend"),
        dates.is_weekend("end_date").alias("ends_on_weekend"),
    )


def next_calendar_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day after each request's end date as DDMMYYYY. Use it as the exclusive end to load the end date too."""
    requests = read_table(spark, data_dir, "ingest_requests")
    return requests.select(
        "request_id",
        "end_text",
        dates.next_day_text(F.col("end_text")).alias("next_text"),
    )
