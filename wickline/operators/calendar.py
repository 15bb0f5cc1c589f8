"""Date ranges, trading days and the corresponding daily files."""

import re
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions import dates
from wickline.operators.rows import with_pushdown_barrier

ARCHIVE_URL = "https://archive.example/daily/"


@dataclass(frozen=True)
class DateRange:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive). A reversed range is empty."""

    start: date
    end: date

    @classmethod
    def parse(cls, start: str, end: str, inclusive: bool = False) -> "DateRange":
        """Parse a range from two DDMMYYYY strings. Set ``inclusive`` to include the end date."""
        return cls(_parse_day(start), _parse_day(end) + timedelta(days=inclusive))

    def days(self, spark: SparkSession, column_name: str) -> DataFrame:
        """Return one row per calendar day."""
        offsets = spark.range(max((self.end - self.start).days, 0), numPartitions=1)
        return offsets.select(
            F.date_add(F.lit(self.start), F.col("id").cast("int")).alias(column_name)
        )

    def has_day(self, day: Column) -> Column:
        """Check whether a date is in the range."""
        return (day >= self.start) & (day < self.end)

    def has_trading_file(self, file_name: Column) -> Column:
        """Check whether a file name matches the daily file of a weekday in the range."""
        day = dates.daily_file_date(file_name)
        return self.has_day(day) & ~dates.is_weekend(day)


def _parse_day(text: str) -> date:
    if (
        re.fullmatch("[0-9]{8}", text)
        and dates.FIRST_YEAR <= int(text[4:]) <= dates.LAST_YEAR
    ):
        return date(int(text[4:]), int(text[2:4]), int(text[:2]))
    raise ValueError(f"not a date of the form DDMMYYYY: {text!r}")


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add ``start_date`` and ``end_date``, each null unless its source string is exactly a DDMMYYYY date."""
    return requests.withColumns(
        {
            f"{bound}_date": dates.DIGITS.parse(F.col(f"{bound}_text"))
            for bound in ("start", "end")
        }
    )


def check_requests(requests: DataFrame) -> DataFrame:
    """Return each request's validation ``status``, plus its start date's next day, other formats and weekend flag."""
    status_sql = """
        CASE WHEN start_date IS NULL THEN 'bad_start' WHEN end_date IS NULL THEN 'bad_end'
             WHEN start_date > end_date THEN 'reversed' WHEN start_date = end_date THEN 'empty' ELSE 'ok' END
    """
    return parse_requests(requests).select(
        "request_id",
        "start_date",
        "end_date",
        F.expr(status_sql).alias("status"),
        dates.next_day_text(F.col("start_text")).alias("next_text"),
        dates.DAY_FIRST.format("start_date").alias("day_first"),
        dates.ISO.format("start_date").alias("iso"),
        dates.COMPACT.format("start_date").alias("compact"),
        dates.is_weekend("start_date").alias("is_weekend"),
    )


def calendar_days(requests: DataFrame) -> DataFrame:
    """Explode each request into one row per calendar day, including both the start and end dates."""
    days = dates.date_range(F.col("start_date"), F.col("end_date"))
    exploded = parse_requests(requests).select(
        "request_id", F.posexplode(days).alias("day_index", "calendar_date")
    )
    return exploded.select(
        "request_id",
        "calendar_date",
        "day_index",
        dates.DIGITS.format("calendar_date").alias("date_text"),
        dates.is_weekend("calendar_date").alias("is_weekend"),
    )


def trading_days(requests: DataFrame, inclusive: bool = False) -> DataFrame:
    """Return one row per request and weekday, including the end date if ``inclusive``. Holidays are not excluded."""
    days = dates.date_range(
        F.col("start_date"), F.date_sub("end_date", 0 if inclusive else 1)
    )
    exploded = parse_requests(requests).select(
        "request_id", F.explode(days).alias("trade_date")
    )
    return exploded.filter(~dates.is_weekend("trade_date"))


def file_manifest(
    requests: DataFrame, quotes: DataFrame, archive_url: str = ARCHIVE_URL
) -> DataFrame:
    """Return the file name, URL and ``landed`` flag for each requested trading day."""
    file_names = quotes.select("source_file").distinct()
    landed = with_pushdown_barrier(
        file_names, "trade_date", dates.daily_file_date("source_file")
    ).dropna()
    # Safe to broadcast: there is at most one file name per day over three centuries.
    days = trading_days(requests).join(F.broadcast(landed), "trade_date", "left")
    return days.withColumn("file_name", dates.daily_file_name("trade_date")).select(
        "request_id",
        "trade_date",
        "file_name",
        F.concat(F.lit(archive_url), "file_name").alias("url"),
        F.isnotnull("source_file").alias("landed"),
    )
