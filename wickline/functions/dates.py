"""Parse and format dates and the exchange's daily file names."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.functions.cells import validate_cell, full_match_or_null

FIRST_YEAR, LAST_YEAR = 1900, 2199
_YEAR = "(?:19|20|21)[0-9]{2}"
_NUMBER = "[0-9]{1,2}"

# Daily file names have the form <prefix><DDMMYYYY><suffix>.
DAILY_FILE_PREFIX = "sec_bhavdata_full_"
DAILY_FILE_SUFFIX = ".csv"


@dataclass(frozen=True)
class DateFormat:
    """A date format, defined by a validation regex (``shape``) and Spark patterns for parsing and formatting."""

    shape: str
    read_pattern: str
    write_pattern: str

    def parse(self, text: Column) -> Column:
        """Parse a date, returning null unless the entire string is a valid date in the years 1900 to 2199."""
        return F.try_to_date(full_match_or_null(text, self.shape), self.read_pattern)

    def parse_cell(self, cell: Column | str) -> Column:
        """Parse a date like ``parse``, but allow surrounding whitespace."""
        return F.try_to_date(validate_cell(cell, self.shape), self.read_pattern)

    def format(self, date: Column | str) -> Column:
        """Format a date as a zero-padded string."""
        return F.date_format(date, self.write_pattern)


DIGITS = DateFormat(f"[0-9]{{4}}{_YEAR}", "ddMMyyyy", "ddMMyyyy")
EXCHANGE = DateFormat(f"{_NUMBER}-[A-Za-z]{{3}}-{_YEAR}", "d-MMM-yyyy", "dd-MMM-yyyy")
DAY_FIRST = DateFormat(f"{_NUMBER}-{_NUMBER}-{_YEAR}", "d-M-yyyy", "dd-MM-yyyy")
ISO = DateFormat(f"{_YEAR}-{_NUMBER}-{_NUMBER}", "yyyy-M-d", "yyyy-MM-dd")
COMPACT = DateFormat(f"{_YEAR}[0-9]{{4}}", "yyyyMMdd", "yyyyMMdd")


def is_weekend(date: Column | str) -> Column:
    """Return true for Saturday and Sunday, and false for other days or a null date."""
    return F.coalesce(F.weekday(date) >= 5, F.lit(False))


def next_day_text(text: Column) -> Column:
    """Add one day to a DDMMYYYY string, keeping the format. Return null for an invalid date."""
    return DIGITS.format(F.date_add(DIGITS.parse(text), 1))


def date_range(start: Column, end: Column) -> Column:
    """Return all dates from ``start`` to ``end`` inclusive, or null if the range is reversed."""
    return F.when(start <= end, F.sequence(start, end))


def daily_file_name(date: Column | str) -> Column:
    """Build the exchange's daily file name for a date."""
    return F.concat(
        F.lit(DAILY_FILE_PREFIX), DIGITS.format(date), F.lit(DAILY_FILE_SUFFIX)
    )


def daily_file_date(file_name: Column | str) -> Column:
    """Extract the date from a daily file name, returning null for any other name."""
    pattern = rf"\A\Q{DAILY_FILE_PREFIX}\E([0-9]{{8}})\Q{DAILY_FILE_SUFFIX}\E\z"
    return DIGITS.parse(F.regexp_extract(file_name, pattern, 1))


def report_periods(date: Column | str) -> Column:
    """Return the three reporting periods that contain a date: YYYY-MM, YYYY and ``all``."""
    return F.array(
        F.date_format(date, "yyyy-MM"), F.date_format(date, "yyyy"), F.lit("all")
    )
