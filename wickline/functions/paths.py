"""Column expressions for parsing and sanitizing file names."""

from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.functions.cells import lower_case

CSV_EXTENSION = ".csv"

# Leaves room for a digest and an extension within the 255 bytes that file systems allow.
_MAX_SAFE_NAME_LENGTH = 200
_UNSAFE_CHAR_PATTERN = r"\A[._]|[^A-Za-z0-9 &+,.=@_()-]"
# Java matches a regex character class several times faster when it lists characters instead of ranges.
_SAFE_NAME_PATTERN = (
    rf"\A(?![._])[{ascii_letters}{digits} &+,.=@_()-]{{1,{_MAX_SAFE_NAME_LENGTH}}}+\z"
)


def base_name(path: Column | str) -> Column:
    """Return the part of a path after its last slash."""
    return F.substring_index(path, "/", -1)


def file_stem(path: Column | str) -> Column:
    """Return the base name without its last extension. Leading dots are not extension separators."""
    return F.regexp_replace(base_name(path), r"(?s)\A(\.*+.+)\.[^.]*\z", "$1")


def has_csv_extension(path: Column) -> Column:
    """Return true if the path ends in ``.csv`` (case-sensitive)."""
    return path.endswith(CSV_EXTENSION)


def safe_file_name(name: Column) -> Column:
    """Sanitize a data value for use as a file name, keeping distinct values distinct.

    Safe names, including those with ``&`` or ``-``, are unchanged. Names that would allow path traversal,
    be hidden or be too long are sanitized and suffixed with ``~`` and an MD5 digest of the original.
    """
    sanitized = F.substring(
        F.regexp_replace(name, _UNSAFE_CHAR_PATTERN, "-"), 1, _MAX_SAFE_NAME_LENGTH
    )
    return F.when(name.rlike(_SAFE_NAME_PATTERN), name).otherwise(
        F.concat(sanitized, F.lit("~"), F.md5(name))
    )


def safe_image_name(name: Column | str) -> Column:
    """Sanitize a PNG file name with ``safe_file_name``, preserving its extension."""
    return F.concat(
        safe_file_name(F.regexp_replace(name, r"\.png\z", "")), F.lit(".png")
    )


def history_file_name() -> Column:
    """Build the CSV file name for the row's ``symbol``. Symbols that differ only in case share a file."""
    return F.concat(safe_file_name(lower_case("symbol")), F.lit(".csv"))
