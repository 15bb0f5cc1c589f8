"""Parse raw text cells. Malformed input returns null instead of raising an error."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.schemas import PRICE_TYPE

# The characters with Unicode's White_Space property.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)
_POSITIVE_PRICE = r"(?=[0.]*+[1-9])\d{1,14}+(?:\.\d{1,4}+)?+"
_COUNT = r"\d{1,18}+"
_VISIBLE_ASCII = "[!-~]++"


def trim_to_null(cell: Column | str) -> Column:
    """Trim leading and trailing whitespace, returning null if the result is empty."""
    return F.coalesce(
        full_match_or_null(F.trim(cell), _VISIBLE_ASCII),
        F.nullif(_trim_unicode_whitespace(cell), F.lit("")),
    )


def validate_cell(cell: Column | str, pattern: str) -> Column:
    """Return the trimmed cell if it fully matches the regex, otherwise null. The regex must not allow whitespace."""
    return F.coalesce(
        full_match_or_null(F.trim(cell), pattern),
        full_match_or_null(_trim_unicode_whitespace(cell), pattern),
    )


def full_match_or_null(text: Column, pattern: str) -> Column:
    """Return the text if it fully matches the regex, otherwise null."""
    return F.when(F.regexp_like(text, F.lit(rf"\A{pattern}\z")), text)


def _trim_unicode_whitespace(cell: Column | str) -> Column:
    """Trim Unicode whitespace. Several times slower than trimming plain spaces, so used only as a fallback."""
    return F.btrim(cell, F.lit(WHITE_SPACE))


def lower_case(text: Column | str) -> Column:
    """Lowercase the text. An ASCII fast path avoids the seconds Spark takes to load its Unicode tables."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(
        is_ascii, F.translate(text, ascii_uppercase, ascii_lowercase)
    ).otherwise(F.lower(text))


def parse_price(cell: Column | str) -> Column:
    """Parse a positive decimal with up to 14 integer digits and 4 decimal places."""
    return validate_cell(cell, _POSITIVE_PRICE).try_cast(PRICE_TYPE)


def parse_count(cell: Column | str) -> Column:
    """Parse an unsigned integer with up to 18 digits."""
    return validate_cell(cell, _COUNT).try_cast("bigint")


def format_price(price: Column) -> Column:
    """Format a price without trailing zeros, keeping at least one decimal place: 100.0, 99.25."""
    return F.regexp_replace(price.cast("string"), r"0{1,3}\z", "")
