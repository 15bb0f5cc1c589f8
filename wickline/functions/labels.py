"""Filter arrays of pattern names and convert them to and from the JSON stored in files."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The patterns that get a detailed chart.
FEATURED_PATTERNS = (
    "Engulfing",
    "Hammer",
    "ShootingStar",
    "Doji",
    "InvertedHammer",
    "PiercingLine",
    "DarkCloudCover",
)

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_PLAIN_LIST = r'\A\[(?:"\w++"(?:, "\w++")*+)?\]\z'
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def names_from_json(text: Column) -> Column:
    """Return a JSON array's string elements in order, or an empty array if the input is not one strict JSON array."""
    fast_path_names = F.when(
        text.rlike(_PLAIN_LIST), F.regexp_extract_all(text, F.lit(r"(\w+)"))
    )
    return F.coalesce(
        fast_path_names, _parse_string_elements(text), F.array().cast("array<string>")
    )


def _parse_string_elements(text: Column) -> Column:
    """Extract string elements, working around ``from_json`` coercing 100 to "100" and ignoring trailing text.

    Each JSON string is prefixed with ``s`` to distinguish it from other elements after parsing. An
    unprefixed sentinel is then appended, which the parser reaches only if the input is exactly one value.
    """
    prefixed = F.regexp_replace(text, _JSON_STRING, '"s$1"')
    arrays = F.from_json(
        F.concat(F.lit("["), prefixed, F.lit(',["end"]]')),
        "array<array<string>>",
        _STRICT_JSON,
    )
    elements = F.when(F.get(F.get(arrays, 1), 0) == "end", F.get(arrays, 0))
    strings = F.filter(elements, lambda element: element.startswith("s"))
    return F.transform(strings, lambda element: F.substr(element, F.lit(2)))


def names_to_json(names: Column | str) -> Column:
    """Serialize an array of names as JSON, with one space after each separating comma."""
    return F.regexp_replace(F.to_json(names), rf"\G\[?{_JSON_STRING},", "$0 ")


def filter_names(
    names: Column | str, allowed: Sequence[str] = FEATURED_PATTERNS
) -> Column:
    """Filter an array to the allowed names, preserving order and duplicates."""
    return F.filter(names, lambda name: name.isin(*allowed))
