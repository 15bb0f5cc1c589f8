"""Small test corpora. All words, addresses and numbers are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Edge-case (doc_id, text) rows: null or blank text, a duplicate row, a duplicate id, a null id and unusual characters.
ODD_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "Said Twice"),
    (9004, "Said Twice"),
    (9005, "one text of this id"),
    (9005, "and Another text of it"),
    (None, "a text without an id"),
    (-7, "\ufeffÄÖÜ İstanbul\u00a0no break \x00 \x1c 😀 漢字 e\u0301"),
]


def prose(seed: int, n_words: int, n_distinct: int = 2000) -> str:
    """Generate random text with a long-tailed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(n_distinct ** rng.random())}x" for _ in range(n_words))


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any columns in the ``extra_schema`` DDL string."""
    return spark.createDataFrame(
        list(rows), ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns with the given names to test for column name collisions."""
    return df.withColumns(
        {name: F.create_map(F.lit("in"), F.lit("the way")) for name in names}
    )


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
