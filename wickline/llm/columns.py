"""Column expressions shared by the document operators."""

import math
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def find_all(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of a regex, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often the body or its nested lambdas reference it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def is_finite(vector: Column | str) -> Column:
    """Return true if the vector has no null, infinite or NaN elements."""
    return F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)


def held_out(n_folds: int) -> Column:
    """Return true for documents in the one held-out fold of ``n_folds``. Null IDs are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == 0, F.lit(True)
    )


def row_key() -> Column:
    """Build a compact key shared only by identical rows, so that operators can avoid shuffling the text.

    Keys sort by ``doc_id`` (nulls last), then by a hash of the text.
    """
    return F.struct(
        F.isnull("doc_id").alias("lacks_id"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        F.xxhash64(F.struct("*").cast("string")).alias("row_hash"),
    ).alias("key")


def stash_columns(docs: DataFrame, *working_cols: Column | str) -> DataFrame:
    """Select ``working_cols`` plus all original columns, aliased by position to avoid name collisions."""
    return docs.select(
        *working_cols,
        *(
            _quoted_column(name).alias(f"aside_{i}")
            for i, name in enumerate(docs.columns)
        ),
    )


def restore_columns(df: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """Restore the ``docs`` columns saved by ``stash_columns``, replacing or adding those in ``changed``."""
    columns = {
        name: F.col(f"aside_{i}") for i, name in enumerate(docs.columns)
    } | changed
    return df.select(*(column.alias(name) for name, column in columns.items()))


def _quoted_column(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")
