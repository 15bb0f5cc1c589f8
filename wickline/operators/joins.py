"""A lookup join that handles skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.operators.rows import derive

# Maximum number of rows to broadcast. Assumes narrow rows: a key and a few numeric columns.
BROADCAST_LIMIT = 100_000
_SALT_BUCKETS = 1024


def look_up(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    spread_by: str,
    broadcast_limit: int = BROADCAST_LIMIT,
) -> DataFrame:
    """Left join to a lookup table with one row per key. Both inputs are read twice and should be checkpointed.

    The lookup table is counted and broadcast if it is small. Otherwise ``rows`` is salted by a hash of the
    ``spread_by`` column, and each lookup row is replicated only to the salt buckets that its key uses.
    Spark's built-in skew join optimization is not enough, as it skips joins that read directly from an aggregation.
    """
    if table.count() <= broadcast_limit:
        return rows.join(F.broadcast(table), list(key), "left")
    salted_rows = derive(rows, _salt=f"pmod(hash({spread_by}), {_SALT_BUCKETS})")
    salted_table = salted_rows.select(*key, "_salt").distinct().join(table, list(key))
    return salted_rows.join(salted_table, [*key, "_salt"], "left").drop("_salt")
