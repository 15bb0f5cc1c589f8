"""Generic DataFrame helpers shared by the other operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def derive(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns using SQL expressions over the existing columns."""
    columns = {name: f"`{name}`" for name in df.columns}
    aliased_exprs = {
        name: f"{expression} AS `{name}`" for name, expression in expressions.items()
    }
    if columns.keys().isdisjoint(aliased_exprs):
        return df.selectExpr("*", *aliased_exprs.values())
    return df.selectExpr(*(columns | aliased_exprs).values())


def aggregate(df: DataFrame, key: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by ``key`` and compute the given SQL aggregate expressions."""
    return df.groupBy(*key).agg(
        *(
            F.expr(f"{expression} AS `{name}`")
            for name, expression in aggregates.items()
        )
    )


def first_per_key(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest value of the SQL expression ``order_by``.

    Tied rows must be exact duplicates. This is an aggregation, so each task deduplicates its own rows
    before the shuffle, which makes it safe for skewed keys.
    """
    return _deduplicate_by_key(df, key, order_by, "min_by")


def last_per_key(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by`` value; see ``first_per_key``."""
    return _deduplicate_by_key(df, key, order_by, "max_by")


def _deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order_by: str, agg_func: str
) -> DataFrame:
    agg_exprs = {
        name: f"{agg_func}(`{name}`, {order_by})"
        for name in df.columns
        if name not in key
    }
    return aggregate(df, key, **agg_exprs)


def with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that downstream filters and joins can reference without re-evaluating its expression.

    Spark pushes a predicate below a projection by inlining the projection's expressions, which would
    parse every field several times. It does not push a predicate below the generator of its column.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def content_digest(df: DataFrame) -> str:
    """Return a checksum of the DataFrame's contents, independent of row order and partitioning."""
    null_flags = (F.isnull(df[f"`{name}`"]) for name in df.columns)
    hash_sum = F.sum(F.xxhash64("*", *null_flags).cast("decimal(19,0)"))
    return df.agg(F.md5(F.concat_ws("/", F.count("*"), hash_sum))).first()[0]
