"""Distributed row numbering for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.workspace import checkpoint


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 0-based row number within each group, without the single task per group that ``row_number`` requires.

    Range partitioning distributes a large group across tasks in proportion to its size. ``keys``
    must not be null, and ``order_by`` must be unique within a group.
    """
    ordered = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    return number_presorted_rows(ordered, keys, F.spark_partition_id(), output_col)


def number_presorted_rows(
    df: DataFrame, keys: Sequence[str], run_id: Column, output_col: str
) -> DataFrame:
    """Number rows that are already in contiguous sorted runs, ordering the runs by ``run_id``.

    Offsets are computed from the run lengths alone. Physical row positions are checkpointed first, so
    recomputation after an executor failure cannot make the lengths inconsistent with the rows.
    """
    indexed = checkpoint(
        df.withColumns({"_run": run_id, "_place": F.monotonically_increasing_id()})
    )
    runs = indexed.groupBy(*keys, "_run").agg(
        F.count("*").alias("length"), F.min("_place").alias("start")
    )
    rows_before = F.sum("length").over(
        Window.partitionBy(*keys).orderBy("_run")
    ) - F.col("length")
    offsets = runs.select(*keys, "_run", (rows_before - F.col("start")).alias("_shift"))
    with_offsets = indexed.join(offsets, [*keys, "_run"])
    return with_offsets.select(*df.columns, F.expr("_place + _shift").alias(output_col))
