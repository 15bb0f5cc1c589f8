"""Readers for the market tables, stored as ``<name>.parquet`` in a single data directory."""

from pyspark.sql import DataFrame, SparkSession

from wickline.schemas import TABLE_SCHEMAS, to_ddl
from wickline.sources.storage import Storage

# Spark's minimum input split size.
_MIN_SPLIT_BYTES = 4 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        table_path(data_dir, name)
    )


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, for validation jobs."""
    return spark.read.parquet(table_path(data_dir, name))


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of raw text, which is far more expensive to parse than to scan.

    A single small compressed file would leave most cores idle, so it is repartitioned first. Larger
    tables already have enough splits and are not shuffled.
    """
    df = read_table(spark, data_dir, name)
    path = table_path(data_dir, name)
    storage = Storage(spark)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        storage.is_file(path)
        and storage.size(path) < parallelism * _MIN_SPLIT_BYTES // 4
    ):
        return df.repartition(parallelism, next(iter(TABLE_SCHEMAS[name])))
    return df
