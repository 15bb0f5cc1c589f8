"""Landing zones for incoming files, with the sources and sinks that streaming jobs use to consume them.

Append-only jobs use Spark's Parquet sink, which writes each micro-batch exactly once. Jobs that update a table use
the batch ID as the idempotency token for every write. Spark retries an interrupted batch with the same ID, so writes
that were already committed are skipped.
"""

import math
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from wickline.schemas import TABLE_SCHEMAS, to_ddl
from wickline.sources.folders import list_files
from wickline.sources.storage import Storage
from wickline.sources.tables import read_table, table_path

_SMALLEST_REPLAY_FILE = 256 << 10
_LARGEST_REPLAY_FILE = 128 << 20


@dataclass(frozen=True)
class LandingZone:
    """A directory of incoming files, with rate limit and trigger settings.

    Without an ``interval`` such as ``"1 minute"``, a job processes all available files and then stops.
    """

    folder: str
    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Stream incoming Parquet files using the declared schema of ``table``."""
        return self._reader(spark, to_ddl(TABLE_SCHEMAS[table])).parquet(self.folder)

    def read_names(self, spark: SparkSession) -> DataFrame:
        """Stream the ``file_path`` and ``modified_at`` of incoming files recursively, without opening them."""
        reader = self._reader(
            spark,
            "path string, modificationTime timestamp, length bigint, content binary",
        )
        files = reader.load(self.folder, format="binaryFile", recursiveFileLookup=True)
        relative_path_sql = (
            f"substr(path, {len(Storage(spark).qualify(self.folder)) + 2}) AS file_path"
        )
        return files.selectExpr(relative_path_sql, "modificationTime AS modified_at")

    def passed_over(self, spark: SparkSession) -> DataFrame:
        """List the files that Spark's file source silently skips: empty, hidden or still being copied."""
        return list_files(spark, self.folder).filter(
            "size = 0 OR file_path RLIKE '(^|/)[._]|[.]_COPYING_$'"
        )

    def _reader(self, spark: SparkSession, schema: str) -> DataStreamReader:
        # By default, Spark ignores files more than a week older than the newest file.
        reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
        return (
            reader.option("maxFilesPerTrigger", self.files_per_batch)
            if self.files_per_batch
            else reader
        )

    def start(
        self,
        stream_df: DataFrame,
        output: str,
        process_batch: Callable[[DataFrame, str], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Pass each batch and its idempotency token to ``process_batch``, checkpointing to ``output/checkpoint``."""
        writer = self._writer(stream_df, output).outputMode(mode)
        return writer.foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, f"batch-{batch_id}")
        ).start()

    def append(
        self, stream_df: DataFrame, output: str, table: str, *partition_columns: str
    ) -> StreamingQuery:
        """Append each batch to the Parquet sink at ``output/table``, checkpointing to ``output/checkpoint``."""
        return (
            self._writer(stream_df, output)
            .partitionBy(*partition_columns)
            .start(f"{output}/{table}", "parquet")
        )

    def _writer(self, stream_df: DataFrame, output: str) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return stream_df.writeStream.option(
            "checkpointLocation", f"{output}/checkpoint"
        ).trigger(**trigger)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    folder: str,
    order_by: list[str],
    batches: int,
) -> LandingZone:
    """Write a stored table to a landing zone for replay as micro-batches ordered by ``order_by``.

    This lets a job backfill its tables with the same code that handles incremental updates.
    """
    storage = Storage(spark)
    batch_bytes = storage.size(table_path(data_dir, table)) / batches
    parallelism = min(
        batch_bytes / _SMALLEST_REPLAY_FILE, spark.sparkContext.defaultParallelism
    )
    files_per_batch = math.ceil(max(batch_bytes / _LARGEST_REPLAY_FILE, parallelism, 1))
    read_table(spark, data_dir, table).repartitionByRange(
        batches * files_per_batch, *order_by
    ).write.parquet(folder)

    # The file source orders by modification time, so align the timestamps with the range-ordered file names.
    file_names = [name for name in storage.children(folder) if name.startswith("part-")]
    start_epoch_seconds = int(time.time()) - len(file_names)
    for epoch_seconds, name in enumerate(file_names, start_epoch_seconds):
        storage.set_modified(f"{folder}/{name}", epoch_seconds * 1000)
    return LandingZone(folder, files_per_batch)
