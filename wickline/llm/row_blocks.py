"""A tall-and-skinny MLlib ``BlockMatrix`` built from a table of vectors, with the two products needed for whitening.

MLlib assigns each task a rectangular range of output blocks and loads all their inputs into memory. By default it
would compute a scatter matrix in a single task, and a tall projection in very few. To increase parallelism, the first
product is split along its inner dimension, and the second arranges the blocks in a square grid.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from wickline.llm.batches import as_lists, as_matrix
from wickline.operators.rows import derive
from wickline.workspace import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

ROWS_PER_BLOCK = 1024
_ENTRIES_PER_TASK = 1 << 22


class RowBlocks:
    """Indexed blocks holding each row's ``vector`` minus ``centre``, along with its passthrough struct ``rest``.

    Rows are packed without a shuffle. Short blocks are zero-padded and unused indices represent zero blocks,
    neither of which affects a product. Vectors are truncated or zero-padded to the length of ``centre``.
    """

    def __init__(
        self, df: DataFrame, centre: np.ndarray, rows_per_block: int = ROWS_PER_BLOCK
    ):
        schema = (
            StructType()
            .add("rests", ArrayType(df.schema["rest"].dataType))
            .add("entries", "binary")
        )
        vectors = df.select(
            "rest",
            F.slice("vector", 1, len(centre)).cast("array<double>").alias("vector"),
        )
        packed = vectors.mapInArrow(
            partial(_pack_blocks, centre=centre, rows_per_block=rows_per_block), schema
        )
        checkpointed = checkpoint(
            derive(
                packed,
                task="spark_partition_id()",
                place="monotonically_increasing_id()",
            )
        )

        # The lower 33 bits of monotonically_increasing_id() hold the row index within the partition.
        local_index = f"place % {1 << 33}"
        stats = checkpointed.selectExpr(
            "max(task) + 1", f"max({local_index}) + 1", "max(size(rests))"
        ).first()
        n_partitions, blocks_per_partition, self.height = (
            value or 1 for value in stats
        )
        self.blocks = checkpointed.selectExpr(
            f"{local_index} * {n_partitions} + task AS block", "rests", "entries"
        )
        self.count = n_partitions * blocks_per_partition
        self.width = len(centre)
        min_tasks = min(self.count, df.sparkSession.sparkContext.defaultParallelism)
        self.tasks = max(
            math.ceil(self.count * self.height * self.width / _ENTRIES_PER_TASK),
            min_tasks,
        )

    def scatter(self) -> np.ndarray:
        """Compute the scatter matrix ``X.T @ X`` of the centred rows."""
        matrix = self._laid_out(stacks=1).persist(StorageLevel.MEMORY_AND_DISK)
        # Only the JVM multiply API accepts the number of inner-dimension splits (numMidDimSplits).
        java_matrix = matrix._java_matrix_wrapper._java_model
        try:
            product = BlockMatrix(
                java_matrix.transpose().multiply(java_matrix, self.tasks),
                self.width,
                self.width,
            )
            return product.toLocalMatrix().toArray()
        finally:
            java_matrix.blocks().unpersist(False)

    def times(self, factor: np.ndarray) -> DataFrame:
        """Multiply each centred vector by the small matrix ``factor``, returning ``rest`` and ``product`` per row."""
        spark = self.blocks.sparkSession
        stacks = math.isqrt(self.count)
        n_cols = factor.shape[1]
        diagonal_blocks = spark.sparkContext.range(stacks, numSlices=self.tasks).map(
            partial(_diagonal_block, factor)
        )
        diagonal_matrix = BlockMatrix(
            diagonal_blocks, self.width, n_cols, stacks * self.width, stacks * n_cols
        )
        products = (
            self._laid_out(stacks)
            .multiply(diagonal_matrix)
            .blocks.map(partial(_to_indexed_rows, stacks))
        )
        joined = self.blocks.drop("entries").join(
            products.toDF("block long, products array<array<double>>"), "block"
        )
        return joined.selectExpr(
            "inline(arrays_zip(rests, slice(products, 1, size(rests)))) AS (rest, product)"
        )

    def _laid_out(self, stacks: int) -> BlockMatrix:
        """Build a ``BlockMatrix`` with the blocks distributed round-robin across ``stacks`` block columns."""
        to_block = partial(_to_indexed_block, stacks, self.height, self.width)
        blocks = (
            self.blocks.select("block", "entries")
            .coalesce(self.tasks)
            .rdd.map(to_block)
        )
        n_rows = math.ceil(self.count / stacks) * self.height
        return BlockMatrix(blocks, self.height, self.width, n_rows, stacks * self.width)


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], centre: np.ndarray, rows_per_block: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), rows_per_block):
            rows = batch.slice(start, rows_per_block)
            centred = as_matrix(rows["vector"], len(centre)) - centre
            passthrough = as_lists(rows["rest"], np.array([len(rows)]))
            yield pa.record_batch(
                {"rests": passthrough, "entries": pa.array([centred.tobytes()])}
            )


def _to_dense_matrix(entries: np.ndarray) -> DenseMatrix:
    return DenseMatrix(*entries.shape, entries.ravel(order="F"))


def _to_indexed_block(
    stacks: int, height: int, width: int, row: Row
) -> tuple[tuple[int, int], DenseMatrix]:
    entries = np.frombuffer(row.entries).reshape(-1, width)
    return divmod(row.block, stacks), _to_dense_matrix(
        np.pad(entries, [(0, height - len(entries)), (0, 0)])
    )


def _diagonal_block(
    factor: np.ndarray, stack: int
) -> tuple[tuple[int, int], DenseMatrix]:
    return (stack, stack), _to_dense_matrix(factor)


def _to_indexed_rows(
    stacks: int, block: tuple[tuple[int, int], DenseMatrix]
) -> tuple[int, list[list[float]]]:
    (block_row, block_col), matrix = block
    return block_row * stacks + block_col, matrix.toArray().tolist()
