"""PCA whitening of embeddings, so that distances are not dominated by a few directions.

Centred rows form a distributed block matrix X, and X^T X gives the scatter matrix. Only this d x d matrix, where d
is the vector dimension, is collected to the driver for eigendecomposition. A second distributed multiplication, by
the whitening matrix, projects the rows.

Inputs need a numeric ``vector`` column. Rows where it is null or contains a null or non-finite element are dropped.
Short vectors are zero-padded.
"""

import json
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from wickline.llm.columns import is_finite, restore_columns, stash_columns
from wickline.llm.row_blocks import ROWS_PER_BLOCK, RowBlocks
from wickline.workspace import checkpoint

# Variances below this fraction of the largest are indistinguishable from rounding error.
_MIN_VARIANCE = 1e-11


class Moments(NamedTuple):
    """The count, per-dimension ``sums`` (exact for integers) and covariance of a set of vectors."""

    count: int
    sums: list[int] | list[float]
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        """The mean vector."""
        return np.array([total / self.count for total in self.sums])

    def deviation(self, vector: Column | str) -> Column:
        """Return an integer vector's exact squared distance from the mean times count^2, or null on long overflow."""

        def squared_diff(element: Column, mean: Column) -> Column:
            quotient_diff = F.try_subtract(
                F.coalesce(element, F.lit(0)), F.coalesce(mean[0], F.lit(0))
            )
            diff = F.try_subtract(
                F.try_multiply(quotient_diff, F.lit(self.count)),
                F.coalesce(mean[1], F.lit(0)),
            )
            return F.try_multiply(diff, diff)

        # A sum can overflow a long, but its quotient and remainder after division by the count cannot.
        means = F.from_json(
            F.lit(json.dumps([divmod(total, self.count) for total in self.sums])),
            "array<array<long>>",
        )
        return F.aggregate(
            F.zip_with(vector, means, squared_diff), F.lit(0).cast("long"), F.try_add
        )


class Whitening(NamedTuple):
    """The fitted ``moments`` and top principal ``components``, as unit column vectors in descending variance order."""

    moments: Moments
    components: np.ndarray
    variances: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)


def distinct_vectors(df: DataFrame) -> DataFrame:
    """Deduplicate the valid vectors so that duplicates do not bias the fit."""
    return checkpoint(df.select("vector").filter(is_finite("vector")).distinct())


def measure(df: DataFrame, rows_per_block: int = ROWS_PER_BLOCK) -> Moments:
    """Compute the moments, including duplicates. Covariance centres the vectors before multiplying and divides by n."""
    vectors = df.select("vector").filter(is_finite("vector"))
    is_integral = isinstance(
        vectors.schema["vector"].dataType.elementType, IntegralType
    )
    # Prepend a 1 so that the first sum is the row count.
    elements = vectors.select(
        F.posexplode(F.array_prepend("vector", 1)).alias("place", "entry")
    )
    totals = elements.groupBy("place").agg(
        F.sum(F.col("entry").cast("decimal(28,0)" if is_integral else "double"))
    )
    count, *sums = [
        (int if is_integral else float)(total) for _, total in sorted(totals.collect())
    ] or [0]
    moments = Moments(int(count), sums, np.zeros((0, 0)))
    if not sums:
        return moments
    centred = RowBlocks(
        vectors.withColumn("rest", F.struct(F.lit(0))), moments.mean, rows_per_block
    )
    return moments._replace(covariance=centred.scatter() / count)


def fit_whitening(
    df: DataFrame, n_components: int | None = None, rows_per_block: int = ROWS_PER_BLOCK
) -> Whitening:
    """Fit a whitening transform with the top ``n_components`` principal components, or all of them by default.

    Zero-variance directions cannot be whitened and are dropped, so empty or constant input has no components.
    Signs are chosen to make each component's largest-magnitude element positive. Components with equal variance
    form an arbitrary basis of their eigenspace.
    """
    moments = measure(df, rows_per_block)
    variances, eigenvectors = np.linalg.eigh(moments.covariance)
    top_indices = np.flatnonzero(variances > _MIN_VARIANCE * variances.max(initial=0))[
        ::-1
    ][:n_components]
    signs = [
        np.sign(max(eigenvector, key=abs))
        for eigenvector in eigenvectors.T[top_indices]
    ]
    return Whitening(
        moments, eigenvectors[:, top_indices] * signs, variances[top_indices]
    )


def whiten(
    df: DataFrame, whitening: Whitening, rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Return the valid rows, including duplicates, with each ``vector`` replaced by its whitened coordinates.

    Other columns are preserved regardless of their names. Empty input produces empty output.
    """
    valid_df = df.filter(is_finite("vector"))
    if not len(whitening.variances) or valid_df.isEmpty():
        return valid_df.withColumn("vector", F.array().cast("array<double>"))
    stashed = stash_columns(valid_df, "vector")
    column_aliases = zip(valid_df.columns, stashed.columns[1:])
    passthrough = F.struct(
        *(
            F.lit(0).alias(alias) if name == "vector" else alias
            for name, alias in column_aliases
        )
    )
    blocks = RowBlocks(
        stashed.select("vector", passthrough.alias("rest")),
        whitening.moments.mean,
        rows_per_block,
    )
    projected = blocks.times(whitening.components / np.sqrt(whitening.variances))
    return restore_columns(
        projected.select("rest.*", "product"), valid_df, vector=F.col("product")
    )


def identity_error(
    df: DataFrame, whitening: Whitening, rows_per_block: int = ROWS_PER_BLOCK
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity matrix.

    This measures rounding error on the training data and embedding drift on new data. It is 0 without components.
    """
    covariance = measure(
        whiten(df.select("vector"), whitening, rows_per_block), rows_per_block
    ).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
