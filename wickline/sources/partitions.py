"""Parquet tables partitioned by month or day and updated by rewriting whole partitions.

This works like Spark's dynamic partition overwrite, but is atomic and deletes nothing. Rewritten partitions go to a
new output version, whose manifest also records the locations of unchanged partitions. Readers pass those directories
to Spark for partition discovery and pruning, so they never see superseded rows.
"""

import json
from collections.abc import Callable, Collection, Sequence
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.operators.rows import derive
from wickline.sources.outputs import (
    PARTITIONS,
    NO_SUCCESS_MARKER_OPTIONS,
    VERSION_PARTITION_COLUMN,
    VersionedOutput,
    Version,
)
from wickline.workspace import run_concurrently

_MANIFEST_FILE = "_contents.json"
_CHANGES = "changes"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


class DatePartition(NamedTuple):
    """A date partition column and the SQL expression that computes its value."""

    column: str
    start: str

    def of(self, df: DataFrame) -> list[str | None]:
        """Collect the distinct partition values of ``df``. They are calendar periods, so the result stays small."""
        return [
            row[0]
            for row in df.selectExpr(f"string({self.start})").distinct().collect()
        ]

    def among(self, periods: Collection[str | None]) -> Column:
        """Build a partition-pruning predicate that matches only the given periods."""
        in_periods = F.col(self.column).isin(
            [F.lit(period).cast("date") for period in periods if period]
        )
        return in_periods | F.isnull(self.column) if None in periods else in_periods


MONTH_PARTITION = DatePartition("month", "trunc(trade_date, 'month')")


def appended(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Union the stored rows with the changes, keeping only the stored columns."""
    return stored.union(changes.select(*stored.columns))


def upsert_by(key_columns: Sequence[str]) -> MergeFunction:
    """Return a merge function that upserts the changes into the stored rows on ``key_columns``."""
    return lambda stored, changes: appended(
        stored.join(changes, list(key_columns), "left_anti")[stored.columns], changes
    )


class Partitioned(VersionedOutput):
    """A versioned table with one partition per period.

    ``also`` is a pre-commit hook, called with the table, the added or changed rows, and the pending version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: DatePartition = MONTH_PARTITION,
        also: Callable[
            ["Partitioned", DataFrame, Version], None
        ] = lambda _table, _changes, _version: None,
    ):
        super().__init__(spark, path)
        self.by, self._also = partition_by, also
        # Spark lists partitions on every open, so cache the versions a load reads before and after its write.
        self._opened = lru_cache(maxsize=2)(self._open)

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the table as of ``version`` (the latest by default), including the partition column."""
        return self._opened(version or self.current()).drop(VERSION_PARTITION_COLUMN)

    def read_periods(self, periods: Collection[str | None]) -> DataFrame:
        """Read the current rows for the given periods, without the partition column."""
        return self.read().filter(self.by.among(periods)).drop(self.by.column)

    def changes(self, version: Version) -> DataFrame:
        """Read the changes passed to the update that created ``version``, with all their columns."""
        return self.spark.read.schema(self._contents(version)["changes"]).parquet(
            f"{version.folder}/{_CHANGES}"
        )

    def create(self, df: DataFrame) -> Version:
        """Create or replace the table with ``df``."""
        with self.writing(PARTITIONS) as version:
            self._fill(version, df, {})
            self._also(self, self.read(version), version)
        return version

    def update(
        self,
        changes: DataFrame,
        merge_fn: MergeFunction = appended,
        token: str | None = None,
    ) -> Version:
        """Rewrite the partitions affected by ``changes`` with the result of ``merge_fn(stored, changes)``.

        No other partition is read or written. The changes are saved with the version for reporting and auditing.
        """
        if committed_version := self.find(token):
            return committed_version
        with self.writing(PARTITIONS, token) as version:
            changes.write.parquet(f"{version.folder}/{_CHANGES}")
            changes = self.spark.read.schema(changes.schema).parquet(
                f"{version.folder}/{_CHANGES}"
            )
            stored, partition_versions = changes.limit(0), {}
            if self.exists():
                periods, partition_versions = (
                    self.by.of(changes),
                    self._contents(self.current())["homes"],
                )
                stored = self.read_periods(periods)
                for period in periods:
                    partition_versions.pop(
                        f"{self.by.column}={period or _NULL_PARTITION}", None
                    )
            run_concurrently(
                self.spark,
                lambda: self._fill(
                    version,
                    merge_fn(stored, changes),
                    partition_versions,
                    changes=changes.schema.toDDL(),
                ),
                lambda: self._also(self, changes, version),
            )
        return version

    def live_folders(self) -> list[str]:
        """List the directories of the latest version and of earlier versions that its manifest references."""
        latest = self.current()
        return [
            f"{self.path}/{name}"
            for name in sorted({latest.name, *self._contents(latest)["homes"].values()})
        ]

    def _fill(
        self,
        version: Version,
        df: DataFrame,
        unchanged_partitions: dict[str, str],
        **metadata: str,
    ) -> None:
        column = self.by.column
        output_df = derive(df, **{column: self.by.start})
        output_df.hint("rebalance", column).write.options(
            **NO_SUCCESS_MARKER_OPTIONS
        ).partitionBy(column).parquet(version.folder, "append")
        written_partitions = {
            name: version.name
            for name in self._storage.children(version.folder)
            if name.startswith(f"{column}=")
        }
        manifest = {
            "columns": output_df.schema.toDDL(),
            "homes": unchanged_partitions | written_partitions,
            **metadata,
        }
        self._storage.write_text(
            f"{version.folder}/{_MANIFEST_FILE}", json.dumps(manifest, indent=1)
        )

    def _contents(self, version: Version) -> dict:
        return json.loads(self._storage.read_text(f"{version.folder}/{_MANIFEST_FILE}"))

    def _open(self, version: Version) -> DataFrame:
        manifest = self._contents(version)
        partition_paths = (
            f"{self.path}/{version_name}/{partition}"
            for partition, version_name in manifest["homes"].items()
        )
        return (
            self.spark.read.schema(manifest["columns"])
            .option("basePath", self.path)
            .parquet(*partition_paths)
        )


def open_output(spark: SparkSession, path: str) -> VersionedOutput:
    """Open the output at ``path``, as a ``Partitioned`` table if its latest version is a partitioned write."""
    output = VersionedOutput(spark, path)
    return (
        Partitioned(spark, path)
        if output.exists() and output.current().kind == PARTITIONS
        else output
    )


def open_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of a versioned table, falling back to plain Parquet for unversioned paths."""
    output = open_output(spark, path)
    if isinstance(output, Partitioned):
        return output.read()
    if not output.is_versioned():
        return spark.read.parquet(path)
    return spark.read.schema(
        spark.read.parquet(output.current_folder()).schema
    ).parquet(*output.live_folders())
