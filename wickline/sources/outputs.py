"""Versioned job outputs that are safe to read during a write and to retry after a failure.

Each write goes to a new subdirectory such as ``v000003-append-batch-2`` and is committed once its
``_SUCCESS`` marker exists. Nothing is deleted, so a failed run leaves the previous output intact. A write
may carry an idempotency token; repeating a token is a no-op, which gives exactly-once writes across restarts.
Each output supports only one writer at a time.
"""

import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wickline.sources.storage import Storage

_log = logging.getLogger(__name__)

FULL = "full"
APPEND = "append"
PARTITIONS = "partitions"
# Partitioned writes use ``version=...`` directory names so that Spark discovers them as an extra partition level.
VERSION_PARTITION_COLUMN = "version"
SUCCESS_MARKER = "_SUCCESS"
# For writers that produce only part of a version and therefore must not mark it as committed.
NO_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
_TOKEN_PATTERN = r"[A-Za-z0-9_.-]+"
_VERSION_FOLDER_PATTERN = re.compile(
    rf"(?:v|{VERSION_PARTITION_COLUMN}=)([0-9]+)-({FULL}|{APPEND}|{PARTITIONS})(?:-({_TOKEN_PATTERN}))?"
)


@dataclass(frozen=True)
class Version:
    """Metadata for a single write to an output."""

    number: int
    kind: str
    token: str | None
    folder: str

    @property
    def name(self) -> str:
        """The name of the version directory."""
        return self.folder.rpartition("/")[2]


class VersionedOutput:
    """A versioned directory for any content, such as a table, CSV files, images or a model."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._storage = Storage(spark)

    def _attempts(self) -> list[Version]:
        """List all write attempts, committed or not, newest first."""
        matches = filter(
            None,
            map(_VERSION_FOLDER_PATTERN.fullmatch, self._storage.children(self.path)),
        )
        attempts = [
            Version(int(match[1]), match[2], match[3], f"{self.path}/{match[0]}")
            for match in matches
        ]
        return sorted(attempts, key=lambda attempt: -attempt.number)

    def _is_complete(self, attempt: Version) -> bool:
        return self._storage.exists(f"{attempt.folder}/{SUCCESS_MARKER}")

    def find(self, token: str | None) -> Version | None:
        """Return the committed version with this idempotency token, if any."""
        attempts = (
            attempt for attempt in self._attempts() if token and attempt.token == token
        )
        return next(filter(self._is_complete, attempts), None)

    def is_versioned(self) -> bool:
        """Return whether the path contains any version, committed or not."""
        return bool(self._attempts())

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return any(map(self._is_complete, self._attempts()))

    def current(self, before: Version | None = None) -> Version:
        """Return the latest committed version, or the latest one older than ``before`` if given."""
        attempts = (
            attempt
            for attempt in self._attempts()
            if before is None or attempt.number < before.number
        )
        for version in filter(self._is_complete, attempts):
            return version
        raise FileNotFoundError(f"no complete output at {self.path}")

    def current_folder(self) -> str:
        """Return the directory of the latest committed version."""
        return self.current().folder

    def live_folders(self) -> list[str]:
        """List the directories readers use: the latest full version and all later commits, oldest first."""
        folders = []
        for version in filter(self._is_complete, self._attempts()):
            folders.append(version.folder)
            if version.kind == FULL:
                break
        return folders[::-1]

    def superseded_folders(self) -> list[str]:
        """List the directories that new readers no longer use, for a retention policy to delete.

        Deleting a directory also drops its idempotency token, so retain those of runs that may still be retried.
        """
        live_folders = set(self.live_folders())
        latest_number = self.current().number if self.exists() else 0
        return [
            attempt.folder
            for attempt in reversed(self._attempts())
            if attempt.number < latest_number and attempt.folder not in live_folders
        ]

    @contextmanager
    def writing(self, kind: str = FULL, token: str | None = None) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the ``with`` block succeeds."""
        if token is not None and not re.fullmatch(_TOKEN_PATTERN, token):
            raise ValueError(
                f"a token holds only letters, digits, '_', '.' and '-': {token!r}"
            )
        next_number = (
            max((attempt.number for attempt in self._attempts()), default=0) + 1
        )
        prefix = f"{VERSION_PARTITION_COLUMN}=" if kind == PARTITIONS else "v"
        folder_name = "-".join(
            filter(None, (f"{prefix}{next_number:06d}", kind, token))
        )
        version = Version(next_number, kind, token, f"{self.path}/{folder_name}")
        yield version
        self._storage.touch(f"{version.folder}/{SUCCESS_MARKER}")
        _log.info("wrote %s", version.folder)


def replace_table(df: DataFrame, path: str, token: str | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df``, as one plain Parquet directory, and read the written rows back."""
    return _write_table(df, path, FULL, token)


def append_to_table(df: DataFrame, path: str, token: str | None = None) -> DataFrame:
    """Append ``df`` to the table at ``path``, as a new plain Parquet directory, and read the written rows back."""
    return _write_table(df, path, APPEND, token)


def _write_table(df: DataFrame, path: str, kind: str, token: str | None) -> DataFrame:
    output = VersionedOutput(df.sparkSession, path)
    if not (version := output.find(token)):
        with output.writing(kind, token) as version:
            df.write.parquet(version.folder)
    return df.sparkSession.read.schema(df.schema).parquet(version.folder)
