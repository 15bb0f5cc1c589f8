"""Fault injection helper that simulates a job crashing during a write."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest

from wickline.sources.outputs import VersionedOutput


@contextmanager
def stopped_at(table: str, from_version: int = 1) -> Iterator[None]:
    """Fail writes to ``table`` starting at ``from_version``, leaving a corrupt file, and assert that the block raises."""
    original_writing = VersionedOutput.writing

    @contextmanager
    def write_with_failure(output: VersionedOutput, *args):
        with original_writing(output, *args) as version:
            if table in Path(output.path).parts[-2:] and version.number >= from_version:
                Path(version.folder).mkdir(parents=True)
                Path(version.folder, "part-00000.parquet").write_text(
                    "half a file, made up for the test"
                )
                raise InterruptedError("stopped on purpose")
            yield version

    with mock.patch.object(
        VersionedOutput, "writing", write_with_failure
    ), pytest.raises(Exception, match="stopped on purpose"):
        yield
