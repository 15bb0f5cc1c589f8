"""I/O for files with explicit names, which Spark's part-file writers cannot produce.

Tasks access the directory through ``pyarrow.fs``. Each file is written to a temporary path and then
renamed, so readers never see a partial file and task retries are idempotent.
"""

import io
import posixpath
import re
import uuid
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import compute, fs
from pyspark.sql import DataFrame

from wickline.sources.storage import Storage
from wickline.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

PARTIAL_PREFIX = "._partial-"


class Folder:
    """File access by relative path under a fully qualified root directory."""

    def __init__(self, location: str):
        uri = quote(re.sub(r"^s3[an]:", "s3:", location), safe="/:@")
        self._system, root = fs.FileSystem.from_uri(uri)
        self._root = root.rstrip("/")
        self._last_parent = None

    def _resolve(self, path: str) -> str:
        if any(segment in ("", ".", "..") for segment in path.split("/")):
            raise ValueError(f"not a path below the folder: {path!r}")
        return f"{self._root}/{path}"

    def create(self) -> None:
        """Create the root directory if it does not exist."""
        self._system.create_dir(self._root)

    def entries(self, subfolder: str) -> Iterator[tuple[str, int | None]]:
        """Yield the relative path and size of each direct child of ``subfolder``, or of the root for ``""``.

        The size is ``None`` for directories.
        """
        for entry in self._system.get_file_info(
            fs.FileSelector(self._resolve(subfolder) if subfolder else self._root)
        ):
            if entry.type in (fs.FileType.File, fs.FileType.Directory):
                yield entry.path[len(self._root) + 1 :], entry.size

    def read_lines(self, path: str, batch_bytes: int) -> Iterator[list[bytes]]:
        """Yield batches of lines without line feeds or BOM. Compression is never inferred from the file name."""
        with io.BufferedReader(
            self._system.open_input_file(self._resolve(path))
        ) as file:
            lines = [file.readline().removeprefix(BOM_UTF8)]
            while lines:
                yield [line.removesuffix(b"\n") for line in lines]
                lines = file.readlines(batch_bytes)

    def write(self, path: str, chunks: Iterable[bytes]) -> None:
        """Write the chunks in order to a temporary file, then rename it to ``path``."""
        target = self._resolve(path)
        parent = posixpath.dirname(target)
        temp_path = f"{parent}/{PARTIAL_PREFIX}{uuid.uuid4().hex}"
        if parent != self._last_parent:
            self._system.create_dir(parent)
            self._last_parent = parent
        stream = self._system.open_output_stream(temp_path, compression=None)
        try:
            with stream:
                stream.writelines(chunks)
            self._system.move(temp_path, target)
        except Exception:
            self._system.delete_file(temp_path)
            raise


def write_files(chunks_df: DataFrame, folder: str, header: str = "") -> None:
    """Write ``header`` followed by ``content`` to each ``file_path`` under ``folder``, treating null content as empty.

    A file may span multiple rows. They must be consecutive within one partition and are streamed in that order.
    """
    location = Storage(chunks_df.sparkSession).qualify(folder)
    Folder(location).create()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = Folder(location)
        for path, chunks in groupby(
            chain.from_iterable(map(_iter_file_chunks, batches)), key=itemgetter(0)
        ):
            target.write(path, chain([header.encode()], map(itemgetter(1), chunks)))
        return iter(())

    encoded_df = chunks_df.selectExpr(
        "file_path", "coalesce(binary(content), X'') AS content"
    )
    encoded_df.mapInArrow(write_partition, "done int").write.format("noop").mode(
        "append"
    ).save()


def _iter_file_chunks(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield ``(path, content)`` for each run of rows with the same path, sliced from Arrow's contiguous buffer."""
    paths = compute.run_end_encode(batch["file_path"])
    content = batch["content"].cast(pa.large_binary())
    _, offsets_buffer, data_buffer = content.buffers()
    offsets = memoryview(offsets_buffer).cast("q")[content.offset :]
    for path, (start, end) in zip(
        paths.values.to_pylist(), pairwise([0, *paths.run_ends.to_pylist()])
    ):
        yield path, data_buffer[offsets[start] : offsets[end]]
