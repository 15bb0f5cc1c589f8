"""Read directories of text files recursively, including files that Spark's built-in sources skip.

``binaryFile`` reads small files whole, and ``text`` splits large files across tasks. Both silently skip empty and
hidden files, and ``text`` infers compression from the file extension. A separate directory listing identifies the
affected files, and only those fall back to a Python reader.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.paths import base_name
from wickline.sources.named_files import PARTIAL_PREFIX, Folder, write_files
from wickline.sources.outputs import SUCCESS_MARKER
from wickline.sources.storage import NO_CHECKSUM_OPTIONS, Storage, escape_glob
from wickline.workspace import (
    checkpoint,
    new_session_with_conf,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

_ROWS_PER_BATCH = 10_000
_BYTES_PER_BATCH = 4 << 20
_LISTING_SCHEMA = pa.schema({"file_path": pa.string(), "size": pa.int64()})
# File extensions from which Spark's text source infers a compression codec.
_CODEC_SUFFIX_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"


@dataclass(frozen=True)
class TextFolder:
    """Contents of a directory's text files, keyed by relative ``file_path``.

    ``files`` holds the ``file_text`` of each file read whole, or null for empty and partially written files.
    ``lines`` holds the remaining files, or is None if there are none. It has one row per ``line``, without the line
    feed, with the file ``size``, the input ``split`` and the line's sort key within that split (``place``).
    """

    files: DataFrame
    lines: DataFrame | None


def is_partial_file(path: Column) -> Column:
    """Check whether a path is a partially written file left by a failed wickline task."""
    return path.rlike(rf"(^|/){re.escape(PARTIAL_PREFIX)}[0-9a-f]{{32}}\z")


def read_folder(
    spark: SparkSession,
    folder: str,
    suffix: str,
    file_filter: Column,
    whole_file_limit: int,
) -> TextFolder:
    """Read files that end in ``suffix`` and match ``file_filter``, a predicate on ``file_name`` or ``file_path``.

    Both filters are pushed down to file listing, so other files are never opened. Partial files have null text.
    """
    path, size = F.col("file_path"), F.col("size")
    is_splittable = (size > whole_file_limit) & ~path.rlike(_CODEC_SUFFIX_PATTERN)
    visible_files = _open(spark, "binaryFile", folder, suffix).filter(file_filter)

    listing = (
        list_files(spark, folder)
        .withColumn("file_name", base_name(path))
        .filter(path.endswith(suffix) & file_filter)
    )
    read_strategy = (
        F.when((size == 0) | is_partial_file(path), "no text")
        .when(F.col("is_visible") & (size <= whole_file_limit), "whole")
        .when(F.col("is_visible") & is_splittable, "splits")
        .otherwise("fallback")
    )
    joined = listing.join(
        visible_files.select(path, F.lit(True).alias("is_visible")).hint("merge"),
        "file_path",
        "left",
    )
    special_cases = checkpoint(
        joined.select(path, size, read_strategy.alias("route")).filter(
            "route != 'whole'"
        )
    )
    strategies = special_cases.agg(F.collect_set("route")).first()[0]

    small_files = visible_files.filter(size <= whole_file_limit).select(
        path, F.col("content").cast("string").alias("file_text")
    )
    no_text_files = special_cases.filter("route = 'no text'").select(path)
    line_dfs = []
    if "splits" in strategies:
        line_dfs.append(
            _read_splits(spark, folder, suffix, file_filter & is_splittable)
        )
    if "fallback" in strategies:
        line_dfs.append(
            _read_in_python(
                special_cases.filter("route = 'fallback'").select(path, size), folder
            )
        )
    files = (
        small_files.unionByName(no_text_files, allowMissingColumns=True)
        if "no text" in strategies
        else small_files
    )
    return TextFolder(
        files, reduce(DataFrame.unionByName, line_dfs) if line_dfs else None
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``file_path`` and ``size`` of every file, excluding an empty top-level success marker.

    A single task lists the root directory, then subdirectories are traversed in parallel.
    """
    walk = partial(_list_entries, location=Storage(spark).qualify(folder))
    root_df = spark.range(1, numPartitions=1).selectExpr(
        "'' AS file_path", "CAST(NULL AS long) AS size"
    )
    children = root_df.mapInArrow(partial(walk, recursive=False), root_df.schema)
    repartitioned = children.repartition(
        spark.sparkContext.defaultParallelism, "file_path"
    )
    files = repartitioned.mapInArrow(partial(walk, recursive=True), root_df.schema)
    return files.filter(f"file_path != '{SUCCESS_MARKER}' OR size > 0")


def unpack_files(files: DataFrame, folder: str) -> str:
    """Write each row's ``file_text`` to its ``file_path`` under ``folder`` and return ``folder``."""
    write_files(files.selectExpr("file_path", "file_text AS content"), folder)
    return folder


def _open(spark: SparkSession, file_format: str, folder: str, suffix: str) -> DataFrame:
    """Load a directory in the given format, adding relative path, name, size and split offset from file metadata."""
    root = Storage(spark).qualify(folder)
    options = {
        "recursiveFileLookup": True,
        "lineSep": "\n",
        "pathGlobFilter": f"*{escape_glob(suffix)}",
    }
    df = spark.read.options(**NO_CHECKSUM_OPTIONS).load(
        escape_glob(root), file_format, **options
    )
    depth = len(re.findall("/[^/]", urlsplit(re.sub("[?#]", "_", root)).path))
    relative_path = F.regexp_replace(
        "_metadata.file_path", rf"\A[^/]*(//[^/]*)?+(/[^/]+){{{depth}}}/", ""
    )
    return df.select(
        "*",
        _decode_path(relative_path).alias("file_path"),
        _decode_path(F.col("_metadata.file_name")).alias("file_name"),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("split"),
    )


def _decode_path(path: Column) -> Column:
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def _read_splits(
    spark: SparkSession, folder: str, suffix: str, file_filter: Column
) -> DataFrame:
    # Split size depends on the available cores. Pin the minimum partition count so every scan uses the same splits.
    pinned_session = new_session_with_conf(
        spark, "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
    )
    lines = _open(pinned_session, "text", folder, suffix).filter(file_filter)
    return lines.selectExpr(
        "file_path",
        "size",
        "split",
        "monotonically_increasing_id() AS place",
        "value AS line",
    )


def _read_in_python(files: DataFrame, folder: str) -> DataFrame:
    spark = files.sparkSession
    read_lines = partial(_stream_lines, location=Storage(spark).qualify(folder))
    repartitioned = files.repartition(
        spark.sparkContext.defaultParallelism, "file_path"
    )
    splits = repartitioned.mapInArrow(
        read_lines, "file_path string, size long, split long, lines array<binary>"
    )
    lines = splits.selectExpr(
        "file_path", "size", "split", "posexplode(lines) AS (place, line)"
    )
    return lines.withColumn("line", F.col("line").cast("string"))


def _stream_lines(
    batches: Iterator[pa.RecordBatch], location: str
) -> Iterator[pa.RecordBatch]:
    source = Folder(location)
    for file in (file for batch in batches for file in batch.to_pylist()):
        for split, lines in enumerate(
            source.read_lines(file["file_path"], _BYTES_PER_BATCH)
        ):
            yield pa.RecordBatch.from_pylist([{**file, "split": split, "lines": lines}])


def _list_entries(
    batches: Iterator[pa.RecordBatch], location: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Yield file entries unchanged and expand each directory entry into its contents."""
    source = Folder(location)

    def walk(subfolder: str) -> Iterator[tuple[str, int | None]]:
        for path, size in source.entries(subfolder):
            yield from walk(path) if recursive and size is None else [(path, size)]

    for batch in batches:
        yield batch.drop_null().cast(_LISTING_SCHEMA)
        subfolders = batch["file_path"].filter(batch["size"].is_null()).to_pylist()
        entries = (entry for subfolder in subfolders for entry in walk(subfolder))
        while chunk := list(islice(entries, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=_LISTING_SCHEMA)
