"""Helpers for scratch storage, checkpointing, caching and running Spark actions concurrently."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wickline.sources.storage import Storage

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="wickline-")
    if not f"{sc.getCheckpointDir()}/".startswith(
        f"{Storage(spark).qualify(shared_dir)}/"
    ):
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame, eager: bool = True) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed.

    If ``eager``, materialize the cache up front so concurrent actions do not block each other while populating it.
    """
    rows.persist()
    try:
        if eager:
            rows.count()
        yield rows
    finally:
        rows.unpersist()


def new_session_with_conf(
    spark: SparkSession, key: str, value: str | int
) -> SparkSession:
    """Create an isolated session with one config override, leaving queries on other threads unaffected."""
    session = spark.newSession()
    for conf_key, conf_value in (spark.conf.getAll | {key: value}).items():
        if spark.conf.isModifiable(conf_key):
            session.conf.set(conf_key, conf_value)
    return session


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Register a module to be pickled by value so it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
