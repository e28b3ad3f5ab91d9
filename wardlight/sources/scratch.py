"""Intermediate tables stored in the cluster's shared checkpoint directory, so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wardlight.sources.files import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Parquet v2 uses delta encoding, which suits increasing values such as line and row numbers.
_COMPRESSION_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_scoped_folder: ContextVar[ManagedFolder | None] = ContextVar(
    "block_folder", default=None
)
_is_compressed: ContextVar[bool] = ContextVar("is_compressed", default=False)
_run_folders: dict[str, ManagedFolder] = {}
_run_folders_lock = Lock()


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    return tempfile.gettempdir()


def _get_run_folder(spark: SparkSession) -> ManagedFolder:
    scratch_root = _get_scratch_root(spark)
    with _run_folders_lock:
        if scratch_root not in _run_folders:
            _run_folders[scratch_root] = ManagedFolder(spark, scratch_root, "wardlight")
            _run_folders[scratch_root].remove_on_exit()
        return _run_folders[scratch_root]


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path on shared storage. Its contents are deleted when the application exits."""
    return f"{_get_run_folder(spark).path}/{purpose}-{uuid4().hex}"


def _get_current_folder(spark: SparkSession) -> ManagedFolder:
    return _scoped_folder.get() or _get_run_folder(spark)


def _write_table(folder: ManagedFolder, rows: DataFrame) -> DataFrame:
    path = f"{folder.path}/table-{uuid4().hex}"
    writer = (
        rows.write.options(**_COMPRESSION_OPTIONS)
        if _is_compressed.get()
        else rows.write
    )
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        path
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete all tables materialized inside the ``with`` block when it exits.

    Yields a function that works like ``materialize``, for results that must outlive the block.
    """
    materialize_in_parent = partial(_write_table, _get_current_folder(spark))
    folder = ManagedFolder(spark, _get_run_folder(spark).path, "block")
    token = _scoped_folder.set(folder)
    try:
        yield materialize_in_parent
    finally:
        _scoped_folder.reset(token)
        folder.remove()


@contextmanager
def compressed_tables() -> Iterator[None]:
    """Use stronger but slower compression for tables materialized in the ``with`` block or decorated function."""
    token = _is_compressed.set(True)
    try:
        yield
    finally:
        _is_compressed.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so that it is computed only once.

    Besides truncating the lineage, this gives Spark accurate size statistics: a join broadcasts the table
    only if it is small, and otherwise shuffles it in a way that lets adaptive query execution split skewed
    partitions. Joining directly to an aggregate gets neither benefit.
    """
    return _write_table(_get_current_folder(rows.sparkSession), rows)


class IterationCheckpoint:
    """A checkpoint for a table that is rewritten on every loop iteration. Only the latest version is retained."""

    def __init__(self, spark: SparkSession):
        self._parent = _get_current_folder(spark)
        self._folder: ManagedFolder | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialize the next version, then delete the previous one. ``rows`` may depend on the previous version."""
        previous_folder, self._folder = self._folder, ManagedFolder(
            rows.sparkSession, self._parent.path, "pass"
        )
        checkpoint_df = _write_table(self._folder, rows)
        if previous_folder:
            previous_folder.remove()
        return checkpoint_df
