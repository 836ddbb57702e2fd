"""Working space in the cluster's shared folder, `spark.checkpoint.dir`."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from threading import Lock
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.storage.files import join_path, resolve_hadoop_path, write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_settings_lock = Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_process_temp_dir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return `output_dir` if given, otherwise a unique path in the shared folder."""
    return str(
        output_dir or join_path(get_shared_folder(spark), "tallyhouse", uuid4().hex)
    )


def save_output(rows: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Write `rows` as table `name` in the job's output folder and return the stored table."""
    return write_table(
        rows, join_path(resolve_output_folder(rows.sparkSession, output_dir), name)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared storage to truncate lineage. The result survives executor loss."""
    return write_table(rows, resolve_output_folder(rows.sparkSession))


class ScratchSpace:
    """Manage intermediate tables, deleting them on release or when the `with` block exits.

    Only folders created by this instance are deleted. Results needed after the block must be
    saved with `materialize` before it exits.
    """

    def __init__(self) -> None:
        self._tables: dict[str, DataFrame] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._tables.values())

    def table(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as a scratch table and clean up its shuffle files after the write."""
        path = resolve_output_folder(rows.sparkSession)
        with _shuffle_cleanup_enabled(rows.sparkSession):
            self._tables[path] = write_table(rows, path)
        return self._tables[path]

    def release(self, *tables: DataFrame) -> None:
        """Delete the given scratch tables, ignoring DataFrames not returned by `table`."""
        for path, stored in list(self._tables.items()):
            if any(stored is table for table in tables):
                file_system, hadoop_path = resolve_hadoop_path(
                    stored.sparkSession, path
                )
                file_system.delete(hadoop_path, True)
                del self._tables[path]


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup. With concurrent writers, only the one that enabled it resets it."""
    with _settings_lock:
        was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING) != "true"
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if was_disabled:
            with _settings_lock:
                spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")


@cache
def _get_process_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="tallyhouse-")
