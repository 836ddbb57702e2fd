"""File and table utilities for any Hadoop-compatible file system."""

import posixpath
from collections.abc import Callable
from contextlib import closing
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def join_path(folder: str, *names: str) -> str:
    return posixpath.join(str(folder), *names)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {folder}")


def claim_folder(spark: SparkSession, folder: str) -> bool:
    """Atomically create a folder, returning True for exactly one of any concurrent callers.

    Each renames a hidden staging folder with its own token. Only the first creates the target.
    """
    fs, target = resolve_hadoop_path(spark, folder)
    if fs.exists(target):
        return False
    token = f"_claim-{uuid4().hex}"
    staging_dir = join_path(posixpath.dirname(folder), f"_attempt-{uuid4().hex}")
    make_folder(spark, join_path(staging_dir, token))
    fs.rename(resolve_hadoop_path(spark, staging_dir)[1], target)
    return exists(spark, join_path(folder, token))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a new UTF-8 file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_once(spark: SparkSession, path: str, write_fn: Callable[[str], None]) -> None:
    """Atomically write the folder `path`, skipping the write if it already exists.

    `write_fn` writes to a hidden sibling staging folder, which is then renamed. Readers skip hidden
    folders, so partial writes are never visible and the step is safe to retry.
    """
    fs, target = resolve_hadoop_path(spark, path)
    if fs.exists(target):
        return
    staging_dir = join_path(posixpath.dirname(path), f"_attempt-{uuid4().hex}")
    write_fn(staging_dir)
    if fs.exists(target) or not fs.rename(
        resolve_hadoop_path(spark, staging_dir)[1], target
    ):
        raise OSError(f"could not publish {path}; is another job writing it?")


def write_table_once(rows: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table with `write_once` and read it back, whichever attempt wrote it."""
    write_once(rows.sparkSession, path, rows.write.parquet)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
