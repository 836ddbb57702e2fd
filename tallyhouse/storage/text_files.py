"""Write one text file per key for high-cardinality keys.

On a local or mounted disk, Hadoop without its native library spawns a `chmod` process for every
file and directory, which takes far longer than the write itself. In that case, tasks write the
files directly. Other file systems use Spark's writer, which produces the same layout.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from tallyhouse.session import register_pickle_by_value
from tallyhouse.storage.files import (
    join_path,
    resolve_hadoop_path,
    make_folder,
    write_text,
)

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Commit task output directly to the destination and skip the per-file checksum files.
_SMALL_FILE_OPTIONS = {
    "mapreduce.fileoutputcommitter.algorithm.version": "2",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def write_text_per_key(rows: DataFrame, key: str, text: str, path: str) -> None:
    """Write each row's `text` as newline-terminated UTF-8 to a new partition `path`/`key`=value.

    Keys must be unique.
    """
    spark = rows.sparkSession
    # File creation dominates the cost of these small writes, so distribute it across all cores.
    repartitioned = rows.select(key, text).repartition(
        spark.sparkContext.defaultParallelism, key
    )
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    if uri.getScheme() != "file" or not isinstance(
        rows.schema[key].dataType, IntegralType
    ):
        repartitioned.write.options(**_SMALL_FILE_OPTIONS).partitionBy(key).text(path)
        return
    register_pickle_by_value()
    make_folder(spark, path)
    repartitioned.mapInArrow(
        partial(_write_files, uri.getPath()), "files bigint"
    ).collect()
    write_text(spark, join_path(path, "_SUCCESS"), "")


def _write_files(
    path: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each file via an atomic rename, so task retries cannot truncate or duplicate it."""
    n_files = 0
    for batch in batches:
        key = batch.schema.names[0]
        for value, text in zip(*batch.to_pydict().values(), strict=True):
            partition_dir = Path(
                path, f"{key}={_NULL_PARTITION_VALUE if value is None else value}"
            )
            partition_dir.mkdir(exist_ok=True)
            temp_file = partition_dir / f"_attempt-{uuid4().hex}"
            temp_file.write_bytes(f"{text or ''}\n".encode())
            temp_file.replace(partition_dir / "part-00000.txt")
        n_files += len(batch)
    yield pa.record_batch({"files": [n_files]})
