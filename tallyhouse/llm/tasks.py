"""Helpers for running NumPy code in Spark Python workers, which share memory with the executor."""

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import SLICE_BYTES, iter_slices
from tallyhouse.session import register_pickle_by_value

BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_GROUP_BYTES = 1 << 19


def map_texts(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` once per partition, passing batches with about `slice_bytes` of `text` each."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(
            b[span] for b in batches for span in iter_slices(b["text"], slice_bytes)
        )
        _release_memory()

    _configure_arrow_batches(df.sparkSession)
    return df.mapInArrow(map_partition, schema)


def make_batch_udf(
    func: Callable[[pa.Array], pa.Array], dtype: str
) -> Callable[[str], Column]:
    """Wrap `func` in a vectorized Arrow UDF with return type `dtype`."""
    _configure_arrow_batches(SparkSession.active())
    return F.arrow_udf(lambda values: func(values), dtype)


def apply_to_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[tuple, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to the key and rows of each group. The caller must bound the group size."""
    _configure_arrow_batches(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(_with_memory_cleanup(func), schema)


def apply_to_cogroups(
    left: GroupedData,
    right: GroupedData,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup `left` and `right` and apply `func` to both sides' rows for each key."""
    _configure_arrow_batches(left.session)
    return left.cogroup(right).applyInArrow(_with_memory_cleanup(func), schema)


def _configure_arrow_batches(spark: SparkSession) -> None:
    """Enable pickling by value and cap the Arrow batch size unless it is already configured.

    At Spark's default size, text batches use over 100 MB of off-heap buffers per task.
    """
    register_pickle_by_value()
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def _with_memory_cleanup(func: Callable[..., pa.Table]) -> Callable[..., pa.Table]:
    def wrapper(*args: object) -> pa.Table:
        result = func(*args)
        if sum(getattr(arg, "nbytes", 0) for arg in args) > _SMALL_GROUP_BYTES:
            _release_memory()
        return result

    return lambda first, second: wrapper(first, second)


def _release_memory() -> None:
    """Return unused memory to the OS.

    Workers are reused across tasks, and their allocators would otherwise retain peak memory.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
