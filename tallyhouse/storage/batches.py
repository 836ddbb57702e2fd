"""Parquet tables written in numbered batches, for incremental and streaming jobs.

    <table>/batch=7/                                rows added or changed by batch 7
    <table>/_snapshots/batches=0-7x64/bucket=12/    batches 0 to 7 compacted into 64 buckets by key

Batch writes are atomic and idempotent, so replays and restarts are safe. Batches are compacted into
a snapshot, together with any preceding snapshots that are not much larger. As a result, a table has
few snapshots, each row is rewritten a logarithmic number of times, and a lookup reads only the
buckets for its keys. Superseded folders are left for an operator to clean up.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.storage import files
from tallyhouse.storage.files import join_path, list_names

BATCHES_PER_SNAPSHOT = 32
BUCKET_BYTES = 4 * 1024 * 1024
MAX_BUCKETS = 2**16

_BATCH_COLUMN = "_batch"
_DELETED_COLUMN = "_deleted"


class _BatchRange(NamedTuple):
    """The range of batches stored in one folder. `buckets` is 0 for an uncompacted batch."""

    first: int
    last: int
    buckets: int
    path: str


class BatchLog:
    """An append-only table written in batches and bucketed by `lookup_key`, if given."""

    _bookkeeping = {_BATCH_COLUMN: "bigint"}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        lookup_key: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.lookup_key = lookup_key
        self._snapshots = join_path(path, "_snapshots")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.columns = self.schema.fieldNames()

    def last_batch(self) -> int | None:
        return max((span.last for span in self._spans(None)), default=None)

    def is_empty(self, before: int | None = None) -> bool:
        return not self._spans(before)

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed. Batch ids must be monotonically increasing."""
        spans = self._spans(None)
        if not spans or batch_id > spans[-1].last:
            return False
        if any(span.first <= batch_id <= span.last for span in spans):
            return True
        raise ValueError(
            f"batch {batch_id} comes too late: {self.path} is at batch {spans[-1].last}"
        )

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write a batch unless it is already committed, and return its stored rows."""
        cast_exprs = [
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self.schema
        ]
        batch_df = rows.withColumn(_BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        stored_df = files.write_table_once(
            batch_df.selectExpr(*cast_exprs, *self._bookkeeping),
            join_path(self.path, f"batch={batch_id}"),
        )
        if sum(not span.buckets for span in self._spans(None)) > BATCHES_PER_SNAPSHOT:
            self._take_snapshot(None)
        return stored_df.drop(_BATCH_COLUMN)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the full table, or its state before the given batch."""
        return self._merged(self._spans(before)).select(*self.columns)

    def read_from(self, start_batch_id: int) -> DataFrame:
        """Read the rows written by the given batch and all later batches."""
        paths = [span.path for span in self._spans(None) if span.last >= start_batch_id]
        return (
            self._scan(paths)
            .filter(F.col(_BATCH_COLUMN) >= start_batch_id)
            .select(*self.columns)
        )

    def read_buckets(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Read all rows whose `lookup_key` is in `keys`, plus other rows in the scanned files."""
        if (
            self._bytes([s for s in self._spans(before) if not s.buckets])
            > 4 * BUCKET_BYTES
        ):
            self._take_snapshot(before)
        spans = self._spans(before)
        paths = [span.path for span in spans if span.buckets <= 1]
        if len(paths) < len(spans):
            bucket_expr = self._bucket(max(span.buckets for span in spans))
            bucket_ids = [
                bucket for (bucket,) in keys.select(bucket_expr).distinct().collect()
            ]
            for span in (span for span in spans if span.buckets > 1):
                bucket_dirs = {
                    f"bucket={bucket % span.buckets}" for bucket in bucket_ids
                }
                bucket_dirs &= set(list_names(self.spark, span.path))
                paths += [join_path(span.path, name) for name in sorted(bucket_dirs)]
        return self._scan(paths).select(*self.columns)

    def _merged(self, spans: Sequence[_BatchRange]) -> DataFrame:
        return self._scan([span.path for span in spans])

    def _take_snapshot(self, before: int | None) -> None:
        spans = self._spans(before)
        to_compact = [spans.pop()]
        while spans and not spans[-1].buckets:
            to_compact.insert(0, spans.pop())
        while spans and self._bytes(spans[-1:]) <= 2 * self._bytes(to_compact):
            to_compact.insert(0, spans.pop())
        rows = self._merged(to_compact).withColumn("bucket", F.lit(0))
        n_buckets = 1
        if self.lookup_key:
            n_buckets = min(
                1 << (self._bytes(to_compact) // BUCKET_BYTES).bit_length(), MAX_BUCKETS
            )
            rows = rows.withColumn("bucket", self._bucket(n_buckets)).hint(
                "rebalance", "bucket"
            )
        path = join_path(
            self._snapshots,
            f"batches={to_compact[0].first}-{to_compact[-1].last}x{n_buckets}",
        )
        files.write_once(self.spark, path, rows.write.partitionBy("bucket").parquet)

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.lookup_key), F.lit(n_buckets))

    def _bytes(self, spans: Sequence[_BatchRange]) -> int:
        return sum(files.size_in_bytes(self.spark, span.path) for span in spans)

    def _spans(self, before: int | None) -> list[_BatchRange]:
        """Return the fewest batch ranges that cover all batches prior to `before`, oldest first."""
        candidates, spans = [], []
        for name in list_names(self.spark, self.path):
            if match := re.fullmatch(r"batch=(\d+)", name):
                candidates.append(
                    _BatchRange(
                        int(match[1]), int(match[1]), 0, join_path(self.path, name)
                    )
                )
        for name in list_names(self.spark, self._snapshots):
            if match := re.fullmatch(r"batches=(\d+)-(\d+)x(\d+)", name):
                candidates.append(
                    _BatchRange(
                        *map(int, match.groups()), join_path(self._snapshots, name)
                    )
                )
        for span in sorted(
            candidates, key=lambda span: (span.first, -span.last, -span.buckets)
        ):
            is_before_cutoff = before is None or span.last < before
            if is_before_cutoff and (not spans or span.first > spans[-1].last):
                spans.append(span)
        return spans

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = StructType(list(self.schema))
        for name, data_type in self._bookkeeping.items():
            schema.add(name, StructType.fromDDL(data_type))
        if not paths:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(*null_columns).limit(0)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


class KeyedTable(BatchLog):
    """A table with one current row per key. Each batch writes only changed rows.

    Writes are upserts: a new row replaces any existing row with the same key.
    """

    _bookkeeping = {_BATCH_COLUMN: "bigint", _DELETED_COLUMN: "boolean"}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys = list(keys)

    def merge(self, batch_id: int, deletes: DataFrame, upserts: DataFrame) -> None:
        """Delete the keys in `deletes` and then apply `upserts`, in a single batch."""
        upsert_df = upserts.select(*self.columns, F.lit(False).alias(_DELETED_COLUMN))
        tombstone_df = deletes.select(*self.keys, F.lit(True).alias(_DELETED_COLUMN))
        self.write(
            batch_id, upsert_df.unionByName(tombstone_df, allowMissingColumns=True)
        )

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        if _DELETED_COLUMN not in rows.columns:
            rows = rows.withColumn(_DELETED_COLUMN, F.lit(False))
        return super().write(batch_id, rows)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or those that were current before the given batch."""
        return (
            self._merged(self._spans(before))
            .filter(~F.col(_DELETED_COLUMN))
            .select(*self.columns)
        )

    def _merged(self, spans: Sequence[_BatchRange]) -> DataFrame:
        """Return the latest version of each key, including tombstones."""
        versions = super()._merged(spans)
        if len(spans) <= 1:
            return versions
        # Each key has roughly one version per folder at most, so window partitions stay small.
        key_window = Window.partitionBy(*self.keys).orderBy(
            _BATCH_COLUMN, F.desc(_DELETED_COLUMN)
        )
        is_latest = F.lead(_BATCH_COLUMN).over(key_window).isNull()
        return (
            versions.withColumn("_is_latest", is_latest)
            .filter("_is_latest")
            .drop("_is_latest")
        )
