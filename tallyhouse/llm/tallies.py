"""Distributed key counting that gives each shard the corpus-wide counts of its own keys.

Each shard pre-aggregates its keys, so a hot key costs only one record per shard. The partial counts
are shuffled into buckets by key and summed, and the totals are sent back to the source shards.
Nothing is broadcast or collected. Records are packed into one binary row per (shard, bucket) pair.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_numpy,
    flag_run_starts,
)
from tallyhouse.llm.tasks import apply_to_cogroups, apply_to_groups

# `holder` is the minimum caller-assigned location id among the key's occurrences.
RECORD_DTYPE = np.dtype([("key", "<i8"), ("holder", "<i8"), ("count", "<i8")])

_MESSAGE_SCHEMA = "sender bigint, receiver bigint, records binary"


def count_by_key(
    keys: np.ndarray, location_ids: np.ndarray | int = 0, counts: np.ndarray | int = 1
) -> np.ndarray:
    """Aggregate counts into one `RECORD_DTYPE` record per distinct key, sorted by key."""
    order = np.argsort(keys)
    return _aggregate_records(
        keys, location_ids, counts, order, np.flatnonzero(flag_run_starts(keys[order]))
    )


def lookup_records(records: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the record for each key, or an all-zero record if the key is not in `records`."""
    indices = pc.index_in(pa.array(keys), pa.array(records["key"])).fill_null(
        len(records)
    )
    return np.append(records, np.zeros(1, RECORD_DTYPE)).take(to_numpy(indices))


class Shards:
    """Rows hash-partitioned by `partition_cols` into shards of about `shard_load` total `load`."""

    def __init__(
        self, rows: DataFrame, partition_cols: list[str], load: Column, shard_load: int
    ) -> None:
        total_load = rows.agg(F.sum(load)).first()[0] or 0
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        self.count = max(math.ceil(total_load / shard_load), parallelism)
        self.rows = rows.withColumn(
            "shard", F.pmod(F.xxhash64(*partition_cols), F.lit(self.count))
        )

    def totals(
        self, count_fn: Callable[[pa.Table], np.ndarray], min_count: int
    ) -> DataFrame:
        """Sum key counts across shards, keeping totals of at least `min_count`.

        `count_fn` takes the rows of one shard and returns their `count_by_key` records.
        """
        n_buckets = self.count

        def count_shard(shard_key: tuple, rows: pa.Table) -> pa.Table:
            records = count_fn(rows)
            return _pack_records(
                shard_key[0].as_py(), records["key"] % n_buckets, records
            )

        def merge_counts(bucket_key: tuple, messages: pa.Table) -> pa.Table:
            records, senders = unpack_records(messages, "sender")
            keys = records["key"].copy()
            order = np.argsort(keys)
            is_group_start = flag_run_starts(keys[order])
            group_starts = np.flatnonzero(is_group_start)
            totals = _aggregate_records(
                keys, records["holder"], records["count"], order, group_starts
            )
            group_ids = np.cumsum(is_group_start) - 1
            is_frequent = (totals["count"] >= min_count)[group_ids]
            return _pack_records(
                bucket_key[0].as_py(),
                senders[order[is_frequent]],
                totals.take(group_ids[is_frequent]),
            )

        partial_counts = apply_to_groups(
            self.rows, ["shard"], count_shard, _MESSAGE_SCHEMA
        )
        return apply_to_groups(
            partial_counts, ["receiver"], merge_counts, _MESSAGE_SCHEMA
        )

    def apply(
        self,
        totals: DataFrame,
        shard_fn: Callable[[pa.Table, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call `shard_fn` with the rows of each shard and the corpus-wide records of its keys."""
        return apply_to_cogroups(
            self.rows.groupBy("shard"),
            totals.groupBy("receiver"),
            lambda rows, messages: shard_fn(
                rows, unpack_records(messages, "sender")[0]
            ),
            schema,
        )


def unpack_records(
    messages: pa.Table | pa.RecordBatch, id_col: str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack `Shards.totals` rows into records and their `id_col` ('sender' or 'receiver') values."""
    data, offsets = flatten_bytes(messages["records"])
    record_counts = np.diff(offsets) // RECORD_DTYPE.itemsize
    return data.view(RECORD_DTYPE), np.repeat(to_numpy(messages[id_col]), record_counts)


def _aggregate_records(
    keys: np.ndarray,
    location_ids: np.ndarray | int,
    counts: np.ndarray | int,
    order: np.ndarray,
    group_starts: np.ndarray,
) -> np.ndarray:
    def sort_by_key(values: np.ndarray | int) -> np.ndarray:
        return np.broadcast_to(values, keys.shape)[order].astype(np.int64, copy=False)

    records = np.empty(len(group_starts), RECORD_DTYPE)
    records["key"] = keys[order[group_starts]]
    records["holder"] = np.minimum.reduceat(sort_by_key(location_ids), group_starts)
    records["count"] = np.add.reduceat(sort_by_key(counts), group_starts)
    return records


def _pack_records(sender: int, receivers: np.ndarray, records: np.ndarray) -> pa.Table:
    # Keep records with the same `holder` adjacent to improve shuffle compression.
    order = np.argsort((receivers << 32) | (records["holder"] & 0xFFFFFFFF))
    receivers = receivers[order]
    group_starts = np.flatnonzero(flag_run_starts(receivers))
    packed = to_binary_array(records.take(order), np.append(group_starts, len(order)))
    senders = np.full(len(group_starts), sender, np.int64)
    return pa.table(
        {"sender": senders, "receiver": receivers[group_starts], "records": packed}
    )
