"""Ingest a batch and look up the stored rows for the keys it affects."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import lookup_join
from tallyhouse.storage.batches import BatchLog
from tallyhouse.storage.workspace import ScratchSpace


def union_lines_and_ledger(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Union lines and ledger rows into one batch. Ledger rows get a `row_no` but no `platform`."""
    payments = ledger.withColumnRenamed("settlement_row", "row_no")
    return lines.unionByName(payments, allowMissingColumns=True)


def read_affected_rows(
    log: BatchLog, batch: DataFrame, row_id: str, before: int | None = None
) -> DataFrame:
    """Return the log rows whose lookup key appears in the batch, including null keys.

    Only the buckets for those keys are read. Keys are compared by hash, which keeps them small
    enough to broadcast for most batches. A hash collision only causes an extra key to be
    recomputed, with the same result. `row_id` distinguishes stored rows that share a key.
    """
    key_hash = F.xxhash64(log.lookup_key).alias("_key_hash")
    rows = log.read_buckets(batch, before).select("*", key_hash)
    affected_rows = lookup_join(
        rows, batch.select(key_hash), ["_key_hash"], "left_semi", row_id
    )
    return affected_rows.drop("_key_hash")


@contextmanager
def log_and_recall(
    log: BatchLog, batch: int, rows: DataFrame, row_id: str
) -> Iterator[DataFrame]:
    """Append a batch to the log and yield its rows along with earlier rows for the same keys.

    Earlier rows are read once and stay materialized until the context exits. `is_new` flags the
    current batch's rows. A batch logged before an interruption is read back rather than appended
    again, so reprocessing is idempotent.
    """
    affected_rows = log.write(batch, rows).withColumn("is_new", F.lit(True))
    with ScratchSpace() as scratch:
        if not log.is_empty(before=batch):
            history = scratch.table(
                read_affected_rows(log, affected_rows, row_id, before=batch)
            )
            affected_rows = affected_rows.unionByName(
                history.withColumn("is_new", F.lit(False))
            )
        yield affected_rows
