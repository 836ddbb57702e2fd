"""Incrementally maintained tables that recompute only the keys affected by each batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import truncate_to_month, to_utc_date
from tallyhouse.operators.changes import union_lines_and_ledger, log_and_recall
from tallyhouse.operators.matching import reconcile
from tallyhouse.operators.orders import (
    deduplicate_order_lines,
    encode_null_order_ids,
    decode_null_order_ids,
)
from tallyhouse.operators.skew import skew_join
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import read_ledger, read_lines
from tallyhouse.storage.batches import BatchLog, KeyedTable
from tallyhouse.storage.files import join_path
from tallyhouse.storage.workspace import resolve_output_folder


def backfill_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge unprocessed rows into the `reconciliation` table; see `ReconciliationTable`."""
    folder = resolve_output_folder(spark, output_dir)
    table = ReconciliationTable(spark, join_path(folder, "reconciliation"))
    lines = read_lines(spark, data_dir)
    ledger = read_ledger(spark, data_dir)
    ingested = table.received.read().selectExpr(
        "platform", "row_no", "row_no AS settlement_row"
    )
    lines = lines.join(ingested, ["platform", "row_no"], "left_anti")
    ledger = ledger.join(
        ingested.filter("platform IS NULL"), "settlement_row", "left_anti"
    )
    for batch_id in _get_pending_batches(table.received):
        table.merge(batch_id, lines, ledger)
    return table.read()


def backfill_current_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert unprocessed rows into the `current_ledger` table; see `CurrentLedger`."""
    folder = resolve_output_folder(spark, output_dir)
    table = CurrentLedger(spark, join_path(folder, "current_ledger"))
    ingested = (
        table.received.read().union(table.quarantine.read()).select("settlement_row")
    )
    ledger = read_ledger(spark, data_dir).join(ingested, "settlement_row", "left_anti")
    for batch_id in _get_pending_batches(table.received, table.quarantine):
        table.upsert(batch_id, ledger)
    return table.read()


def _get_pending_batches(*logs: BatchLog) -> list[int]:
    """Return the last logged batch id and the next one, or [0] if the logs are empty.

    The last batch is retried because an interrupted run may have left it partially merged.
    """
    last_batch_ids = [
        batch_id for log in logs if (batch_id := log.last_batch()) is not None
    ]
    return [max(last_batch_ids), max(last_batch_ids) + 1] if last_batch_ids else [0]


class ReconciliationTable:
    """Reconciliation results, including orphans, for all data loaded so far, stored under `path`.

    A payment replaces its order's missing row, a new order matches earlier orphans, and a
    late-arriving line with a lower `row_no` updates its order. Each batch is first logged in
    `received`. The affected ids are then reconciled from that log and merged into `current`.
    """

    KEY = ("order_id", "platform", "settlement_row")
    SCHEMA = """
        platform string, order_row bigint, settlement_row bigint, order_id string,
        settled_amount decimal(18,4), difference decimal(20,4), class_code string,
        changed_month date
    """

    _LINE = ("order_id", "row_no", "month", "platform", "total", "platform_fee")
    _PAYMENT = ("order_id", "row_no", "month", "settled_amount", "channel_fee")
    _RECEIVED = """
        order_id string, row_no bigint, month date,
        platform string, total decimal(18,4), platform_fee decimal(18,4),
        settled_amount decimal(18,4), channel_fee decimal(18,4)
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.received = BatchLog(
            spark, join_path(path, "received"), self._RECEIVED, "order_id"
        )
        self.current = KeyedTable(
            spark, join_path(path, "current"), self.SCHEMA, self.KEY
        )

    def merge(self, batch_id: int, lines: DataFrame, ledger: DataFrame) -> None:
        """Merge standardized order lines and ledger rows. Redelivered rows have no effect."""
        if self.current.has(batch_id):
            return
        batch_df = union_lines_and_ledger(lines, ledger).withColumn(
            "month", truncate_to_month(to_utc_date("loaded_at"))
        )
        with log_and_recall(
            self.received, batch_id, batch_df, "row_no"
        ) as affected_rows:
            self.current.merge(
                batch_id, self._outdated(affected_rows), self._renewed(affected_rows)
            )

    def read(self) -> DataFrame:
        """Return the current rows. `changed_month` is the later load month of order and payment."""
        return self.current.read()

    def _outdated(self, affected_rows: DataFrame) -> DataFrame:
        """Return the keys of existing missing and orphan rows (ids seen on only one side)."""
        prior_rows = encode_null_order_ids(affected_rows.filter("NOT is_new"))
        unmatched_ids = (
            prior_rows.groupBy("order_id")
            .agg(F.count("platform").alias("lines"), F.count("*").alias("rows"))
            .filter("lines IN (0, rows)")
        )
        unmatched_rows = skew_join(
            prior_rows, unmatched_ids, ["order_id"], "left_semi", "row_no"
        )
        return (
            decode_null_order_ids(unmatched_rows)
            .withColumn(
                "settlement_row", F.when(F.col("platform").isNull(), F.col("row_no"))
            )
            .select(*self.KEY)
            .distinct()
        )

    def _renewed(self, affected_rows: DataFrame) -> DataFrame:
        """Return the rows to upsert: matches with a new order or payment, and unmatched rows."""
        orders = deduplicate_order_lines(
            affected_rows.filter("platform IS NOT NULL").select(*self._LINE, "is_new")
        )
        payments = affected_rows.filter("platform IS NULL").select(
            *self._PAYMENT, "is_new"
        )
        return (
            reconcile(orders, payments.withColumnRenamed("row_no", "settlement_row"))
            .filter(
                "is_new OR ledger_is_new OR order_row IS NULL OR settlement_row IS NULL"
            )
            .withColumn("changed_month", F.greatest("month", "ledger_month"))
        )


class CurrentLedger:
    """The latest version of each payment transaction, stored under `path`.

    The row with the highest `settlement_row` is kept, regardless of arrival order. `received` logs
    all versions so that overlapping batches are not double-counted. Rows without a transaction id
    are written to `quarantine`.
    """

    _ROW = """
        transaction_id string, settlement_row bigint, order_id string, trade_day date,
        channel_fee decimal(18,4), settled_amount decimal(18,4)
    """
    SCHEMA = _ROW + ", version_count bigint, first_amount decimal(18,4)"

    def __init__(self, spark: SparkSession, path: str) -> None:
        subpath = partial(join_path, path)
        self.spark = spark
        self.received = BatchLog(
            spark, subpath("received"), self._ROW, "transaction_id"
        )
        self.quarantine = KeyedTable(
            spark, subpath("quarantine"), self._ROW, ["settlement_row"]
        )
        self.current = KeyedTable(
            spark, subpath("current"), self.SCHEMA, ["transaction_id"]
        )

    def upsert(self, batch_id: int, ledger: DataFrame) -> None:
        """Upsert standardized ledger rows. Redelivered rows have no effect."""
        if self.current.has(batch_id) and self.quarantine.has(batch_id):
            return
        run_concurrently(
            self.spark,
            lambda: self._renew(batch_id, ledger.filter("transaction_id IS NOT NULL")),
            lambda: self.quarantine.write(
                batch_id, ledger.filter("transaction_id IS NULL")
            ),
        )

    def read(self) -> DataFrame:
        """Return each transaction's latest version, version count and first settled amount."""
        return self.current.read()

    def _renew(self, batch_id: int, batch_df: DataFrame) -> None:
        value_cols = [
            name for name in self.received.columns if name != "transaction_id"
        ]
        with log_and_recall(
            self.received, batch_id, batch_df, "settlement_row"
        ) as versions:
            transactions = versions.groupBy("transaction_id").agg(
                *[F.max_by(name, "settlement_row").alias(name) for name in value_cols],
                F.count_distinct("settlement_row").alias("version_count"),
                F.min_by("settled_amount", "settlement_row").alias("first_amount"),
            )
            self.current.write(batch_id, transactions)
