"""Streaming jobs for the payment ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import to_utc_date
from tallyhouse.functions.money import sum_amount
from tallyhouse.operators.changes import read_affected_rows
from tallyhouse.operators.matching import reconcile
from tallyhouse.rules import DEFAULT_THRESHOLD, Money, Rules
from tallyhouse.sources.feeds import LEDGER
from tallyhouse.sources.tables import read_orders
from tallyhouse.storage.batches import BatchLog, KeyedTable
from tallyhouse.storage.files import join_path
from tallyhouse.storage.workspace import resolve_output_folder
from tallyhouse.streaming.streams import (
    run_available_now,
    build_batch_writer,
    build_upsert_writer,
    stream_ledger,
    stream_table,
)

LATE_AFTER_DAYS = 7

CLASSIFIED_PAYMENTS_SCHEMA = """
    settlement_row bigint, platform string, order_row bigint, order_id string,
    settled_amount decimal(18,4), difference decimal(20,4), class_code string, subtag string
"""

_KNOWN_ORDERS_SCHEMA = """
    platform string, order_row bigint, order_id string, platform_fee decimal(18,4),
    expected_net decimal(20,4)
"""


def stream_classify_settlements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    threshold: Money = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Classify each new payment and append it to `classed_payments`, flagging orphans immediately.

    Orders are snapshotted on the first run, so a payment's classification does not depend on its
    arrival time.
    """
    folder = resolve_output_folder(spark, output_dir)
    orders = BatchLog(
        spark, join_path(folder, "known_orders"), _KNOWN_ORDERS_SCHEMA, "order_id"
    )
    orders.write(0, read_orders(spark, data_dir))
    classified = BatchLog(
        spark, join_path(folder, "classed_payments"), CLASSIFIED_PAYMENTS_SCHEMA
    )

    def classify_batch(batch_id: int, payments: DataFrame) -> None:
        payments.persist()
        try:
            affected_orders = read_affected_rows(orders, payments, "order_row")
            results = reconcile(affected_orders, payments, Rules(threshold))
            classified.write(batch_id, results.filter("has_settlement"))
        finally:
            payments.unpersist()

    ledger = stream_ledger(spark, data_dir, files_per_batch).select(
        "settlement_row", "order_id", "settled_amount", "channel_fee"
    )
    run_available_now(
        folder, classed_payments=build_batch_writer(ledger, classify_batch)
    )
    return classified.read()


def stream_daily_receipts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Aggregate `daily_receipts` by trade day and currency, with separate totals for late rows.

    Rows with a null trade day are written to `undated_payments`.
    """
    folder = resolve_output_folder(spark, output_dir)
    ledger = stream_ledger(spark, data_dir, files_per_batch)
    key_columns = ["trade_day", "settlement_currency"]
    is_late = F.datediff(to_utc_date("loaded_at"), "trade_day") > LATE_AFTER_DAYS
    totals = (
        ledger.filter("trade_day IS NOT NULL")
        .groupBy(*key_columns)
        .agg(
            F.count_if(~is_late).alias("row_count"),
            sum_amount("settled_amount", where=~is_late).alias("settled_amount"),
            sum_amount("channel_fee", where=~is_late).alias("channel_fee"),
            F.count_if(is_late).alias("late_count"),
            sum_amount("settled_amount", where=is_late).alias("late_amount"),
        )
    )
    table = KeyedTable(
        spark, join_path(folder, "daily_receipts"), totals.schema, key_columns
    )
    undated_writer = ledger.filter("trade_day IS NULL").writeStream.format("parquet")
    run_available_now(
        folder,
        daily_receipts=build_upsert_writer(totals, table),
        undated_payments=undated_writer.option(
            "path", join_path(folder, "undated_payments")
        ),
    )
    return table.read()


def stream_ledger_dedupe(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append distinct records to `ledger_records`, dropping duplicates however late they arrive.

    The deduplication key is the shop ID plus the raw text of all exported fields. `dropDuplicates`
    would shuffle every duplicate to one task, whereas an aggregation combines them before the
    shuffle. A record is new if its first and last batch timestamps are equal.
    """
    folder = resolve_output_folder(spark, output_dir)
    key_columns = ["shop_id", *[field.column for field in LEDGER.fields]]
    new_records = (
        stream_table(spark, data_dir, LEDGER.table, files_per_batch)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*key_columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .select(*key_columns)
    )
    table = BatchLog(spark, join_path(folder, "ledger_records"), new_records.schema)
    run_available_now(folder, ledger_records=build_upsert_writer(new_records, table))
    return table.read()
