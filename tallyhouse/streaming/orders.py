"""Streaming jobs that track order values, reconciliation state and payment deadlines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.classes import most_severe_class
from tallyhouse.functions.dates import add_hours
from tallyhouse.functions.money import zero_if_null
from tallyhouse.operators.changes import log_and_recall, read_affected_rows
from tallyhouse.operators.matching import filter_classified_rows, reconcile
from tallyhouse.operators.orders import deduplicate_order_lines
from tallyhouse.rules import DEFAULT_THRESHOLD, Money, Rules
from tallyhouse.storage.batches import BatchLog, KeyedTable
from tallyhouse.storage.files import join_path
from tallyhouse.storage.workspace import ScratchSpace, resolve_output_folder
from tallyhouse.streaming.streams import (
    run_available_now,
    build_batch_writer,
    build_upsert_writer,
    stream_lines_and_ledger,
    stream_lines,
)

WAIT_HOURS = 14 * 24

ORDER_STATES_SCHEMA = """
    platform string, order_row bigint, order_id string, expected_net decimal(20,4),
    settlement_count bigint, class_code string, max_abs_difference decimal(20,4)
"""
OVERDUE_ORDERS_SCHEMA = (
    "platform string, order_id string, first_loaded_at timestamp, deadline timestamp"
)

_ORDER_KEY = ["platform", "order_id"]
_ORDER_FACTS_SCHEMA = """
    order_id string, platform string, settled_amount decimal(18,4), channel_fee decimal(18,4),
    row_no bigint, total decimal(18,4), platform_fee decimal(18,4), copies bigint
"""
_ORDER_ARRIVALS_SCHEMA = "order_id string, platform string, first_loaded_at timestamp, last_loaded_at timestamp"


def stream_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert orders into `live_orders`, keeping the lowest `row_no` regardless of arrival order."""
    folder = resolve_output_folder(spark, output_dir)
    extra_aggs = [
        F.count("*").alias("line_count"),
        F.max("loaded_at").alias("last_loaded_at"),
    ]
    orders = deduplicate_order_lines(
        stream_lines(spark, data_dir, files_per_batch), extras=extra_aggs
    ).select(
        "platform",
        "order_row",
        "order_id",
        "total",
        "platform_fee",
        "line_count",
        "last_loaded_at",
    )
    table = KeyedTable(
        spark, join_path(folder, "live_orders"), orders.schema, _ORDER_KEY
    )
    run_available_now(folder, live_orders=build_upsert_writer(orders, table))
    return table.read()


def stream_reconcile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    threshold: Money = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Update `order_states` as order lines and payments arrive, in either order.

    A late line requires reclassifying all of its order's payments, which may be too many for one
    state store entry. The history is therefore stored in the `order_facts` table, and each batch
    reconciles only the affected order IDs.
    """
    folder = resolve_output_folder(spark, output_dir)
    facts = BatchLog(
        spark, join_path(folder, "order_facts"), _ORDER_FACTS_SCHEMA, "order_id"
    )
    states = KeyedTable(
        spark, join_path(folder, "order_states"), ORDER_STATES_SCHEMA, _ORDER_KEY
    )

    def update_states(batch_id: int, batch_df: DataFrame) -> None:
        with log_and_recall(
            facts, batch_id, _preaggregate_batch(batch_df), "row_no"
        ) as affected_facts:
            states.write(
                batch_id, _compute_order_states(affected_facts, Rules(threshold))
            )

    arrivals = stream_lines_and_ledger(spark, data_dir, files_per_batch).select(
        *[name for name in facts.columns if name != "copies"]
    )
    run_available_now(folder, order_states=build_batch_writer(arrivals, update_states))
    return states.read()


def stream_overdue_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append one alert to `overdue_orders` for each order with no payment within 14 days.

    The ledger drives event time: a deadline expires once a ledger row has a later load time.
    Alerts are never retracted, so batches only log arrivals, and deadlines are evaluated after all
    available files are read. The result is therefore independent of batch boundaries and order.
    """
    folder = resolve_output_folder(spark, output_dir)
    arrival_log = BatchLog(
        spark, join_path(folder, "order_sightings"), _ORDER_ARRIVALS_SCHEMA, "order_id"
    )
    alert_log = BatchLog(
        spark, join_path(folder, "overdue_orders"), OVERDUE_ORDERS_SCHEMA, "order_id"
    )
    pending_log = BatchLog(
        spark, join_path(folder, "waiting_orders"), _ORDER_ARRIVALS_SCHEMA
    )

    def log_arrivals(batch_id: int, batch_df: DataFrame) -> None:
        load_times = {
            name: F.col("loaded_at") for name in ("first_loaded_at", "last_loaded_at")
        }
        arrival_log.write(
            batch_id,
            _aggregate_load_times(batch_df.withColumns(load_times), *_ORDER_KEY),
        )

    arrivals = stream_lines_and_ledger(spark, data_dir, files_per_batch).select(
        *_ORDER_KEY, "loaded_at"
    )
    run_available_now(folder, overdue_orders=build_batch_writer(arrivals, log_arrivals))
    if arrival_log.last_batch() != pending_log.last_batch():
        _emit_overdue_alerts(arrival_log, pending_log, alert_log)
    return alert_log.read()


def _preaggregate_batch(batch_df: DataFrame) -> DataFrame:
    """Reduce a batch to each order's first line and each ID's distinct payments, with counts."""
    return batch_df.groupBy(*_ORDER_KEY, "settled_amount", "channel_fee").agg(
        *[
            F.min_by(name, "row_no").alias(name)
            for name in ("row_no", "total", "platform_fee")
        ],
        F.count("*").alias("copies"),
    )


def _compute_order_states(facts: DataFrame, rules: Rules) -> DataFrame:
    lines = facts.filter("platform IS NOT NULL").select(
        *_ORDER_KEY, "row_no", "total", "platform_fee"
    )
    payments = facts.filter("platform IS NULL").selectExpr(
        "row_no AS settlement_row",
        "order_id",
        "settled_amount",
        "channel_fee",
        "copies",
    )
    return (
        filter_classified_rows(
            reconcile(deduplicate_order_lines(lines), payments, rules)
        )
        .groupBy(*_ORDER_KEY, "order_row", "expected_net")
        .agg(
            zero_if_null(F.sum("copies")).alias("settlement_count"),
            most_severe_class().alias("class_code"),
            F.max(F.abs("difference")).alias("max_abs_difference"),
        )
    )


def _aggregate_load_times(arrivals: DataFrame, *keys: str) -> DataFrame:
    return arrivals.groupBy(*keys).agg(
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )


def _emit_overdue_alerts(
    arrival_log: BatchLog, pending_log: BatchLog, alert_log: BatchLog
) -> None:
    """Check the deadlines of pending and newly arrived orders, and alert on the overdue ones.

    Each check writes a batch to `pending_log`: the unpaid orders not yet overdue, plus the ledger's
    event time as a row with a null platform. It is written last, so an interruption loses no data.
    """
    batch_id = arrival_log.last_batch()
    last_checked_id = pending_log.last_batch()
    last_checked_id = -1 if last_checked_id is None else last_checked_id
    recent = pending_log.read_from(last_checked_id).union(
        arrival_log.read_from(last_checked_id + 1)
    )
    is_order = F.col("platform").isNotNull()
    with ScratchSpace() as scratch:
        ledger_time = scratch.table(_aggregate_load_times(recent.filter(~is_order)))
        candidate_orders = recent.filter(is_order & F.col("order_id").isNotNull())
        arrival_history = read_affected_rows(
            arrival_log, candidate_orders, "first_loaded_at"
        )
        load_times = scratch.table(_aggregate_load_times(arrival_history, *_ORDER_KEY))
        first_payments = load_times.filter(~is_order).selectExpr(
            "order_id", "first_loaded_at AS paid_at"
        )
        unpaid = scratch.table(
            load_times.filter(is_order & F.col("order_id").isNotNull())
            .withColumn("deadline", add_hours("first_loaded_at", WAIT_HOURS))
            .join(first_payments, "order_id", "left")
            .filter("paid_at IS NULL OR paid_at > deadline")
            .withColumn(
                "is_overdue",
                F.col("deadline") < ledger_time.select("last_loaded_at").scalar(),
            )
        )
        overdue = unpaid.filter("is_overdue")
        existing_alerts = read_affected_rows(
            alert_log, overdue, "first_loaded_at", before=batch_id
        )
        alert_log.write(
            batch_id, overdue.join(existing_alerts, _ORDER_KEY, "left_anti")
        )
        pending_log.write(
            batch_id,
            unpaid.filter("is_overdue IS NOT TRUE").unionByName(ledger_time, True),
        )
