"""Difference analysis: instalment netting, currency conversion and root cause classification."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.classes import PENDING, class_code, is_class
from tallyhouse.functions.money import TOTAL_TYPE, divide_to_cents, within_tolerance
from tallyhouse.operators.matching import (
    filter_classified_rows,
    reconcile,
    with_payment_totals,
)
from tallyhouse.plans.run import RESULT_KEY, read_classified
from tallyhouse.rules import DEFAULT_THRESHOLD, Money, Rules, as_money
from tallyhouse.sources.tables import read_orders_and_ledger, read_ledger, read_orders

CAUSE_TOLERANCE = Decimal("0.02")


def reconcile_net_per_order(
    spark: SparkSession, data_dir: str, threshold: Money = DEFAULT_THRESHOLD
) -> DataFrame:
    """Classify each order against its total payments, so instalments do not show as differences.

    Duplicate or corrected transactions are deduplicated to their latest ledger row.
    """
    fallback_key = F.when(F.col("transaction_id").isNull(), F.col("settlement_row"))
    payment_cols = ("order_id", "trade_day", "settled_amount", "channel_fee")
    latest_payments = (
        read_ledger(spark, data_dir)
        .groupBy("transaction_id", fallback_key)
        .agg(*[F.max_by(name, "settlement_row").alias(name) for name in payment_cols])
    )
    difference = (F.col("expected_net") - F.col("settled_amount")).cast(TOTAL_TYPE)
    class_expr = class_code(
        ~F.col("is_missing"),
        difference,
        F.col("channel_fee"),
        F.lit(as_money(threshold)),
    )
    return with_payment_totals(read_orders(spark, data_dir), latest_payments).select(
        "platform",
        "order_row",
        "order_id",
        "expected_net",
        "settlement_count",
        "settled_amount",
        "channel_fee",
        difference.alias("difference"),
        class_expr.alias("class_code"),
    )


def pending_causes(
    spark: SparkSession, data_dir: str, threshold: Money = DEFAULT_THRESHOLD
) -> DataFrame:
    """Label each pending difference with its likely cause, so only unexplained ones need review."""
    orders, ledger = read_orders_and_ledger(spark, data_dir)
    orders_with_counts = with_payment_totals(orders, ledger).select(
        *orders.columns, "settlement_count"
    )
    settled = F.col("settled_amount")
    total = F.col("total")
    difference = F.col("difference")
    channel_fee = F.col("channel_fee")
    platform_fee = F.col("platform_fee")
    cause = (
        F.when((settled == 0) | (total == 0), "zero_amount")
        .when(settled < 0, "refund")
        .when(_is_currency_converted(), "foreign_currency")
        .when(F.col("settlement_count") > 1, "several_settlements")
        .when(
            _within_cause_tolerance(settled, total)
            | _within_cause_tolerance(settled + channel_fee, total),
            "gross_paid",
        )
        .when(_within_cause_tolerance(difference, platform_fee), "platform_fee_twice")
        .when(
            _within_cause_tolerance(difference, platform_fee + channel_fee), "both_fees"
        )
        .when(
            _within_cause_tolerance(difference, F.col("fulfilment_fee")),
            "fulfilment_fee",
        )
        .otherwise("unexplained")
    )
    return (
        filter_classified_rows(reconcile(orders_with_counts, ledger, Rules(threshold)))
        .filter(F.col("has_settlement") & is_class(PENDING))
        .select(*RESULT_KEY, "order_id", "difference", cause.alias("cause"))
    )


def fx_differences(
    spark: SparkSession, data_dir: str, threshold: Money = DEFAULT_THRESHOLD
) -> DataFrame:
    """Reclassify converted payments in USD to separate FX effects from real differences."""
    usd_amount = divide_to_cents(F.col("settled_amount"), F.col("exchange_rate"))
    usd_difference = (
        F.col("expected_net") - F.col("usd_amount").cast(TOTAL_TYPE)
    ).cast(TOTAL_TYPE)
    usd_class = class_code(
        F.lit(True), F.col("usd_difference"), F.col("channel_fee"), F.col("threshold")
    )
    return (
        read_classified(spark, data_dir, threshold)
        .filter(_is_currency_converted())
        .withColumn("usd_amount", usd_amount)
        .withColumn("usd_difference", usd_difference)
        .select(
            *RESULT_KEY,
            "settlement_currency",
            "class_code",
            "usd_amount",
            "usd_difference",
            usd_class.alias("usd_class_code"),
        )
    )


def _is_currency_converted() -> Column:
    return (F.col("exchange_rate") > 0) & (F.col("exchange_rate") != 1)


def _within_cause_tolerance(left: Column, right: Column) -> Column:
    return within_tolerance(left, right, CAUSE_TOLERANCE)
