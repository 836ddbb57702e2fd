"""Sales breakdowns of reconciliation results by product, order status and fee."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.cells import ascii_lower
from tallyhouse.functions.classes import MISSING, PENDING, most_severe_class, is_class
from tallyhouse.functions.dates import truncate_to_month
from tallyhouse.functions.money import zero_if_null, sum_amount
from tallyhouse.operators.matching import (
    filter_classified_rows,
    reconcile,
    with_payment_totals,
)
from tallyhouse.operators.orders import deduplicate_order_lines, encode_null_order_ids
from tallyhouse.operators.skew import skew_join
from tallyhouse.sources.tables import read_ledger, read_lines, read_orders
from tallyhouse.storage.workspace import materialize


def sku_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute unpaid amounts to SKUs.

    An unpaid order's expected net is allocated across its lines in proportion to their positive
    item totals, or equally if no item total is positive.
    """
    order_keys = ["platform", "order_id"]
    order_skus = materialize(
        encode_null_order_ids(read_lines(spark, data_dir))
        .groupBy(*order_keys, "sku")
        .agg(
            *[
                F.min_by(name, "row_no").alias(name)
                for name in ("row_no", "total", "platform_fee")
            ],
            F.count("*").alias("lines"),
            F.sum("item_total").alias("item_total"),
            F.sum(F.greatest("item_total", F.lit(0))).cast("double").alias("weight"),
        )
    )
    total_aggs = [F.sum(name).alias(f"all_{name}") for name in ("lines", "weight")]
    orders = deduplicate_order_lines(order_skus, extras=total_aggs)
    order_classes = (
        encode_null_order_ids(
            filter_classified_rows(reconcile(orders, read_ledger(spark, data_dir)))
        )
        .groupBy(*order_keys, "expected_net", "all_lines", "all_weight")
        .agg(most_severe_class().alias("class_code"))
    )
    share = F.coalesce(
        F.try_divide("weight", "all_weight"), F.col("lines") / F.col("all_lines")
    )
    unpaid_amount = F.when(is_class(MISSING), F.abs("expected_net") * share)
    return (
        skew_join(order_skus, order_classes, order_keys, "inner", "row_no")
        .groupBy("sku")
        .agg(
            F.sum("lines").alias("line_count"),
            sum_amount("item_total").alias("item_total"),
            F.count("*").alias("order_count"),
            F.count_if(is_class(MISSING)).alias("missing_orders"),
            F.count_if(is_class(PENDING)).alias("pending_orders"),
            zero_if_null(F.sum(unpaid_amount)).alias("missing_amount"),
        )
    )


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order counts and amounts by platform, latest status and payment gateway.

    Cancelled orders are expected to have no payment.
    """
    latest_aggs = [
        F.max_by(name, "row_no").alias(f"latest_{name}")
        for name in ("status", "gateway")
    ]
    orders = deduplicate_order_lines(read_lines(spark, data_dir), extras=latest_aggs)
    return (
        with_payment_totals(orders, read_ledger(spark, data_dir))
        .groupBy(
            "platform",
            _normalize_label("latest_status").alias("status"),
            _normalize_label("latest_gateway").alias("gateway"),
        )
        .agg(
            F.count("*").alias("order_count"),
            sum_amount("expected_net").alias("expected_net"),
            F.count_if("is_missing").alias("missing_count"),
            sum_amount(F.abs("expected_net"), where=F.col("is_missing")).alias(
                "missing_amount"
            ),
            sum_amount("settled_amount").alias("settled_amount"),
        )
    )


def fee_rates_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the combined platform, fulfilment and channel fee rate per platform and month."""
    amount_cols = ("total", "platform_fee", "fulfilment_fee", "channel_fee")
    fees = F.col("platform_fee") + F.col("fulfilment_fee") + F.col("channel_fee")
    month_index = F.year("order_month") * 12 + F.month("order_month")
    prev_month_window = (
        Window.partitionBy("platform").orderBy(month_index).rangeBetween(-1, -1)
    )
    orders = read_orders(spark, data_dir).filter(F.col("order_day").isNotNull())
    return (
        with_payment_totals(orders, read_ledger(spark, data_dir))
        .groupBy("platform", truncate_to_month("order_day").alias("order_month"))
        .agg(*[sum_amount(name).alias(name) for name in amount_cols])
        .withColumn(
            "fee_rate", F.try_divide(fees.cast("double"), F.col("total").cast("double"))
        )
        .withColumn("previous_rate", F.max("fee_rate").over(prev_month_window))
    )


def _normalize_label(col_name: str) -> Column:
    return F.coalesce(
        F.nullif(ascii_lower(F.trim(col_name)), F.lit("")), F.lit("unknown")
    )
