"""Receivables reports: running balances, aging of unpaid orders and settlement lag."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import truncate_to_month
from tallyhouse.functions.money import TOTAL_TYPE, sum_amount
from tallyhouse.operators.matching import with_payment_totals
from tallyhouse.operators.ordered import with_running_sums
from tallyhouse.plans.run import read_classified
from tallyhouse.sources.tables import read_orders_and_ledger, read_ledger, read_orders


def order_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's open balance after every instalment, duplicate payment and refund.

    Rows with a null trade day sort last.
    """
    payments = (
        read_classified(spark, data_dir)
        .filter(F.col("has_settlement") & F.col("order_id").isNotNull())
        .select(
            "platform",
            "order_id",
            "settlement_row",
            "trade_day",
            "settled_amount",
            "expected_net",
        )
    )
    running_totals = with_running_sums(
        payments,
        keys=["order_id", "platform"],
        order=[F.col("trade_day").asc_nulls_last(), "settlement_row"],
        sums={"payment_no": F.lit(1), "settled_to_date": F.col("settled_amount")},
    )
    return running_totals.select(
        "platform",
        "order_id",
        "settlement_row",
        "trade_day",
        "payment_no",
        "settled_amount",
        F.col("settled_to_date").cast(TOTAL_TYPE),
        (F.col("expected_net") - F.col("settled_to_date"))
        .cast(TOTAL_TYPE)
        .alias("balance"),
    )


def open_balance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's daily receivable: cumulative expected net minus all payments received."""
    expected = read_orders(spark, data_dir, ["shop_id"]).select(
        "shop_id", F.col("order_day").alias("business_day"), "expected_net"
    )
    received = read_ledger(spark, data_dir).select(
        "shop_id", F.col("trade_day").alias("business_day"), "settled_amount"
    )
    cumulative_window = Window.partitionBy("shop_id").orderBy("business_day")
    balance = F.sum(F.col("expected_net") - F.col("settled_amount")).over(
        cumulative_window
    )
    return (
        expected.unionByName(received, allowMissingColumns=True)
        .filter(F.col("business_day").isNotNull())
        .groupBy("shop_id", "business_day")
        .agg(
            *[
                sum_amount(name).alias(name)
                for name in ("expected_net", "settled_amount")
            ]
        )
        .withColumn("open_balance", balance.cast(TOTAL_TYPE))
    )


def missing_aging(
    spark: SparkSession, data_dir: str, as_of: date = date(2026, 6, 30)
) -> DataFrame:
    """Group unpaid orders by shop, platform and age band to separate normal delays from losses."""
    age_days = F.datediff(F.lit(as_of), "order_day")
    age_band = (
        F.when(age_days <= 7, "0-7")
        .when(age_days <= 30, "8-30")
        .when(age_days <= 60, "31-60")
        .when(age_days > 60, "61+")
        .otherwise("unknown")
    )
    return (
        with_payment_totals(*read_orders_and_ledger(spark, data_dir))
        .filter("is_missing")
        .groupBy("shop_id", "platform", age_band.alias("age_band"))
        .agg(
            F.count("*").alias("order_count"),
            sum_amount(F.abs("expected_net")).alias("missing_amount"),
            F.min("order_day").alias("oldest_day"),
        )
    )


def settlement_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize days from order to first payment by platform and month, with exact percentiles.

    Percentiles come from a histogram of orders per lag, whose size is bounded by the date range.
    """
    month_window = Window.partitionBy("platform", "order_month")
    return (
        with_payment_totals(*read_orders_and_ledger(spark, data_dir))
        .withColumn("lag", F.datediff("first_trade_day", "order_day"))
        .filter("order_id IS NOT NULL AND lag IS NOT NULL")
        .groupBy("platform", truncate_to_month("order_day").alias("order_month"), "lag")
        .agg(F.count("*").alias("orders"))
        .withColumns(
            {
                "orders_so_far": F.sum("orders").over(month_window.orderBy("lag")),
                "month_orders": F.sum("orders").over(month_window),
            }
        )
        .groupBy("platform", "order_month")
        .agg(
            F.sum("orders").alias("order_count"),
            (F.sum(F.col("lag") * F.col("orders")) / F.sum("orders")).alias(
                "mean_days"
            ),
            _lag_percentile(50).alias("median_days"),
            _lag_percentile(95).alias("p95_days"),
            F.max("lag").alias("max_days"),
        )
    )


def _lag_percentile(percentile: int) -> Column:
    reaches_percentile = (
        F.col("orders_so_far") * 100 >= F.col("month_orders") * percentile
    )
    return F.min(F.when(reaches_percentile, F.col("lag")))
