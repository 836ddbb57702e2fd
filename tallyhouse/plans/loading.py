"""Jobs that load the raw feeds into standardized tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import zero_if_null
from tallyhouse.operators.orders import deduplicate_order_lines, with_order_amounts
from tallyhouse.sources.feeds import LEDGER, ORDER_CURRENCY, PLATFORMS
from tallyhouse.sources.tables import read_ledger, read_lines
from tallyhouse.storage.workspace import save_output


def load_order_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    platforms: Sequence[str] = PLATFORMS,
) -> DataFrame:
    """Write `order_lines`: all feed lines, each with its order's total and platform fee."""
    lines = with_order_amounts(read_lines(spark, data_dir, platforms)).select(
        "platform",
        "row_no",
        "order_id",
        "sku",
        "item_total",
        "shipping",
        "tax",
        "currency",
        "created_at",
        "total",
        "platform_fee",
    )
    return save_output(lines, output_dir, "order_lines")


def load_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    platforms: Sequence[str] = PLATFORMS,
) -> DataFrame:
    """Write `orders`: lines deduplicated by platform and order id, keeping the first line."""
    orders = deduplicate_order_lines(read_lines(spark, data_dir, platforms)).select(
        "platform",
        "order_row",
        "order_id",
        "shop_id",
        "order_day",
        "total",
        "platform_fee",
        F.lit(ORDER_CURRENCY).alias("currency"),
    )
    return save_output(orders, output_dir, "orders")


def load_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `ledger`: the payment channel's ledger as typed rows, including duplicates."""
    ledger = read_ledger(spark, data_dir).select(
        "settlement_row",
        "shop_id",
        "transaction_id",
        "order_id",
        "trade_date",
        "trade_day",
        "income",
        "outlay",
        "channel_fee",
        "exchange_rate",
        "settled_amount",
        "settlement_currency",
    )
    return save_output(ledger, output_dir, "ledger")


def feed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, orders and null order ids per shop and source."""
    count_exprs = [
        F.count("*").alias("row_count"),
        F.count_if(F.col("order_id").isNull()).alias("null_id_count"),
    ]
    platform_counts = (
        read_lines(spark, data_dir)
        .groupBy("shop_id", F.col("platform").alias("source"), "order_id")
        .agg(*count_exprs)
        .groupBy("shop_id", "source")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("order_count"),
            F.sum("null_id_count").alias("null_id_count"),
        )
    )
    ledger_counts = (
        read_ledger(spark, data_dir)
        .groupBy("shop_id", F.lit(LEDGER.name).alias("source"))
        .agg(*count_exprs)
    )
    shop_order_count = F.sum("order_count").over(Window.partitionBy("shop_id"))
    return platform_counts.unionByName(
        ledger_counts, allowMissingColumns=True
    ).withColumn("shop_order_count", zero_if_null(shop_order_count))
