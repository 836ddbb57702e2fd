"""Survival analysis of time to payment, accounting for right-censored orders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.matching import with_payment_totals
from tallyhouse.sources.tables import read_orders_and_ledger


def settlement_curve(
    spark: SparkSession, data_dir: str, cut_off: date = date(2026, 6, 29)
) -> DataFrame:
    """Compute each platform's Kaplan-Meier probability that an order is unpaid after `wait_days`.

    Orders still unpaid at `cut_off` are right-censored at that date.
    """
    is_paid = F.col("first_trade_day") <= cut_off
    duration = F.datediff(F.least("first_trade_day", F.lit(cut_off)), "order_day")
    window = Window.partitionBy("platform").orderBy("wait_days")
    at_risk = F.sum("orders").over(window.rowsBetween(0, Window.unboundedFollowing))
    conditional_survival = (F.col("at_risk") - F.col("paid_count")) / F.col("at_risk")
    return (
        with_payment_totals(*read_orders_and_ledger(spark, data_dir))
        .filter(F.col("order_id").isNotNull() & (F.col("order_day") <= cut_off))
        .groupBy("platform", F.greatest(duration, F.lit(0)).alias("wait_days"))
        .agg(F.count("*").alias("orders"), F.count_if(is_paid).alias("paid_count"))
        .select("platform", "wait_days", at_risk.alias("at_risk"), "paid_count")
        .filter(F.col("paid_count") > 0)
        .withColumn("unpaid_chance", F.product(conditional_survival).over(window))
    )
