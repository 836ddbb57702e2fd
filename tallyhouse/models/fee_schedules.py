"""Fit a fee schedule per shop and platform: a rate on the order total plus a fixed fee."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.tables import read_orders
from tallyhouse.storage.workspace import materialize, save_output

SCHEDULE_KEY = ("shop_id", "platform")
MIN_ORDERS = 10


def fee_schedule_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    allowance: float = 2.0,
) -> DataFrame:
    """Write `fee_schedules` and count orders charged more than `allowance` above the fitted fee."""
    charged_orders = materialize(
        read_orders(spark, data_dir)
        .filter("total > 0 AND platform_fee > 0")
        .select(*SCHEDULE_KEY, "order_row", "total", "platform_fee")
    )
    schedules = save_output(fit_schedules(charged_orders), output_dir, "fee_schedules")
    residual = (
        F.col("platform_fee") - F.col("fixed_fee") - F.col("fee_rate") * F.col("total")
    )
    return (
        lookup_join(charged_orders, schedules, SCHEDULE_KEY, "inner", "order_row")
        .groupBy(*schedules.columns)
        .agg(F.count_if(F.round(residual, 6) > allowance).alias("overcharged_count"))
    )


def fit_schedules(orders: DataFrame) -> DataFrame:
    """Fit a least-squares regression of fee on total per shop and platform.

    Groups with fewer than `MIN_ORDERS` orders or a constant total are dropped.
    """
    return (
        orders.groupBy(*SCHEDULE_KEY)
        .agg(
            F.count("*").alias("order_count"),
            F.regr_slope("platform_fee", "total").alias("fee_rate"),
            F.regr_intercept("platform_fee", "total").alias("fixed_fee"),
            (F.min("total") < F.max("total")).alias("totals_differ"),
        )
        .filter(F.col("totals_differ") & (F.col("order_count") >= MIN_ORDERS))
        .drop("totals_differ")
    )
