"""Forecast each shop's daily receipts to help detect shortfalls.

The forecast distributes the shop's recent weekly level over the week using its historical weekday
seasonality. Daily receipts are winsorized first so that one bad amount does not distort it.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import TOTAL_TYPE, zero_if_null
from tallyhouse.sources.feeds import ORDER_CURRENCY
from tallyhouse.sources.tables import read_ledger

MIN_ACTIVE_DAYS = 60
BASELINE_WEEKS = 4
WEEKLY_DECAY = 0.75
WINSORIZE_FRACTION = 0.05


def receipts_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2026, 6, 1),
    weeks: int = 4,
) -> DataFrame:
    """Forecast the USD receipts of every active shop; see `forecast`."""
    ledger = read_ledger(spark, data_dir).filter(
        F.col("settlement_currency") == ORDER_CURRENCY
    )
    return forecast(ledger, first_day, weeks)


def forecast(ledger: DataFrame, first_day: date, weeks: int) -> DataFrame:
    """Forecast receipts per active shop and day from `first_day`, training only on earlier days.

    Each row also has the day's actual receipts and a naive baseline: the mean for the same weekday
    over the last four weeks of history.
    """
    daily_receipts = (
        ledger.filter("trade_day IS NOT NULL")
        .groupBy("shop_id", F.datediff("trade_day", F.lit(first_day)).alias("offset"))
        .agg(F.sum("settled_amount").alias("receipts"))
    )
    offset = F.col("offset")
    weekday = F.try_element_at("weekdays", F.pmod(offset, 7))
    share = F.coalesce(
        F.try_divide(zero_if_null(weekday["volume"]), "volume"), F.lit(1 / 7)
    )
    return (
        _fit_weekly_profiles(daily_receipts.filter(offset < 0))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(7 * weeks - 1))))
        .join(daily_receipts, ["shop_id", "offset"], "left")
        .select(
            "shop_id",
            F.date_add(F.lit(first_day), offset).alias("forecast_day"),
            zero_if_null("receipts").cast(TOTAL_TYPE).alias("actual_amount"),
            zero_if_null(weekday["baseline"]).alias("baseline_amount"),
            (F.col("weekly_level") * share).alias("forecast_amount"),
        )
    )


def _fit_weekly_profiles(history: DataFrame) -> DataFrame:
    """Compute each active shop's weekly level and its volume and baseline per weekday."""
    offset = F.col("offset")
    weeks_ago = F.floor((-1 - offset) / 7)
    weight = (1 - WEEKLY_DECAY) * F.pow(WEEKLY_DECAY, weeks_ago)
    recent_total = F.sum(F.when(weeks_ago < BASELINE_WEEKS, F.col("receipts"))).cast(
        "double"
    )
    return (
        history.withColumn("weekday", F.pmod(offset, 7))
        .withColumn("clipped", _winsorize(F.col("receipts").cast("double")))
        .groupBy("shop_id", "weekday")
        .agg(
            F.count("*").alias("active_days"),
            F.sum(weight * F.col("clipped")).alias("level"),
            F.sum(F.greatest("clipped", F.lit(0))).alias("volume"),
            (recent_total / BASELINE_WEEKS).alias("baseline"),
        )
        .groupBy("shop_id")
        .agg(
            F.sum("active_days").alias("active_days"),
            F.sum("level").alias("weekly_level"),
            F.sum("volume").alias("volume"),
            F.map_from_entries(
                F.collect_list(F.struct("weekday", F.struct("volume", "baseline")))
            ).alias("weekdays"),
        )
        .filter(F.col("active_days") >= MIN_ACTIVE_DAYS)
    )


def _winsorize(receipts: Column) -> Column:
    window = Window.partitionBy("shop_id", "weekday")
    bounds = F.percentile(receipts, [WINSORIZE_FRACTION, 1 - WINSORIZE_FRACTION]).over(
        window
    )
    return F.least(F.greatest(receipts, bounds[0]), bounds[1])
