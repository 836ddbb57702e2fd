"""Payment ledger checks: unbalanced rows, duplicate settlements and exchange rate outliers."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.cells import ascii_upper
from tallyhouse.functions.dates import truncate_to_month
from tallyhouse.functions.money import TOTAL_TYPE, round_to_cents
from tallyhouse.operators.ordered import lower_median, with_previous_row
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.tables import read_ledger
from tallyhouse.storage.workspace import materialize

BALANCE_TOLERANCE = Decimal("0.01")


def ledger_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger rows whose settled amount is not (income - outlay - fee) * exchange rate."""
    # Precision 19 fits any net amount and leaves enough digits to keep the product exact.
    net_amount = (F.col("income") - F.col("outlay") - F.col("channel_fee")).cast(
        "decimal(19,4)"
    )
    computed_amount = round_to_cents(net_amount * F.col("exchange_rate"), 31)
    return (
        read_ledger(spark, data_dir)
        .select(
            "settlement_row",
            "shop_id",
            "transaction_id",
            "settled_amount",
            computed_amount.cast("decimal(38,2)").alias("computed_amount"),
            (F.col("settled_amount") - computed_amount).cast(TOTAL_TYPE).alias("gap"),
        )
        .filter(F.abs("gap") > BALANCE_TOLERANCE)
    )


def duplicate_settlements(
    spark: SparkSession, data_dir: str, within_days: int = 3
) -> DataFrame:
    """Find duplicate payments by order and amount, each of which a run classifies as matched.

    `kind` distinguishes a row exported twice ('repeated_row') from a payment made twice
    ('second_payment').
    """
    payments = (
        read_ledger(spark, data_dir)
        .select(
            "settlement_row",
            "order_id",
            "settled_amount",
            "trade_day",
            "transaction_id",
        )
        .filter("order_id IS NOT NULL AND trade_day IS NOT NULL AND settled_amount > 0")
    )
    payments_with_previous = with_previous_row(
        payments,
        keys=["order_id", "settled_amount"],
        order=["trade_day", "settlement_row"],
        columns=["transaction_id"],
    )
    is_same_transaction = F.col("transaction_id").eqNullSafe(
        F.col("previous.transaction_id")
    )
    return payments_with_previous.select(
        "settlement_row",
        "order_id",
        "settled_amount",
        F.col("previous.settlement_row").alias("previous_row"),
        F.datediff("trade_day", "previous.trade_day").alias("days_apart"),
        F.when(is_same_transaction, "repeated_row")
        .otherwise("second_payment")
        .alias("kind"),
    ).filter(F.col("days_apart") <= within_days)


def exchange_rate_outliers(
    spark: SparkSession, data_dir: str, tolerance: Decimal = Decimal("0.03")
) -> DataFrame:
    """Find payments whose exchange rate deviates from their currency's monthly median.

    `tolerance` is the maximum allowed deviation, as a fraction of the median.
    """
    group_cols = ["currency", "trade_month"]
    rates = (
        read_ledger(spark, data_dir)
        .withColumns(
            {
                "currency": ascii_upper(F.trim("settlement_currency")),
                "trade_month": truncate_to_month("trade_day"),
            }
        )
        .filter("trade_month IS NOT NULL AND exchange_rate > 0 AND currency != ''")
    )
    medians = materialize(
        lower_median(rates, group_cols, "exchange_rate", "median_rate")
    )
    deviation = F.abs(F.col("exchange_rate") - F.col("median_rate"))
    return (
        lookup_join(rates, medians, group_cols, "inner", "settlement_row")
        .filter(deviation > F.col("median_rate") * Decimal(str(tolerance)))
        .select(
            "settlement_row",
            "shop_id",
            *group_cols,
            "exchange_rate",
            "median_rate",
            "settled_amount"
        )
    )
