"""Source feed checks: unparseable values, conflicting lines, id collisions and late arrivals."""

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.cells import AMOUNT_TYPES, unreadable_reason
from tallyhouse.functions.dates import truncate_to_month, to_utc_date
from tallyhouse.functions.money import TOTAL_TYPE, sum_amount
from tallyhouse.functions.reuse import reused
from tallyhouse.operators.matching import with_payment_totals
from tallyhouse.sources.feeds import (
    LEDGER,
    Feed,
    resolve_columns,
    platform_rank,
    select_raw_fields,
)
from tallyhouse.sources.tables import TableFolder, read_ledger, read_lines, read_orders
from tallyhouse.storage.workspace import save_output

AUDITED_AMOUNT_FIELDS = (
    "item_total",
    "shipping",
    "tax",
    "total",
    "platform_fee",
    "income",
    "outlay",
    "channel_fee",
    "exchange_rate",
    "settled_amount",
)

TOTAL_TOLERANCE = Decimal("0.01")
MONTH_END_CLOSE_DAYS = 3


def bad_amount_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every amount that is silently coerced to 0 on load to `bad_amounts`, with a reason."""
    folder = TableFolder(spark, data_dir)
    tables = folder.read([*folder.platforms(), folder.ledger()])
    invalid_cells = [_find_unparseable_cells(df, feed) for feed, df in tables.items()]
    return save_output(
        reduce(DataFrame.union, invalid_cells), output_dir, "bad_amounts"
    )


def conflicting_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose lines conflict on total or fee, which keeping the first line would mask."""
    return (
        read_lines(spark, data_dir)
        .groupBy("platform", "order_id", "total", "platform_fee")
        .agg(
            F.count("*").alias("lines"),
            F.min("row_no").alias("first_row"),
            F.max("row_no").alias("last_row"),
        )
        .groupBy("platform", "order_id")
        .agg(
            F.sum("lines").alias("line_count"),
            F.count("*").alias("version_count"),
            F.min_by("total", "first_row").alias("first_total"),
            F.min_by("platform_fee", "first_row").alias("first_fee"),
            F.max_by("total", "last_row").alias("last_total"),
            F.max_by("platform_fee", "last_row").alias("last_fee"),
            F.min("total").alias("min_total"),
            F.max("total").alias("max_total"),
        )
        .filter(F.col("version_count") > 1)
    )


def order_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose stated total does not match the sum of their lines.

    `repeated_lines` counts duplicate lines, which suggest the order was exported twice.
    """
    line_amount = F.col("item_total") + F.col("shipping") + F.col("tax")
    stated_total = F.min_by("total", "row_no")
    computed_total = F.sum("amount")
    return (
        read_lines(spark, data_dir)
        .filter(F.col("order_id").isNotNull())
        .groupBy("platform", "order_id", "sku", "item_total", "shipping", "tax")
        .agg(
            F.count("*").alias("copies"),
            F.sum(line_amount).alias("amount"),
            F.min_by("total", "row_no").alias("total"),
            F.min("row_no").alias("row_no"),
        )
        .groupBy("platform", "order_id")
        .agg(
            stated_total.alias("total"),
            computed_total.cast(TOTAL_TYPE).alias("lines_amount"),
            (stated_total - computed_total).cast(TOTAL_TYPE).alias("gap"),
            F.sum("copies").alias("line_count"),
            (F.sum("copies") - F.count("*")).alias("repeated_lines"),
        )
        .filter(F.abs("gap") > TOTAL_TOLERANCE)
    )


def cross_platform_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order ids used on multiple platforms and the payment amount overcounted as a result."""
    sorted_platforms = F.sort_array(
        F.collect_list(F.struct(platform_rank(), "platform"))
    )
    colliding_ids = (
        read_orders(spark, data_dir)
        .filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.array_join(sorted_platforms["platform"], ",").alias("platforms"),
            sum_amount("expected_net").alias("expected_net"),
            (F.count("*") - 1).cast("int").alias("extra_platforms"),
        )
        .filter(F.col("extra_platforms") > 0)
    )
    overcounted_amount = (F.col("settled_amount") * F.col("extra_platforms")).cast(
        TOTAL_TYPE
    )
    return with_payment_totals(colliding_ids, read_ledger(spark, data_dir)).select(
        "order_id",
        "platforms",
        "expected_net",
        "settlement_count",
        "settled_amount",
        overcounted_amount.alias("overcounted_amount"),
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows loaded after month-end close, by source and month."""
    lines = read_lines(spark, data_dir).select(
        F.col("platform").alias("source"),
        F.col("order_day").alias("day"),
        "shop_id",
        "loaded_at",
    )
    ledger = read_ledger(spark, data_dir).select(
        F.lit(LEDGER.name), "trade_day", "shop_id", "loaded_at"
    )
    load_day = to_utc_date("loaded_at")
    is_late = load_day > F.date_add(F.last_day("day"), MONTH_END_CLOSE_DAYS)
    return (
        lines.union(ledger)
        .groupBy("source", truncate_to_month("day").alias("business_month"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_late).alias("late_count"),
            F.count_distinct(F.when(is_late, F.col("shop_id"))).alias(
                "late_shop_count"
            ),
            F.max(F.datediff(load_day, "day")).alias("max_delay_days"),
        )
    )


def _find_unparseable_cells(df: DataFrame, feed: Feed) -> DataFrame:
    resolved_cols = resolve_columns(feed, df.columns)
    fields = [field for field in AUDITED_AMOUNT_FIELDS if field in resolved_cols]
    return (
        select_raw_fields(df, feed, fields)
        .select(
            "source",
            "row_no",
            "shop_id",
            F.inline(F.array(*map(_validate_amount_field, fields))),
        )
        .filter(F.col("reason").isNotNull())
        .select("source", "row_no", "standard_field", "shop_id", "raw_text", "reason")
    )


@reused
def _validate_amount_field(field: str) -> Column:
    return F.struct(
        F.lit(field).alias("standard_field"),
        F.col(field).alias("raw_text"),
        unreadable_reason(F.col(field), AMOUNT_TYPES[field]).alias("reason"),
    )
