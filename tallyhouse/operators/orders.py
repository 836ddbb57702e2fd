"""Deduplicate order lines into orders."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import NET_TYPE
from tallyhouse.functions.reuse import reused
from tallyhouse.operators.skew import skew_join


def encode_null_order_ids(df: DataFrame, sentinel: str = "") -> DataFrame:
    """Replace a null `order_id` with a sentinel that cannot be a real id.

    This lets a regular equi-join match null ids. Unlike a null-safe join, it can reuse the
    partitioning of an aggregation on the same id.
    """
    return df.withColumn("order_id", F.coalesce("order_id", F.lit(sentinel)))


def decode_null_order_ids(df: DataFrame, sentinels: Sequence[str] = ("",)) -> DataFrame:
    """Convert the sentinels from `encode_null_order_ids` back to null."""
    order_id = F.col("order_id")
    return df.withColumn("order_id", F.when(~order_id.isin(*sentinels), order_id))


def deduplicate_order_lines(
    lines: DataFrame,
    scope: Sequence[str] = (),
    extras: Sequence[Column] = (),
    line_order: Sequence[str] = ("row_no",),
) -> DataFrame:
    """Keep the first line for each scope, platform and order id.

    Exports repeat an order's total and fee on each of its lines, so summing would overstate them.
    The first line's `row_no` becomes `order_row`, and `expected_net` is the total minus the
    platform fee. Lines with a null id form one order per platform.

    extras: additional aggregates over all of the order's lines.
    line_order: columns that uniquely order the lines within an order; the lowest comes first.
    """
    keys = [*scope, "platform", "order_id"]
    sort_key = (
        line_order[0] if len(line_order) == 1 else f"struct({', '.join(line_order)})"
    )
    # Use one aggregate per column rather than one struct: unused columns are pruned down to the
    # scan, and fixed-width columns keep the aggregation hash-based.
    first_values = [
        _first_value_by(name, sort_key) for name in lines.columns if name not in keys
    ]
    return (
        lines.groupBy(*keys)
        .agg(*first_values, *extras)
        .withColumnRenamed("row_no", "order_row")
        .withColumn(
            "expected_net", (F.col("total") - F.col("platform_fee")).cast(NET_TYPE)
        )
    )


def with_order_amounts(lines: DataFrame) -> DataFrame:
    """Replace each line's total and platform fee with those of its order's first line."""
    keys = ["platform", "order_id"]
    amount_cols = ["total", "platform_fee"]
    encoded = encode_null_order_ids(lines)
    orders = deduplicate_order_lines(encoded).select(*keys, *amount_cols)
    return decode_null_order_ids(
        skew_join(encoded.drop(*amount_cols), orders, keys, "inner", "row_no")
    )


@reused
def _first_value_by(name: str, position: str) -> Column:
    return F.expr(f"min_by({name}, {position}) AS {name}")
