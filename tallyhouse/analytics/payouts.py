"""Reconciliation and grouping of platform payout batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import TOTAL_TYPE, sum_amount
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.matching import with_payment_totals
from tallyhouse.operators.orders import deduplicate_order_lines
from tallyhouse.operators.skew import skew_join
from tallyhouse.sources.feeds import get_platforms_with_field
from tallyhouse.sources.tables import read_ledger, read_lines
from tallyhouse.storage.workspace import materialize


def payout_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each payout batch's expected total against the amount settled for its orders."""
    orders = deduplicate_order_lines(
        read_lines(spark, data_dir, get_platforms_with_field("payout_id"))
    )
    amount_cols = ("expected_net", "settled_amount", "channel_fee")
    return (
        with_payment_totals(orders, read_ledger(spark, data_dir))
        .groupBy("platform", "payout_id")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if("is_missing").alias("missing_count"),
            *[sum_amount(name).alias(name) for name in amount_cols],
        )
        .withColumn(
            "difference",
            (F.col("expected_net") - F.col("settled_amount")).cast(TOTAL_TYPE),
        )
    )


def payout_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of payouts that share orders, as they only balance as a group.

    The group id is the smallest payout id in the component.
    """
    order_payouts = materialize(
        read_lines(spark, data_dir, get_platforms_with_field("payout_id"))
        .select("platform", "order_id", "payout_id")
        .dropna()
        .distinct()
    )
    # Edges to each order's smallest payout id give the same components as all pairwise edges.
    order_keys = ["platform", "order_id"]
    anchors = order_payouts.groupBy(*order_keys).agg(F.min("payout_id").alias("anchor"))
    edges = materialize(
        skew_join(order_payouts, anchors, order_keys, "inner", "payout_id")
        .groupBy("platform", "payout_id", "anchor")
        .agg(F.count_if(F.col("payout_id") == F.col("anchor")).alias("anchored_orders"))
    )
    components = connected_components(edges, "payout_id", "anchor", scope=["platform"])
    payouts = materialize(
        edges.groupBy("platform", "payout_id")
        .agg(F.sum("anchored_orders").alias("anchored_orders"))
        .join(
            components.withColumnRenamed("node", "payout_id"),
            ["platform", "payout_id"],
            "left",
        )
        .withColumn("group_id", F.coalesce("root", "payout_id"))
    )
    group_sizes = payouts.groupBy("platform", "group_id").agg(
        F.count("*").alias("payout_count"),
        F.sum("anchored_orders").alias("order_count"),
    )
    return skew_join(
        payouts, group_sizes, ["platform", "group_id"], "inner", "payout_id"
    ).select("platform", "payout_id", "group_id", "payout_count", "order_count")
