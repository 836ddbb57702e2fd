"""Jobs that link orphans to unpaid orders using rule-based matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.assignment import assign_greedily
from tallyhouse.operators.skew import skew_join
from tallyhouse.recovery import candidates
from tallyhouse.recovery.candidates import (
    MAX_LAG_DAYS,
    OpenItems,
    difference,
    lag_days,
    read_open_items,
)
from tallyhouse.rules import DEFAULT_THRESHOLD, Money, as_money
from tallyhouse.sources.feeds import platform_rank

LINK_KEY = ("settlement_row", "platform", "order_row")

# Orphans or orders that share these keys are interchangeable during assignment.
_ORPHAN_GROUP_KEYS = ("shop_id", "settled_amount", "trade_day")
_ORDER_GROUP_KEYS = ("shop_id", "expected_net", "order_day")


def orphan_id_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match normalized ids, ignoring case, spacing, punctuation, character width and leading zeros.

    `candidate_count` is the number of unpaid orders that match the orphan.
    """
    open_items = read_open_items(spark, data_dir)
    join_keys = ["shop_id", "plain_id"]
    unpaid = candidates.with_plain_id(open_items.unpaid, "order_id")
    candidate_counts = unpaid.groupBy(*join_keys).agg(
        F.count("*").alias("candidate_count")
    )
    unpaid_with_counts = skew_join(
        unpaid, candidate_counts, join_keys, "inner", "order_row"
    )
    return candidates.respelled_pairs(
        open_items._replace(unpaid=unpaid_with_counts)
    ).select(
        *LINK_KEY,
        "ledger_order_id",
        "order_id",
        "plain_id",
        difference().alias("difference"),
        "candidate_count",
    )


def orphan_typo_matches(
    spark: SparkSession, data_dir: str, tolerance: Money = DEFAULT_THRESHOLD
) -> DataFrame:
    """Match ids that differ by a single edit, where the amounts agree within `tolerance`."""
    return (
        candidates.mistyped_pairs(read_open_items(spark, data_dir))
        .select(
            *LINK_KEY, "ledger_order_id", "order_id", difference().alias("difference")
        )
        .filter(F.abs("difference") <= as_money(tolerance))
    )


def orphan_amount_candidates(
    spark: SparkSession,
    data_dir: str,
    tolerance: Money = DEFAULT_THRESHOLD,
    max_lag_days: int = MAX_LAG_DAYS,
) -> DataFrame:
    """Return all orphan and unpaid order pairs that match on shop, amount and date, ignoring ids."""
    open_items = read_open_items(spark, data_dir)
    return candidates.amount_pairs(
        open_items, as_money(tolerance), max_lag_days
    ).select(
        *LINK_KEY,
        "shop_id",
        difference().alias("difference"),
        lag_days().alias("lag_days"),
    )


def orphan_assignment(
    spark: SparkSession,
    data_dir: str,
    tolerance: Money = DEFAULT_THRESHOLD,
    max_lag_days: int = MAX_LAG_DAYS,
) -> DataFrame:
    """Assign orphans to unpaid orders one-to-one, by smallest amount difference, then shortest lag."""
    open_items = read_open_items(spark, data_dir)
    orphans = open_items.orphans.withColumn(
        "left", F.xxhash64(F.lit(0), *_ORPHAN_GROUP_KEYS)
    )
    unpaid = open_items.unpaid.withColumns(
        {"right": F.xxhash64(F.lit(1), *_ORDER_GROUP_KEYS), "part": platform_rank()}
    )
    groups = OpenItems(
        orphans.groupBy("left", *_ORPHAN_GROUP_KEYS).agg(
            F.min(LINK_KEY[0]).alias(LINK_KEY[0])
        ),
        unpaid.groupBy("right", *_ORDER_GROUP_KEYS).agg(
            F.min("order_row").alias("order_row")
        ),
    )
    priority_tier = (F.abs(difference()) * 10_000).cast("bigint") * (
        max_lag_days + 1
    ) + lag_days()
    candidate_links = candidates.amount_pairs(
        groups, as_money(tolerance), max_lag_days
    ).select(
        F.col("shop_id").alias("scope"), priority_tier.alias("tier"), "left", "right"
    )
    group_members = orphans.select("shop_id", "left", F.lit(0), "settlement_row").union(
        unpaid.select("shop_id", "right", "part", "order_row")
    )
    return (
        assign_greedily(
            group_members.toDF("scope", "class_id", "part", "row"), candidate_links
        )
        .toDF("settlement_row", "part", "order_row")
        .join(orphans.drop("shop_id").hint("merge"), "settlement_row")
        .join(unpaid.hint("merge"), ["part", "order_row"])
        .withColumns({"difference": difference(), "lag_days": lag_days()})
        .select(*LINK_KEY, "order_id", "shop_id", "difference", "lag_days")
    )
