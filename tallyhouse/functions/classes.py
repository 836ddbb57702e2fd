"""Reconciliation result classes and classification rules."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.money import within_tolerance
from tallyhouse.rules import DEFAULT_RULES, Rules

MATCHED = "matched"
FEE = "fee"
PENDING = "pending"
MISSING = "missing"
ORPHAN = "orphan"

# Classes for rows that have an order, from least to most severe.
ORDER_CLASSES = (MATCHED, FEE, PENDING, MISSING)

# Class labels, row colours and fee sub-tags displayed to finance staff.
LABELS = {
    MATCHED: "✅ 匹配",
    FEE: "⚠️ 手续费差异",
    PENDING: "❌ 待查",
    MISSING: "❌ 数据缺失",
}
HIGHLIGHTS = {MATCHED: "green", FEE: "yellow", PENDING: "red", MISSING: "red"}
BOTH_FEES_TAG = "复合扣费"
CHANNEL_FEE_TAG = "支付渠道手续费"
PLATFORM_FEE_TAG = "平台佣金扣费"


def is_class(*codes: str) -> Column:
    return F.col("class_code").isin(*codes)


def is_anomaly() -> Column:
    """Flag absolute differences above the threshold. A pending row exactly at it is not flagged."""
    return F.abs("difference") > F.col("threshold")


def class_code(
    has_settlement: Column,
    difference: Column,
    channel_fee: Column,
    threshold: Column,
    rules: Rules = DEFAULT_RULES,
) -> Column:
    """Classify an order's difference, treating overpayments and underpayments the same."""
    abs_difference = F.abs(difference)
    is_fee_match = matches_fee(difference, channel_fee, rules.fee_tolerance)
    return (
        F.when(~has_settlement, MISSING)
        .when((abs_difference <= threshold) & is_fee_match, FEE)
        .when(abs_difference < threshold, MATCHED)
        .otherwise(PENDING)
    )


def matches_fee(difference: Column, fee: Column, tolerance: Decimal) -> Column:
    """Check whether the absolute difference is within `tolerance` of a positive fee."""
    return F.coalesce(
        (fee > 0) & within_tolerance(F.abs(difference), fee, tolerance), F.lit(False)
    )


def fee_subtag(
    difference: Column,
    channel_fee: Column,
    platform_fee: Column,
    rules: Rules = DEFAULT_RULES,
) -> Column:
    """Tag a difference as a channel fee (the default), a platform fee or both."""
    return (
        F.when(
            ~matches_fee(difference, platform_fee, rules.subtag_tolerance),
            CHANNEL_FEE_TAG,
        )
        .when(
            matches_fee(difference, channel_fee, rules.subtag_tolerance), BOTH_FEES_TAG
        )
        .otherwise(PLATFORM_FEE_TAG)
    )


def lookup_by_class(mapping: Mapping[str, object]) -> Column:
    """Look up the row's `class_code` in `mapping`, returning null if it is absent."""
    pairs = [F.lit(item) for pair in mapping.items() for item in pair]
    return F.try_element_at(F.create_map(*pairs), F.col("class_code"))


def most_severe_class(where: Column | None = None) -> Column:
    """Aggregate to the most severe `class_code`, optionally filtering rows by `where`."""
    severity = lookup_by_class({code: rank for rank, code in enumerate(ORDER_CLASSES)})
    max_severity = F.max(severity if where is None else F.when(where, severity))
    return F.get(F.lit(list(ORDER_CLASSES)), max_severity)
