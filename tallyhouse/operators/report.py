"""Build a run's report sheets and format them for display."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyhouse.functions.classes import (
    HIGHLIGHTS,
    PENDING,
    lookup_by_class,
    is_anomaly,
)
from tallyhouse.functions.money import round_to_cents
from tallyhouse.functions.wording import ORPHAN_ADVICE
from tallyhouse.sources.feeds import platform_rank

ANOMALY_COLUMNS = (
    "platform",
    "order_row",
    "settlement_row",
    "order_id",
    "total",
    "settled_amount",
    "difference",
    "classification",
)
ORPHAN_COLUMNS = (
    "settlement_row",
    "transaction_id",
    "order_id",
    "settled_amount",
    "channel_fee",
    "settlement_currency",
)


class Sheet(NamedTuple):
    """A report sheet's output folder, title and column labels.

    Folder names are ASCII because a JVM without a UTF-8 locale cannot create non-ASCII paths.
    """

    folder: str
    title: str
    labels: Mapping[str, str]


# Titles and column labels use the terminology familiar to finance staff.
DETAILS = Sheet(
    "details",
    "对账结果",
    {
        "order_id": "订单号",
        "platform": "平台",
        "total": "平台应收",
        "platform_fee": "平台手续费",
        "expected_net": "预期净到账",
        "settled_amount": "支付到账",
        "channel_fee": "支付手续费",
        "difference": "差异金额",
        "classification": "差异归类",
        "subtag": "差异子标签",
    },
)
ANOMALIES = Sheet(
    "anomalies",
    "异常清单",
    {
        "order_id": "订单号",
        "platform": "平台",
        "total": "平台应收",
        "settled_amount": "支付到账",
        "difference": "差异金额",
        "classification": "差异归类",
    },
)
ORPHANS = Sheet(
    "orphans",
    "孤儿流水",
    {
        "transaction_id": "支付流水号",
        "order_id": "关联订单号",
        "settled_amount": "到账金额",
        "channel_fee": "手续费",
        "settlement_currency": "币种",
        "suggestion": "建议处理动作",
    },
)


def source_sort_keys() -> list[Column]:
    """Return the sort keys for source order: platform, order row, then ledger row."""
    return [platform_rank(), F.col("order_row"), F.col("settlement_row")]


def select_anomalies(results: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return results whose absolute difference exceeds their threshold, largest first per scope."""
    return (
        results.filter(is_anomaly())
        .select(*scope, *ANOMALY_COLUMNS)
        .orderBy(*scope, F.abs("difference").desc(), *source_sort_keys())
    )


def with_recommended_action(orphans: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Select the orphan report columns and add the recommended action as `suggestion`."""
    return orphans.select(
        *scope, *ORPHAN_COLUMNS, F.lit(ORPHAN_ADVICE).alias("suggestion")
    )


def round_amounts(df: DataFrame) -> DataFrame:
    """Round decimal columns to cents for display. Classification runs earlier, on exact values."""
    amount_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: round_to_cents(name) for name in amount_cols})


def class_highlight() -> Column:
    return lookup_by_class(HIGHLIGHTS).alias("highlight")


def pending_highlight() -> Column:
    return F.lit(HIGHLIGHTS[PENDING]).alias("highlight")


def apply_sheet_labels(df: DataFrame, sheet: Sheet, *extra_cols: Column) -> DataFrame:
    """Select and label the sheet's columns, rounding amounts and leaving missing columns blank."""
    labelled_cols = [
        (F.col(name) if name in df.columns else F.lit("")).alias(label)
        for name, label in sheet.labels.items()
    ]
    return round_amounts(df).select(*labelled_cols, *extra_cols)
