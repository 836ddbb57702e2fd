"""Match orders to ledger rows and classify the differences."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import classes
from tallyhouse.functions.money import AMOUNT_TYPE, NET_TYPE, TOTAL_TYPE, zero_if_null
from tallyhouse.functions.reuse import reused
from tallyhouse.operators.orders import encode_null_order_ids, decode_null_order_ids
from tallyhouse.operators.skew import skew_join
from tallyhouse.rules import DEFAULT_RULES, Rules


def match_orders_to_ledger(
    orders: DataFrame,
    ledger: DataFrame,
    scope: Sequence[str] = (),
    null_ids_match: bool = True,
) -> DataFrame:
    """Full outer join orders and ledger rows on the scope columns and order id.

    The result has one row per matched pair, unpaid order (null `settlement_row`) and orphan (null
    `order_row`). Non-key ledger columns that collide with order columns get the prefix `ledger_`.
    """
    join_keys = [*scope, "order_id"]
    shared_columns = set(ledger.columns) & set(orders.columns) - set(join_keys)
    ledger = ledger.withColumnsRenamed(
        {name: f"ledger_{name}" for name in shared_columns}
    )
    # A different sentinel on each side prevents null ids from matching but still allows salting.
    order_sentinel = ""
    ledger_sentinel = "" if null_ids_match else "NULL"
    joined = skew_join(
        encode_null_order_ids(ledger, ledger_sentinel),
        encode_null_order_ids(orders, order_sentinel),
        join_keys,
        "full",
        "settlement_row",
    )
    return decode_null_order_ids(joined, (order_sentinel, ledger_sentinel))


def classify(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the difference, class, label and sub-tag to the output of `match_orders_to_ledger`.

    Each ledger row is compared with the order's full expected net, without currency conversion.
    If the input has a `threshold` column, its non-null values override `rules.threshold`.
    """
    for step in _build_classification_steps(rules, "threshold" in df.columns):
        df = df.withColumns(step)
    return df


def reconcile(
    orders: DataFrame,
    ledger: DataFrame,
    rules: Rules = DEFAULT_RULES,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return all classified order rows, plus unmatched ledger rows with class 'orphan'."""
    return classify(
        match_orders_to_ledger(orders, ledger, scope, rules.null_ids_match), rules
    )


def filter_classified_rows(results: DataFrame) -> DataFrame:
    """Return the result rows that have an order."""
    return results.filter(F.col("order_row").isNotNull())


def filter_orphan_rows(results: DataFrame) -> DataFrame:
    """Return the results for ledger rows with no matching order."""
    return results.filter(F.col("order_row").isNull())


def find_orphans(
    lines: DataFrame, ledger: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return ledger rows with no matching order line. Reads only the join keys from `lines`."""
    join_keys = [*scope, "order_id"]
    order_keys = encode_null_order_ids(lines).select(*join_keys).distinct()
    return decode_null_order_ids(
        skew_join(
            encode_null_order_ids(ledger),
            order_keys,
            join_keys,
            "left_anti",
            "settlement_row",
        )
    )


def with_payment_totals(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add each order's settlement count, amount and fee totals, and first trade day.

    The ledger is aggregated before the join to avoid duplicate orders and key skew.
    """
    payment_totals = (
        encode_null_order_ids(ledger)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("settlement_count"),
            F.sum("settled_amount").alias("settled_amount"),
            F.sum("channel_fee").alias("channel_fee"),
            F.min("trade_day").alias("first_trade_day"),
        )
    )
    return decode_null_order_ids(
        encode_null_order_ids(orders).join(payment_totals, "order_id", "left")
    ).withColumns(
        {
            "is_missing": F.col("settlement_count").isNull(),
            "settlement_count": zero_if_null("settlement_count"),
            "settled_amount": zero_if_null("settled_amount").cast(TOTAL_TYPE),
            "channel_fee": zero_if_null("channel_fee").cast(TOTAL_TYPE),
        }
    )


@reused
def _build_classification_steps(
    rules: Rules, own_thresholds: bool
) -> list[dict[str, Column]]:
    threshold = F.lit(rules.threshold)
    if own_thresholds:
        threshold = F.coalesce("threshold", threshold)
    difference = F.col("difference")
    channel_fee = F.col("channel_fee")
    code = classes.class_code(
        F.col("has_settlement"), difference, channel_fee, F.col("threshold"), rules
    )
    fee_subtag = classes.fee_subtag(
        difference, channel_fee, F.col("platform_fee"), rules
    )
    subtag = F.when(classes.is_class(classes.FEE), fee_subtag).otherwise("")
    return [
        {
            "threshold": threshold.cast(AMOUNT_TYPE),
            "has_settlement": F.col("settlement_row").isNotNull(),
            "difference": (F.col("expected_net") - zero_if_null("settled_amount")).cast(
                NET_TYPE
            ),
        },
        {
            "class_code": F.when(F.col("order_row").isNull(), classes.ORPHAN).otherwise(
                code
            )
        },
        {"classification": classes.lookup_by_class(classes.LABELS), "subtag": subtag},
    ]
