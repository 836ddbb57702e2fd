"""Control totals that verify the row counts and amounts of a run and its published output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.classes import ORPHAN, PENDING, is_class
from tallyhouse.functions.money import THRESHOLD_TYPE, zero_if_null, sum_amount
from tallyhouse.operators.matching import reconcile
from tallyhouse.operators.orders import deduplicate_order_lines, encode_null_order_ids
from tallyhouse.operators.summary import orphan_count
from tallyhouse.plans import publishing
from tallyhouse.sources.tables import read_ledger, read_lines
from tallyhouse.storage.runs import read_published

CONTROL_TOTALS = (
    "line_count",
    "order_count",
    "ledger_count",
    "row_count",
    "orphan_count",
    "expected_net",
    "ledger_amount",
    "orphan_amount",
    "repeated_expected",
    "repeated_settled",
    "difference_sum",
)

_BALANCED_CONDITION = """
    row_count = due_rows AND orphan_count = due_orphans AND difference_sum =
        expected_net + repeated_expected - ledger_amount + orphan_amount - repeated_settled
"""


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a run's control totals as one row. Evaluating it fails if they do not balance."""
    orders = deduplicate_order_lines(
        read_lines(spark, data_dir), extras=[F.count("*").alias("line_count")]
    )
    ledger = read_ledger(spark, data_dir)
    return check_control_totals(orders, ledger, reconcile(orders, ledger))


def check_control_totals(
    orders: DataFrame, ledger: DataFrame, results: DataFrame
) -> DataFrame:
    """Validate results against totals computed independently from the inputs.

    `orders` must have a `line_count` column. Join fan-out counts an order with k ledger rows k
    times and a ledger row with j orders j times. `repeated_expected` and `repeated_settled` are
    the amounts added by that fan-out.
    """
    output_totals = results.agg(
        F.count("order_row").alias("row_count"),
        orphan_count(),
        sum_amount("settled_amount", where=is_class(ORPHAN)).alias("orphan_amount"),
        sum_amount("difference").alias("difference_sum"),
    )
    combined_totals = _compute_input_totals(orders, ledger).unionByName(
        output_totals, allowMissingColumns=True
    )
    totals = combined_totals.agg(
        *[F.max(name).alias(name) for name in combined_totals.columns]
    )
    error_message = F.concat(
        F.lit("control totals do not balance: "), F.to_json(F.struct("*"))
    )
    return totals.filter(
        F.assert_true(F.expr(_BALANCED_CONDITION), error_message).isNull()
    ).select(*CONTROL_TOTALS)


def count_published_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    """Count the rows actually published by each completed run in `output_dir`."""
    read_output = partial(read_published, spark, output_dir)
    result_counts = (
        read_output(publishing.RESULTS)
        .groupBy("run_id")
        .agg(
            F.count("order_row").alias("row_count"),
            F.count_if(is_class(PENDING)).alias("pending_count"),
        )
    )
    outputs = {
        "anomaly_count": read_output(publishing.ANOMALIES),
        "orphan_count": read_output(publishing.ORPHANS),
        "narrative_count": read_output(publishing.NARRATIVE, "text", wholetext=True),
        "alert_count": read_output(publishing.ALERTS),
    }
    output_counts = [
        df.groupBy("run_id").agg(F.count("*").alias(name))
        for name, df in outputs.items()
    ]
    runs = read_output(publishing.SUMMARY).select(
        "run_id", F.col("threshold").cast(THRESHOLD_TYPE)
    )
    for counts in (result_counts, *output_counts):
        runs = runs.join(counts, "run_id", "left")
    return runs.withColumns(
        {n: zero_if_null(n) for n in ("row_count", "pending_count", *outputs)}
    )


def _compute_input_totals(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    order_totals = (
        encode_null_order_ids(orders)
        .groupBy("order_id")
        .agg(
            F.sum("line_count").alias("lines"),
            F.count("*").alias("orders"),
            F.sum("expected_net").alias("expected"),
        )
    )
    payment_totals = (
        encode_null_order_ids(ledger)
        .groupBy("order_id")
        .agg(F.count("*").alias("payments"), F.sum("settled_amount").alias("settled"))
    )
    order_count = F.col("orders")
    payment_count = F.col("payments")
    return order_totals.join(payment_totals, "order_id", "full").agg(
        zero_if_null(F.sum("lines")).alias("line_count"),
        zero_if_null(F.sum(order_count)).alias("order_count"),
        zero_if_null(F.sum(payment_count)).alias("ledger_count"),
        zero_if_null(F.sum(order_count * F.coalesce(payment_count, F.lit(1)))).alias(
            "due_rows"
        ),
        zero_if_null(F.sum(F.when(order_count.isNull(), payment_count))).alias(
            "due_orphans"
        ),
        sum_amount("expected").alias("expected_net"),
        sum_amount("settled").alias("ledger_amount"),
        sum_amount(F.col("expected") * (payment_count - 1)).alias("repeated_expected"),
        sum_amount(F.col("settled") * (order_count - 1)).alias("repeated_settled"),
    )
