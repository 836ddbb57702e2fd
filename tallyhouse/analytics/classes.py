"""Class breakdowns of reconciliation results, across thresholds and over time."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.classes import (
    ORDER_CLASSES,
    class_code,
    most_severe_class,
    is_anomaly,
    matches_fee,
)
from tallyhouse.functions.dates import truncate_to_month
from tallyhouse.functions.money import (
    AMOUNT_TYPE,
    THRESHOLD_TYPE,
    zero_if_null,
    sum_amount,
)
from tallyhouse.operators.matching import filter_classified_rows, reconcile
from tallyhouse.operators.orders import deduplicate_order_lines
from tallyhouse.operators.summary import class_counts, missing_amount
from tallyhouse.plans.run import read_classified
from tallyhouse.rules import DEFAULT_RULES, DEFAULT_THRESHOLD, Money, as_money
from tallyhouse.sources.tables import read_ledger, read_lines

SUBTOTAL = "all"
SWEEP_THRESHOLDS = ("0.50", "1.00", "2.00", "5.00", "10.00")


def class_summary(
    spark: SparkSession, data_dir: str, threshold: Money = DEFAULT_THRESHOLD
) -> DataFrame:
    """Aggregate row counts, order counts and amounts by platform, class and sub-tag.

    Subtotal rows are labelled 'all'. Order counts are not additive across classes, since an order
    may have rows in several. They are additive across platforms, so those subtotals are rolled up
    from the small output of the first aggregation.
    """
    group_cols = ["platform", "class_code", "subtag"]
    metric_cols = ["row_count", "order_count", "abs_amount", "net_amount"]
    return (
        read_classified(spark, data_dir, threshold)
        .select(
            "platform",
            "order_row",
            "difference",
            _explode_with_subtotal("class_code", "subtag"),
        )
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("order_row").alias("order_count"),
            F.sum(F.abs("difference")).alias("abs_amount"),
            F.sum("difference").alias("net_amount"),
        )
        .select(
            _explode_with_subtotal("platform"), "class_code", "subtag", *metric_cols
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("order_count").alias("order_count"),
            sum_amount("abs_amount").alias("abs_amount"),
            sum_amount("net_amount").alias("net_amount"),
        )
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, thresholds: Sequence[Money] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Compute the review workload per threshold and class using a single join.

    Rows that classify identically under every threshold are pre-aggregated, then one
    representative row per group is classified.
    """
    threshold_literals = [
        F.lit(value).cast(AMOUNT_TYPE)
        for value in sorted(set(map(as_money, thresholds)))
    ]
    exploded_threshold = F.explode(F.array(*threshold_literals)).alias("threshold")
    abs_diff = F.abs("difference")
    channel_fee = F.col("channel_fee")
    band = sum(
        (abs_diff > value).cast("int") + (abs_diff >= value).cast("int")
        for value in threshold_literals
    )
    is_fee_match = matches_fee(abs_diff, channel_fee, DEFAULT_RULES.fee_tolerance)
    class_expr = class_code(
        F.col("has_settlement"), abs_diff, channel_fee, F.col("threshold")
    )
    classified_groups = (
        read_classified(spark, data_dir)
        .groupBy("has_settlement", band.alias("band"), is_fee_match.alias("explained"))
        .agg(
            F.count("*").alias("rows"),
            F.sum(abs_diff).alias("amount"),
            F.max(abs_diff).alias("difference"),
            F.max_by(channel_fee, abs_diff).alias("channel_fee"),
        )
        .select("*", exploded_threshold)
        .withColumn("class_code", class_expr)
    )
    threshold_class_grid = (
        spark.range(1)
        .select(exploded_threshold)
        .withColumn("class_code", F.explode(F.lit(list(ORDER_CLASSES))))
    )
    return (
        classified_groups.unionByName(threshold_class_grid, allowMissingColumns=True)
        .groupBy("threshold", "class_code")
        .agg(
            zero_if_null(F.sum("rows")).alias("row_count"),
            zero_if_null(F.sum(F.when(is_anomaly(), F.col("rows")))).alias(
                "anomaly_count"
            ),
            sum_amount("amount").alias("abs_amount"),
        )
        .withColumn("threshold", F.col("threshold").cast(THRESHOLD_TYPE))
    )


def daily_classes(
    spark: SparkSession, data_dir: str, threshold: Money = DEFAULT_THRESHOLD
) -> DataFrame:
    """Aggregate results by platform and order day, with a rolling 7-day missing/pending rate."""
    window_7d = (
        Window.partitionBy("platform")
        .orderBy(F.unix_date("order_day"))
        .rangeBetween(-6, 0)
    )
    unresolved_count = F.sum(F.col("missing_count") + F.col("pending_count")).over(
        window_7d
    )
    rate = F.when(
        F.col("order_day").isNotNull(),
        unresolved_count / F.sum("row_count").over(window_7d),
    )
    return (
        read_classified(spark, data_dir, threshold)
        .groupBy("platform", "order_day")
        .agg(*class_counts(), missing_amount())
        .withColumn("trouble_rate_7d", rate)
    )


def top_anomalies(
    spark: SparkSession,
    data_dir: str,
    threshold: Money = DEFAULT_THRESHOLD,
    per_month: int = 20,
) -> DataFrame:
    """Return the top anomalous orders per platform and month by largest absolute difference."""
    neg_abs_diff = -F.abs("difference")
    anomaly_struct = F.struct("order_id", "settlement_row", "difference", "class_code")
    rank_window = Window.partitionBy("platform", "order_month").orderBy(
        neg_abs_diff, "order_row"
    )
    return (
        read_classified(spark, data_dir, threshold)
        .filter(is_anomaly())
        .groupBy(
            "platform", "order_row", truncate_to_month("order_day").alias("order_month")
        )
        .agg(
            F.min_by(anomaly_struct, F.struct(neg_abs_diff, "settlement_row")).alias(
                "worst"
            ),
            F.count("*").alias("anomaly_count"),
        )
        .select("platform", "order_month", "order_row", "worst.*", "anomaly_count")
        # Spark pushes this limit below the shuffle, so no task receives a full month of rows.
        .withColumn("review_rank", F.row_number().over(rank_window))
        .filter(F.col("review_rank") <= per_month)
        .select(
            "platform",
            "order_month",
            "review_rank",
            "order_row",
            "order_id",
            "settlement_row",
            "difference",
            "class_code",
            "anomaly_count",
        )
    )


def run_comparison(
    spark: SparkSession,
    data_dir: str,
    earlier_at: datetime = datetime(2026, 5, 1, tzinfo=UTC),
) -> DataFrame:
    """Summarize order class transitions between a run as of `earlier_at` and a run on all data.

    An order's state is the most severe class among its rows, or 'absent'. Both runs are computed
    as scopes of a single reconciliation, so the tables are read only once.
    """
    loaded_before_cutoff = F.col("loaded_at") < earlier_at
    run_flags = F.when(loaded_before_cutoff, F.lit([True, False])).otherwise(
        F.lit([False])
    )
    lines, ledger = (
        df.withColumn("is_earlier", F.explode(run_flags))
        for df in (read_lines(spark, data_dir), read_ledger(spark, data_dir))
    )
    results = reconcile(
        deduplicate_order_lines(lines, ["is_earlier"]), ledger, scope=["is_earlier"]
    )
    is_earlier = F.col("is_earlier")
    return (
        filter_classified_rows(results)
        .groupBy("platform", "order_id")
        .agg(
            F.coalesce(most_severe_class(is_earlier), F.lit("absent")).alias(
                "earlier_state"
            ),
            most_severe_class(~is_earlier).alias("later_state"),
            F.max(F.when(is_earlier, F.col("expected_net"))).alias("earlier_net"),
            F.max(F.when(~is_earlier, F.col("expected_net"))).alias("later_net"),
        )
        .groupBy("platform", "earlier_state", "later_state")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(F.col("earlier_net") != F.col("later_net")).alias(
                "restated_count"
            ),
            sum_amount("later_net").alias("expected_net"),
        )
    )


def _explode_with_subtotal(*col_names: str) -> Column:
    """Explode each row into two: one with the columns' original values and one with 'all'."""
    subtotal = F.struct(*[F.lit(SUBTOTAL).alias(name) for name in col_names])
    return F.inline(F.array(F.struct(*col_names), subtotal))
