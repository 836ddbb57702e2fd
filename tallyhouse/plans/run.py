"""Jobs that reconcile all orders against the full ledger in one run, regardless of shop."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import wording
from tallyhouse.functions.classes import fee_subtag, is_anomaly, matches_fee
from tallyhouse.functions.money import round_to_cents
from tallyhouse.operators import report
from tallyhouse.operators.matching import (
    filter_classified_rows,
    find_orphans,
    reconcile,
)
from tallyhouse.operators.ordered import rank_descending
from tallyhouse.operators.summary import CLASS_COUNT_COLUMNS, summarize
from tallyhouse.plans import publishing
from tallyhouse.plans.publishing import NO_WEBHOOK, Webhook
from tallyhouse.rules import DEFAULT_RULES, DEFAULT_THRESHOLD, Money, Rules
from tallyhouse.sources.tables import (
    TableFolder,
    read_orders_and_ledger,
    read_ledger,
    read_lines,
)
from tallyhouse.storage.runs import Run

RESULT_KEY = ("platform", "order_row", "settlement_row")


def read_results(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile a data folder and return the results, including orphans. Writes no output."""
    return reconcile(*read_orders_and_ledger(spark, data_dir), rules)


def read_classified(
    spark: SparkSession, data_dir: str, threshold: Money = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows of `read_results`, excluding orphans."""
    return filter_classified_rows(read_results(spark, data_dir, Rules(threshold)))


def reconcile_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: Money = DEFAULT_THRESHOLD,
    run_id: str | None = None,
    webhook: Webhook = NO_WEBHOOK,
    with_report: bool = False,
) -> DataFrame:
    """Reconcile and publish results, anomalies, orphans, summary, narrative, alert and load audit.

    Returns the classified rows: one per order and ledger row pair matched on order id, and one
    per unpaid order. Pass the `run_id` of an interrupted run to resume it.
    """
    run = Run.start(spark, output_dir, run_id, Rules(threshold))
    saved_results = publishing.publish_run(
        run, TableFolder(spark, data_dir), webhook, with_report
    )
    return filter_classified_rows(saved_results).select(*publishing.CLASSIFIED_COLUMNS)


def publish_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: Money = DEFAULT_THRESHOLD,
    run_id: str | None = None,
) -> DataFrame:
    """Publish the labelled three-sheet report and return its details, rounded and highlighted.

    Pass the `run_id` of an earlier run to build the report from that run's persisted results.
    """
    results = read_results(spark, data_dir, Rules(threshold))
    run = Run.start(spark, output_dir, run_id, Rules(threshold))
    saved_results = publishing.save_results(run, results)
    publishing.save_report(
        run, saved_results, publishing.save_summary(run, saved_results)
    )
    run.release(publishing.REPORT)
    display_columns = [name for name in report.DETAILS.labels if name not in RESULT_KEY]
    return report.round_amounts(
        filter_classified_rows(saved_results).select(
            *RESULT_KEY, *display_columns, report.class_highlight()
        )
    )


def orphan_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger rows that match no order on any platform, with a recommended action."""
    orphans = find_orphans(read_lines(spark, data_dir), read_ledger(spark, data_dir))
    return report.with_recommended_action(orphans)


def anomaly_list(
    spark: SparkSession, data_dir: str, threshold: Money = DEFAULT_THRESHOLD
) -> DataFrame:
    """Rank results that exceed the threshold by absolute difference; ties share a rank."""
    anomalies = read_classified(spark, data_dir, threshold).filter(is_anomaly())
    ranked = rank_descending(
        anomalies.select(*report.ANOMALY_COLUMNS),
        [],
        F.abs("difference"),
        RESULT_KEY,
        "anomaly_rank",
    )
    return ranked.select("anomaly_rank", *report.ANOMALY_COLUMNS)


def run_summary(
    spark: SparkSession, data_dir: str, threshold: Money = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return one row of counts, amounts at risk, min/max difference, platforms and most urgent orders."""
    return summarize(read_results(spark, data_dir, Rules(threshold))).select(
        *CLASS_COUNT_COLUMNS,
        "anomaly_count",
        "orphan_count",
        round_to_cents("missing_amount", 38).alias("missing_amount"),
        round_to_cents("orphan_amount", 38).alias("orphan_amount"),
        round_to_cents("max_difference").alias("max_difference"),
        round_to_cents("min_difference").alias("min_difference"),
        "platforms",
        "missing_platforms",
        F.col("top_missing.order_id").alias("top_missing_order"),
        F.col("top_pending.order_id").alias("top_pending_order"),
    )


def run_messages(
    spark: SparkSession, data_dir: str, threshold: Money = DEFAULT_THRESHOLD
) -> DataFrame:
    """Preview a run's narrative, alert and report footer without publishing them."""
    return summarize(read_results(spark, data_dir, Rules(threshold))).select(
        wording.narrative().alias("narrative"),
        wording.severity().alias("severity"),
        wording.alert_message().alias("message"),
        wording.render_template(wording.FOOTER).alias("footer"),
    )


def fee_subtags(
    spark: SparkSession, data_dir: str, threshold: Money = DEFAULT_THRESHOLD
) -> DataFrame:
    """Tag each settled result with the fee type its difference matches, regardless of class."""
    difference = F.col("difference")
    fees = (F.col("channel_fee"), F.col("platform_fee"))
    matches_channel_fee, matches_platform_fee = (
        matches_fee(difference, fee, DEFAULT_RULES.subtag_tolerance) for fee in fees
    )
    return (
        read_classified(spark, data_dir, threshold)
        .filter("has_settlement")
        .select(
            *RESULT_KEY,
            "class_code",
            "difference",
            fee_subtag(difference, *fees).alias("subtag"),
            (matches_channel_fee | matches_platform_fee).alias("explained"),
        )
    )


def reconcile_strict_ids(
    spark: SparkSession, data_dir: str, threshold: Money = DEFAULT_THRESHOLD
) -> DataFrame:
    """Reconcile without matching null order ids and return classified rows and orphans together."""
    return read_results(spark, data_dir, Rules(threshold, null_ids_match=False)).select(
        *RESULT_KEY,
        "order_id",
        "expected_net",
        "settled_amount",
        "difference",
        "class_code",
    )
