"""Reconcile all shops in one job, each with its own order lines, ledger rows and threshold."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.classes import MISSING, PENDING, is_class
from tallyhouse.functions.money import THRESHOLD_TYPE
from tallyhouse.operators import report
from tallyhouse.operators.alerts import (
    DELIVERED,
    Transport,
    build_alert_events,
    deliver_alert_events,
    post_json,
)
from tallyhouse.operators.matching import filter_orphan_rows, reconcile
from tallyhouse.operators.skew import lookup_join
from tallyhouse.operators.summary import (
    CLASS_COUNT_COLUMNS,
    build_footers,
    most_urgent,
    build_narratives,
    summarize,
)
from tallyhouse.plans.publishing import RESULT_COLUMNS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import read_orders_and_ledger, read_table
from tallyhouse.storage.runs import Run
from tallyhouse.storage.text_files import write_text_per_key

SHOP_SCOPE = ("shop_id",)

SHOP_RESULTS = "shop_results"
SHOP_ANOMALIES = "shop_anomalies"
SHOP_ORPHANS = "shop_orphans"
SHOP_SUMMARIES = "shop_summaries"
SHOP_NARRATIVES = "shop_narratives"
SHOP_CONCLUSIONS = "shop_conclusions"
SHOP_ALERTS = "shop_alerts"
SHOP_DELIVERIES = "shop_deliveries"


def read_shop_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-shop reconciliation results. Shops with no configured threshold use the default."""
    thresholds = read_table(spark, data_dir, "shops").select("shop_id", "threshold")
    orders, ledger = read_orders_and_ledger(spark, data_dir, SHOP_SCOPE)
    return reconcile(
        lookup_join(orders, thresholds, SHOP_SCOPE, "left", "order_row"),
        ledger,
        scope=SHOP_SCOPE,
    )


def summarize_shops(results: DataFrame) -> DataFrame:
    """Return one summary row per shop with orders, excluding shops that have only ledger rows."""
    return summarize(results, SHOP_SCOPE).filter(F.col("row_count") > 0)


def reconcile_shops(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Publish all shops' results, anomalies, orphans and summaries, and return per-shop metrics.

    Files are sorted rather than partitioned by shop, so a filter on `shop_id` skips most Parquet
    pages and the file count does not grow with the number of shops.
    """
    results = read_shop_results(spark, data_dir).select(*SHOP_SCOPE, *RESULT_COLUMNS)
    run = Run.start(spark, output_dir, run_id)
    saved_results = run.save(SHOP_RESULTS, results.sortWithinPartitions(*SHOP_SCOPE))
    summaries, _, _ = run_concurrently(
        spark,
        lambda: run.save(SHOP_SUMMARIES, summarize_shops(saved_results)),
        lambda: run.save(
            SHOP_ANOMALIES, report.select_anomalies(saved_results, SHOP_SCOPE)
        ),
        lambda: run.save(
            SHOP_ORPHANS,
            report.with_recommended_action(
                filter_orphan_rows(saved_results), SHOP_SCOPE
            ),
        ),
    )
    run.release(SHOP_RESULTS, SHOP_SUMMARIES, SHOP_ANOMALIES, SHOP_ORPHANS)
    return summaries.select(
        "shop_id",
        F.col("threshold").cast(THRESHOLD_TYPE),
        *CLASS_COUNT_COLUMNS,
        "anomaly_count",
        "orphan_count",
        "missing_amount",
        "orphan_amount",
        "max_difference",
        "min_difference",
    )


def worst_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's most urgent missing order and most urgent pending order."""
    return (
        read_shop_results(spark, data_dir)
        .filter(is_class(MISSING, PENDING))
        .groupBy("shop_id", "class_code")
        .agg(most_urgent(MISSING, PENDING).alias("worst"))
        .select("shop_id", "class_code", "worst.*")
    )


def report_footers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's report footer with counts, plus notices for any empty sheets."""
    return build_footers(
        summarize_shops(read_shop_results(spark, data_dir)), SHOP_SCOPE
    )


def shop_narratives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Publish each shop's plain-language report as a UTF-8 text file keyed by run id and shop.

    The `shop_conclusions` output stores the same narratives as a table, with their conclusions.
    """
    narratives = build_narratives(
        summarize_shops(read_shop_results(spark, data_dir)), SHOP_SCOPE
    )
    run = Run.start(spark, output_dir, run_id)
    saved_narratives = run.save(SHOP_CONCLUSIONS, narratives)
    run.save_with(
        SHOP_NARRATIVES,
        partial(write_text_per_key, saved_narratives, "shop_id", "narrative"),
    )
    run.release(SHOP_CONCLUSIONS, SHOP_NARRATIVES)
    return saved_narratives


def shop_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Publish one routed alert event per shop, even for normal runs, without delivering it."""
    events = _build_shop_alert_events(spark, data_dir)
    run = Run.start(spark, output_dir, run_id)
    saved_events = run.save(SHOP_ALERTS, events)
    run.release(SHOP_ALERTS)
    return saved_events


def deliver_shop_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    transport: Transport = post_json,
    addresses: DataFrame | None = None,
) -> DataFrame:
    """Post each shop's alert to its webhook and publish the delivery statuses.

    Connection errors and rejected requests never fail the run, and rerunning a completed `run_id`
    does not resend alerts. `addresses` provides each shop's `webhook_url` and defaults to the
    `shops` table.
    """
    events = _build_shop_alert_events(spark, data_dir)
    addresses = read_table(spark, data_dir, "shops") if addresses is None else addresses
    addresses = addresses.select("shop_id", "webhook_url")
    run = Run.start(spark, output_dir, run_id)
    events_with_urls = run.save(SHOP_ALERTS, events).join(addresses, "shop_id", "left")
    deliveries = deliver_alert_events(events_with_urls, transport).select(
        "shop_id",
        "severity",
        "channel",
        "delivery_status",
        (F.col("delivery_status") == DELIVERED).alias("delivered"),
    )
    saved_deliveries = run.save(SHOP_DELIVERIES, deliveries)
    run.release(SHOP_ALERTS, SHOP_DELIVERIES)
    return saved_deliveries


def _build_shop_alert_events(spark: SparkSession, data_dir: str) -> DataFrame:
    routing = read_table(spark, data_dir, "shops").select(
        "shop_id", "alert_channel", "webhook_url"
    )
    summaries = (
        summarize_shops(read_shop_results(spark, data_dir))
        .join(routing, "shop_id", "left")
        .withColumn("has_webhook", F.coalesce("webhook_url", F.lit("")) != "")
    )
    return build_alert_events(summaries, SHOP_SCOPE)
