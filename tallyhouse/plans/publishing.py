"""Publish a run by persisting its results once and deriving the other outputs from that copy.

This keeps the outputs consistent even if the input changes before an interrupted run is resumed,
and avoids recomputing the large join.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import AMOUNT_TYPE
from tallyhouse.operators import report
from tallyhouse.operators.alerts import (
    FEISHU,
    Transport,
    build_alert_events,
    deliver_alert_events,
    post_json,
)
from tallyhouse.operators.load_record import build_load_audit
from tallyhouse.operators.matching import (
    filter_classified_rows,
    filter_orphan_rows,
    reconcile,
)
from tallyhouse.operators.orders import deduplicate_order_lines
from tallyhouse.operators.summary import build_footers, build_narratives, summarize
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_exports import CSV_DIALECT
from tallyhouse.sources.feeds import (
    LEDGER,
    PLATFORMS,
    FeedError,
    FeedFolder,
    standardize_ledger,
    standardize_lines,
)
from tallyhouse.storage.files import join_path, write_text
from tallyhouse.storage.runs import Run

RESULTS = "results"
ANOMALIES = "anomalies"
ORPHANS = "orphans"
SUMMARY = "summary"
NARRATIVE = "narrative"
ALERTS = "alerts"
DELIVERIES = "deliveries"
REPORT = "report"
LOADS = "loads"
STOPS = "stops"

CLASSIFIED_COLUMNS = (
    "platform",
    "order_row",
    "settlement_row",
    "order_id",
    "total",
    "platform_fee",
    "expected_net",
    "transaction_id",
    "settled_amount",
    "channel_fee",
    "exchange_rate",
    "has_settlement",
    "difference",
    "class_code",
    "classification",
    "subtag",
)
RESULT_COLUMNS = (*CLASSIFIED_COLUMNS, "settlement_currency", "threshold")


@dataclass(frozen=True)
class Webhook:
    """Alert destination for a run. Without a URL, the alert is recorded but not sent."""

    url: str | None = field(default=None, repr=False)
    channel: str = FEISHU
    transport: Transport = post_json


NO_WEBHOOK = Webhook()


def publish_run(
    run: Run,
    folder: FeedFolder,
    webhook: Webhook = NO_WEBHOOK,
    with_report: bool = False,
    platforms: Sequence[str] = PLATFORMS,
) -> DataFrame:
    """Reconcile a folder, publish the run's missing outputs and return its persisted results.

    The `loads` output is an audit of what was loaded and what was skipped. If the input is
    rejected, the run publishes only `stops`: the same audit with the rejection reason.
    """
    outputs = [RESULTS, LOADS, ANOMALIES, ORPHANS, SUMMARY, NARRATIVE, ALERTS]
    outputs += [DELIVERIES] if webhook.url else []
    outputs += [REPORT] if with_report else []
    if run.has_released(*outputs):
        return run.read(RESULTS)
    tables = {}
    try:
        feeds = folder.platforms(platforms)
        tables = folder.read([*feeds, LEDGER] if folder.paths(LEDGER) else feeds)
        orders = deduplicate_order_lines(
            standardize_lines({feed: tables[feed] for feed in feeds})
        )
        results = reconcile(
            orders, standardize_ledger(tables[folder.ledger()]), run.rules
        )
    except FeedError as error:
        run.save(STOPS, build_load_audit(folder, tables, str(error)))
        run.release(STOPS)
        raise
    saved_results, _ = run_concurrently(
        run.spark,
        lambda: save_results(run, results),
        lambda: run.save(LOADS, build_load_audit(folder, tables)),
    )

    def publish_summary_outputs() -> None:
        summary = save_summary(run, saved_results)
        steps = [
            partial(_save_narrative, run, summary),
            partial(_publish_alert, run, summary, webhook),
        ]
        if with_report:
            steps.append(partial(save_report, run, saved_results, summary))
        run_concurrently(run.spark, *steps)

    run_concurrently(
        run.spark,
        publish_summary_outputs,
        lambda: run.save(ANOMALIES, report.select_anomalies(saved_results)),
        lambda: run.save(
            ORPHANS, report.with_recommended_action(filter_orphan_rows(saved_results))
        ),
    )
    run.release(*outputs)
    return saved_results


def save_results(run: Run, results: DataFrame) -> DataFrame:
    """Save the classified rows and orphans together, as produced by a single join."""
    return run.save(RESULTS, results.select(*RESULT_COLUMNS))


def save_summary(run: Run, results: DataFrame) -> DataFrame:
    threshold = F.lit(run.rules.threshold).cast(AMOUNT_TYPE)
    return run.save(SUMMARY, summarize(results).withColumn("threshold", threshold))


def save_report(run: Run, results: DataFrame, summary: DataFrame) -> None:
    """Write the report as one folder per sheet, with `title.txt` and labelled `rows` as CSV.

    The details sheet is in source order and includes `footer.txt`. An empty sheet contains
    `notice.txt` instead of `rows`.
    """
    run.save_with(REPORT, partial(_write_report, results, summary))


def _write_report(results: DataFrame, summary: DataFrame, folder: str) -> None:
    spark = results.sparkSession
    footer_row = build_footers(summary).first()

    def write_sheet(
        sheet: report.Sheet, notice: str | None, df: DataFrame, *extra_columns: Column
    ) -> None:
        sheet_path = partial(join_path, folder, sheet.folder)
        write_text(spark, sheet_path("title.txt"), sheet.title)
        if notice:
            write_text(spark, sheet_path("notice.txt"), notice)
        else:
            report.apply_sheet_labels(df, sheet, *extra_columns).write.csv(
                sheet_path("rows"), **CSV_DIALECT
            )

    write_text(
        spark, join_path(folder, report.DETAILS.folder, "footer.txt"), footer_row.footer
    )
    details = filter_classified_rows(results).orderBy(*report.source_sort_keys())
    anomalies = report.select_anomalies(results)
    orphans = report.with_recommended_action(filter_orphan_rows(results)).orderBy(
        "settlement_row"
    )
    run_concurrently(
        spark,
        partial(write_sheet, report.DETAILS, None, details, report.class_highlight()),
        partial(
            write_sheet,
            report.ANOMALIES,
            footer_row.anomaly_notice,
            anomalies,
            report.pending_highlight(),
        ),
        partial(write_sheet, report.ORPHANS, footer_row.orphan_notice, orphans),
    )


def _save_narrative(run: Run, summary: DataFrame) -> None:
    def write_narrative(folder: str) -> None:
        text = build_narratives(summary).first().narrative
        write_text(run.spark, join_path(folder, "narrative.txt"), text)

    run.save_with(NARRATIVE, write_narrative)


def _publish_alert(run: Run, summary: DataFrame, webhook: Webhook) -> None:
    routing_columns = {
        "alert_channel": F.lit(webhook.channel),
        "has_webhook": F.lit(bool(webhook.url)),
    }
    events = run.save(ALERTS, build_alert_events(summary.withColumns(routing_columns)))
    if webhook.url:
        # Pass the URL as data rather than a literal to keep it out of query plans and logs.
        webhook_url = run.spark.createDataFrame(
            pa.table({"url": [webhook.url]})
        ).scalar()
        run.save(
            DELIVERIES,
            deliver_alert_events(
                events.withColumn("webhook_url", webhook_url), webhook.transport
            ),
        )
