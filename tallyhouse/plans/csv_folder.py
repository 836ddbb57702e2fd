"""Run reconciliation directly on a folder of CSV exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import sum_amount
from tallyhouse.plans.publishing import NO_WEBHOOK, Webhook, publish_run
from tallyhouse.rules import DEFAULT_THRESHOLD, Money, Rules
from tallyhouse.sources.csv_exports import ExportFolder
from tallyhouse.sources.feeds import PLATFORMS
from tallyhouse.sources.tables import table_path
from tallyhouse.storage.runs import Run


def reconcile_exports(
    spark: SparkSession,
    export_dir: str,
    output_dir: str | None = None,
    threshold: Money = DEFAULT_THRESHOLD,
    run_id: str | None = None,
    webhook: Webhook = NO_WEBHOOK,
    with_report: bool = False,
    platforms: Sequence[str] = PLATFORMS,
) -> DataFrame:
    """Reconcile a folder of CSV exports, then publish and return the results, including orphans."""
    run = Run.start(spark, output_dir, run_id, Rules(threshold))
    return publish_run(
        run, ExportFolder(spark, export_dir), webhook, with_report, platforms
    )


def import_exports(spark: SparkSession, export_dir: str, data_dir: str) -> None:
    """Write CSV exports, with values unchanged, to the Parquet tables that all other jobs read."""
    folder = ExportFolder(spark, export_dir)
    for feed, df in folder.read([*folder.platforms(), folder.ledger()]).items():
        df.write.parquet(table_path(data_dir, feed.table))


def summarize_by_class(results: DataFrame) -> DataFrame:
    """Return each class's row count and total absolute difference (settled amount for orphans)."""
    amount = F.coalesce(F.abs("difference"), "settled_amount")
    return results.groupBy("class_code").agg(
        F.count("*").alias("row_count"), sum_amount(amount).alias("amount")
    )
