"""Publish the report as three sheets of ordered, numbered lines."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.classes import is_anomaly
from tallyhouse.functions.wording import ORPHAN_ADVICE
from tallyhouse.operators import report
from tallyhouse.operators.matching import filter_classified_rows, filter_orphan_rows
from tallyhouse.operators.ordered import with_running_sums
from tallyhouse.operators.summary import build_footers
from tallyhouse.plans.publishing import save_results, save_summary
from tallyhouse.plans.run import RESULT_KEY, read_results
from tallyhouse.rules import DEFAULT_THRESHOLD, Money, Rules
from tallyhouse.session import run_concurrently
from tallyhouse.storage.files import join_path
from tallyhouse.storage.runs import Run

SHEETS = "sheets"

_ROW_ID_COLUMNS = (*RESULT_KEY, "order_id")


def report_sheets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: Money = DEFAULT_THRESHOLD,
    run_id: str | None = None,
) -> DataFrame:
    """Publish the report as sheets of numbered lines, and return those lines as written.

    Line 1 is the header. Details are in source order, followed by a blank line and the footer.
    Anomalies are sorted by descending absolute difference, and orphans are in ledger order. An
    empty anomaly or orphan sheet has a notice on line 2. Each sheet is a Parquet folder sorted by
    `line_no`, which also contains the labelled cells and highlights.
    """
    results = read_results(spark, data_dir, Rules(threshold))
    run = Run.start(spark, output_dir, run_id, Rules(threshold))
    saved_results = save_results(run, results)
    run.save_with(
        SHEETS, partial(_write_sheets, saved_results, save_summary(run, saved_results))
    )
    run.release(SHEETS)
    saved_sheets = (
        spark.read.parquet(join_path(run.path(SHEETS), sheet.folder)).select(
            "part", "line_no", "kind", *_ROW_ID_COLUMNS, "line_text"
        )
        for sheet in (report.DETAILS, report.ANOMALIES, report.ORPHANS)
    )
    return reduce(DataFrame.union, saved_sheets)


def _write_sheets(results: DataFrame, summary: DataFrame, folder: str) -> None:
    footers = build_footers(summary, ["row_count"])

    def build_text_line(line_no: Column, kind: str, text: Column) -> DataFrame:
        line = footers.select(line_no, F.lit(kind), text).toDF(
            "line_no", "kind", "line_text"
        )
        return line.filter("line_text IS NOT NULL")

    def write_sheet(
        sheet: report.Sheet, df: DataFrame, sort_keys: list[Column], trailer: DataFrame
    ) -> None:
        projected = df.select(
            *dict.fromkeys((*_ROW_ID_COLUMNS, *sheet.labels, "highlight"))
        )
        numbered = with_running_sums(projected, [], sort_keys, {"place": F.lit(1)})
        metadata_columns = (F.col("place") + 1).alias("line_no"), F.lit("row").alias(
            "kind"
        )
        body = report.apply_sheet_labels(
            numbered, sheet, "highlight", *metadata_columns, *_ROW_ID_COLUMNS
        )
        header = build_text_line(
            F.lit(1), "header", F.lit(",".join(sheet.labels.values()))
        )
        lines = header.union(trailer).unionByName(body, allowMissingColumns=True)
        lines = lines.withColumn("part", F.lit(sheet.title)).orderBy("line_no")
        lines.write.parquet(join_path(folder, sheet.folder))

    details = filter_classified_rows(results).select("*", report.class_highlight())
    anomalies = results.filter(is_anomaly()).select("*", report.pending_highlight())
    orphans = filter_orphan_rows(results).withColumns(
        {"suggestion": F.lit(ORPHAN_ADVICE), "highlight": F.lit(None).cast("string")}
    )
    details_footer = build_text_line(F.col("row_count") + 3, "footer", F.col("footer"))
    anomaly_notice = build_text_line(F.lit(2), "notice", F.col("anomaly_notice"))
    orphan_notice = build_text_line(F.lit(2), "notice", F.col("orphan_notice"))
    anomaly_sort_keys = [F.abs("difference").desc(), *report.source_sort_keys()]
    run_concurrently(
        results.sparkSession,
        partial(
            write_sheet,
            report.DETAILS,
            details,
            report.source_sort_keys(),
            details_footer,
        ),
        partial(
            write_sheet, report.ANOMALIES, anomalies, anomaly_sort_keys, anomaly_notice
        ),
        partial(
            write_sheet,
            report.ORPHANS,
            orphans,
            [F.col("settlement_row")],
            orphan_notice,
        ),
    )
