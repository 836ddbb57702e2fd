"""Read run history from shops' report folders and from this library's output folders."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.cells import read_day
from tallyhouse.functions.dates import SECONDS_PER_DAY
from tallyhouse.operators.ordered import rank_descending
from tallyhouse.operators.summary import CLASS_COUNT_COLUMNS
from tallyhouse.plans.publishing import LOADS, NARRATIVE, STOPS, SUMMARY
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.runs import list_finished_runs, read_published

# The prefix and suffix around the run timestamp in report file names.
WORKBOOK_AFFIXES = ("对账结果_", ".xlsx")
NARRATIVE_AFFIXES = ("对账报告_", ".txt")

MAX_NARRATIVE_DELAY_SECONDS = 60

_TIMESTAMP_PATTERN = r"\A[0-9]{8}_(?:[01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]\z"
_SECONDS_PER_HOUR = 3_600


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's past runs with their narratives, ranked newest first."""
    return list_runs(read_table(spark, data_dir, "report_files"))


def history_narrative_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match past workbooks to narratives timestamped up to a minute later."""
    return match_narratives_to_workbooks(read_table(spark, data_dir, "report_files"))


def read_load_audit(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the per-source load audit and final status of each run in an output folder.

    `run_status` is 'done' or 'stopped'. A stopped run that was completed later is 'done'.
    """
    audit_dfs = []
    if completed_ids := [
        run.run_id for run in list_finished_runs(spark, output_dir, LOADS)
    ]:
        orphan_counts = read_published(spark, output_dir, SUMMARY).select(
            "run_id", "orphan_count"
        )
        audit_dfs.append(
            read_published(spark, output_dir, LOADS).join(orphan_counts, "run_id")
        )
    if not completed_ids or list_finished_runs(spark, output_dir, STOPS):
        stopped_runs = read_published(spark, output_dir, STOPS).filter(
            ~F.col("run_id").isin(completed_ids)
        )
        audit_dfs.append(
            stopped_runs.withColumn("orphan_count", F.lit(None).cast("bigint"))
        )
    run_order_count = F.sum("order_count").over(Window.partitionBy("run_id"))
    return reduce(DataFrame.unionByName, audit_dfs).select(
        "run_id",
        "source",
        "status",
        "row_count",
        "order_count",
        F.expr("if(stop_reason IS NULL, 'done', 'stopped') AS run_status"),
        F.coalesce(run_order_count, F.lit(0)).alias("run_order_count"),
        "orphan_count",
        "stop_reason",
    )


def list_runs(report_files: DataFrame) -> DataFrame:
    """Return one row per workbook with the narrative of the same timestamp, or '' if none."""
    workbooks = _filter_by_filename(report_files, WORKBOOK_AFFIXES).select(
        "shop_id", "file_name", F.col("stamp").alias("run_stamp"), "modified_at"
    )
    ranked = rank_descending(
        workbooks.distinct(),
        ["shop_id"],
        F.col("modified_at"),
        ["file_name"],
        "recency_rank",
    )
    narratives = _select_narratives(report_files).withColumnRenamed(
        "stamp", "run_stamp"
    )
    return ranked.join(narratives, ["shop_id", "run_stamp"], "left").select(
        "shop_id",
        "file_name",
        "run_stamp",
        _format_timestamp("run_stamp").alias("run_time_text"),
        "modified_at",
        F.coalesce("content", F.lit("")).alias("report_text"),
        "recency_rank",
    )


def match_narratives_to_workbooks(report_files: DataFrame) -> DataFrame:
    """Match each workbook with a valid timestamp to its shop's first narrative at or after it.

    This is a forward as-of join with a tolerance of `MAX_NARRATIVE_DELAY_SECONDS`. The window is
    partitioned by shop and hour to bound its size. Narratives from the first minute of an hour
    are replicated into the previous hour so that matches can cross the boundary.
    """
    epoch_seconds = F.col("second")
    file_hour = F.floor(epoch_seconds / _SECONDS_PER_HOUR)
    earliest_hour = F.floor(
        (epoch_seconds - MAX_NARRATIVE_DELAY_SECONDS) / _SECONDS_PER_HOUR
    )
    workbooks = _with_timestamp_seconds(
        _filter_by_filename(report_files, WORKBOOK_AFFIXES)
        .select("shop_id", "stamp")
        .distinct()
    ).select(
        "shop_id", "second", file_hour.alias("hour"), F.col("stamp").alias("run_stamp")
    )
    narratives = _with_timestamp_seconds(_select_narratives(report_files)).select(
        "shop_id",
        "second",
        F.explode(F.sequence(earliest_hour, file_hour)).alias("hour"),
        F.struct("second", "stamp", "content").alias("narrative"),
    )
    descending_window = (
        Window.partitionBy("shop_id", "hour")
        .orderBy(epoch_seconds.desc(), F.col("run_stamp").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    delay = F.col("narrative.second") - epoch_seconds
    return (
        workbooks.unionByName(narratives, allowMissingColumns=True)
        .withColumn(
            "narrative", F.last("narrative", ignorenulls=True).over(descending_window)
        )
        .filter(F.col("run_stamp").isNotNull())
        .withColumn(
            "narrative",
            F.when(delay <= MAX_NARRATIVE_DELAY_SECONDS, F.col("narrative")),
        )
        .select(
            "shop_id",
            "run_stamp",
            F.col("narrative.stamp").alias("narrative_stamp"),
            delay.cast("int").alias("delay_seconds"),
            F.coalesce("narrative.content", F.lit("")).alias("report_text"),
        )
    )


def read_published_history(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return an output folder's finished runs, newest first, with their metrics and narratives."""
    narratives = read_published(spark, output_dir, NARRATIVE, "text", wholetext=True)
    return (
        read_published(spark, output_dir, SUMMARY)
        .join(narratives, "run_id")
        .select(
            "run_id",
            _format_timestamp("run_id").alias("run_time_text"),
            "threshold",
            *CLASS_COUNT_COLUMNS,
            "anomaly_count",
            "orphan_count",
            "missing_amount",
            F.col("value").alias("report_text"),
        )
        .orderBy(F.desc("run_id"))
    )


def _filter_by_filename(report_files: DataFrame, affixes: tuple[str, str]) -> DataFrame:
    """Filter files by name prefix and suffix, and extract the text between them as `stamp`."""
    prefix, suffix = affixes
    file_name = F.col("file_name")
    timestamp = F.substr(
        file_name, F.lit(len(prefix) + 1), F.length(file_name) - len(prefix + suffix)
    )
    return report_files.filter(
        file_name.startswith(prefix) & file_name.endswith(suffix)
    ).withColumn("stamp", timestamp)


def _select_narratives(report_files: DataFrame) -> DataFrame:
    narratives = _filter_by_filename(report_files, NARRATIVE_AFFIXES).select(
        "shop_id", "stamp", "content"
    )
    return narratives.dropDuplicates(["shop_id", "stamp"])


def _format_timestamp(timestamp_col: str) -> Column:
    """Reformat YYYYMMDD_HHMMSS as 'YYYY-MM-DD HH:MM' by position, without validation."""
    parts = [
        F.substring(timestamp_col, *span)
        for span in ((1, 4), (5, 2), (7, 2), (10, 2), (12, 2))
    ]
    return F.format_string("%s-%s-%s %s:%s", *parts)


def _with_timestamp_seconds(files: DataFrame) -> DataFrame:
    """Parse `stamp` into epoch seconds as `second`, dropping files with an invalid timestamp."""
    epoch_day = F.unix_date(read_day(_format_timestamp("stamp"))).cast("bigint")
    hour, minute, second = (
        F.substring("stamp", pos, 2).try_cast("int") for pos in (10, 12, 14)
    )
    epoch_seconds = (
        epoch_day * SECONDS_PER_DAY + hour * _SECONDS_PER_HOUR + minute * 60 + second
    )
    parsed = files.filter(F.col("stamp").rlike(_TIMESTAMP_PATTERN)).withColumn(
        "second", epoch_seconds
    )
    return parsed.filter(F.col("second").isNotNull())
