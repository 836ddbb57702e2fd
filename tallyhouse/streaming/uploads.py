"""Streaming job for uploaded CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.wording import severity
from tallyhouse.operators.changes import log_and_recall
from tallyhouse.plans.uploads import (
    DONE,
    UPLOAD_SCOPE,
    reconcile_validated_files,
    upload_status,
    with_run_metrics,
)
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.uploads import select_load_columns, validate_files
from tallyhouse.storage.batches import BatchLog, KeyedTable
from tallyhouse.storage.files import join_path
from tallyhouse.storage.workspace import resolve_output_folder
from tallyhouse.streaming.streams import (
    run_available_now,
    build_batch_writer,
    stream_table,
)

UPLOAD_STATES_SCHEMA = """
    upload_id bigint, file_count bigint, last_uploaded_at timestamp, status string, severity string
"""


def stream_upload_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each upload's run status and alert severity in `upload_states` as its files arrive.

    Each file is validated once and logged to `judged_files`, then its upload is reprocessed.
    """
    folder = resolve_output_folder(spark, output_dir)
    arrivals = stream_table(spark, data_dir, "upload_files", files_per_batch)
    validated_files = select_load_columns(
        validate_files(arrivals, read_table(spark, data_dir, "column_maps"))
    )
    file_log = BatchLog(
        spark, join_path(folder, "judged_files"), validated_files.schema, "upload_id"
    )
    states = KeyedTable(
        spark, join_path(folder, "upload_states"), UPLOAD_STATES_SCHEMA, UPLOAD_SCOPE
    )

    def update_states(batch_id: int, batch_df: DataFrame) -> None:
        with log_and_recall(file_log, batch_id, batch_df, "file_id") as affected_files:
            states.write(batch_id, _compute_upload_states(affected_files))

    run_available_now(
        folder, upload_states=build_batch_writer(validated_files, update_states)
    )
    return states.read()


def _compute_upload_states(validated_files: DataFrame) -> DataFrame:
    statuses = validated_files.groupBy(*UPLOAD_SCOPE).agg(
        F.count("*").alias("file_count"),
        F.max("uploaded_at").alias("last_uploaded_at"),
        upload_status(),
    )
    return with_run_metrics(
        statuses, reconcile_validated_files(validated_files)
    ).withColumn("severity", F.when(F.col("status") == DONE, severity()))
