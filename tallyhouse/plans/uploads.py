"""Jobs that process uploaded CSV files. Each upload is a folder reconciled as a separate run."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import to_utc_date
from tallyhouse.functions.money import zero_if_null
from tallyhouse.operators.matching import reconcile
from tallyhouse.operators.orders import deduplicate_order_lines
from tallyhouse.operators.skew import lookup_join
from tallyhouse.operators.summary import class_counts, missing_amount, orphan_count
from tallyhouse.session import run_concurrently
from tallyhouse.sources import uploads
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.workspace import materialize, resolve_output_folder, save_output

UPLOAD_SCOPE = ("upload_id",)
DONE = "done"

VALIDATION_COLUMNS = (
    "file_id",
    "upload_id",
    "feed",
    "verdict",
    "missing_fields",
    "record_count",
)
UPLOAD_RESULT_COLUMNS = (
    "upload_id",
    "platform",
    "file_id",
    "order_row",
    "ledger_file_id",
    "settlement_row",
    "order_id",
    "total",
    "platform_fee",
    "expected_net",
    "transaction_id",
    "settled_amount",
    "channel_fee",
    "settlement_currency",
    "difference",
    "class_code",
    "classification",
    "subtag",
)

_ORDER_FIELDS = ("total", "platform_fee")
_PAYMENT_FIELDS = (
    "transaction_id",
    "settled_amount",
    "channel_fee",
    "settlement_currency",
)


def upload_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all files and write `verdicts`, plus `refused_files` with full content for review."""
    folder = resolve_output_folder(spark, output_dir)
    is_rejected = ~uploads.is_accepted()
    rejected_content = F.when(is_rejected, F.col("content")).alias("content")
    validated_files = materialize(
        _read_validated_files(spark, data_dir).select(
            *VALIDATION_COLUMNS, "shop_id", "uploaded_at", rejected_content
        )
    )
    validation_results, _ = run_concurrently(
        spark,
        lambda: save_output(
            validated_files.select(*VALIDATION_COLUMNS), folder, "verdicts"
        ),
        lambda: save_output(
            validated_files.filter(is_rejected), folder, "refused_files"
        ),
    )
    return validation_results


def upload_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `upload_lines`: the records of all accepted platform files as standardized lines."""
    lines = uploads.read_uploaded_lines(_read_validated_files(spark, data_dir))
    return save_output(
        lines.sortWithinPartitions(*UPLOAD_SCOPE), output_dir, "upload_lines"
    )


def upload_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `upload_ledger`: the records of all accepted ledger files as typed ledger rows."""
    ledger = uploads.read_uploaded_ledger(_read_validated_files(spark, data_dir))
    return save_output(
        ledger.sortWithinPartitions(*UPLOAD_SCOPE), output_dir, "upload_ledger"
    )


def upload_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between headers and the registry: unmapped, duplicate or missing columns.

    Loading silently drops unknown columns, so use this report to detect renamed ones.
    """
    headers = F.col("headers")
    sorted_headers = F.col("sorted_headers")
    drift_exprs = {
        "unmapped": F.array_except(headers, F.map_keys("header_fields")),
        "repeated": F.array_distinct(
            F.filter(
                sorted_headers,
                lambda header, index: header == F.get(sorted_headers, index + 1),
            )
        ),
        "absent": F.array_except(F.map_values("header_fields"), "fields"),
    }
    drift_by_kind = F.create_map(
        *[c for kind, names in drift_exprs.items() for c in (F.lit(kind), names)]
    )
    return (
        _read_validated_files(spark, data_dir)
        .filter(uploads.is_well_formed())
        .withColumn("sorted_headers", F.sort_array(headers))
        .select(
            "feed",
            "shop_id",
            "uploaded_at",
            F.explode(drift_by_kind).alias("kind", "names"),
        )
        .withColumn("column_name", F.explode("names"))
        .groupBy("feed", "kind", "column_name")
        .agg(
            F.count("*").alias("file_count"),
            F.count_distinct("shop_id").alias("shop_count"),
            to_utc_date(F.min("uploaded_at")).alias("first_day"),
            to_utc_date(F.max("uploaded_at")).alias("last_day"),
        )
    )


def reconcile_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile each upload independently, so an invalid upload fails only its own run.

    Writes `verdicts` for all files, `upload_results` for successful runs (classified rows and
    orphans) and `upload_runs` with each run's status and metrics. Returns `upload_runs`.
    """
    folder = resolve_output_folder(spark, output_dir)
    validated_files = materialize(
        uploads.select_load_columns(_read_validated_files(spark, data_dir))
    )
    results = reconcile_validated_files(validated_files).select(*UPLOAD_RESULT_COLUMNS)
    saved_results, _ = run_concurrently(
        spark,
        lambda: save_output(
            results.sortWithinPartitions(*UPLOAD_SCOPE), folder, "upload_results"
        ),
        lambda: save_output(
            validated_files.select(*VALIDATION_COLUMNS), folder, "verdicts"
        ),
    )
    statuses = validated_files.groupBy(*UPLOAD_SCOPE).agg(upload_status())
    return save_output(with_run_metrics(statuses, saved_results), folder, "upload_runs")


def upload_status() -> Column:
    """Aggregate an upload's validation results into a run status: a failure reason or 'done'."""
    is_known_feed = F.col("verdict") != uploads.UNKNOWN_FEED
    is_platform = is_known_feed & ~uploads.is_ledger_file()
    is_ledger = is_known_feed & uploads.is_ledger_file()
    return (
        F.when(~F.bool_or(is_platform), "no_feeds")
        .when(F.bool_or(is_platform & ~uploads.is_accepted()), "bad_feed")
        .when(~F.bool_or(is_ledger), "no_ledger")
        .when(F.bool_or(is_ledger & ~uploads.is_accepted()), "bad_ledger")
        .otherwise(DONE)
        .alias("status")
    )


def reconcile_validated_files(validated_files: DataFrame) -> DataFrame:
    """Reconcile valid uploads. Materialize `validated_files` first, as it is read repeatedly."""
    failed_uploads = (
        validated_files.groupBy(*UPLOAD_SCOPE)
        .agg(upload_status())
        .filter(F.col("status") != DONE)
    )
    files = lookup_join(
        validated_files,
        failed_uploads.select(*UPLOAD_SCOPE),
        UPLOAD_SCOPE,
        "left_anti",
        "file_id",
    )
    fields = ["order_id", *_ORDER_FIELDS, *_PAYMENT_FIELDS]
    records = materialize(uploads.read_records(files, fields))
    id_columns = ["upload_id", "file_id", "order_id"]
    lines = records.filter(~uploads.is_ledger_file()).selectExpr(
        *id_columns, "feed AS platform", "record_no AS row_no", *_ORDER_FIELDS
    )
    ledger = records.filter(uploads.is_ledger_file()).selectExpr(
        *id_columns, "record_no AS settlement_row", *_PAYMENT_FIELDS
    )
    orders = deduplicate_order_lines(
        lines, UPLOAD_SCOPE, line_order=("row_no", "file_id")
    )
    return reconcile(orders, ledger, scope=UPLOAD_SCOPE)


def with_run_metrics(statuses: DataFrame, results: DataFrame) -> DataFrame:
    """Add each run's counts and missing amount. Metrics default to 0 and are null for failed runs."""
    metrics = results.groupBy(*UPLOAD_SCOPE).agg(
        F.count_distinct("file_id", "order_row").alias("order_count"),
        *class_counts(),
        orphan_count(),
        missing_amount(),
    )
    is_done = F.col("status") == DONE
    return statuses.join(metrics, "upload_id", "left").withColumns(
        {
            name: F.when(is_done, zero_if_null(name))
            for name in metrics.columns
            if name not in UPLOAD_SCOPE
        }
    )


def _read_validated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.validate_files(
        read_table(spark, data_dir, "upload_files"),
        read_table(spark, data_dir, "column_maps"),
    )
