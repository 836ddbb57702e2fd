from collections import defaultdict

from tallyhouse.plans import uploads
from tallyhouse.sources.feeds import LEDGER_FIELDS
from tests.support.brute_force import (
    parse_field_value,
    read_validated_files,
    compute_upload_result,
)
from tests.support.compare import assert_same_rows

WELL_FORMED_VERDICTS = ("ok", "missing_column")
SUMMARY_METRICS = (
    "orders",
    "rows",
    "matched",
    "fee",
    "pending",
    "missing",
    "orphan",
    "missing_amount",
)


def iter_accepted_records(data_dir, of_ledger):
    for file in read_validated_files(data_dir):
        if file["verdict"] == "ok" and (file["feed"] == "ledger") == of_ledger:
            for row_number, record in enumerate(file["body"], 1):
                yield file, record, (file["file_id"], row_number, file["upload_id"])


def test_edge_case_files_cover_every_verdict(odd_dir):
    assert len({file["verdict"] for file in read_validated_files(odd_dir)}) == 5


def test_validates_uploads_and_quarantines_rejected_files(spark, data_dir, tmp_path):
    files = read_validated_files(data_dir)
    expected = [
        (
            *[file[name] for name in ("file_id", "upload_id", "feed", "verdict")],
            ",".join(file["lacking"]) if file["verdict"] == "missing_column" else None,
            len(file["body"]) if file["verdict"] in WELL_FORMED_VERDICTS else None,
        )
        for file in files
    ]
    assert_same_rows(uploads.upload_validation(spark, data_dir, tmp_path), expected)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "refused_files")).select(
            "file_id", "verdict", "content"
        ),
        [
            (f["file_id"], f["verdict"], f["content"])
            for f in files
            if f["verdict"] != "ok"
        ],
    )


def test_parses_order_lines_using_column_maps(spark, data_dir):
    fields = (
        "order_id",
        "sku",
        "item_total",
        "shipping",
        "tax",
        "total",
        "platform_fee",
    )
    expected = [
        (
            *record_key,
            file["feed"],
            *[parse_field_value(file, record, field) for field in fields],
            "USD",
            parse_field_value(file, record, "created_at"),
        )
        for file, record, record_key in iter_accepted_records(data_dir, of_ledger=False)
    ]
    assert_same_rows(uploads.upload_lines(spark, data_dir), expected)


def test_parses_ledger_rows_using_column_maps(spark, data_dir):
    expected = [
        (
            *record_key,
            *[parse_field_value(file, record, field) for field in LEDGER_FIELDS],
        )
        for file, record, record_key in iter_accepted_records(data_dir, of_ledger=True)
    ]
    assert_same_rows(uploads.upload_ledger(spark, data_dir), expected)


def test_header_drift_is_counted_once_per_file(spark, data_dir):
    occurrences_by_drift = defaultdict(list)
    for file in read_validated_files(data_dir):
        headers = file["headers"]
        drifts = {
            ("unmapped", header) for header in headers if header not in file["known"]
        }
        drifts |= {
            ("repeated", header) for header in headers if headers.count(header) > 1
        }
        drifts |= {
            ("absent", f) for f in file["known"].values() if f not in file["fields"]
        }
        for drift in drifts if file["verdict"] in WELL_FORMED_VERDICTS else ():
            occurrences_by_drift[file["feed"], *drift].append(
                (file["uploaded_at"].date(), file["shop_id"])
            )
    expected = [
        (
            *drift,
            len(occurrences),
            len({shop_id for _, shop_id in occurrences}),
            min(occurrences)[0],
            max(occurrences)[0],
        )
        for drift, occurrences in occurrences_by_drift.items()
    ]
    assert_same_rows(uploads.upload_header_drift(spark, data_dir), expected)


def test_reconciles_each_upload_independently(spark, data_dir, tmp_path):
    files_by_upload = defaultdict(list)
    for file in read_validated_files(data_dir):
        files_by_upload[file["upload_id"]].append(file)
    results = {
        upload_id: compute_upload_result(files)
        for upload_id, files in files_by_upload.items()
    }
    expected = [
        (
            upload_id,
            status,
            *[metrics[name] if status == "done" else None for name in SUMMARY_METRICS],
        )
        for upload_id, (status, metrics) in results.items()
    ]
    assert_same_rows(uploads.reconcile_uploads(spark, data_dir, tmp_path), expected)
    row_counts = [
        (upload_id, metrics["rows"] + metrics["orphan"])
        for upload_id, (_, metrics) in results.items()
        if metrics
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "upload_results"))
        .groupBy("upload_id")
        .count(),
        [entry for entry in row_counts if entry[1]],
    )
