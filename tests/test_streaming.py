"""Tests for streaming jobs across multiple micro-batches, with injected failures and restarts."""

from collections import defaultdict
from datetime import UTC, datetime, timedelta
from random import Random

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.sql_statements import inline_dependencies, load_statement
from tallyhouse.storage.batches import BatchLog
from tallyhouse.streaming import orders, payments
from tallyhouse.streaming.uploads import stream_upload_runs
from tests.support.brute_force import read_validated_files, compute_upload_result
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    query_duckdb,
    collect_rows,
)
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.tables import (
    FEEDS,
    append_table_files,
    build_tables,
    make_order_line,
    make_payment,
)

MARCH_22 = datetime(2026, 3, 22, tzinfo=UTC)
MAY_1 = datetime(2026, 5, 1, tzinfo=UTC)


def at_random(table):
    return Random(3).choices(range(3), k=len(table))


def assign_batches_by_load_time(table):
    return [
        (loaded_at >= MARCH_22) + (loaded_at >= MAY_1)
        for loaded_at in table["loaded_at"].to_pylist()
    ]


@pytest.fixture
def replay(spark, tmp_path, monkeypatch):
    """Return a function that runs a job over the edge-case tables in three micro-batches.

    The job processes the first batch, fails just after writing the second, and is then restarted.
    """

    def run_job(
        job,
        final_table,
        source_tables=tuple(feed.table for feed in FEEDS),
        assign_batches=at_random,
    ):
        tables = generate_edge_case_tables()
        input_dir = tmp_path / "inbox"
        output_dir = tmp_path / "output"
        original_write = BatchLog.write

        def write_input_batch(batch_id):
            for name in source_tables:
                mask = pa.array(
                    [
                        assigned_id == batch_id
                        for assigned_id in assign_batches(tables[name])
                    ]
                )
                append_table_files(input_dir, {name: tables[name].filter(mask)})

        def write_then_fail(table, batch_id, df):
            result = original_write(table, batch_id, df)
            if table.path.endswith(final_table):
                raise ConnectionError("lost")
            return result

        append_table_files(input_dir, {"column_maps": tables["column_maps"]})
        write_input_batch(0)
        job(spark, input_dir, output_dir)
        write_input_batch(1)
        write_input_batch(2)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost"
        ):
            patch.setattr(BatchLog, "write", write_then_fail)
            job(spark, input_dir, output_dir, files_per_batch=1)
        result_df = job(spark, input_dir, output_dir, files_per_batch=1)
        assert len(list((output_dir / final_table).glob("batch=*"))) == 3
        return result_df

    return run_job


def test_overdue_orders_do_not_depend_on_batching_of_unordered_files(
    spark, odd_dir, tmp_path, monkeypatch
):
    tables = generate_edge_case_tables()
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    for batch_id in range(3):
        for feed in FEEDS:
            mask = pa.array(
                [
                    assigned_id == batch_id
                    for assigned_id in at_random(tables[feed.table])
                ]
            )
            append_table_files(input_dir, {feed.table: tables[feed.table].filter(mask)})
    original_write = BatchLog.write

    def fail_after_alerts(table, batch_id, df):
        if table.path.endswith("waiting_orders"):
            raise ConnectionError("lost")
        return original_write(table, batch_id, df)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(BatchLog, "write", fail_after_alerts)
        orders.stream_overdue_orders(spark, input_dir, output_dir, files_per_batch=1)
    alerts_df = orders.stream_overdue_orders(
        spark, input_dir, output_dir, files_per_batch=1
    )
    assert len(list((output_dir / "order_sightings").glob("batch=*"))) == 3
    assert_matches_sql(alerts_df, odd_dir, load_statement("overdue_orders"))


def test_daily_receipts_count_rows_exactly_once_and_quarantine_undated(
    spark, replay, odd_dir, tmp_path
):
    totals_df = replay(payments.stream_daily_receipts, "daily_receipts")
    assert_matches_sql(totals_df, odd_dir, load_statement("daily_receipts"))
    undated_sql = inline_dependencies(
        "-- uses: ledger\nSELECT settlement_row FROM ledger WHERE trade_day IS NULL"
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "output/undated_payments")).select(
            "settlement_row"
        ),
        collect_rows(query_duckdb(odd_dir, undated_sql)),
    )


def test_upload_state_is_updated_as_files_arrive(replay, odd_dir):
    files_by_upload, expected = defaultdict(list), []
    for file in read_validated_files(odd_dir):
        files_by_upload[file["upload_id"]].append(file)
    for upload_id, files in files_by_upload.items():
        status, metrics = compute_upload_result(files)
        anomaly_classes = (
            class_code
            for class_code in ("missing", "pending", "orphan")
            if metrics[class_code]
        )
        severity = next(anomaly_classes, "normal") if status == "done" else None
        last_uploaded_at = max(file["uploaded_at"] for file in files)
        expected.append((upload_id, len(files), last_uploaded_at, status, severity))
    assert_same_rows(
        replay(stream_upload_runs, "upload_states", ["upload_files"]), expected
    )


def test_overdue_alert_fires_once_and_only_after_deadline(spark, tmp_path):
    start = datetime(2026, 3, 1, tzinfo=UTC)
    deadline = start + timedelta(hours=336)
    after_deadline = deadline + timedelta(microseconds=1)

    def ingest_and_get_alerts(lines, ledger):
        input_dir = append_table_files(tmp_path / "inbox", build_tables(lines, ledger))
        alerts_df = orders.stream_overdue_orders(spark, input_dir, tmp_path / "output")
        return sorted(collect_rows(alerts_df.select("order_id", "deadline")))

    order_lines = [
        make_order_line(order_id, "1", loaded_at=start)
        for order_id in ("JUST-IN-TIME", "LATE", "NEVER", None)
    ]
    assert (
        ingest_and_get_alerts(
            order_lines, [make_payment("JUST-IN-TIME", "1", loaded_at=deadline)]
        )
        == []
    )
    expected_alerts = [("LATE", deadline), ("NEVER", deadline)]
    assert (
        ingest_and_get_alerts([], [make_payment("LATE", "1", loaded_at=after_deadline)])
        == expected_alerts
    )
    later_payment = make_payment(
        None, "1", loaded_at=after_deadline + timedelta(days=30)
    )
    assert (
        ingest_and_get_alerts(
            [make_order_line("NEVER", "1", loaded_at=after_deadline)], [later_payment]
        )
        == expected_alerts
    )
