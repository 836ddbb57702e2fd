import pytest

from tallyhouse.plans.incremental import (
    CurrentLedger,
    ReconciliationTable,
    backfill_current_ledger,
    backfill_reconciliation,
)
from tallyhouse.sources.tables import read_ledger, read_lines
from tallyhouse.storage.batches import KeyedTable
from tests.support.compare import assert_same_rows
from tests.support.tables import make_order_line, make_payment


def die(*arguments):
    raise ConnectionError("lost")


def test_merge_inserts_updates_and_deletes_only_changed_rows(spark, books, tmp_path):
    first_dir = books(
        [
            make_order_line("LATE-PAY", "10"),
            make_order_line("RESTATED", "10", row_no=9),
            make_order_line("STEADY", "10", row_no=3),
        ],
        [
            make_payment("EARLY-PAY", "7"),
            make_payment("RESTATED", "10"),
            make_payment("STEADY", "10"),
        ],
    )
    second_dir = books(
        [
            make_order_line("EARLY-PAY", "7", row_no=20),
            make_order_line("RESTATED", "30", row_no=5),
        ],
        [
            make_payment(order_id, "10", row_no=n)
            for n, order_id in enumerate(["LATE-PAY"] * 2 + ["STEADY"], 4)
        ],
    )
    for batch_id, data_dir in [
        (1, first_dir),
        (2, second_dir),
        (2, second_dir),
        (3, second_dir),
    ]:
        table = ReconciliationTable(spark, str(tmp_path))
        table.merge(batch_id, read_lines(spark, data_dir), read_ledger(spark, data_dir))
    assert_same_rows(
        table.read().select("order_id", "order_row", "settlement_row", "class_code"),
        [
            ("LATE-PAY", 1, 4, "matched"),
            ("LATE-PAY", 1, 5, "matched"),
            ("EARLY-PAY", 20, 1, "matched"),
            ("RESTATED", 5, 2, "pending"),
            ("STEADY", 3, 3, "matched"),
            ("STEADY", 3, 6, "matched"),
        ],
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "current/batch=2")).select(
            *table.KEY, "_deleted"
        ),
        [
            ("LATE-PAY", "shopify", None, True),
            ("LATE-PAY", "shopify", 4, False),
            ("LATE-PAY", "shopify", 5, False),
            ("EARLY-PAY", None, 1, True),
            ("EARLY-PAY", "shopify", 1, False),
            ("RESTATED", "shopify", 2, False),
            ("STEADY", "shopify", 6, False),
        ],
    )


def test_retry_recovers_from_failure_between_log_and_merge(
    spark, books, tmp_path, monkeypatch
):
    def merge_batch(batch_id, lines, ledger):
        data_dir = books(lines, ledger)
        table = ReconciliationTable(spark, str(tmp_path))
        table.merge(batch_id, read_lines(spark, data_dir), read_ledger(spark, data_dir))
        return table.read().select("order_id", "class_code")

    assert_same_rows(
        merge_batch(1, [make_order_line(None, "10")], []), [(None, "missing")]
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(KeyedTable, "write", die)
        merge_batch(2, [], [make_payment("NA", "10")])
    assert_same_rows(
        merge_batch(2, [], [make_payment("NA", "10")]), [(None, "matched")]
    )


def test_upsert_handles_overlapping_batches_and_retry(
    spark, books, tmp_path, monkeypatch
):
    rows = [
        make_payment("A", "30", transaction_id="T", row_no=30),
        make_payment("A", "5", transaction_id="NA", row_no=5),
        make_payment("B", "10", transaction_id="T", row_no=10),
        make_payment(None, "n/a", transaction_id="U", row_no=40),
    ]
    first_df, overlapping_df = (
        read_ledger(spark, books([], batch)) for batch in (rows[:2], rows)
    )
    CurrentLedger(spark, str(tmp_path)).upsert(1, first_df)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(KeyedTable, "write", die)
        CurrentLedger(spark, str(tmp_path)).upsert(2, overlapping_df)
    ledger = CurrentLedger(spark, str(tmp_path))
    ledger.upsert(2, overlapping_df)
    assert_same_rows(
        ledger.read().drop("trade_day", "channel_fee"),
        [("T", 30, "A", 30, 2, 10), ("U", 40, None, 0, 1, 0)],
    )
    assert_same_rows(ledger.quarantine.read().select("settlement_row"), [(5,)])
