"""Test jobs against hand-calculated expected rows, including boundary cases."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from tallyhouse.catalog import JOBS
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import DEFAULT_LOADED_AT, make_order_line, make_payment

MAY_1 = datetime(2026, 5, 1, tzinfo=UTC)


def test_pending_causes_assigns_first_matching_cause(spark, books):
    payments_by_cause = {
        "zero_amount": [make_payment("zero_amount", "n/a")],
        "refund": [make_payment("refund", "-90", exchange_rate="7")],
        "foreign_currency": [
            make_payment("foreign_currency", "100", exchange_rate="1.1")
        ],
        "several_settlements": [make_payment("several_settlements", "100")] * 2,
        "gross_paid": [make_payment("gross_paid", "98.98", "1")],
        "platform_fee_twice": [make_payment("platform_fee_twice", "80.02")],
        "both_fees": [make_payment("both_fees", "79", "1")],
        "fulfilment_fee": [make_payment("fulfilment_fee", "85")],
        "unexplained": [make_payment("unexplained", "80.03")],
    }
    lines = [
        make_order_line(cause, "100", "10", platform="amazon", fulfilment_fee="5")
        for cause in payments_by_cause
    ]
    ledger = [
        payment for payments in payments_by_cause.values() for payment in payments
    ]
    data_dir = books(
        [*lines, make_order_line("fine", "10")], [*ledger, make_payment("fine", "8.01")]
    )
    causes_df = JOBS["pending_causes"](spark, data_dir).select("order_id", "cause")
    assert_same_rows(causes_df, [(payment["order_id"],) * 2 for payment in ledger])


def test_fx_conversion_uses_half_even_rounding(spark, books):
    payments = [
        ("20.01", "0", "2"),
        ("20.03", "0", "2"),
        ("76", "0.5", "8"),
        ("16", "0", "2"),
    ]
    payments += [("99", "0", "1"), ("99", "0", "0"), ("99", "0", "-2")]
    ledger = [
        make_payment("A", amount, fee, exchange_rate=rate)
        for amount, fee, rate in payments
    ]
    result_df = JOBS["fx_differences"](
        spark, books([make_order_line("A", "10")], ledger)
    )
    assert_same_rows(
        result_df.select(
            "settlement_row", "class_code", "usd_amount", "usd_class_code"
        ),
        [
            (1, "pending", Decimal("10.00"), "matched"),
            (2, "pending", Decimal("10.02"), "matched"),
            (3, "pending", Decimal("9.50"), "fee"),
            (4, "pending", Decimal("8.00"), "pending"),
        ],
    )


def test_net_per_order_counts_only_latest_transaction_version(spark, books):
    lines = [
        make_order_line("PARTS", "101", "1"),
        make_order_line("MOVED", "5"),
        make_order_line("EDGE", "7"),
    ]
    ledger = [make_payment("PARTS", "60", "0.25")] * 2 + [
        make_payment("PARTS", "-20.50")
    ]
    ledger += [
        make_payment(order_id, "5", transaction_id="T")
        for order_id in ("MOVED", "EDGE")
    ]
    result_df = JOBS["reconcile_net_per_order"](spark, books(lines, ledger))
    assert_same_rows(
        result_df.select("order_id", "settlement_count", "difference", "class_code"),
        [
            ("PARTS", 3, 0.5, "fee"),
            ("MOVED", 0, 5, "missing"),
            ("EDGE", 1, 2, "pending"),
        ],
    )


def test_run_comparison_reports_class_changes_across_cutoff(spark, books):
    lines = [
        make_order_line("PAID-LATE", "10"),
        make_order_line("NEW", "20", loaded_at=MAY_1),
    ]
    lines += [
        make_order_line("RESTATED", "45", loaded_at=MAY_1),
        make_order_line("RESTATED", "40"),
    ]
    ledger = [
        make_payment("PAID-LATE", "10", loaded_at=MAY_1),
        *[make_payment("RESTATED", "40")] * 2,
    ]
    assert_same_rows(
        JOBS["run_comparison"](spark, books(lines, ledger)),
        [
            ("shopify", "missing", "matched", 1, 0, 10),
            ("shopify", "absent", "missing", 1, 0, 20),
            ("shopify", "matched", "pending", 1, 1, 45),
        ],
    )


def test_sku_exposure_allocates_unpaid_amounts_across_skus(spark, books):
    items = [
        ("U", "cup", "30"),
        ("U", "pot", "10"),
        ("U", "gift", "-5"),
        ("Z", "cup", "0"),
    ]
    items += [("Z", None, "0"), ("P", "pot", "7")]
    lines = [
        make_order_line(order_id, "100", sku=sku, item_total=amount)
        for order_id, sku, amount in items
    ]
    assert_same_rows(
        JOBS["sku_exposure"](
            spark, books(lines, [make_payment("P", "1"), make_payment("P", "100")])
        ),
        [
            ("cup", 2, 30, 2, 2, 0, 125.0),
            ("pot", 2, 17, 2, 1, 1, 25.0),
            ("gift", 1, -5, 1, 1, 0, 0.0),
            (None, 1, 0, 1, 1, 0, 50.0),
        ],
    )


def test_late_arrivals_start_on_fourth_day_of_next_month(spark, books):
    on_time = datetime(2026, 4, 3, 23, 59, tzinfo=UTC)
    late = datetime(2026, 4, 4, tzinfo=UTC)
    lines = [
        make_order_line("A", "1", loaded_at=loaded_at)
        for loaded_at in (on_time, late, late)
    ]
    ledger = [
        make_payment("A", "1", trade_date=day) for day in ("2026-02-30", "2026-03-07")
    ]
    assert_same_rows(
        JOBS["late_arrivals"](spark, books(lines, ledger)),
        [
            ("shopify", date(2026, 3, 1), 3, 2, 1, 34),
            ("ledger", None, 1, 0, 0, None),
            ("ledger", date(2026, 3, 1), 1, 0, 0, -2),
        ],
    )


def test_workbook_matches_earliest_narrative_within_following_minute(spark, books):
    workbook_timestamps = [
        "20260301_235930",
        "20260302_100000",
        "20260303_100000",
        "20260230_100000",
    ]
    narrative_timestamps = ["20260302_000030", "20260302_095959", "20260302_100101"]
    narrative_timestamps += ["20260303_100000", "20260303_100001"]
    file_specs = [(f"对账结果_{ts}.xlsx", None) for ts in workbook_timestamps * 2]
    file_specs += [
        (f"对账报告_{ts}.txt", f"text {i}") for i, ts in enumerate(narrative_timestamps)
    ]
    files = [
        {
            "shop_id": 1,
            "file_name": name,
            "modified_at": DEFAULT_LOADED_AT,
            "content": content,
        }
        for name, content in file_specs
    ]
    assert_same_rows(
        JOBS["history_narrative_repair"](spark, books(report_files=files)),
        [
            (1, "20260301_235930", "20260302_000030", 60, "text 0"),
            (1, "20260302_100000", None, None, ""),
            (1, "20260303_100000", "20260303_100000", 0, "text 3"),
        ],
    )


def test_settlement_curve_right_censors_recent_orders(spark, books):
    lines = [
        make_order_line(order_id, "1")
        for order_id in ("EARLY", "SOON", "NEVER", "TOO-LATE", None)
    ]
    lines.append(make_order_line("RECENT", "1", created_at="2026-06-28"))
    trade_dates = {
        "EARLY": "2026-02-01",
        "SOON": "2026-03-03",
        "TOO-LATE": "2026-06-30",
    }
    ledger = [
        make_payment(order_id, "1", trade_date=day)
        for order_id, day in trade_dates.items()
    ]
    assert_same_rows(
        JOBS["settlement_curve"](spark, books(lines, ledger)),
        [("shopify", 0, 5, 1, 4 / 5), ("shopify", 2, 3, 1, 8 / 15)],
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("load_order_lines", "order_lines"),
        ("load_orders", "orders"),
        ("load_ledger", "ledger"),
        ("bad_amount_quarantine", "bad_amounts"),
    ],
)
def test_load_job_writes_returned_rows(spark, odd_dir, tmp_path, job, table):
    returned_rows = collect_rows(JOBS[job](spark, odd_dir, tmp_path))
    assert returned_rows
    assert_same_rows(spark.read.parquet(str(tmp_path / table)), returned_rows)


def test_fee_schedule_fit_writes_fitted_parameters(spark, books, tmp_path):
    lines = [
        make_order_line(f"#{n}", str(10 * n), f"{0.3 + 0.29 * n:.2f}")
        for n in range(1, 60)
    ]
    JOBS["fee_schedule_fit"](spark, books(lines), tmp_path)
    written_df = spark.read.parquet(str(tmp_path / "fee_schedules"))
    assert_same_rows(
        written_df.select("order_count", "fee_rate", "fixed_fee"), [(59, 0.029, 0.3)]
    )
