"""End-to-end tests of a run over one week of transactions with hand-calculated results."""

import csv
import json
import re
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.audits.controls import count_published_rows
from tallyhouse.plans import publishing, shops
from tallyhouse.plans.history import read_load_audit, read_published_history
from tallyhouse.plans.loading import load_ledger, load_order_lines, load_orders
from tallyhouse.plans.run import publish_report, reconcile_run, run_messages
from tallyhouse.plans.sheets import report_sheets
from tallyhouse.sources.feeds import FeedError
from tallyhouse.storage.runs import Run, list_finished_runs, read_published
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import (
    build_tables,
    make_order_line,
    make_payment,
    write_tables,
)

ORDER_LINES = [
    make_order_line("#1001-SHOP", "102.00", "2.50"),
    make_order_line("#1001-SHOP", "102.00", "2.50"),
    make_order_line("#1002-SHOP", "54.00", "1.35"),
    make_order_line("#1003-SHOP", "130.80", "3.27"),
    make_order_line("AMZ-9987-USA", "96.12", "14.40", platform="amazon"),
    make_order_line("AMZ-9988-USA", "48.60", "7.29", platform="amazon"),
    make_order_line("TTK_2026_5512", "99.49", "3.00", platform="tiktok"),
    make_order_line("TTK_2026_5513", "130.80", "3.60", platform="tiktok"),
]
LEDGER_ROWS = [
    make_payment("#1001-SHOP", "101.50", "0.50"),
    make_payment("#1002-SHOP", "53.70", "0.30"),
    make_payment("AMZ-9987-USA", "95.62", "0.50"),
    make_payment("TTK_2026_5512", "98.99", "0.50"),
    make_payment("ORPHAN-ORDER", "74.60", "0.40", transaction_id="TX5"),
]
EXPECTED_NARRATIVE = """\
本次共对账7笔订单，来自shopify、amazon、tiktok三个平台。其中：

- 3笔数据缺失，涉及金额约296.04元，集中在shopify、amazon、tiktok，建议优先联系支付渠道核实。
- 3笔待查，其中AMZ-9987-USA到账比预期多13.9元（amazon，总额96.12元），建议核对相关平台报表。
- 1笔孤儿流水（74.6元），平台无此订单号，建议联系PingPong提供原始凭证。

综合判断：最紧急的是3笔数据缺失订单，涉及296.04元，建议今天内处理。
（其中1笔对账匹配正常，无需关注。）"""
EXPECTED_ALERT = """\
🚨 对账异常告警
数据缺失3笔，涉及296.04元
最紧急订单：#1003-SHOP
待查3笔，孤儿流水1笔
请登录系统查看完整报告。"""
EXPECTED_FOOTER = "总笔数: 7  |  ✅ 匹配: 1  |  ⚠️ 手续费差异: 0  |  ❌ 待查: 3  |  ❌ 数据缺失: 3  |  🕊️ 孤儿流水: 1"

FIRST = "20260701_020000"
SECOND = "20260702_020000"


@pytest.fixture(scope="module")
def week(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("week"), build_tables(ORDER_LINES, LEDGER_ROWS)
    )


@pytest.fixture(scope="module")
def run(spark, week, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("published"))
    reconcile_run(spark, week, output_dir, with_report=True)
    (finished_run,) = list_finished_runs(spark, output_dir, publishing.REPORT)
    return finished_run


def read_text(*path):
    """Read a text file, or concatenate the part files in a directory."""
    files = sorted(Path(*path).glob("part-*")) or [Path(*path)]
    return "".join(file.read_text("utf-8") for file in files)


def read_sheet(run, title):
    sheet_dirs = Path(run.path(publishing.REPORT)).iterdir()
    (sheet_dir,) = [
        sheet_dir
        for sheet_dir in sheet_dirs
        if read_text(sheet_dir, "title.txt") == title
    ]
    return list(csv.reader(read_text(sheet_dir, "rows").splitlines()))


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def test_computes_difference_and_class_for_every_order(run):
    assert re.fullmatch(r"\d{8}_\d{6}", run.run_id)
    assert_same_rows(
        run.read(publishing.RESULTS).select("order_id", "difference", "class_code"),
        [
            ("#1001-SHOP", Decimal("-2.00"), "pending"),
            ("#1002-SHOP", Decimal("-1.05"), "matched"),
            ("#1003-SHOP", Decimal("127.53"), "missing"),
            ("AMZ-9987-USA", Decimal("-13.90"), "pending"),
            ("AMZ-9988-USA", Decimal("41.31"), "missing"),
            ("TTK_2026_5512", Decimal("-2.50"), "pending"),
            ("TTK_2026_5513", Decimal("127.20"), "missing"),
            ("ORPHAN-ORDER", None, "orphan"),
        ],
    )


def test_publishes_expected_narrative_and_alert(run):
    assert (
        read_text(run.path(publishing.NARRATIVE), "narrative.txt") == EXPECTED_NARRATIVE
    )
    (alert,) = run.read(publishing.ALERTS).collect()
    assert (alert.severity, alert.message) == ("missing", EXPECTED_ALERT)
    assert alert.delivery_status == "未配置Webhook"
    assert json.loads(alert.payload_json) == {
        "msg_type": "text",
        "content": {"text": EXPECTED_ALERT},
    }


def test_messages_can_be_previewed(spark, week):
    assert collect_rows(run_messages(spark, week)) == [
        (EXPECTED_NARRATIVE, "missing", EXPECTED_ALERT, EXPECTED_FOOTER)
    ]


def test_conclusion_prioritizes_orphans_and_alert_prioritizes_pending(spark, books):
    data_dir = books(
        [make_order_line("A", "10")], [make_payment("A", "20"), make_payment("B", "1")]
    )
    messages = run_messages(spark, data_dir).first()
    assert "综合判断：存在孤儿流水" in messages.narrative
    assert messages.severity == "pending"


def test_report_has_three_titled_sheets(run):
    details = read_sheet(run, "对账结果")
    assert ",".join(details[0]) == (
        "订单号,平台,平台应收,平台手续费,预期净到账,支付到账,支付手续费,差异金额,差异归类,差异子标签,highlight"
    )
    assert (
        "#1002-SHOP,shopify,54.00,1.35,52.65,53.70,0.30,-1.05,✅ 匹配,,green".split(",")
        in details
    )
    assert [row[0] for row in details[1:]] == [
        order["order_id"] for order in ORDER_LINES[1:]
    ]
    assert (
        read_text(run.path(publishing.REPORT), "details/footer.txt") == EXPECTED_FOOTER
    )
    anomalies = read_sheet(run, "异常清单")
    assert [row[4] for row in anomalies] == [
        "差异金额",
        "127.53",
        "127.20",
        "41.31",
        "-13.90",
        "-2.50",
    ]
    assert {row[-1] for row in anomalies[1:]} == {"red"}
    header, orphan = read_sheet(run, "孤儿流水")
    assert header == [
        "支付流水号",
        "关联订单号",
        "到账金额",
        "手续费",
        "币种",
        "建议处理动作",
    ]
    assert orphan[:5] == ["TX5", "ORPHAN-ORDER", "74.60", "0.40", "USD"]


def test_sheets_are_sorted_across_part_files(spark, week, tmp_path, like_a_cluster):
    report_sheets(spark, week, tmp_path, run_id=FIRST)
    files = sorted((tmp_path / f"sheets/run_id={FIRST}/details").glob("part-*"))
    lines = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert len(files) > 1 and [row["line_no"] for row in lines] == [*range(1, 9), 10]
    assert [row["订单号"] for row in lines[1:-1]] == [
        order["order_id"] for order in ORDER_LINES[1:]
    ]
    assert lines[-1]["line_text"] == EXPECTED_FOOTER


def test_empty_report_sheets_contain_notice(spark, books, tmp_path):
    publish_report(
        spark,
        books([make_order_line("A", "10")], [make_payment("A", "10")]),
        tmp_path,
        run_id=FIRST,
    )
    report_dir = tmp_path / "report" / f"run_id={FIRST}"
    assert read_text(report_dir, "anomalies/notice.txt").startswith("🎉 无异常记录")
    assert read_text(report_dir, "orphans/notice.txt").startswith("🎉 无孤儿流水")
    assert [rows_dir.parent.name for rows_dir in report_dir.glob("*/rows")] == [
        "details"
    ]


def test_interrupted_run_is_hidden_until_completed(
    spark, week, books, tmp_path, monkeypatch
):
    reconcile_run(spark, week, tmp_path, "2.00", FIRST)
    original_save_with = Run.save_with

    def fail_before_rename(run, part, write):
        def write_then_fail(directory):
            write(directory)
            raise ConnectionError("lost")

        original_save_with(run, part, write_then_fail)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Run, "save_with", fail_before_rename)
        reconcile_run(spark, week, tmp_path, "5.00", SECOND)
    assert [
        run.run_id for run in list_finished_runs(spark, tmp_path, publishing.RESULTS)
    ] == [FIRST]

    mtimes_before = get_file_mtimes(tmp_path)
    changed_data_dir = books([make_order_line("NEW", "1")], [])
    reconcile_run(spark, changed_data_dir, tmp_path, "5.00", SECOND)
    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()
    assert_same_rows(
        count_published_rows(spark, tmp_path),
        [(FIRST, 2, 7, 3, 5, 1, 1, 1), (SECOND, 5, 7, 1, 4, 1, 1, 1)],
    )
    newer_run, older_run = read_published_history(spark, tmp_path).collect()
    assert (newer_run.run_id, older_run.run_id) == (SECOND, FIRST)
    assert (older_run.run_time_text, older_run.report_text) == (
        "2026-07-01 02:00",
        EXPECTED_NARRATIVE,
    )


def test_rerunning_finished_run_writes_nothing(spark, week, run):
    mtimes_before = get_file_mtimes(run.output_dir)
    assert reconcile_run(spark, week, run.output_dir, run_id=run.run_id).count() == 7
    assert get_file_mtimes(run.output_dir) == mtimes_before


def test_shop_runs_are_retrievable_by_run_and_shop(spark, odd_dir, tmp_path):
    summary = (
        shops.reconcile_shops(spark, odd_dir, tmp_path, FIRST)
        .filter("shop_id = 2")
        .first()
    )
    counts = [
        read_published(spark, tmp_path, output_name)
        .filter(f"run_id = '{FIRST}' AND shop_id = 2")
        .count()
        for output_name in (
            shops.SHOP_RESULTS,
            shops.SHOP_ANOMALIES,
            shops.SHOP_ORPHANS,
        )
    ]
    orphan_count = summary.orphan_count
    assert counts == [
        summary.row_count + orphan_count,
        summary.anomaly_count,
        orphan_count,
    ]


def test_writes_one_narrative_file_per_shop(spark, week, tmp_path):
    shops.shop_narratives(spark, week, tmp_path, FIRST)
    assert (
        read_text(tmp_path, f"shop_narratives/run_id={FIRST}/shop_id=1")
        == EXPECTED_NARRATIVE + "\n"
    )


def write_tables_excluding(tmp_path, *excluded_tables):
    tables = build_tables(ORDER_LINES, LEDGER_ROWS)
    return write_tables(
        tmp_path / "input",
        {n: t for n, t in tables.items() if n not in excluded_tables},
    )


def test_missing_platform_is_skipped_with_warning_and_audit_record(
    spark, tmp_path, caplog
):
    result_df = reconcile_run(
        spark, write_tables_excluding(tmp_path, "amazon_lines"), tmp_path / "output"
    )
    assert {row.platform for row in result_df.collect()} == {"shopify", "tiktok"}
    assert "skipping amazon" in caplog.text
    skipped_df = read_load_audit(spark, tmp_path / "output").filter(
        "status != 'loaded'"
    )
    assert collect_rows(skipped_df.select("source", "status", "orphan_count")) == [
        ("amazon", "skipped", 2)
    ]


def test_load_audit_records_counts_per_source(spark, run):
    audit_df = read_load_audit(spark, run.output_dir)
    assert_same_rows(
        audit_df.select("source", "row_count", "order_count", "run_order_count"),
        [
            ("shopify", 4, 3, 7),
            ("amazon", 2, 2, 7),
            ("tiktok", 2, 2, 7),
            ("ledger", 5, None, 7),
        ],
    )


@pytest.mark.parametrize(
    ("absent", "complaint"),
    [
        (["settlements"], "no ledger"),
        (["shopify_lines", "amazon_lines", "tiktok_lines"], "no platform"),
    ],
)
def test_run_without_ledger_or_feeds_records_only_stop_reason(
    spark, tmp_path, absent, complaint
):
    with pytest.raises(FeedError, match=complaint):
        reconcile_run(
            spark, write_tables_excluding(tmp_path, *absent), tmp_path / "output"
        )
    assert {path.name for path in (tmp_path / "output").iterdir()} == {
        "_runs",
        publishing.STOPS,
    }
    for row in read_load_audit(spark, tmp_path / "output").collect():
        assert row.run_status == "stopped" and complaint in row.stop_reason


def test_retry_succeeds_after_missing_ledger_arrives(spark, week, tmp_path):
    with pytest.raises(FeedError):
        reconcile_run(
            spark,
            write_tables_excluding(tmp_path, "settlements"),
            tmp_path / "output",
            run_id=FIRST,
        )
    reconcile_run(spark, week, tmp_path / "output", run_id=FIRST)
    assert (
        collect_rows(read_load_audit(spark, tmp_path / "output").select("run_status"))
        == [("done",)] * 4
    )


def test_unknown_platform_error_lists_supported_platforms(spark, week):
    with pytest.raises(FeedError, match="'ebay'.*shopify, amazon, tiktok"):
        load_order_lines(spark, week, platforms=["ebay"])


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (load_order_lines, "shopify_lines", "order_name"),
        (load_order_lines, "amazon_lines", "commission"),
        (load_orders, "tiktok_lines", "gross_amount"),
        (load_ledger, "settlements", "settlement_amount"),
    ],
)
def test_error_names_missing_required_column(spark, tmp_path, job, table, column):
    tables = build_tables(ORDER_LINES, LEDGER_ROWS)
    tables[table] = tables[table].drop_columns(column)
    with pytest.raises(FeedError, match=column):
        job(spark, write_tables(tmp_path, tables))


def test_missing_optional_column_defaults_to_null(spark, tmp_path):
    tables = build_tables(ORDER_LINES, LEDGER_ROWS)
    tables["amazon_lines"] = tables["amazon_lines"].drop_columns("tax_price")
    lines_df = load_order_lines(spark, write_tables(tmp_path, tables))
    taxes = set(collect_rows(lines_df.select("platform", "tax")))
    assert taxes == {("shopify", 0), ("amazon", None), ("tiktok", 0)}
