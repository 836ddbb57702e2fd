import pytest

from tallyhouse import cli
from tests.support.compare import assert_same_rows
from tests.support.tables import make_order_line, make_payment


@pytest.fixture
def tallyhouse(spark, monkeypatch, capsys):
    """Provide a CLI runner that uses the test SparkSession and returns (exit code, output)."""
    monkeypatch.setattr(cli, "session_builder", lambda: spark.builder)
    monkeypatch.delenv(cli.WEBHOOK_ENV_VAR, raising=False)
    return lambda *args: (cli.main(list(map(str, args))), "".join(capsys.readouterr()))


def test_run_reconciles_csv_exports_and_appears_in_history(tallyhouse, tmp_path):
    (tmp_path / "shopify_march.csv").write_text(
        "Order,Total,Transaction Fee\n#1,10,1\n#2,20,1\n"
    )
    (tmp_path / "bank_settlements.csv").write_text(
        "Related Order ID,Settlement Amount\n#1,6\n"
    )
    exit_code, output = tallyhouse(
        "run", tmp_path, tmp_path / "out", "--threshold", "5"
    )
    assert exit_code == 0
    assert (
        "1笔数据缺失，涉及金额约19.0元" in output and "matched_count      1" in output
    )
    assert "shopify: loaded, 2 rows, 2 orders" in output and "amazon: skipped" in output
    assert (tmp_path / "out" / "report").is_dir()
    assert "本次共对账2笔订单" in tallyhouse("history", tmp_path / "out")[1]


def test_imported_exports_can_be_run_with_strict_ids(tallyhouse, tmp_path):
    (tmp_path / "tiktok.csv").write_text(
        "Order ID,Gross Amount,Platform Fee\nNA,10,0\n"
    )
    (tmp_path / "settlements.csv").write_text(
        "Related Order ID,Settlement Amount\n,10\n"
    )
    tables_dir = tmp_path / "tables"
    assert tallyhouse("import", tmp_path, tables_dir)[0] == 0
    _, output = tallyhouse(
        "run", tables_dir, tmp_path / "out", "--format", "parquet", "--strict-ids"
    )
    assert "missing_count      1" in output and "orphan_count       1" in output


def test_run_without_exports_reports_error(tallyhouse, tmp_path):
    exit_code, output = tallyhouse("run", tmp_path, tmp_path / "out")
    assert exit_code == 1 and "no platform export" in output


def test_job_command_accepts_parameters_and_saves_output(
    spark, tallyhouse, books, tmp_path
):
    data_dir = books([make_order_line("A", "10")], [make_payment("B", "1")])
    output_dir = str(tmp_path / "aging")
    assert (
        tallyhouse(
            "job", "missing_aging", data_dir, "as_of=2026-03-20", "--save", output_dir
        )[0]
        == 0
    )
    assert_same_rows(
        spark.read.parquet(output_dir).select("age_band", "missing_amount"),
        [("8-30", 10)],
    )
    assert "missing_aging" in tallyhouse("jobs")[1]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["history", "nowhere"], "no finished run"),
        (["job", "reconcile", "nowhere"], "unknown job"),
        (["job", "missing_aging", "nowhere", "age=1"], "takes as_of"),
    ],
)
def test_invalid_arguments_exit_with_error_message(tallyhouse, arguments, complaint):
    exit_code, output = tallyhouse(*arguments)
    assert exit_code == 1 and complaint in output
