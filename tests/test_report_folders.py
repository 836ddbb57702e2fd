import os

from tallyhouse.plans.history import list_runs
from tallyhouse.sources.report_folders import list_report_files
from tests.support.compare import assert_same_rows


def test_reads_run_history_from_report_directories(spark, tmp_path):
    files = {
        "shop_id=1/对账结果_20260301_080000.xlsx": "workbook",
        "shop_id=1/对账报告_20260301_080000.txt": "第一行\n第二行",
        "shop_id=1/对账结果_20260302_090000 (1).xlsx": "workbook",
        "shop_id=1/~$对账结果_20260302_090000.xlsx": "lock",
        "shop_id=2/对账结果_20260301_080000.xlsx": "workbook",
    }
    for mtime_offset, (name, content) in enumerate(files.items()):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(content, "utf-8")
        os.utime(tmp_path / name, (0, 1_700_000_000 + mtime_offset))
    assert_same_rows(
        list_runs(list_report_files(spark, str(tmp_path))).drop(
            "file_name", "modified_at"
        ),
        [
            (1, "20260302_090000 (1)", "2026-03-02 09:00", "", 1),
            (1, "20260301_080000", "2026-03-01 08:00", "第一行\n第二行", 2),
            (2, "20260301_080000", "2026-03-01 08:00", "", 1),
        ],
    )
