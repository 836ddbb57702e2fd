import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.plans.shops import SHOP_NARRATIVES, shop_narratives
from tallyhouse.storage.runs import read_published
from tallyhouse.storage.text_files import _write_files, write_text_per_key
from tests.support.compare import assert_same_rows
from tests.support.tables import make_order_line


def read_output_files(output_dir):
    return sorted(
        (file.parent.name, file.read_bytes()) for file in output_dir.glob("*/*")
    )


def test_local_narrative_writes_avoid_hadoop_subprocess_per_file(
    spark, books, tmp_path, monkeypatch
):
    monkeypatch.delattr(DataFrameWriter, "text")
    data_dir = books(
        [make_order_line(f"#{n}", str(n), shop_id=n) for n in range(1, 21)]
    )
    narratives = shop_narratives(spark, data_dir, tmp_path).collect()
    saved_df = read_published(spark, tmp_path, SHOP_NARRATIVES, "text", wholetext=True)
    assert len(narratives) == 20
    assert_same_rows(
        saved_df.select("shop_id", "value"),
        [(row.shop_id, row.narrative + "\n") for row in narratives],
    )


def test_direct_writer_and_spark_writer_produce_identical_output(spark, tmp_path):
    rows = [(1, "对账\n\n正常"), (-2, ""), (3, None), (None, "a\r\nb")]
    df = spark.createDataFrame(rows, "shop bigint, text string")
    direct_dir = tmp_path / "第 1 份 50%"
    spark_dir = tmp_path / "by_spark"
    write_text_per_key(df, "shop", "text", f"file://{direct_dir}")
    write_text_per_key(
        df.selectExpr("string(shop)", "text"), "shop", "text", str(spark_dir)
    )
    assert read_output_files(direct_dir) == read_output_files(spark_dir) and len(
        read_output_files(direct_dir)
    ) == len(rows)
    with pytest.raises(FileExistsError):
        write_text_per_key(df, "shop", "text", str(direct_dir))


def test_task_retry_leaves_one_file_per_key(tmp_path):
    for _ in range(2):
        list(
            _write_files(
                str(tmp_path), [pa.record_batch({"shop": [7], "text": ["fine"]})]
            )
        )
    assert read_output_files(tmp_path) == [("shop=7", b"fine\n")]
