import csv
import io
import re
from random import Random

import pytest

from tallyhouse.plans.csv_folder import import_exports
from tallyhouse.sources.csv_exports import read_export_ledger, read_export_lines
from tallyhouse.sources.csv_records import read_records
from tallyhouse.sources.feeds import FeedError
from tallyhouse.sources.tables import read_table
from tallyhouse.storage import workspace
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.tables import FEEDS, write_export

OUTCOMES_SQL = """-- uses: classified, orphans
SELECT platform, order_id, transaction_id, difference, class_code FROM classified
UNION ALL
SELECT NULL, order_id, transaction_id, NULL, 'orphan' FROM orphans
"""


def load_order_lines(spark, export_dir, **exports):
    for name, text in exports.items():
        (export_dir / f"{name}.csv").write_bytes(text.encode())
    lines_df = read_export_lines(spark, str(export_dir)).orderBy("row_no")
    return collect_rows(lines_df.select("order_id", "total", "platform_fee"))


def test_export_import_round_trip_preserves_values(spark, tmp_path):
    tables = generate_edge_case_tables()
    for feed in FEEDS:
        write_export(tmp_path / f"{feed.table}.csv", feed, tables[feed.table])
    import_exports(spark, str(tmp_path), str(tmp_path / "tables"))
    for feed in FEEDS:
        columns = [field.column for field in feed.fields]
        imported_df = read_table(spark, tmp_path / "tables", feed.table).orderBy(
            "row_no"
        )
        exported_rows = collect_rows(
            tables[feed.table].sort_by("row_no").select(columns)
        )
        assert collect_rows(imported_df.select(*columns)) == [
            tuple(c or None for c in r) for r in exported_rows
        ]


@pytest.fixture
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 5_000)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.usefixtures("small_blocks")
def test_multiline_csv_is_split_across_tasks(spark, tmp_path):
    rng = Random(8)
    tokens = ["a", ",", '""', "\n", "\r\n", "\n\n", " ", '\n""', ',""']
    quoted_cells = ['"' + "".join(rng.choices(tokens, k=6)) + '"' for _ in range(1_500)]
    cells = [
        *quoted_cells,
        *['5" disk', '"ab"c', "plain"] * 200,
        '"' + "no quote\n" * 2_000 + '"',
    ]
    rng.shuffle(cells)
    records = [
        f"{cell},5,1,{n}" + rng.choice(["\n", "\r\n"]) for n, cell in enumerate(cells)
    ]
    export_path = tmp_path / "shopify.csv"
    export_path.write_bytes(
        ("SKU,Total,Transaction Fee,Order\n" + "".join(records)).encode()
    )
    lines_df = read_export_lines(spark, str(tmp_path)).select(
        "row_no", "sku", "order_id"
    )
    expected = [
        (row[0], row[3])
        for row in csv.reader(io.StringIO("".join(records), newline=""))
    ]
    assert [row[1:] for row in sorted(collect_rows(lines_df))] == expected
    assert len(read_records(spark, [str(export_path)]).inputFiles()) > 1


def test_simple_records_are_materialized_once_and_column_pruned(
    spark, tmp_path, monkeypatch, capsys
):
    row_counts = []
    original_write_table = workspace.write_table

    def spy_write_table(df, path):
        written_df = original_write_table(df, path)
        row_counts.append(written_df.count())
        return written_df

    monkeypatch.setattr(workspace, "write_table", spy_write_table)
    order_ids = ["two\nlines" if n == 7_000 else f"#{n}" for n in range(20_000)]
    records = "".join(f'"{order_id}","5","1"\n' for order_id in order_ids)
    (tmp_path / "shopify.csv").write_text("Order,Total,Transaction Fee\n" + records)
    lines_df = read_export_lines(spark, str(tmp_path)).select("order_id")
    assert_same_rows(lines_df, zip(order_ids))
    assert sum(row_counts) < 1.1 * len(order_ids)
    lines_df.explain("formatted")
    assert set(re.findall(r"(\w*cell\w*):", capsys.readouterr().out)) == {"cell_0"}


@pytest.mark.usefixtures("small_blocks")
@pytest.mark.parametrize("broadcast_bytes", [10**7, 0])
def test_wide_records_and_multiline_cells_match_csv_reader(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(
        "tallyhouse.operators.skew.MAX_BROADCAST_BYTES", broadcast_bytes
    )
    wide_row = [str(n) for n in range(30)]
    edge_cases = ['"a\nb,c\r\n\n""\r\n",","\n"', '"x\n' + ",".join(wide_row) + '\ny"']
    edge_cases += ['"' + "z\n" * 700 + '"']
    edge_cases += [
        ",".join(wide_row),
        '"' + '","'.join(wide_row) + '"',
        '"a,b",' + ",".join(wide_row),
        '"\n",""',
    ]
    text = "".join(
        '"a","b"\n' * 300 + "c,d\r\n" * 300 + record + "\n" for record in edge_cases
    )
    (export_path := tmp_path / "export.csv").write_bytes(text.encode())
    records = sorted(
        collect_rows(read_records(spark, [str(export_path)]).select("line_no", "cells"))
    )
    assert [cells for _, cells in records] == list(
        csv.reader(io.StringIO(text, newline=""))
    )


def test_maps_trailing_columns_of_wide_export(spark, tmp_path):
    text = (
        "x," * 11
        + "Order,Total,Transaction Fee\n"
        + "," * 11
        + "A,1,2\n"
        + "," * 11
        + "B,3\n"
    )
    assert load_order_lines(spark, tmp_path, shopify=text) == [("A", 1, 2), ("B", 3, 0)]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Order,Total,Transaction Fee\r\nA,1,0\nB,2,0\n", [("A", 1, 0), ("B", 2, 0)]),
        ("Total,Transaction Fee,Order\n1,0,A\r\n2,0,B\r\n", [("A", 1, 0), ("B", 2, 0)]),
        ('"Order","Total","Transaction Fee"\n",","1",""\n', [(",", 1, 0)]),
        ("Order,Total,Transaction Fee\n  \nA,1,0", [("  ", 0, 0), ("A", 1, 0)]),
        ('\r\nOrder,Total,Transaction Fee\r\n"A\r\nB",1,0\r\n', [("A\r\nB", 1, 0)]),
    ],
)
def test_lf_and_crlf_terminate_records_unless_quoted(spark, tmp_path, text, expected):
    assert load_order_lines(spark, tmp_path, shopify=text) == expected


@pytest.mark.parametrize(
    ("record", "complaint"),
    [('"B,1,0', "never closed"), ("B,1,234.50,0", "more cells")],
)
def test_malformed_export_error_includes_file_name(spark, tmp_path, record, complaint):
    text = f"Order,Total,Transaction Fee\nA,1,0\n{record}\nC,3,0\n"
    with pytest.raises(FeedError, match=f"shopify_may.csv .*{complaint}"):
        load_order_lines(spark, tmp_path, shopify_may=text)


@pytest.mark.parametrize("first_header", ["Order", '"Order"'])
def test_handles_bom_and_crlf_line_endings(spark, tmp_path, first_header):
    text = f"\N{BYTE ORDER MARK}{first_header},Total,Transaction Fee\r\n#001,5,1\r\n\r\n007,6\r\n"
    assert load_order_lines(spark, tmp_path, shopify=text) == [
        ("#001", 5, 1),
        ("007", 6, 0),
    ]


def test_header_mapping_uses_first_exact_match(spark, tmp_path):
    text = "total,Order,,Total,Transaction Fee,Total\n1,A,x,2,3,4\n"
    assert load_order_lines(spark, tmp_path, shopify=text) == [("A", 2, 3)]


def test_multiple_exports_are_read_in_order_with_per_file_headers(spark, tmp_path):
    january = "Order,Total,Transaction Fee\nA,1,2\n"
    february = "Transaction Fee,Total,Order\n3,4,B\n"
    lines = load_order_lines(spark, tmp_path, shopify_2=february, shopify_1=january)
    assert lines == [("A", 1, 2), ("B", 4, 3)]


def test_same_named_part_files_are_read_once_with_per_file_headers(spark, tmp_path):
    texts = [
        "Order,Total,Transaction Fee,\nA,1,2,\n",
        "Total,Transaction Fee,Order,\n3,4,B,\n",
    ]
    for day, text in enumerate(texts):
        part_file = tmp_path / "shopify [1].csv" / f"d={day}" / "part-0.csv"
        part_file.parent.mkdir(parents=True)
        part_file.write_text(text)
    assert load_order_lines(spark, tmp_path) == [("A", 1, 2), ("B", 3, 4)]


@pytest.mark.parametrize("text", ["Order,Transaction Fee\nA,1\n", ""])
def test_missing_required_column_error_includes_column_name(spark, tmp_path, text):
    with pytest.raises(FeedError, match="shopify.*'Total'"):
        load_order_lines(spark, tmp_path, shopify=text)


def test_unknown_platform_and_missing_exports_raise_feed_error(spark, tmp_path):
    with pytest.raises(FeedError, match="known platforms: shopify, amazon, tiktok"):
        read_export_lines(spark, str(tmp_path), ["Shopify"])
    with pytest.raises(FeedError, match="no platform export"):
        read_export_lines(spark, str(tmp_path))
    with pytest.raises(FeedError, match="no ledger export"):
        read_export_ledger(spark, str(tmp_path))
