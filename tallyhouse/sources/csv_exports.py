"""Read a directory of CSV exports, one or more per feed.

An export is a file, or a directory of part files, whose name matches the feed's `export_pattern`.
Columns are resolved from each file's own header. An unclosed quote, or a record with more cells
than the header, raises an error naming the file, because any parse would misattribute amounts.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.skew import MAX_BROADCAST_BYTES
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_records import cell_at, read_records
from tallyhouse.sources.feeds import (
    LEDGER,
    PLATFORMS,
    Feed,
    FeedError,
    FeedFolder,
    resolve_columns,
    standardize_ledger,
    standardize_lines,
)
from tallyhouse.storage.files import join_path, list_names

# Spark CSV writer options that produce the dialect this module reads.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_MAX_ROW_NUMBER = 2**63 - 1


@dataclass(frozen=True)
class ExportFolder(FeedFolder):
    """A directory of CSV exports."""

    kind = "export"

    def name_of(self, feed: Feed) -> str:
        return feed.export_pattern

    def paths(self, feed: Feed) -> list[str]:
        names = list_names(self.spark, self.path)
        return [
            join_path(self.path, n)
            for n in names
            if fnmatchcase(n, feed.export_pattern)
        ]

    def read(self, feeds: Sequence[Feed]) -> dict[Feed, DataFrame]:
        readers = [
            partial(read_exports, self.spark, self.paths(feed), feed) for feed in feeds
        ]
        return dict(zip(feeds, run_concurrently(self.spark, *readers), strict=True))


def read_export_lines(
    spark: SparkSession, export_dir: str, platforms: Sequence[str] = PLATFORMS
) -> DataFrame:
    """Read standardized order lines from an export directory."""
    folder = ExportFolder(spark, export_dir)
    return standardize_lines(folder.read(folder.platforms(platforms)))


def read_export_ledger(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read standardized ledger rows from an export directory."""
    folder = ExportFolder(spark, export_dir)
    return standardize_ledger(folder.read([folder.ledger()])[LEDGER])


def read_exports(spark: SparkSession, paths: Sequence[str], feed: Feed) -> DataFrame:
    """Read a feed's exports into its Parquet table's columns as strings; empty cells become null.

    `row_no` increases by file path, then by record order within each file. Exports have no shop id,
    so `shop_id` is 0. Collects one row per file to the driver, as any file listing does.
    """
    records = read_records(spark, paths)
    headers = sorted(
        _collect_headers(records), key=lambda header: unquote(header.file).split("/")
    )
    positions_by_file = [_get_column_positions(header, feed) for header in headers]
    columns = resolve_columns(feed, set().union(*positions_by_file)).values()
    layouts = pa.table(
        {
            "file": [header.file for header in headers],
            "header_line": [header.line_no for header in headers],
            "first_row": [
                i * (_MAX_ROW_NUMBER // len(headers)) for i in range(len(headers))
            ],
            **{
                column: [positions.get(column) for positions in positions_by_file]
                for column in columns
            },
        }
    )
    layouts_df = spark.createDataFrame(layouts)
    layouts_df = (
        F.broadcast(layouts_df) if layouts.nbytes <= MAX_BROADCAST_BYTES else layouts_df
    )
    cells = {column: _mapped_cell(column, positions_by_file) for column in columns}
    return (
        records.join(layouts_df, "file")
        .filter("line_no > header_line")
        .select(
            (F.col("first_row") + F.col("line_no")).alias("row_no"),
            F.lit(0).cast("bigint").alias("shop_id"),
            F.col("modified_at").alias("loaded_at"),
            *[
                F.nullif(cell, F.lit("")).alias(column)
                for column, cell in cells.items()
            ],
        )
    )


def _collect_headers(records: DataFrame) -> list[Row]:
    """Collect each file's header (`line_no`, `names`) and maximum record width (`widest`)."""
    file_stats = records.groupBy("file").agg(F.min("line_no"), F.max("width")).toArrow()
    header_lines = records.sparkSession.createDataFrame(file_stats).toDF(
        "file", "line_no", "widest"
    )
    # Filter on literal line numbers so predicate pushdown can skip pages without a header.
    candidates = records.filter(
        F.col("line_no").isin(file_stats[1].unique().to_pylist())
    )
    headers = candidates.join(header_lines, ["file", "line_no"])
    return headers.select(
        *header_lines.columns, F.col("cells").alias("names")
    ).collect()


def _mapped_cell(column: str, positions_by_file: Sequence[dict[str, int]]) -> Column:
    """Select a record's cell at the file-specific position stored in `column`."""
    indices = sorted(
        {positions[column] for positions in positions_by_file if column in positions}
    )
    return F.coalesce(*[F.when(F.col(column) == idx, cell_at(idx)) for idx in indices])


def _get_column_positions(header: Row, feed: Feed) -> dict[str, int]:
    """Map the feed's columns to positions by exact header name, using the leftmost duplicate."""
    if header.widest > len(header.names):
        raise FeedError(
            f"{unquote(header.file)} has a record with more cells than its header"
        )
    present_fields = [field for field in feed.fields if field.header in header.names]
    try:
        resolve_columns(feed, [field.column for field in present_fields])
    except FeedError as error:
        raise FeedError(f"{error} in {unquote(header.file)}") from None
    return {field.column: header.names.index(field.header) for field in present_fields}
