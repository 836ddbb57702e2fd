"""Read a data folder in which each table is a Parquet file or folder named `<table>.parquet`."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.orders import deduplicate_order_lines
from tallyhouse.session import run_concurrently
from tallyhouse.sources.feeds import (
    LEDGER,
    PLATFORMS,
    Feed,
    FeedFolder,
    standardize_ledger,
    standardize_lines,
)
from tallyhouse.storage.files import exists, join_path


def table_path(data_dir: str, table: str) -> str:
    return join_path(data_dir, f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


@dataclass(frozen=True)
class TableFolder(FeedFolder):
    """A folder of Parquet tables."""

    kind = "table"

    def name_of(self, feed: Feed) -> str:
        return f"{feed.table}.parquet"

    def paths(self, feed: Feed) -> list[str]:
        path = table_path(self.path, feed.table)
        return [path] if exists(self.spark, path) else []

    def read(self, feeds: Sequence[Feed]) -> dict[Feed, DataFrame]:
        readers = [
            partial(read_table, self.spark, self.path, feed.table) for feed in feeds
        ]
        return dict(zip(feeds, run_concurrently(self.spark, *readers), strict=True))


def read_lines(
    spark: SparkSession, data_dir: str, platforms: Sequence[str] = PLATFORMS
) -> DataFrame:
    """Read standardized order lines for all available platforms."""
    folder = TableFolder(spark, data_dir)
    return standardize_lines(folder.read(folder.platforms(platforms)))


def read_orders(
    spark: SparkSession, data_dir: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Read one row per order, deduplicating within the `scope` columns (such as the shop)."""
    return deduplicate_order_lines(read_lines(spark, data_dir), scope)


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read standardized ledger rows."""
    folder = TableFolder(spark, data_dir)
    return standardize_ledger(folder.read([folder.ledger()])[LEDGER])


def read_orders_and_ledger(
    spark: SparkSession, data_dir: str, scope: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Read both reconciliation inputs, equivalent to `read_orders` and `read_ledger`."""
    folder = TableFolder(spark, data_dir)
    tables = folder.read([*folder.platforms(), folder.ledger()])
    ledger = standardize_ledger(tables.pop(LEDGER))
    return deduplicate_order_lines(standardize_lines(tables), scope), ledger
