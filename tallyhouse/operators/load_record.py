"""Audit of the sources loaded by a run, so that missing exports are always reported."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.orders import encode_null_order_ids
from tallyhouse.sources.feeds import (
    LEDGER,
    PLATFORM_FEEDS,
    Feed,
    FeedFolder,
    standardize_lines,
)

LOADED = "loaded"
SKIPPED = "skipped"
ABSENT = "absent"
UNREAD = "unread"


def build_load_audit(
    folder: FeedFolder, tables: Mapping[Feed, DataFrame], stop_reason: str | None = None
) -> DataFrame:
    """Return one row per `source` with its `status` and, if loaded, its row and order counts.

    A missing platform export is marked 'skipped' and a missing ledger 'absent'. A source that
    exists but was rejected, or was not read before the run stopped, is marked 'unread'.
    """
    tables = {
        feed: table for feed, table in tables.items() if not feed.lacking(table.columns)
    }

    def get_status(feed: Feed) -> str:
        if feed in tables:
            return LOADED
        if folder.paths(feed):
            return UNREAD
        return ABSENT if feed == LEDGER else SKIPPED

    values_sql = ", ".join(
        f"('{feed.name}', '{get_status(feed)}')" for feed in (*PLATFORM_FEEDS, LEDGER)
    )
    statuses = folder.spark.sql(f"VALUES {values_sql} AS sources(source, status)")
    audit_dfs = [statuses.selectExpr("*", "0L AS rows", "0L AS orders")]
    if platform_tables := {
        feed: table for feed, table in tables.items() if feed != LEDGER
    }:
        line_counts = (
            encode_null_order_ids(standardize_lines(platform_tables))
            .groupBy("platform", "order_id")
            .count()
        )
        audit_dfs.append(
            line_counts.selectExpr(
                "platform AS source", "count AS rows", "1L AS orders"
            )
        )
    if LEDGER in tables:
        audit_dfs.append(
            tables[LEDGER].selectExpr(f"'{LEDGER.name}' AS source", "1L AS rows")
        )
    is_loaded = F.max("status") == LOADED
    has_orders = is_loaded & (F.col("source") != LEDGER.name)
    return (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), audit_dfs)
        .groupBy("source")
        .agg(
            F.max("status").alias("status"),
            F.when(is_loaded, F.sum("rows")).alias("row_count"),
            F.when(has_orders, F.sum("orders")).alias("order_count"),
        )
        .withColumn("stop_reason", F.lit(stop_reason).cast("string"))
    )
