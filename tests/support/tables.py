"""Helpers for building small input tables in tests."""

import csv
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.sources.feeds import LEDGER, PLATFORM_FEEDS, Feed

UTC_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
DEFAULT_LOADED_AT = datetime(2026, 3, 5, tzinfo=UTC)

FEEDS = (*PLATFORM_FEEDS, LEDGER)
SCHEMAS = {
    **{
        feed.table: pa.schema(
            {
                "row_no": pa.int64(),
                "shop_id": pa.int64(),
                "loaded_at": UTC_TIMESTAMP_TYPE,
            }
            | {field.column: pa.string() for field in feed.fields}
        )
        for feed in FEEDS
    },
    "shops": pa.schema(
        {
            "shop_id": pa.int64(),
            "shop_name": pa.string(),
            "threshold": pa.decimal128(9, 2),
            "alert_channel": pa.string(),
            "webhook_url": pa.string(),
        }
    ),
    "upload_files": pa.schema(
        {
            "file_id": pa.int64(),
            "upload_id": pa.int64(),
            "shop_id": pa.int64(),
            "feed": pa.string(),
            "uploaded_at": UTC_TIMESTAMP_TYPE,
            "content": pa.string(),
        }
    ),
    "column_maps": pa.schema(
        dict.fromkeys(("feed", "raw_header", "standard_field"), pa.string())
    ),
    "report_files": pa.schema(
        {
            "shop_id": pa.int64(),
            "file_name": pa.string(),
            "modified_at": UTC_TIMESTAMP_TYPE,
            "size_bytes": pa.int64(),
            "content": pa.string(),
        }
    ),
}


def make_order_line(
    order_id: str | None, total: str, platform_fee: str = "0", **overrides: object
) -> dict:
    """Build an order line keyed by standard field names. Defaults to Shopify and shop 1."""
    fields = {"order_id": order_id, "total": total, "platform_fee": platform_fee}
    return (
        {"platform": "shopify", "created_at": "2026-03-01 10:00:00"}
        | fields
        | overrides
    )


def make_payment(
    order_id: str | None,
    settled_amount: str,
    channel_fee: str = "0",
    **overrides: object,
) -> dict:
    """Build a ledger row keyed by standard field names."""
    fields = {
        "order_id": order_id,
        "settled_amount": settled_amount,
        "channel_fee": channel_fee,
    }
    defaults = {
        "trade_date": "2026-03-03",
        "exchange_rate": "1",
        "settlement_currency": "USD",
    }
    return defaults | fields | overrides


def build_tables(
    lines: Iterable[dict] = (),
    ledger: Iterable[dict] = (),
    **extra_tables: Sequence[dict],
) -> dict[str, pa.Table]:
    """Build all input tables. Rows without a `row_no` are numbered in input order."""
    lines = list(lines)
    rows = {
        feed.table: _build_feed_rows(
            feed, [row for row in lines if row["platform"] == feed.name]
        )
        for feed in PLATFORM_FEEDS
    }
    rows |= {LEDGER.table: _build_feed_rows(LEDGER, ledger)} | extra_tables
    return {
        name: pa.Table.from_pylist(rows.get(name, []), SCHEMAS[name])
        for name in SCHEMAS
    }


def write_tables(data_dir: Path, tables: Mapping[str, pa.Table]) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def append_table_files(data_dir: Path, tables: Mapping[str, pa.Table]) -> str:
    """Append a Parquet part file to each table's directory."""
    for name, table in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table, table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
        )
    return str(data_dir)


def write_export(
    path: Path, feed: Feed, table: pa.Table, reverse_columns: bool = False
) -> None:
    """Write a feed's table as a CSV export, sorted by `row_no`."""
    fields = feed.fields[::-1] if reverse_columns else feed.fields
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, lineterminator="\n")
        writer.writerow(field.header for field in fields)
        for row in table.sort_by("row_no").to_pylist():
            writer.writerow(row[field.column] for field in fields)


def _build_feed_rows(feed: Feed, rows: Iterable[dict]) -> list[dict]:
    return [
        {
            "row_no": row.get("row_no", row_no),
            "shop_id": row.get("shop_id", 1),
            "loaded_at": row.get("loaded_at", DEFAULT_LOADED_AT),
        }
        | {field.column: row.get(field.name) for field in feed.fields}
        for row_no, row in enumerate(rows, 1)
    ]
