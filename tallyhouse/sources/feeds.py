"""Feed registry and mappings from source columns to standard fields.

To support another sales platform, add a `Feed` to `PLATFORM_FEEDS`.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.cells import read_day, read_field
from tallyhouse.functions.reuse import reused

LINE_FIELDS = (
    "order_id",
    "sku",
    "item_total",
    "shipping",
    "tax",
    "total",
    "platform_fee",
    "created_at",
    "status",
    "gateway",
    "payout_id",
    "fulfilment_fee",
)
LEDGER_FIELDS = (
    "transaction_id",
    "order_id",
    "trade_date",
    "income",
    "outlay",
    "channel_fee",
    "exchange_rate",
    "settled_amount",
    "settlement_currency",
)
REQUIRED_LINE_FIELDS = ("order_id", "platform_fee", "total")
REQUIRED_LEDGER_FIELDS = ("order_id", "settled_amount")

# Lineage columns: the row's position in its export, the owning shop and the load time.
ORIGIN_COLUMNS = ("row_no", "shop_id", "loaded_at")

ORDER_CURRENCY = "USD"

_log = logging.getLogger(__name__)


class FeedError(ValueError):
    """The input cannot be reconciled: a feed or a required column is unknown or missing."""


class Field(NamedTuple):
    """A standard field, its header in the CSV export and its column in the Parquet table."""

    name: str
    header: str
    column: str


@dataclass(frozen=True)
class Feed:
    name: str
    table: str
    export_pattern: str
    fields: tuple[Field, ...]
    required: tuple[str, ...] = REQUIRED_LINE_FIELDS

    def lacking(self, columns: Collection[str]) -> list[Field]:
        """Return the required fields that are missing from `columns`."""
        return [
            f
            for f in self.fields
            if f.name in self.required and f.column not in columns
        ]


# Each feed's columns are listed in export order.
SHOPIFY = Feed(
    name="shopify",
    table="shopify_lines",
    export_pattern="shopify*.csv",
    fields=(
        Field("order_id", "Order", "order_name"),
        Field("created_at", "Created At", "created_at"),
        Field("sku", "SKU", "sku"),
        Field("item_total", "Item Total", "item_total"),
        Field("shipping", "Shipping", "shipping"),
        Field("tax", "Tax", "tax"),
        Field("total", "Total", "total"),
        Field("status", "Payment Status", "payment_status"),
        Field("gateway", "Gateway", "gateway"),
        Field("platform_fee", "Transaction Fee", "transaction_fee"),
        Field("payout_id", "Payout ID", "payout_id"),
    ),
)
AMAZON = Feed(
    name="amazon",
    table="amazon_lines",
    export_pattern="amazon*.csv",
    fields=(
        Field("order_id", "amazon-order-id", "amazon_order_id"),
        Field("created_at", "purchase-date", "purchase_date"),
        Field("sku", "sku", "sku"),
        Field("item_total", "item-price", "item_price"),
        Field("shipping", "shipping-price", "shipping_price"),
        Field("tax", "tax-price", "tax_price"),
        Field("total", "total", "total"),
        Field("platform_fee", "commission", "commission"),
        Field("fulfilment_fee", "fba-fees", "fba_fees"),
        Field("payout_id", "settlement-id", "settlement_id"),
    ),
)
TIKTOK = Feed(
    name="tiktok",
    table="tiktok_lines",
    export_pattern="tiktok*.csv",
    fields=(
        Field("order_id", "Order ID", "order_id"),
        Field("created_at", "Create Time", "create_time"),
        Field("sku", "Product Code", "product_code"),
        Field("item_total", "Subtotal", "subtotal"),
        Field("shipping", "Delivery Fee", "delivery_fee"),
        Field("tax", "Sales Tax", "sales_tax"),
        Field("total", "Gross Amount", "gross_amount"),
        Field("platform_fee", "Platform Fee", "platform_fee"),
        Field("status", "Order Status", "order_status"),
    ),
)
LEDGER = Feed(
    name="ledger",
    table="settlements",
    export_pattern="*settlements*.csv",
    fields=(
        Field("transaction_id", "Transaction ID", "transaction_id"),
        Field("order_id", "Related Order ID", "related_order_id"),
        Field("trade_date", "Trade Date", "trade_date"),
        Field("income", "Income", "income"),
        Field("outlay", "Outlay", "outlay"),
        Field("channel_fee", "Fee", "fee"),
        Field("exchange_rate", "Exchange Rate", "exchange_rate"),
        Field("settled_amount", "Settlement Amount", "settlement_amount"),
        Field("settlement_currency", "Currency", "currency"),
    ),
    required=REQUIRED_LEDGER_FIELDS,
)

# Defines the source order, used to list platforms in text output and break ties between orders.
PLATFORM_FEEDS = (SHOPIFY, AMAZON, TIKTOK)
PLATFORMS = tuple(feed.name for feed in PLATFORM_FEEDS)


def get_platform_feeds(platforms: Sequence[str]) -> list[Feed]:
    """Return the feeds for the given platforms, in source order."""
    for name in platforms:
        if name not in PLATFORMS:
            raise FeedError(
                f"unknown platform {name!r}; known platforms: {', '.join(PLATFORMS)}"
            )
    return [feed for feed in PLATFORM_FEEDS if feed.name in platforms]


@dataclass(frozen=True)
class FeedFolder(ABC):
    """Base class for an input folder that a run reads its feeds from."""

    spark: SparkSession
    path: str
    kind: ClassVar[str]

    @abstractmethod
    def name_of(self, feed: Feed) -> str:
        """Return the file name or pattern used to locate the feed."""

    @abstractmethod
    def paths(self, feed: Feed) -> list[str]:
        """Return the feed's file or folder paths, or an empty list if it is missing."""

    @abstractmethod
    def read(self, feeds: Sequence[Feed]) -> dict[Feed, DataFrame]:
        """Read available feeds, with `ORIGIN_COLUMNS` and their cells as strings."""

    def platforms(self, names: Sequence[str] = PLATFORMS) -> list[Feed]:
        """Return the available platform feeds. Warn about missing ones and raise if none exist."""
        available = []
        for feed in (requested := get_platform_feeds(names)):
            if self.paths(feed):
                available.append(feed)
            else:
                _log.warning(
                    "skipping %s: no %s in %s", feed.name, self.name_of(feed), self.path
                )
        if not available:
            expected_names = ", ".join(map(self.name_of, requested))
            raise FeedError(
                f"no platform {self.kind} in {self.path}; looked for {expected_names}"
            )
        return available

    def ledger(self) -> Feed:
        """Return the ledger feed, raising `FeedError` if it is missing."""
        if not self.paths(LEDGER):
            name = self.name_of(LEDGER)
            raise FeedError(f"no ledger {self.kind} in {self.path}; looked for {name}")
        return LEDGER


def get_platforms_with_field(field: str) -> list[str]:
    """Return the platforms whose export includes the given standard field."""
    return [
        feed.name
        for feed in PLATFORM_FEEDS
        if any(f.name == field for f in feed.fields)
    ]


def platform_rank() -> Column:
    """Return the one-based position of the row's `platform` in source order."""
    return F.array_position(F.lit(list(PLATFORMS)), F.col("platform"))


def resolve_columns(feed: Feed, columns: Collection[str]) -> dict[str, str]:
    """Map available standard fields to source columns. Raise if a required column is missing."""
    if missing_fields := feed.lacking(columns):
        names = ", ".join(
            f"{field.header!r} ({field.column})" for field in missing_fields
        )
        raise FeedError(f"the {feed.name} feed lacks the required column {names}")
    return {
        field.name: field.column for field in feed.fields if field.column in columns
    }


def select_raw_fields(df: DataFrame, feed: Feed, fields: Sequence[str]) -> DataFrame:
    """Select the feed name as `source`, the origin columns and `fields` as unparsed strings."""
    columns = resolve_columns(feed, df.columns)
    cast_exprs = [
        f"CAST({columns.get(name, 'NULL')} AS STRING) AS {name}" for name in fields
    ]
    return df.selectExpr(f"'{feed.name}' AS source", *ORIGIN_COLUMNS, *cast_exprs)


def standardize_lines(tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union platform tables into typed order lines, each with its own total and fee."""
    raw_df, parsed_columns = _read_fields(tables, LINE_FIELDS)
    return raw_df.select(
        F.col("source").alias("platform"),
        *ORIGIN_COLUMNS,
        *parsed_columns,
        read_day(F.col("created_at")).alias("order_day"),
        F.lit(ORDER_CURRENCY).alias("currency"),
    )


def standardize_ledger(df: DataFrame) -> DataFrame:
    """Return typed ledger rows. Unparseable amounts become 0, so those rows count as payments."""
    raw_df, parsed_columns = _read_fields({LEDGER: df}, LEDGER_FIELDS)
    return raw_df.select(
        F.col("row_no").alias("settlement_row"),
        "shop_id",
        "loaded_at",
        *parsed_columns,
        read_day(F.col("trade_date")).alias("trade_day"),
    )


def _read_fields(
    tables: Mapping[Feed, DataFrame], fields: Sequence[str]
) -> tuple[DataFrame, list[Column]]:
    """Return the union of the raw tables and the expressions that parse `fields` from it."""
    raw_dfs = [select_raw_fields(df, feed, fields) for feed, df in tables.items()]
    column_maps = {
        feed.name: resolve_columns(feed, df.columns) for feed, df in tables.items()
    }
    parsed_columns = [
        _parse_field(name, tuple(s for s in column_maps if name not in column_maps[s]))
        for name in fields
    ]
    return reduce(DataFrame.union, raw_dfs), parsed_columns


@reused
def _parse_field(field: str, sources_without: tuple[str, ...]) -> Column:
    """Parse a field, returning null (even for amounts) for sources without that column."""
    if not sources_without:
        return read_field(field).alias(field)
    return F.when(~F.col("source").isin(*sources_without), read_field(field)).alias(
        field
    )
