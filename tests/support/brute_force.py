"""Brute-force Python reference implementations of the business rules, used to verify Spark jobs."""

import re
import string
from collections import Counter
from collections.abc import Callable, Iterable
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tallyhouse.functions.cells import NULL_TOKENS

TEXT_FIELDS = ("created_at", "trade_date", "settlement_currency")


def amount(cell: str | None, scale: int = 4) -> Decimal | None:
    """Parse a cell as a rounded decimal, returning None if it is invalid or out of range."""
    text = (cell or "").strip(string.whitespace)
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII):
        return None
    step = Decimal(1).scaleb(-scale)
    if Decimal(text).copy_abs() >= 10 ** (18 - scale) - step / 2:
        return None
    return Decimal(text).quantize(step, ROUND_HALF_UP)


def classify_difference(
    difference: Decimal, channel_fee: Decimal | None, threshold: Decimal
) -> str:
    abs_difference = abs(difference)
    if abs_difference > threshold:
        return "pending"
    if (channel_fee or 0) > 0 and abs(abs_difference - channel_fee) <= Decimal("0.01"):
        return "fee"
    return "pending" if abs_difference == threshold else "matched"


def greedy_match(
    ranked_pairs: Iterable[tuple], left_key: Callable, right_key: Callable
) -> list[tuple]:
    matches = []
    for pair in ranked_pairs:
        if all(
            left_key(pair) != left_key(other) and right_key(pair) != right_key(other)
            for other in matches
        ):
            matches.append(pair)
    return matches


def parse_csv_records(content: str | None) -> list[list[str]] | None:
    """Parse CSV content character by character, returning None on an unterminated quote."""
    text = (content or "").removeprefix("\N{BYTE ORDER MARK}")
    records, cells, pos, record_start, cell_start = [], [""], 0, 0, 0
    while pos <= len(text):
        line_ending = next(
            (end for end in ("\r\n", "\n") if text.startswith(end, pos)), None
        )
        if line_ending or pos == len(text):
            records += [cells] if pos > record_start else []
            pos += len(line_ending or " ")
            cells, record_start, cell_start = [""], pos, pos
        elif text[pos] == ",":
            cells.append("")
            pos = cell_start = pos + 1
        elif text[pos] == '"' and pos == cell_start:
            pos += 1
            while text.startswith('""', pos) or not text.startswith('"', pos):
                if pos >= len(text):
                    return None
                cells[-1] += text[pos]
                pos += 2 if text[pos] == '"' else 1
            pos += 1
        else:
            cells[-1] += text[pos]
            pos += 1
    return records


def read_validated_files(data_dir: str) -> list[dict]:
    """Return every uploaded file with its column mapping, validation status, headers and records."""
    column_maps = pq.read_table(Path(data_dir) / "column_maps.parquet").to_pylist()
    files = pq.read_table(Path(data_dir) / "upload_files.parquet").to_pylist()
    for file in files:
        header_map = {
            m["raw_header"]: m["standard_field"]
            for m in column_maps
            if m["feed"] == file["feed"]
        }
        records = parse_csv_records(file["content"])
        headers, *body = records or [[]]
        required_fields = (
            ["settled_amount"]
            if file["feed"] == "ledger"
            else ["platform_fee", "total"]
        )
        fields = [header_map.get(header) for header in headers]
        missing_fields = [
            field for field in ["order_id", *required_fields] if field not in fields
        ]
        checks = {
            "unknown_feed": not header_map,
            "empty": records == [],
            "malformed": records is None
            or any(len(record) > len(headers) for record in body),
            "missing_column": missing_fields,
            "ok": True,
        }
        status = next(name for name, condition in checks.items() if condition)
        file.update(
            known=header_map,
            verdict=status,
            headers=headers,
            fields=fields,
            body=body,
            lacking=missing_fields,
        )
    return files


def parse_field_value(file: dict, record: list[str], field: str) -> object:
    if field not in file["fields"]:
        return None
    cell = dict(enumerate(record)).get(file["fields"].index(field)) or None
    if field in TEXT_FIELDS:
        return cell
    if field.endswith("_id") or field == "sku":
        return None if cell in NULL_TOKENS else cell
    return amount(cell, 6 if field == "exchange_rate" else 4) or Decimal(0)


def compute_upload_result(files: list[dict]) -> tuple[str, Counter | None]:
    """Return an upload's status and its reconciliation metrics (None unless the status is "done")."""
    known_files = [file for file in files if file["verdict"] != "unknown_feed"]
    feeds = [file for file in known_files if file["feed"] != "ledger"]
    ledgers = [file for file in known_files if file["feed"] == "ledger"]
    file_groups = (
        (feeds, "no_feeds", "bad_feed"),
        (ledgers, "no_ledger", "bad_ledger"),
    )
    for file_group, missing_status, invalid_status in file_groups:
        if not file_group or any(file["verdict"] != "ok" for file in file_group):
            return invalid_status if file_group else missing_status, None

    def extract_rows(file_group: list[dict], *fields: str) -> list[list]:
        return [
            [
                file["feed"],
                *[parse_field_value(file, record, field) for field in fields],
            ]
            for file in file_group
            for record in file["body"]
        ]

    orders = {}
    for feed, order_id, total, fee in extract_rows(
        feeds, "order_id", "total", "platform_fee"
    ):
        orders.setdefault((feed, order_id), total - fee)
    payments = extract_rows(ledgers, "order_id", "settled_amount", "channel_fee")
    metrics = Counter(orders=len(orders))
    for (_, order_id), net in orders.items():
        statuses = [
            classify_difference(net - paid, fee, 2)
            for _, order_ref, paid, fee in payments
            if order_ref == order_id
        ]
        metrics.update(statuses or ["missing"])
        metrics.update(
            rows=len(statuses) or 1, missing_amount=0 if statuses else abs(net)
        )
    metrics["orphan"] = sum(
        all(order_ref != key[1] for key in orders) for _, order_ref, _, _ in payments
    )
    return "done", metrics
