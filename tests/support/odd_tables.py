"""Generators for small edge-case tables. All data, including corrupted text, is synthetic.

Values are drawn from short lists so that ties, duplicates and boundary values are common. One order
id has enough ledger rows and order lines to be treated as a hot key.
"""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from random import Random

import pyarrow as pa

from tallyhouse.sources.feeds import PLATFORMS
from tests.support.tables import FEEDS, build_tables, make_order_line, make_payment

HOT_ID = "#TILL"
HOT_ROWS = 4_000
SHOPS = (1, 1, 1, 2, 3, 4, 5, 6)

EDGE_CASE_IDS = (
    None,
    "",
    "NA",
    "null",
    "#N/A N/A",
    " NA",
    "00123",
    "123",
    "a,b",
    'say "hi"\0',
    "two\nlines",
    "two\r\nlines",
    "tail\\",
    " padded ",
    "订单-1",
    "😀1",
    "A;B",
    "X" * 1_500,
)
EDGE_CASE_AMOUNTS = (
    None,
    "",
    "n/a",
    " NaN ",
    "inf",
    "1,234",
    "$5",
    "12d",
    "１２",
    "1 2",
    "--1",
    "1e",
    ".",
    "12\x01",
    " 12 ",
    "\t7\n",
    "+3",
    ".5",
    "5.",
    "1e3",
    "2.5E-1",
    "-0",
    "0.00005",
    "-0.00005",
    "0.125",
    "0.135",
    "-17.50",
    "1e400",
    "1e-40",
    "99999999999999.9999",
    "-99999999999999.9999",
    "99999999999999.99995",
    "100000000000000",
)
EDGE_CASE_DATES = (
    None,
    "",
    "0000-00-00",
    "0000-01-01",
    "2026-02-30",
    "2026-13-01",
    " 2026-03-04",
    "2026/03/04",
    "2026-3-4",
    "２０２６-03-04",
    "2026-03-04T05:06:07Z",
    "2026-03-045",
    "2024-02-29",
    "1500-01-31",
    "2999-12-31",
    "2026-07-02",
)
AMOUNT_DIFFERENCES = (
    "0",
    "0",
    "0.49",
    "0.50",
    "0.51",
    "0.52",
    "1.00",
    "1.99",
    "2.00",
    "2.01",
    "3.50",
    "13.90",
)
FEES = ("0", "0.50", "0.50", "0.52", "2.00", "3.00", "-0.50")
EXCHANGE_RATES = (
    "1",
    "1",
    "1",
    "1",
    "1.03",
    "1.030001",
    "2",
    "7.1234",
    "0.4",
    "0",
    "-1",
    "0.000001",
)
CURRENCIES = ("USD", "USD", "USD", "USD", "usd ", "CNY", "ünit", "", " ", None)
STATUSES = ("paid", "paid", "PAID ", "voided", "Überfällig", "", " ", None)
EDGE_CASE_FILE_CONTENTS = (
    None,
    "",
    "\N{BYTE ORDER MARK}",
    "\n\r\n\n",
    " ",
    ",",
    '"',
    '""',
    "\r",
    'a,"b\nc',
    "a\nb,c",
)
EDGE_CASE_TIMESTAMPS = (
    "",
    "2026",
    "20260230_120000",
    "20260301_240000",
    "20260301_120060",
    "20260301_120000 (1)",
    "２0260301_120000",
    "00000101_000000",
    "20260301_120000\n",
    "对账结果_1.xlsx",
)


def generate_edge_case_tables(seed: int = 0) -> dict[str, pa.Table]:
    rng = Random(seed)
    lines, ledger = _generate_lines_and_ledger(rng)
    for rows in (lines, ledger):
        for row, row_no in zip(rows, rng.sample(range(-50, 10**6), len(rows))):
            row["row_no"] = row_no
    return build_tables(
        lines,
        ledger,
        shops=_build_shops(),
        upload_files=_generate_upload_files(rng),
        column_maps=column_maps(),
        report_files=_generate_report_files(rng),
    )


def column_maps() -> list[dict]:
    """Build column mappings for the built-in feeds and a fourth platform with two id headers and no tax."""
    outlet = {
        "单号": "order_id",
        "No.": "order_id",
        "Amount, gross": "total",
        "服务费": "platform_fee",
    }
    entries = [
        (feed.name, field.header, field.name) for feed in FEEDS for field in feed.fields
    ]
    entries += [("outlet", header, field) for header, field in outlet.items()]
    return [
        dict(zip(("feed", "raw_header", "standard_field"), entry)) for entry in entries
    ]


def _generate_lines_and_ledger(rng: Random) -> tuple[list[dict], list[dict]]:
    lines, ledger = [], []
    ids = [f"#ORD-{i:04}" for i in range(500)]
    for order_id in [*ids, *rng.choices(ids, k=80), *EDGE_CASE_IDS, *EDGE_CASE_IDS]:
        shop_id = rng.choice(SHOPS)
        order_date = date(2026, 1, 25) + timedelta(rng.randrange(150))
        total = Decimal(rng.randrange(40, 70)) / 2
        fee = rng.choice(FEES)
        platform = rng.choice(PLATFORMS)
        for _ in range(rng.choice((1, 1, 2, 4))):
            lines.append(
                _generate_order_line(
                    rng, platform, order_id, shop_id, order_date, str(total), fee
                )
            )
        order_ref = (
            _corrupt_order_id(rng, order_id, ids) if rng.random() < 0.35 else order_id
        )
        for _ in range(rng.choice((0, 1, 1, 1, 2, 3))):
            settled = (
                total
                - Decimal(fee)
                + rng.choice((1, -1)) * Decimal(rng.choice(AMOUNT_DIFFERENCES))
            )
            ledger_shop_id = shop_id if rng.random() < 0.9 else rng.choice((*SHOPS, 77))
            ledger.append(
                _generate_payment(
                    rng, order_ref, ledger_shop_id, order_date, str(settled)
                )
            )
    for i in range(HOT_ROWS):
        order_date = date(2026, 3, 1) + timedelta(rng.randrange(3) * 20)
        ledger.append(
            _generate_payment(
                rng, HOT_ID, 1, order_date, rng.choice(("5", "5.00", "9.50"))
            )
        )
        lines.append(
            _generate_order_line(
                rng, PLATFORMS[i % 50 == 0], HOT_ID, 1, order_date, "10", "0.50"
            )
        )
    ledger += [dict(row) for row in rng.choices(ledger, k=200)]
    single_order_shops = (
        (10, "10", []),
        (11, "10", ["?"]),
        (12, "20", []),
        (13, "20", ["?"]),
    )
    for shop_id, settled, orphan_refs in single_order_shops:
        lines.append(make_order_line(f"QUIET-{shop_id}", "10", shop_id=shop_id))
        ledger += [
            make_payment(ref, settled, shop_id=shop_id)
            for ref in (f"QUIET-{shop_id}", *orphan_refs)
        ]
    return [*lines, make_order_line(None, "7.125", shop_id=14)], ledger


def _generate_order_line(
    rng: Random,
    platform: str,
    order_id: str | None,
    shop_id: int,
    order_date: date,
    total: str,
    fee: str,
) -> dict:
    return make_order_line(
        order_id,
        _maybe_inject_edge_case(rng, total, EDGE_CASE_AMOUNTS),
        _maybe_inject_edge_case(rng, fee, EDGE_CASE_AMOUNTS),
        platform=platform,
        shop_id=shop_id,
        loaded_at=_generate_loaded_at(rng, order_date),
        created_at=_maybe_inject_edge_case(
            rng, f"{order_date} 10:00:00", EDGE_CASE_DATES
        ),
        sku=_maybe_inject_edge_case(
            rng, rng.choice(("HAT", "BAG", "SHOE")), EDGE_CASE_IDS
        ),
        item_total=_maybe_inject_edge_case(
            rng, rng.choice((total, "0", "-1", "4")), EDGE_CASE_AMOUNTS
        ),
        shipping=_maybe_inject_edge_case(
            rng, rng.choice(("0", "0.01", "0.02")), EDGE_CASE_AMOUNTS
        ),
        tax=_maybe_inject_edge_case(rng, "0", EDGE_CASE_AMOUNTS),
        fulfilment_fee=_maybe_inject_edge_case(rng, "13.90", EDGE_CASE_AMOUNTS),
        status=rng.choice(STATUSES),
        gateway=rng.choice(("card", "Wallet", None)),
        payout_id=_maybe_inject_edge_case(
            rng, f"P{rng.randrange(9 if order_id == HOT_ID else 600)}", EDGE_CASE_IDS
        ),
    )


def _generate_payment(
    rng: Random, order_id: str | None, shop_id: int, order_date: date, settled: str
) -> dict:
    trade_date = order_date + timedelta(rng.choice((-1, 0, 0, 1, 3, 4, 14, 15)))
    return make_payment(
        order_id,
        _maybe_inject_edge_case(rng, settled, EDGE_CASE_AMOUNTS),
        _maybe_inject_edge_case(rng, rng.choice(FEES), EDGE_CASE_AMOUNTS),
        shop_id=shop_id,
        loaded_at=_generate_loaded_at(rng, trade_date),
        transaction_id=_maybe_inject_edge_case(
            rng, f"TX{rng.randrange(3_000)}", EDGE_CASE_IDS
        ),
        trade_date=_maybe_inject_edge_case(rng, str(trade_date), EDGE_CASE_DATES),
        income=_maybe_inject_edge_case(rng, settled, EDGE_CASE_AMOUNTS),
        outlay=_maybe_inject_edge_case(rng, "0", EDGE_CASE_AMOUNTS),
        exchange_rate=_maybe_inject_edge_case(
            rng, rng.choice(EXCHANGE_RATES), EDGE_CASE_AMOUNTS
        ),
        settlement_currency=rng.choice(CURRENCIES),
    )


def _corrupt_order_id(rng: Random, order_id: str | None, ids: list[str]) -> str:
    text = order_id or "-"
    pos = rng.randrange(len(text))
    return rng.choice(
        (
            text.lower() + " ",
            "00" + text.replace("-", ""),
            text.translate({code: code + 0xFEE0 for code in range(0x21, 0x7F)}),
            text[:pos] + text[pos + 1 :],
            text[:pos] + "😀" + text[pos:],
            text[:pos] + "é" + text[pos + 1 :],
            f" {text} ;{rng.choice(ids)};;{text};NA"[: rng.choice((-3, None))],
            rng.choice(("ADJUSTMENT", " ; ")),
        )
    )


def _maybe_inject_edge_case(rng: Random, default: str, edge_cases: tuple) -> str | None:
    return rng.choice(edge_cases) if rng.random() < 0.08 else default


def _generate_loaded_at(rng: Random, day: date) -> datetime:
    midnight = datetime(day.year, day.month, day.day, tzinfo=UTC)
    return midnight + timedelta(
        rng.choice((0, 0, 1, 7, 8, 40)), 0, rng.choice((0, 0, 1, -1))
    )


def _build_shops() -> list[dict]:
    settings = (
        (1, Decimal("2.00"), "feishu", "https://chat.example.invalid/1"),
        (2, Decimal("0.00"), "dingtalk", "https://chat.example.invalid/2"),
        (3, Decimal("0.50"), "DingTalk", " "),
        (4, None, None, ""),
        (5, Decimal("13.90"), "pager", None),
        (99, Decimal("1.00"), "feishu", "https://chat.example.invalid/99"),
    )
    columns = ("shop_id", "threshold", "alert_channel", "webhook_url")
    return [dict(zip(columns, shop)) for shop in settings]


def _generate_upload_files(rng: Random) -> list[dict]:
    files = []
    for upload_id in range(150):
        feeds = rng.sample(
            (*PLATFORMS, "outlet", "Shopify"), rng.choice((0, 1, 1, 1, 2))
        )
        for feed in feeds + ["ledger"] * (rng.random() < 0.9):
            files.append(
                {
                    "file_id": len(files),
                    "upload_id": upload_id,
                    "shop_id": rng.choice(SHOPS),
                    "feed": feed,
                    "uploaded_at": _generate_loaded_at(rng, date(2026, 3, 1)),
                    "content": _maybe_inject_edge_case(
                        rng,
                        _generate_csv_content(rng, feed.lower()),
                        EDGE_CASE_FILE_CONTENTS,
                    ),
                }
            )
    return files


def _generate_csv_content(rng: Random, feed: str) -> str:
    columns = [
        (m["raw_header"], m["standard_field"])
        for m in column_maps()
        if m["feed"] == feed
    ]
    columns = [
        (_maybe_inject_edge_case(rng, h, (h, h, h.upper(), f"{h} ", "")), field)
        for h, field in columns
    ]
    columns += rng.sample([*columns, ("Note", "sku")], rng.randrange(2))
    rng.shuffle(columns)

    def format_cell(text: str | None) -> str:
        text = text or ""
        if rng.random() < 0.2 or any(delimiter in text for delimiter in ",\n"):
            return '"' + text.replace('"', '""') + '"'
        return text

    def generate_value(field: str) -> str | None:
        if field.endswith("_id") or field == "sku":
            return _maybe_inject_edge_case(rng, rng.choice("AB"), EDGE_CASE_IDS)
        return _maybe_inject_edge_case(
            rng, "0.50" if "fee" in field else "10", EDGE_CASE_AMOUNTS
        )

    records = [",".join(format_cell(header) for header, _ in columns)]
    for _ in range(rng.randrange(5)):
        cells = [format_cell(generate_value(field)) for _, field in columns]
        record = ",".join(cells)
        malformed_records = (
            ",".join(cells[:2]),
            "",
            " ",
            "a\rb",
            '"A"tail',
            record + ",",
            '"open,' + record,
        )
        records.append(_maybe_inject_edge_case(rng, record, malformed_records))
    line_ending = rng.choice(("\n", "\r\n"))
    prefix = rng.choice(("", "", "\N{BYTE ORDER MARK}", line_ending))
    return prefix + line_ending.join(records) + line_ending * rng.randrange(3)


def _generate_report_files(rng: Random) -> list[dict]:
    files = {}
    for _ in range(400):
        start = rng.choice((datetime(2026, 3, 7, 23, 58), datetime(2026, 3, 8, 1, 58)))
        seconds = rng.choice((0, 1, 59, 60, 61, 119, 120, 180, 181, 400))
        generated_at = start + timedelta(seconds=seconds)
        timestamp = _maybe_inject_edge_case(
            rng, f"{generated_at:%Y%m%d_%H%M%S}", EDGE_CASE_TIMESTAMPS
        )
        valid_template = rng.choice(
            ("对账结果_{}.xlsx", "对账结果_{}.xlsx", "对账报告_{}.txt")
        )
        name_template = _maybe_inject_edge_case(
            rng,
            valid_template,
            ("~$对账结果_{}.xlsx", "对账结果_{}.XLSX", "对账报告_{}.xlsx"),
        )
        shop_id = rng.randrange(30)
        files[shop_id, name_template.format(timestamp)] = {
            "shop_id": shop_id,
            "file_name": name_template.format(timestamp),
            "modified_at": _generate_loaded_at(rng, generated_at.date()),
            "size_bytes": 10,
            "content": (
                _maybe_inject_edge_case(rng, f"报告 {timestamp}\n", (None, ""))
                if "txt" in name_template
                else None
            ),
        }
    return [*files.values(), *rng.sample(list(files.values()), 40)]
