from datetime import date
from decimal import Decimal
from fractions import Fraction
from itertools import product
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import csv_text
from tallyhouse.functions.cells import (
    NULL_TOKENS,
    parse_amount,
    read_day,
    read_id,
    unreadable_reason,
)
from tallyhouse.functions.classes import class_code, fee_subtag
from tallyhouse.functions.money import (
    AMOUNT_TYPE,
    RATE_TYPE,
    format_amount,
    divide_to_cents,
)
from tallyhouse.rules import Rules
from tests.support import brute_force
from tests.support.compare import collect_rows
from tests.support.odd_tables import EDGE_CASE_AMOUNTS


@pytest.fixture
def evaluate(spark):
    """Provide a helper that maps each input string or tuple to a column expression's result."""

    def evaluate_expression(expression, inputs):
        inputs = list(inputs)
        columns = zip(
            *[value if isinstance(value, tuple) else (value,) for value in inputs]
        )
        table = pa.table(
            {f"c{n}": pa.array(c, pa.string()) for n, c in enumerate(columns)}
        )
        result_df = spark.createDataFrame(table).select(
            expression(*map(F.col, table.column_names))
        )
        return {
            value: result
            for value, (result,) in zip(inputs, collect_rows(result_df), strict=True)
        }

    return evaluate_expression


def generate_random_strings(alphabet, count, length_limit):
    rng = Random(1)
    return [
        "".join(rng.choices(alphabet, k=rng.randrange(length_limit)))
        for _ in range(count)
    ]


@pytest.mark.parametrize(("decimal_type", "places"), [(AMOUNT_TYPE, 4), (RATE_TYPE, 6)])
def test_parse_amount_is_exact_and_defaults_to_zero(evaluate, decimal_type, places):
    extremes = [
        "1e-999999999",
        "1e999999999",
        "0e999999999",
        "0e400",
        "0." + "0" * 60 + "1e62",
    ]
    extremes += [
        "0" * 60 + "1.5",
        "1." + "9" * 60,
        "1e+00000000002",
        "999999999999.9999995",
    ]
    cells = [
        *EDGE_CASE_AMOUNTS,
        *extremes,
        *generate_random_strings("01599..+-eE \t\x00\x7f１,d", 5_000, 8),
    ]
    values = evaluate(lambda cell: parse_amount(cell, decimal_type), cells)
    reasons = evaluate(lambda cell: unreadable_reason(cell, decimal_type), cells)
    expected = {cell: brute_force.amount(cell, places) for cell in cells}
    assert values == {cell: value or 0 for cell, value in expected.items()}
    assert {c for c in cells if reasons[c]} == {c for c in cells if expected[c] is None}


def test_unparseable_cells_report_failure_reason(evaluate):
    expected = {
        None: "blank",
        " n/a\t": "blank",
        "$5": "not_a_number",
        "1e14": "too_large",
    }
    assert evaluate(unreadable_reason, expected) == expected


def test_read_id_preserves_text_except_null_tokens(evaluate):
    expected = dict.fromkeys(NULL_TOKENS) | {
        t: t for t in ("00123", " NA", "na", "Null", " ")
    }
    assert evaluate(read_id, expected) == expected


def test_read_day_parses_only_valid_iso_dates(evaluate):
    expected = {
        "2026-03-04T05:06:07Z": date(2026, 3, 4),
        "2024-02-29": date(2024, 2, 29),
    }
    expected |= dict.fromkeys(
        [None, "2026-02-29", "2026-3-4", " 2026-03-04", "0000-01-01", "2026"]
    )
    assert evaluate(read_day, expected) == expected


def test_format_amount_omits_exponent_and_extra_trailing_zero(evaluate):
    expected = {
        "13.9": "13.9",
        "296": "296.0",
        "373884699.08": "373884699.08",
        "0.125": "0.12",
    }
    assert (
        evaluate(lambda col: format_amount(col.cast(AMOUNT_TYPE)), expected) == expected
    )


def test_divide_to_cents_uses_exact_half_even_rounding(evaluate):
    amounts = [
        "0.01",
        "0.03",
        "-0.03",
        "0",
        "7.1234",
        "99999999999999.9999",
        "5000000000",
        "15e9",
    ]
    rates = ["2", "0.4", "7.1234", "0.000001", "999999999999.999999", "3"]
    pairs = list(product(amounts, rates))
    quotients = evaluate(
        lambda a, r: divide_to_cents(a.cast(AMOUNT_TYPE), r.cast(RATE_TYPE)), pairs
    )
    assert quotients == {(a, r): round(Fraction(a) / Fraction(r), 2) for a, r in pairs}


def test_class_code_matches_reference_at_boundaries(evaluate):
    magnitudes = [
        "0",
        "0.4899",
        "0.49",
        "0.50",
        "0.51",
        "0.5101",
        "1.99",
        "2.00",
        "2.0001",
        "2.01",
    ]
    differences = magnitudes + [f"-{magnitude}" for magnitude in magnitudes]
    cases = list(
        product(
            differences, [None, "0", "-0.50", "0.50", "2.00"], ["0", "0.50", "2.00"]
        )
    )
    codes = evaluate(
        lambda *cols: class_code(F.lit(True), *[col.cast(AMOUNT_TYPE) for col in cols]),
        cases,
    )
    assert codes == {
        c: brute_force.classify_difference(*[t and Decimal(t) for t in c])
        for c in cases
    }


def test_fee_subtag_identifies_matching_fee(evaluate):
    expected = {
        ("0.50", "0.50", "3.00"): "支付渠道手续费",
        ("-0.50", "0.48", "0.52"): "复合扣费",
        ("3.00", "0.50", "3.00"): "平台佣金扣费",
        ("3.00", None, "3.02"): "平台佣金扣费",
        ("3.50", "0.50", "3.00"): "支付渠道手续费",
        ("0", "0", "0"): "支付渠道手续费",
    }
    assert (
        evaluate(
            lambda *cols: fee_subtag(*[col.cast(AMOUNT_TYPE) for col in cols]), expected
        )
        == expected
    )


def test_csv_splitting_matches_reference_parser(evaluate):
    texts = generate_random_strings(
        ["a", "é", ",", '"', '"', "\n", "\r\n", "\r", " "], 5_000, 12
    )
    texts += [
        None,
        "\N{BYTE ORDER MARK}a",
        '"' + 'x""\n,' * 50_000 + '",b\n' + "c,d\r\n" * 20_000,
    ]

    def parse_csv(content):
        records = csv_text.split_records(content)
        parsed = F.transform(
            records,
            lambda record: F.transform(csv_text.split_cells(record), csv_text.unquote),
        )
        return F.when(csv_text.has_unclosed_quote(records), F.lit(None)).otherwise(
            parsed
        )

    assert evaluate(parse_csv, texts) == {
        text: brute_force.parse_csv_records(text) for text in texts
    }


@pytest.mark.parametrize(
    "threshold", [-1, "0.00001", "abc", float("nan"), float("inf")]
)
def test_rules_reject_invalid_threshold(threshold):
    with pytest.raises(ValueError, match="non-negative amount"):
        Rules(threshold)
