"""Parse an export's string cells into ids, amounts and dates. Invalid values never fail a job."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.money import AMOUNT_TYPE, RATE_TYPE
from tallyhouse.functions.reuse import reused

# Strings that represent null in exports. They must match the entire cell.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

ID_FIELDS = ("order_id", "sku", "payout_id", "transaction_id")
AMOUNT_TYPES = {
    "item_total": AMOUNT_TYPE,
    "shipping": AMOUNT_TYPE,
    "tax": AMOUNT_TYPE,
    "total": AMOUNT_TYPE,
    "platform_fee": AMOUNT_TYPE,
    "fulfilment_fee": AMOUNT_TYPE,
    "income": AMOUNT_TYPE,
    "outlay": AMOUNT_TYPE,
    "channel_fee": AMOUNT_TYPE,
    "exchange_rate": RATE_TYPE,
    "settled_amount": AMOUNT_TYPE,
}

# Validate cells before casting: a plain cast accepts full-width digits and control characters,
# and would spend minutes expanding an exponent such as 1e-999999999.
_MANTISSA_PATTERN = r"\A\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_NUMBER_PATTERN = _MANTISSA_PATTERN + r"(?:[eE][+-]?+[0-9]++)?+\s*+\z"
_CASTABLE_NUMBER_PATTERN = _MANTISSA_PATTERN + r"(?:[eE][+-]?+0*[0-9]{1,5})?\s*+\z"
_ZERO_OR_UNDERFLOW_PATTERN = r"\A[^1-9eE]*+[eE]|[eE]-0*+[0-9]{6}"

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def read_id(cell: Column) -> Column:
    """Return the id unchanged, or null if it is a null token."""
    return F.when(~cell.isin(*NULL_TOKENS), cell)


def parse_amount(cell: Column, decimal_type: str = AMOUNT_TYPE) -> Column:
    """Parse a number as `decimal_type`, rounding half away from zero. Invalid values become 0."""
    return F.coalesce(
        _try_parse_amount(cell, decimal_type), F.lit(0).cast(decimal_type)
    )


def unreadable_reason(cell: Column, decimal_type: str = AMOUNT_TYPE) -> Column:
    """Return why `parse_amount` falls back to 0 ('blank', 'not_a_number', 'too_large'), or null."""
    stripped = F.btrim(cell, F.lit(string.whitespace))
    return (
        F.when(_try_parse_amount(cell, decimal_type).isNotNull(), F.lit(None))
        .when(read_id(stripped).isNull(), "blank")
        .when(~cell.rlike(_NUMBER_PATTERN), "not_a_number")
        .when(~cell.rlike(_ZERO_OR_UNDERFLOW_PATTERN), "too_large")
    )


def read_day(cell: Column) -> Column:
    """Parse the first ten characters as a YYYY-MM-DD date, returning null if invalid."""
    return F.when(cell.rlike(_DATE_PATTERN), F.substring(cell, 1, 10).try_cast("date"))


@reused
def read_field(field: str) -> Column:
    """Parse a standard field's string column as an id or amount. Other fields pass through."""
    cell = F.col(field)
    if field in AMOUNT_TYPES:
        return parse_amount(cell, AMOUNT_TYPES[field])
    return read_id(cell) if field in ID_FIELDS else cell


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def ascii_upper(text: Column) -> Column:
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def _try_parse_amount(cell: Column, decimal_type: str) -> Column:
    # Fast path: ASCII without an exponent or padding is safe to cast, so most cells skip the regex.
    is_safe_to_cast = (
        (F.octet_length(cell) == F.length(cell))
        & ~cell.contains("e")
        & ~cell.contains("E")
        & (cell >= "!")
        & (F.substring(cell, -1, 1) >= "!")
    )
    return F.when(
        is_safe_to_cast | cell.rlike(_CASTABLE_NUMBER_PATTERN),
        cell.try_cast(decimal_type),
    )
