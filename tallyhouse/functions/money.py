"""Exact decimal arithmetic for monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,4)"
RATE_TYPE = "decimal(18,6)"
NET_TYPE = "decimal(20,4)"
TOTAL_TYPE = "decimal(38,4)"
THRESHOLD_TYPE = "decimal(9,2)"


def sum_amount(amount: Column | str, where: Column | None = None) -> Column:
    """Sum an amount, optionally filtering rows by `where`. Return 0 if there are no values."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    filtered_amount = amount if where is None else F.when(where, amount)
    return zero_if_null(F.sum(filtered_amount)).cast(TOTAL_TYPE)


def zero_if_null(number: Column | str) -> Column:
    return F.coalesce(number, F.lit(0))


def within_tolerance(left: Column, right: Column, tolerance: Decimal) -> Column:
    """Check whether two amounts differ by at most `tolerance`."""
    return F.abs(left - right) <= F.lit(tolerance)


def round_to_cents(amount: Column | str, precision: int = 20) -> Column:
    """Round to two decimal places using half-even rounding."""
    return F.bround(amount, 2).cast(f"decimal({precision},2)")


def divide_to_cents(amount: Column, rate: Column) -> Column:
    """Divide an amount by a positive rate, rounding half-even to two decimal places.

    Decimal division applies its own rounding, which could turn a near tie into an exact tie. To
    avoid double rounding, the last cent is determined from the exact remainder.
    """
    cents = (F.abs(amount) * 100).cast("decimal(22,6)")
    remainder = cents % rate
    quotient = ((cents - remainder) / rate).cast("decimal(24,0)")
    round_up = (remainder * 2 > rate) | ((remainder * 2 == rate) & (quotient % 2 == 1))
    magnitude = (quotient + round_up.cast("int")) * F.lit(Decimal("0.01"))
    return F.when(amount < 0, -magnitude).otherwise(magnitude).cast("decimal(38,2)")


def format_amount(amount: Column | str) -> Column:
    """Format an amount for messages: two decimals, dropping one trailing zero (7.25, 7.5, 40.0)."""
    return F.regexp_replace(round_to_cents(amount, 38).cast("string"), "0$", "")
