"""Settings for classifying reconciliation differences."""

from contextlib import suppress
from dataclasses import dataclass
from decimal import Decimal, InvalidOperation

DEFAULT_THRESHOLD = Decimal("2.00")

Money = Decimal | float | str


def as_money(value: Money) -> Decimal:
    """Convert a setting to an exact decimal amount to avoid floating-point comparisons."""
    with suppress(InvalidOperation):
        amount = Decimal(str(value))
        if amount >= 0 and amount == round(amount, 4):
            return amount
    raise ValueError(
        f"expected a non-negative amount with at most four decimals, got {value!r}"
    )


@dataclass(frozen=True)
class Rules:
    """Rules for classifying differences in a reconciliation run.

    threshold: differences at or above this amount require manual review.
    fee_tolerance: tolerance for attributing a difference to the channel fee.
    subtag_tolerance: tolerance for sub-tagging a difference with a specific fee.
    null_ids_match: whether an order with a null id matches ledger rows with a null id.
    """

    threshold: Money = DEFAULT_THRESHOLD
    fee_tolerance: Money = Decimal("0.01")
    subtag_tolerance: Money = Decimal("0.02")
    null_ids_match: bool = True

    def __post_init__(self) -> None:
        for name in ("threshold", "fee_tolerance", "subtag_tolerance"):
            object.__setattr__(self, name, as_money(getattr(self, name)))


DEFAULT_RULES = Rules()
