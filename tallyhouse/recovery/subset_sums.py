"""Track the reachable subset sums of a payment's candidate orders in bounded memory."""

import numpy as np


class SumsMemoryLimitError(Exception):
    """Raised when neither a bitset nor an array can hold the sums within the memory limit."""


class BitsetSums:
    """Subset sums stored as one bit per cent in the range; suits any number of small amounts."""

    def __init__(self, min_sum: int, limit: int) -> None:
        self._lowest = min_sum
        self._in_range = (1 << limit - min_sum) - 1
        self._bits = 1 << -min_sum

    def add(self, amount: int) -> None:
        shifted = self._bits << amount if amount > 0 else self._bits >> -amount
        self._bits |= shifted & self._in_range

    def count(self, lower_bound: int, width: int) -> int:
        return (
            (self._bits >> lower_bound - self._lowest) & (1 << width) - 1
        ).bit_count()


class SortedArraySums:
    """Distinct subset sums stored as a sorted array; suits few or repeated amounts of any size."""

    def __init__(self, limit: int, max_bytes: int) -> None:
        self._limit = limit
        self._max_bytes = max_bytes
        self._sums = np.zeros(1, np.int64)

    def add(self, amount: int) -> None:
        shifted = self._sums + amount
        merged = np.sort(
            np.append(self._sums, shifted[shifted < self._limit]), kind="stable"
        )
        self._sums = merged[np.append(True, merged[1:] != merged[:-1])]
        if self._sums.nbytes > self._max_bytes:
            raise SumsMemoryLimitError

    def count(self, lower_bound: int, width: int) -> int:
        start, end = np.searchsorted(self._sums, (lower_bound, lower_bound + width))
        return int(end - start)


SubsetSums = BitsetSums | SortedArraySums


def init_subset_sums(min_sum: int, limit: int, max_bytes: int) -> SubsetSums:
    """Create storage for sums in [`min_sum`, `limit`), initially holding 0 for the empty subset."""
    if limit - min_sum <= 8 * max_bytes:
        return BitsetSums(min_sum, limit)
    if limit - min_sum >= 2**62:
        raise SumsMemoryLimitError
    return SortedArraySums(limit, max_bytes)
