"""Suffix array (SA-IS) and permuted longest-common-prefix (LCP) array construction for one shard.

Sorting follows Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure
Induced-Sorting" (2009); the LCP array follows Kärkkäinen, Manzini and Puglisi, "Permuted
Longest-Common-Prefix Array" (2009). A suffix is *S-type* if it sorts before the next one and
*L-type* otherwise. An S-type suffix that follows an L-type suffix is *leftmost S-type* (LMS).
"""

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets, concat_ranges, flag_run_starts
from tallyhouse.llm.hashing import uint64_windows

_EMPTY = -1
_MAX_BATCH_SIZE = 1 << 15
_MIN_BATCH_SIZE = 24
_TYPICAL_SUBSTRING_LENGTH = 5
_COMPARISON_BATCH_SIZE = 1 << 18


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte string, in lexicographic suffix order."""
    if not len(data):
        return np.zeros(0, np.int32)
    text = np.zeros(len(data) + 1, np.int16)
    np.add(data, 1, out=text[:-1], dtype=np.int16)
    return _sort_suffixes(text, 257)[1:]


def compute_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, in text order, the LCP length of each suffix and its suffix array predecessor.

    If a suffix and its predecessor both continue the pair one position earlier, the value is
    reducible: it is the previous value minus one. Only irreducible pairs are compared.
    """
    size = len(data)
    predecessors = np.full(size, size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    is_irreducible = np.ones(size, bool)
    is_irreducible[1:] = (np.diff(predecessors) != 1) | (
        data[:-1] != data.take(predecessors[:-1], mode="clip")
    )
    starts = np.flatnonzero(is_irreducible)
    ends = starts + _common_prefix_lengths(data, starts, predecessors[starts])
    ends = np.repeat(ends.astype(np.int32), np.diff(starts, append=size))
    return ends - np.arange(size, dtype=np.int32)


def _sort_suffixes(text: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Sort suffixes with SA-IS. `text` must end with a unique 0 sentinel."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s_type = np.append(
        np.repeat((text[:-1] < text[1:])[run_ends], np.diff(run_ends, prepend=-1)), True
    )
    del run_ends
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)
    l_pass = _InducedSortPass(text, ~is_s_type, alphabet_size)
    s_pass = _InducedSortPass(alphabet_size - 1 - text, is_s_type, alphabet_size)

    def induce(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        l_suffixes = l_pass.induce(seeds)
        return (
            l_suffixes,
            np.append(s_pass.induce(l_suffixes[::-1]), lms_positions[-1])[::-1],
        )

    partially_sorted = induce(lms_positions[np.argsort(text[lms_positions])])[1]
    seeds = partially_sorted[is_lms[partially_sorted]]
    ranks = _rank_lms_substrings(
        text, lms_positions, np.cumsum(is_lms, dtype=np.int32)[seeds] - 1
    )
    del partially_sorted, is_lms
    if (n_ranks := int(ranks.max()) + 1) < len(ranks):
        seeds = lms_positions[_sort_suffixes(ranks, n_ranks)]
    bucket_sizes = np.column_stack((l_pass.bucket_sizes, s_pass.bucket_sizes[::-1]))
    bucket_sizes[0, 1] = 1
    is_s_slot = np.repeat(np.tile([False, True], alphabet_size), bucket_sizes.ravel())
    suffix_array = np.empty(len(text), np.int32)
    suffix_array[~is_s_slot], suffix_array[is_s_slot] = induce(seeds)
    return suffix_array


class _InducedSortPass:
    """Induces the order of one suffix type (L or S) from sorted suffixes of the other type."""

    def __init__(
        self, symbols: np.ndarray, is_target_type: np.ndarray, alphabet_size: int
    ) -> None:
        self._symbols = symbols
        self._preceding = np.full_like(symbols, _EMPTY)
        np.copyto(self._preceding[1:], symbols[:-1], where=is_target_type[:-1])
        self.bucket_sizes = np.bincount(
            self._preceding + 1, minlength=alphabet_size + 1
        )[1:]

    def induce(self, seeds: np.ndarray) -> np.ndarray:
        """Scan the slots in order and, for each suffix i, append suffix i - 1 to its bucket.

        All slots before the next empty one are final, so they are processed as one batch.
        """
        preceding = self._preceding
        seeds = seeds[preceding[seeds] != _EMPTY]
        seed_symbols = self._symbols[seeds]
        seed_slots = np.arange(len(seeds)) + np.cumsum(self.bucket_sizes)[seed_symbols]
        seed_counts = np.bincount(seed_symbols, minlength=len(self.bucket_sizes))
        heads = lengths_to_offsets(self.bucket_sizes + seed_counts)
        slots = np.full(heads[-1], _EMPTY, np.int32)
        slots[seed_slots] = seeds
        indices = np.arange(min(_MAX_BATCH_SIZE, len(slots)))
        cursor, batch_size = 0, _MAX_BATCH_SIZE
        while cursor < len(slots):
            batch = slots[cursor : cursor + batch_size]
            if batch[first_empty := batch.argmin()] == _EMPTY:
                batch = batch[:first_empty]
            batch_size = min(4 * len(batch) + 256, _MAX_BATCH_SIZE)
            if len(batch) < _MIN_BATCH_SIZE:
                cursor = _induce_sequentially(
                    slots.data, heads.data, preceding.data, cursor
                )
                continue
            cursor += len(batch)
            keys = (
                np.left_shift(preceding.take(batch), 32, dtype=np.int64)
                | indices[: len(batch)]
            )
            keys.sort()
            keys = keys[keys.searchsorted(0) :]
            symbols = keys >> 32
            positions = indices[: len(keys)]
            bucket_offsets = positions - np.maximum.accumulate(
                positions * flag_run_starts(symbols)
            )
            targets = heads.take(symbols) + bucket_offsets
            slots[targets] = batch.take(keys & 0xFFFFFFFF) - 1
            heads[symbols] = targets + 1
        return np.delete(slots, seed_slots)


def _induce_sequentially(
    slots: memoryview, heads: memoryview, preceding: memoryview, cursor: int
) -> int:
    """Induce suffixes one at a time and return the new cursor.

    In a run of one symbol each suffix depends on the previous one, so a scalar loop is cheaper.
    """
    end = min(cursor + 4 * _MIN_BATCH_SIZE, len(slots))
    for suffix in slots[cursor:end]:
        if (symbol := preceding[suffix]) != _EMPTY:
            slots[heads[symbol]] = suffix - 1
            heads[symbol] += 1
    return end


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Dense-rank the substrings between consecutive LMS positions, given their sort `order`."""
    starts = lms_positions[order]
    lengths = np.diff(lms_positions, append=len(text) - 1)[order] + 1
    is_new_rank = flag_run_starts(lengths)
    for offset in range(_TYPICAL_SUBSTRING_LENGTH):
        is_new_rank |= flag_run_starts(text.take(starts + offset, mode="clip")) & (
            lengths > offset
        )
    ties = np.flatnonzero(~is_new_rank & (lengths > _TYPICAL_SUBSTRING_LENGTH))
    tail_lengths = lengths[ties] - _TYPICAL_SUBSTRING_LENGTH
    current, previous = (
        text[concat_ranges(starts[idx] + _TYPICAL_SUBSTRING_LENGTH, tail_lengths)]
        for idx in (ties, ties - 1)
    )
    is_new_rank[
        ties[
            np.searchsorted(
                np.cumsum(tail_lengths), np.flatnonzero(current != previous), "right"
            )
        ]
    ] = True
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(is_new_rank) - 1
    return ranks


def _common_prefix_lengths(
    data: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    windows = uint64_windows(data)
    limits = len(data) - np.maximum(left_starts, right_starts)
    lengths = np.zeros(len(left_starts), np.int64)
    active, width = np.flatnonzero(limits > 0), 1
    while len(active):
        offsets = lengths[active, None] + 8 * np.arange(width)
        left, right = (
            windows[np.minimum(starts[active, None] + offsets, len(data) - 1)]
            for starts in (left_starts, right_starts)
        )
        mismatches = left.view(np.uint8) != right.view(np.uint8)
        first_mismatch = mismatches.argmax(axis=1)
        all_equal = (first_mismatch == 0) & ~mismatches[:, 0]
        lengths[active] += np.where(all_equal, 8 * width, first_mismatch)
        active = active[all_equal & (lengths[active] < limits[active])]
        width = max(1, min(2 * width, _COMPARISON_BATCH_SIZE // max(len(active), 1)))
    return np.minimum(lengths, limits)
