"""Vectorized 64-bit hashing of words, shingles and byte spans."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.arrays import (
    ArrowColumn,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    flag_run_starts,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

_MAX_VECTORIZED_SPAN_BYTES = 128


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each position as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each non-empty span of `data`. A hash depends only on the bytes in its span."""
    windows = uint64_windows(data)
    hashes = lengths.astype(np.uint64) * GOLDEN_GAMMA
    active = slice(None)
    for offset in range(0, min(lengths.max(initial=0), _MAX_VECTORIZED_SPAN_BYTES), 8):
        chunk = (
            windows[starts[active] + offset]
            & BYTE_MASKS[np.minimum(lengths[active] - offset, 8)]
        )
        hashes[active] = _mix(hashes[active] ^ chunk)
        has_more = lengths > offset + 8
        active = slice(None) if has_more.all() else np.flatnonzero(has_more)
    for span in np.flatnonzero(lengths > _MAX_VECTORIZED_SPAN_BYTES):
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def hash_words(texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z, split on ASCII whitespace, and return word hashes and per-text offsets."""
    lowercased = pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
    data, text_offsets = flatten_bytes(pc.binary_join_element_wise(lowercased, "", " "))
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    boundaries = np.flatnonzero(np.diff(is_whitespace, prepend=True))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2]
    return hash_spans(data, starts, ends - starts), np.searchsorted(
        starts, text_offsets
    )


def build_shingle_sets(texts: ArrowColumn, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct `width`-word shingles as sorted signed hashes, with offsets.

    A text with fewer than `width` words yields one shingle, and a text with no words yields none.
    """
    word_hashes, word_offsets = hash_words(texts)
    n_words = np.diff(word_offsets)
    text_starts = word_offsets[:-1] + width * np.arange(len(n_words))
    padded = np.zeros(len(word_hashes) + width * (len(n_words) + 1), np.uint64)
    padded[concat_ranges(text_starts, n_words)] = word_hashes
    window_hashes = padded[:-width].copy()
    for step in range(1, width):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += padded[step : step - width]
    counts = np.maximum(n_words - width + 1, n_words > 0)
    shingles = window_hashes[concat_ranges(text_starts, counts)].view(np.int64)
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        shingles[start:end].sort()
    is_run_start = flag_run_starts(shingles)
    is_run_start[offsets[:-1][counts > 0]] = True
    distinct_indices = np.flatnonzero(is_run_start)
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _mix(values: np.ndarray) -> np.ndarray:
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    return values ^ (values >> np.uint64(31))
