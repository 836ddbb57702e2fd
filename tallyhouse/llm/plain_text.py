"""Text normalization for classifiers that must be insensitive to case and punctuation."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import to_binary_array, flatten_bytes


def normalize_text(texts: pa.Array) -> pa.Array:
    """Lowercase, collapse each run of non-alphanumeric ASCII characters to one space, and trim."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts.fill_null("")))
    is_word_byte = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
    extra_separators = np.flatnonzero(~(is_word_byte[1:] | is_word_byte[:-1])) + 1
    collapsed = np.delete(np.where(is_word_byte, data, ord(" ")), extra_separators)
    normalized = to_binary_array(
        collapsed, offsets - np.searchsorted(extra_separators, offsets)
    )
    return pc.ascii_trim_whitespace(normalized.view(pa.string()))
